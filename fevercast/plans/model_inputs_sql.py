"""DuckDB SQL for the results of :mod:`fevercast.plans.model_inputs`."""

MASKED_TARGETS = """
    SELECT DISTINCT series_id, week_date, iso_year * 100 + eweek AS year_week, f.cases AS cases_actual,
           CASE WHEN year_week NOT BETWEEN 202252 AND 202351 THEN f.cases END AS cases,
           CASE WHEN year_week BETWEEN 202001 AND 202251 THEN f.cases END AS cases_train_only
    FROM forecast_inputs f"""

BINNED_FEATURES = """
    WITH feature_values AS (
        SELECT series_id, week_date,
               unnest(['days_since_switch', 'max_t_scale_12_wk_avg_0', 'nino34_12_wk_avg_4',
                       'days_no_rain_12_wk_total_0']) AS feature,
               unnest([18, 25, 12, 25]) AS bins,
               nullif(unnest([days_since_switch, max_t_scale_12_wk_avg_0, nino34_12_wk_avg_4,
                              days_no_rain_12_wk_total_0]), 'NaN') AS value
        FROM (SELECT DISTINCT * FROM forecast_inputs)
    ),
    binned AS (
        SELECT *, CASE WHEN value = low THEN 1
                       WHEN value > low THEN greatest(1, ceil(bins * (value - low) / (high - low) - 1e-9))
                  END::INT AS bin_no
        FROM (SELECT *, min(value) OVER series AS low, max(value) OVER series AS high FROM feature_values
              WINDOW series AS (PARTITION BY series_id, feature))
    )
    SELECT series_id, week_date, feature, bin_no,
           median(value) OVER (PARTITION BY series_id, feature, bin_no) AS bin_value
    FROM binned"""

ENCODED_TERMS = f"""
    WITH ranked AS (
        SELECT *, CASE WHEN bin_no IS NOT NULL
                       THEN dense_rank() OVER (PARTITION BY series_id, feature ORDER BY bin_no NULLS LAST)
                  END::INT AS level
        FROM ({BINNED_FEATURES})
    )
    SELECT series_id, week_date,
           dense_rank() OVER (PARTITION BY series_id ORDER BY iso_year)::INT AS year_level,
           dense_rank() OVER (PARTITION BY series_id ORDER BY eweek)::INT AS week_level,
           max(level) FILTER (feature = 'days_since_switch') AS switch_level,
           max(level) FILTER (feature = 'max_t_scale_12_wk_avg_0') AS heat_level,
           max(level) FILTER (feature = 'nino34_12_wk_avg_4') AS sea_level,
           max(level) FILTER (feature = 'days_no_rain_12_wk_total_0') AS dry_level,
           CASE WHEN population > 0 THEN ln(population / 1e5) END AS log_exposure
    FROM forecast_inputs JOIN ranked USING (series_id, week_date)
    GROUP BY series_id, week_date, iso_year, eweek, population"""
