"""DuckDB SQL for the results of :mod:`fevercast.plans.exchange`."""

WET_DAY_WARMTH = """
    SELECT station_id, count(*) AS paired_days, count(*) FILTER (wet) AS wet_days,
           avg(CASE WHEN wet THEN dbt_max END) AS wet_dbt_max, avg(CASE WHEN NOT wet THEN dbt_max END) AS dry_dbt_max
    FROM (SELECT station_id, obs_date, rainfall_amt_total >= 1 AS wet FROM rainfall WHERE NOT isnan(rainfall_amt_total))
    JOIN temperature USING (station_id, obs_date)
    WHERE obs_date BETWEEN DATE '2020-01-01' AND DATE '2023-12-30' AND NOT isnan(dbt_max) GROUP BY station_id"""

EXPORTED_DATASET = """
    SELECT series_id, week_date, iso_year, eweek, max_t_scale_12_wk_avg_0, days_since_switch, nino34_12_wk_avg_4,
           days_no_rain_12_wk_total_0, cases, population
    FROM forecast_inputs"""
