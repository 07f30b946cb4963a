"""DuckDB reference queries for :mod:`fevercast.plans.audits`."""

TABLE_SUMMARIES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, min({date_column}) AS first_date, max({date_column}) AS last_date,
           count(*) - count(if(isnan({measure}::DOUBLE), NULL, {measure}::DOUBLE)) AS missing_values,
           max(if(isnan({measure}::DOUBLE), NULL, {measure}::DOUBLE)) AS max_value
    FROM {table}"""
    for table, date_column, measure in [
        ("rainfall", "obs_date", "rainfall_amt_total"),
        ("temperature", "obs_date", "dbt_max"),
        ("sea_surface", "obs_date", "ssta"),
        ("strain_weeks", "week_date", "cases_total"),
        ("site_release", "release_date", "total_dwelling"),
        ("case_reports", "onset_date", "cluster_size"),
    ]
)

CATEGORY_VALUE_COUNTS = """
    SELECT column_name, value_text, count(*) AS n_rows
    FROM (SELECT 'serotype' AS column_name, serotype AS value_text FROM case_reports
          UNION ALL SELECT 'residential', residential FROM case_reports
          UNION ALL SELECT 'premise_type', premise_type FROM site_release
          UNION ALL SELECT 'serotype_strain', serotype_strain FROM strain_weeks)
    GROUP BY ALL"""

SUSPECT_STRAIN_WEEKS = """
    SELECT district_id, week_date, count(*) AS n_rows,
           count(*) - count(DISTINCT (serotype_strain, serotype_count, cases_total, cases_serotyped)) AS repeated_rows,
           count(DISTINCT serotype_strain) FILTER (counts > 1) AS conflicting_strains,
           count(DISTINCT cases_total) AS distinct_totals,
           count(*) FILTER (NOT regexp_full_match(serotype_strain, 'D[0-9]')) AS bad_strain_rows
    FROM (SELECT *, count(DISTINCT serotype_count) OVER (PARTITION BY district_id, week_date, serotype_strain) AS counts
          FROM strain_weeks)
    GROUP BY district_id, week_date
    HAVING repeated_rows > 0 OR conflicting_strains > 0 OR bad_strain_rows > 0 OR distinct_totals <> 1
        OR week_date IS NULL"""

WEEK_KEYS = """
    SELECT week_date, isoyear(week_date)::INT AS iso_year, week(week_date)::INT AS eweek,
           year(week_date)::INT AS cal_year, yearweek(week_date)::INT AS year_week,
           strftime(date_trunc('week', week_date), '%Y-%m-%d') AS monday_text,
           year(week_date) <> isoyear(week_date) AS misfiled, count(*) AS n_rows
    FROM strain_weeks WHERE week_date IS NOT NULL GROUP BY week_date"""

STATION_OUTAGES = """
    WITH measured AS (
        SELECT 'rainfall' AS table_name, station_id, obs_date FROM rainfall WHERE NOT isnan(rainfall_amt_total)
        UNION ALL SELECT 'temperature', station_id, obs_date FROM temperature WHERE NOT isnan(dbt_max)
    )
    SELECT table_name, station_id, obs_date + 1 AS first_day, resumed - 1 AS last_day,
           (resumed - obs_date - 1)::INT AS days
    FROM (SELECT *, lead(obs_date) OVER (PARTITION BY table_name, station_id ORDER BY obs_date) AS resumed
          FROM measured)
    WHERE resumed > obs_date + 7"""
