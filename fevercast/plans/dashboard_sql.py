"""DuckDB SQL for the results of :mod:`fevercast.plans.dashboard`."""

STATION_MEANS = """
    SELECT dataset, obs_date, avg(value) AS avg_value, count(*) AS stations
    FROM (SELECT 'rain' AS dataset, obs_date, rainfall_amt_total AS value FROM rainfall
          UNION ALL SELECT 'temperature', obs_date, dbt_mean FROM temperature)
    WHERE obs_date >= DATE '2020-01-01' AND NOT isnan(value) GROUP BY ALL"""

WETTEST_DAYS = f"""
    SELECT obs_date, avg_value AS avg_rain FROM ({STATION_MEANS}) WHERE dataset = 'rain'
    ORDER BY round(avg_rain, 6) DESC, obs_date LIMIT 1000"""

WARMEST_WEEKS = f"""
    SELECT date_trunc('week', obs_date)::DATE AS week_start, avg(avg_value) AS avg_temperature
    FROM ({STATION_MEANS}) WHERE dataset = 'temperature' GROUP BY ALL
    ORDER BY round(avg_temperature, 6) DESC, week_start LIMIT 1000"""

HIGHEST_ANOMALIES = """
    SELECT obs_date, if(isnan(ssta), NULL, ssta) AS ssta FROM sea_surface ORDER BY 2 DESC NULLS FIRST, 1 LIMIT 10000"""

MONTHLY_COVERAGE = """
    SELECT *, (sum(coalesce(ndwellings, 0)) OVER (PARTITION BY premise_type ORDER BY release_time))::BIGINT
                  AS covered_dwellings
    FROM (SELECT strftime(release_date, '%Y%m')::INT AS release_time, premise_type,
                 sum(total_dwelling)::BIGINT AS ndwellings
          FROM site_release WHERE release_date IS NOT NULL GROUP BY ALL)"""

LARGEST_RELEASES = f"""
    SELECT release_time,
           avg(ndwellings) FILTER (premise_type = 'HDB_RESIDENTIAL') AS hdb_residential,
           avg(ndwellings) FILTER (premise_type = 'LANDED_RESIDENTIAL') AS landed_residential
    FROM (FROM ({MONTHLY_COVERAGE})
          ORDER BY ndwellings DESC NULLS FIRST, release_time, premise_type NULLS FIRST LIMIT 100)
    GROUP BY release_time"""

FILTERED_CHARTS = f"""
    SELECT dataset AS chart, if(dataset = 'temperature', date_trunc('week', obs_date)::DATE, obs_date) AS period_start,
           avg(avg_value) AS metric
    FROM (FROM ({STATION_MEANS}) UNION ALL SELECT 'sea', obs_date, ssta, 1 FROM sea_surface WHERE NOT isnan(ssta))
    WHERE obs_date BETWEEN DATE '2021-03-03' AND DATE '2023-06-30' GROUP BY ALL
    UNION ALL
    SELECT 'release', date_trunc('month', release_date)::DATE, sum(total_dwelling)::DOUBLE FROM site_release
    WHERE premise_type = 'LANDED_RESIDENTIAL' AND release_date IS NOT NULL AND total_dwelling IS NOT NULL
    GROUP BY ALL"""
