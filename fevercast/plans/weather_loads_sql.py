"""DuckDB SQL equivalents of the queries in :mod:`fevercast.plans.weather_loads`."""

from fevercast.plans.weather_scans_sql import WEATHER_READINGS_CTES


def _deduplicated_readings_sql(
    kind: str, max_station_length: int, measure_columns: str
) -> str:
    return f"""
    WITH {WEATHER_READINGS_CTES}
    SELECT station_id, obs_date, {measure_columns}
    FROM readings WHERE kind = '{kind}' AND obs_date IS NOT NULL AND length(station_id) <= {max_station_length}
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY era, file_path, line_no) = 1"""


LOADED_RAINFALL = _deduplicated_readings_sql(
    "rain", 10, "rainfall_amt_total, rainfall_duration_min"
)

LOADED_TEMPERATURE = _deduplicated_readings_sql(
    "temperature", 50, "dbt_max, dbt_min, dbt_mean"
)

LOADED_TEMPERATURE_HUMIDITY = _deduplicated_readings_sql(
    "temperature", 50, "dbt_max, dbt_min, dbt_mean, rh_max, rh_min, rh_mean"
)

RAIN_DELIVERY_BY_STATION = f"""
    WITH batch AS ({LOADED_RAINFALL}),
    outcomes AS (
        SELECT station_id, obs_date, rainfall_amt_total AS rain, 'stored' AS outcome FROM rainfall
        UNION ALL
        SELECT station_id, obs_date, batch.rainfall_amt_total, if(rainfall.station_id IS NULL, 'inserted', 'skipped')
        FROM batch LEFT JOIN rainfall USING (station_id, obs_date)
    )
    SELECT station_id, count(*) FILTER (outcome <> 'skipped') AS total_rows,
           count(*) FILTER (outcome = 'inserted') AS inserted_rows,
           count(*) FILTER (outcome = 'skipped') AS skipped_rows, max(obs_date) AS last_date,
           sum(rain) FILTER (outcome <> 'skipped' AND NOT isnan(rain)) AS total_rain
    FROM outcomes GROUP BY station_id"""

MERGED_TEMPERATURE = f"""
    WITH {WEATHER_READINGS_CTES},
    batch AS (
        SELECT * FROM readings
        WHERE kind = 'temperature' AND era = 3 AND obs_date IS NOT NULL AND length(station_id) <= 50
        QUALIFY row_number() OVER (
            PARTITION BY station_id, obs_date ORDER BY received_at DESC, file_path DESC, line_no DESC) = 1
    )
    SELECT station_id, obs_date, b.dbt_max, b.dbt_min, b.dbt_mean,
           CASE WHEN t.station_id IS NULL THEN 'inserted'
                WHEN b.dbt_max IS NOT DISTINCT FROM if(isnan(t.dbt_max), NULL, t.dbt_max)
                     AND b.dbt_min IS NOT DISTINCT FROM if(isnan(t.dbt_min), NULL, t.dbt_min)
                     AND b.dbt_mean IS NOT DISTINCT FROM if(isnan(t.dbt_mean), NULL, t.dbt_mean) THEN 'unchanged'
                ELSE 'updated' END AS action
    FROM batch b LEFT JOIN temperature t USING (station_id, obs_date)"""
