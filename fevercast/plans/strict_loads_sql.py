"""DuckDB SQL for the results of :mod:`fevercast.plans.strict_loads`."""

from fevercast.plans.sea_sql import BULLETIN_WEEKS
from fevercast.plans.weather_scans_sql import IN_WEEKLY_FOLDER, WEATHER_READINGS_CTES

FILE_LOAD_AUDIT = f"""
    WITH {WEATHER_READINGS_CTES.replace(IN_WEEKLY_FOLDER, "true")},
    delivered AS (
        SELECT if(era IS NULL, 'none', kind) AS feed, file_path, era FROM files
        UNION SELECT 'sea', file_path, 1 FROM bulletin_lines
    ),
    lines AS (
        SELECT kind AS feed, file_path, line_no, era AS precedence, station_id, obs_date,
               coalesce(obs_date IS NOT NULL AND length(station_id) <= if(kind = 'rain', 10, 50), false) AS usable
        FROM readings
        UNION ALL SELECT 'sea', file_path, line_no, epoch_us(received_at), '', obs_date, obs_date IS NOT NULL
        FROM ({BULLETIN_WEEKS}) NATURAL JOIN bulletin_lines WHERE place > 4 AND line_text <> ''
        UNION ALL SELECT 'none', file_path, line_no, NULL, NULL, NULL, false
        FROM weather_lines JOIN files USING (file_path) WHERE era IS NULL AND line_no > header_no AND line_text <> ''
    ),
    judged AS (
        SELECT feed, file_path, count(line_no) AS data_lines, count(line_no) - count(obs_date) AS undated,
               CASE WHEN feed = 'none' THEN 'ignored'
                    WHEN if(era = 3, NOT bool_or(usable), undated > 0) THEN 'refused' ELSE 'loaded' END AS status
        FROM delivered LEFT JOIN lines USING (feed, file_path) GROUP BY feed, file_path, era
    ),
    winners AS (
        SELECT feed, file_path FROM lines JOIN judged USING (feed, file_path) WHERE usable AND status = 'loaded'
        QUALIFY row_number() OVER (PARTITION BY feed, station_id, obs_date ORDER BY precedence, file_path, line_no) = 1
    )
    SELECT feed, file_path, status, data_lines, if(feed = 'none', NULL, undated) AS undated_lines,
           coalesce(n, 0) AS loaded_rows
    FROM judged LEFT JOIN (SELECT feed, file_path, count(*) AS n FROM winners GROUP BY ALL) USING (feed, file_path)"""
