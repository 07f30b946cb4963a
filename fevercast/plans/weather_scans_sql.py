"""DuckDB SQL equivalents of the queries in :mod:`fevercast.plans.weather_scans`."""

_STATION_ALIASES = "['id_station', 'stationcode', 'sttaioncode', 'station']"
_DATE_ALIASES = """['date', 'dateasia/singapore(+0730)', 'dateasia/singapore(+0800)', 'datesingapore(+0800)',
    'date.singapore...0800.']"""
_MEASURE_ALIASES = {
    "rainfall_amt_total": """['totalrain', 'totalrainfall(mm)', 'dailyrainamount(mm)', 'rainamount(mm)',
        'dailyrainamount', 'rainamount']""",
    "rainfall_duration_min": "['totalduration', 'dailyduration(minutes)', 'dailyduration(minute)']",
    "dbt_max": "['maxdbt']",
    "dbt_min": "['mindbt']",
    "dbt_mean": "['meandbt']",
    "rh_max": "['maxrh']",
    "rh_min": "['minrh']",
    "rh_mean": "['meanrh']",
}


def _cells(line: str) -> str:
    """Build SQL that splits a CSV line into cells, ignoring commas inside double quotes."""
    segments = f"""list_transform(string_split({line}, '"'),
        lambda piece, i: CASE WHEN i % 2 = 1 THEN replace(piece, ',', chr(1)) ELSE piece END)"""
    return f"list_transform(string_split(array_to_string({segments}, ''), chr(1)), lambda cell: trim(cell, ' '))"


def _cell_sql(aliases: str) -> str:
    return f"nullif(cells[list_position(list_transform(names, lambda n: list_contains({aliases}, n)), true)], '')"


def _parse_date_sql(year: str, month: str, day: str) -> str:
    date_text = f"{year} || '-' || {month} || '-' || {day}"
    is_well_formed = (
        rf"regexp_full_match({date_text}, '\d{{4}}-\d\d?-\d\d?') AND {year} <> '0000'"
    )
    return f"CASE WHEN {is_well_formed} THEN try_cast({date_text} AS DATE) END"


_MEASURE_COLUMNS = ", ".join(
    rf"try_cast(regexp_extract({_cell_sql(aliases)}, '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS {name}"
    for name, aliases in _MEASURE_ALIASES.items()
)

IN_WEEKLY_FOLDER = (
    "regexp_matches(folder, '/weather_(2022/From 27Jun2022|2023|2024)/$')"
)

WEATHER_READINGS_CTES = rf"""
    headers AS (
        SELECT file_path, min(line_no) AS header_no, arg_min(line_text, line_no) AS header_text,
               regexp_extract(file_path, '[^/]*$') AS name, regexp_replace(file_path, '[^/]*$', '') AS folder
        FROM weather_lines GROUP BY file_path
    ),
    files AS (
        SELECT file_path, header_no, folder,
               CASE WHEN regexp_matches(name, '^(Daily |Weekly )?Rain') THEN 'rain' ELSE 'temperature' END AS kind,
               CASE WHEN ends_with(folder, '/weather_1982_2021/')
                         AND name IN ('Daily Rain 1982-2021.csv', 'Daily DBT 2009-2021.csv') THEN 1
                    WHEN ends_with(folder, '/weather_2022/') AND regexp_full_match(name, '(Rain|Temp).*\.csv') THEN 2
                    WHEN {IN_WEEKLY_FOLDER}
                         AND regexp_full_match(name, 'Weekly (Rain|DBT_RH).*\.csv') THEN 3 END AS era,
               try_strptime(regexp_extract(name, '(\d{{8}})-\d{{8}}', 1), '%Y%m%d')::DATE AS first_day,
               try_strptime(regexp_extract(name, '\d{{8}}-(\d{{8}})', 1), '%Y%m%d')::DATE AS last_day,
               CASE WHEN kind = 'temperature' AND era = 2
                    THEN ['station', 'year', 'month', 'day', 'meandbt', 'meanrh', 'maxdbt', 'mindbt']
                    ELSE list_transform({_cells("header_text")}, lambda n:
                        lower(replace(regexp_replace(replace(n, chr(65279), ''), '^\s+|\s+$', '', 'g'), ' ', '')))
               END AS names
        FROM headers
    ),
    split_lines AS MATERIALIZED (
        SELECT *, {_cells("line_text")} AS cells
        FROM weather_lines JOIN files USING (file_path)
        WHERE era IS NOT NULL AND line_no > header_no AND line_text <> ''
    ),
    fields AS MATERIALIZED (
        SELECT file_path, line_no, received_at, folder, kind, era, first_day, last_day, {_MEASURE_COLUMNS},
               {_cell_sql(_STATION_ALIASES)} AS station_id, string_split({_cell_sql(_DATE_ALIASES)}, '/') AS parts,
               {_cell_sql("['year']")} AS y, {_cell_sql("['month']")} AS m, {_cell_sql("['day']")} AS d
        FROM split_lines
    ),
    readings AS MATERIALIZED (
        SELECT *,
               CASE WHEN len(parts) = 3 THEN {_parse_date_sql("parts[3]", "parts[2]", "parts[1]")} END AS dmy,
               CASE WHEN len(parts) = 3 THEN {_parse_date_sql("parts[3]", "parts[1]", "parts[2]")} END AS mdy,
               coalesce(dmy BETWEEN first_day AND last_day, false) AS dmy_fits,
               coalesce(mdy BETWEEN first_day AND last_day, false) AS mdy_fits,
               CASE WHEN era = 2 THEN {_parse_date_sql("y", "m", "d")} WHEN era = 1 OR dmy_fits THEN dmy
                    WHEN mdy_fits THEN mdy END AS obs_date
        FROM fields
    )"""

_TEMPERATURE_LINES = f"""
    WITH {WEATHER_READINGS_CTES}
    SELECT file_path, line_no, station_id, obs_date, dbt_max, dbt_min, dbt_mean, rh_max, rh_min, rh_mean
    FROM readings WHERE kind = 'temperature'"""
_DELIVERED_IN_2022 = "(era = 2 OR ends_with(folder, '/From 27Jun2022/'))"

TEMPERATURE_ARCHIVE_LINES = f"{_TEMPERATURE_LINES} AND era = 1 AND obs_date IS NOT NULL"

TEMPERATURE_LINES_OF_2022 = (
    f"{_TEMPERATURE_LINES} AND {_DELIVERED_IN_2022} AND obs_date IS NOT NULL"
)

WEEKLY_TEMPERATURE_LINES = f"{_TEMPERATURE_LINES} AND era = 3"

DISTINCT_ARCHIVE_RAIN = f"""
    WITH {WEATHER_READINGS_CTES}
    SELECT DISTINCT station_id, obs_date, rainfall_amt_total, rainfall_duration_min
    FROM readings WHERE kind = 'rain' AND era = 1 AND obs_date IS NOT NULL"""

RAIN_OF_2022 = f"""
    WITH {WEATHER_READINGS_CTES}
    SELECT station_id, obs_date, rainfall_amt_total, rainfall_duration_min, if(era = 2, '2022', 'weekly') AS layout
    FROM readings WHERE kind = 'rain' AND {_DELIVERED_IN_2022} AND obs_date IS NOT NULL AND station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY era, file_path, line_no) = 1"""

WEEKLY_RAIN = f"""
    WITH {WEATHER_READINGS_CTES}
    SELECT station_id, obs_date, rainfall_amt_total, rainfall_duration_min, file_path
    FROM readings WHERE kind = 'rain' AND era = 3
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY file_path, line_no) = 1"""

DUPLICATE_RAIN_LINES = f"""
    WITH {WEATHER_READINGS_CTES}
    SELECT file_path, line_no, station_id, obs_date, rainfall_amt_total,
           count(*) OVER same_day AS copies,
           row_number() OVER (same_day ORDER BY era, file_path, line_no) = 1 AS kept,
           count(DISTINCT coalesce(rainfall_amt_total, 'NaN')) OVER same_day > 1 AS conflicting
    FROM readings WHERE kind = 'rain' AND obs_date IS NOT NULL AND length(station_id) <= 10
    WINDOW same_day AS (PARTITION BY station_id, obs_date)
    QUALIFY copies > 1"""

HEADER_VARIANTS = f"""
    WITH {WEATHER_READINGS_CTES},
    sizes AS (SELECT file_path, count(*) AS size FROM readings GROUP BY file_path)
    SELECT kind, array_to_string(names, ',') AS header, count(*) AS files, coalesce(sum(size), 0)::BIGINT AS data_lines,
           list_filter(names, lambda n: NOT list_contains({" || ".join([_STATION_ALIASES, _DATE_ALIASES, *_MEASURE_ALIASES.values()])}, n))
               AS unknown_names,
           list_has_any(names, {_STATION_ALIASES}) AND list_has_any(names, {_DATE_ALIASES}) AS has_key
    FROM files LEFT JOIN sizes USING (file_path) WHERE era = 3 GROUP BY kind, names"""

DATE_RESOLUTION = f"""
    WITH {WEATHER_READINGS_CTES}
    SELECT file_path, count(line_no) AS data_lines,
           count(*) FILTER (dmy_fits) AS day_first,
           count(*) FILTER (NOT dmy_fits AND mdy_fits) AS month_first,
           count(*) FILTER (NOT dmy_fits AND NOT mdy_fits) AS no_date,
           count(*) FILTER (dmy_fits AND mdy_fits AND dmy <> mdy) AS ambiguous
    FROM files LEFT JOIN readings USING (file_path) WHERE files.era = 3 GROUP BY file_path"""

LINES_WITHOUT_SECOND_HEADER = """
    WITH below_header AS (
        SELECT * FROM weather_lines WHERE ends_with(file_path, '.csv')
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_path)
    ),
    kept AS (
        SELECT * FROM below_header WHERE line_text <> ''
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_path) OR line_text NOT ILIKE '%date%'
    )
    SELECT file_path, line_no, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS row_no, line_text
    FROM kept"""

LINE_OUTCOMES = f"""
    WITH {WEATHER_READINGS_CTES}
    SELECT kind, ['archive', '2022', 'weekly'][era] AS layout,
           CASE WHEN obs_date IS NULL THEN 'no valid date' WHEN station_id IS NULL THEN 'no station'
                WHEN kind = 'rain' AND length(station_id) > 10 THEN 'station over 10 characters'
                WHEN length(station_id) > 50 THEN 'station over 50 characters' ELSE 'accepted' END AS outcome,
           count(*) AS data_lines
    FROM readings GROUP BY ALL"""
