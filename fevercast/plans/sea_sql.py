"""DuckDB SQL for the results of :mod:`fevercast.plans.sea`."""

BULLETIN_WEEKS = r"""
    SELECT file_path, line_no, received_at,
           row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS place,
           CASE WHEN regexp_full_match(fields[1], '\d\d[A-Za-z]{3}\d{4}')
                THEN try_strptime(fields[1], '%d%b%Y')::DATE END AS obs_date,
           try_cast(regexp_extract(fields[4], '^(\d+\.\d) *[+-]?\d+\.\d$', 1) AS DOUBLE) AS sst,
           try_cast(regexp_extract(fields[4], '^\d+\.\d *([+-]?\d+\.\d)$', 1) AS DOUBLE) AS ssta
    FROM (SELECT *, string_split(trim(line_text, ' '), '     ') AS fields FROM bulletin_lines)"""

LOADED_SEA_SURFACE = f"""
    SELECT obs_date, sst, ssta FROM ({BULLETIN_WEEKS}) WHERE place > 4 AND obs_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY obs_date ORDER BY received_at, file_path, line_no) = 1"""
