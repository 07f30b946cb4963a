"""DuckDB SQL equivalents of the queries in :mod:`fevercast.plans.training`.

The SQL helpers take a relation and a series key expression, which is the constant 0 for the national series.
"""

from fevercast.plans.sea_sql import LOADED_SEA_SURFACE
from fevercast.plans.weather_loads_sql import LOADED_RAINFALL, LOADED_TEMPERATURE
from fevercast.plans.weather_scans_sql import WEATHER_READINGS_CTES

_WEEK_KEY = "isoyear(monday)::INT AS iso_year, week(monday)::INT AS eweek"


def with_week_start_sql(
    relation: str, date_col: str = "obs_date", since: int | None = None
) -> str:
    """Return SQL that adds ``monday`` to rows with a non-null date, from year ``since`` through 2023-12-30 if given."""
    date_filter = (
        f"BETWEEN DATE '{since}-01-01' AND DATE '2023-12-30'"
        if since
        else "IS NOT NULL"
    )
    return f"(SELECT *, date_trunc('week', {date_col})::DATE AS monday FROM {relation} WHERE {date_col} {date_filter})"


def _centred_temperature_sql(relation: str, series_key: str) -> str:
    return f"""(
        SELECT district_id, monday, heat - avg(heat) OVER (PARTITION BY district_id) AS value
        FROM (SELECT {series_key} AS district_id, monday, avg(dbt_max) FILTER (NOT isnan(dbt_max)) AS heat
              FROM {relation} GROUP BY 1, 2))"""


def _dry_days_sql(relation: str, series_key: str) -> str:
    return f"""(
        SELECT district_id, monday, count(*)::INT AS days, count(*) FILTER (coalesce(rain, 0) = 0)::INT AS value
        FROM (SELECT {series_key} AS district_id, monday, obs_date,
                     sum(rainfall_amt_total) FILTER (NOT isnan(rainfall_amt_total)) AS rain
              FROM {relation} GROUP BY 1, 2, 3)
        GROUP BY 1, 2)"""


def _temperature_feature_sql(relation: str, series_key: str) -> str:
    return f"""(
        SELECT district_id, monday,
               avg(value) OVER (PARTITION BY district_id ORDER BY monday ROWS 11 PRECEDING) AS max_t_scale_12_wk_avg_0
        FROM {_centred_temperature_sql(relation, series_key)})"""


def _dry_days_feature_sql(relation: str, series_key: str) -> str:
    return f"""(
        SELECT district_id, monday,
               (sum(value) OVER (PARTITION BY district_id, isoyear(monday) ORDER BY monday ROWS 11 PRECEDING))::INT
                   AS days_no_rain_12_wk_total_0
        FROM {_dry_days_sql(relation, series_key)})"""


def _sst_feature_sql(relation: str) -> str:
    return f"""(
        SELECT obs_date, monday,
               CASE WHEN row_number() OVER (ORDER BY obs_date) <= 4 THEN 0
                    ELSE avg(ssta) FILTER (NOT isnan(ssta))
                         OVER (ORDER BY obs_date ROWS BETWEEN 15 PRECEDING AND 4 PRECEDING)
               END AS nino34_12_wk_avg_4
        FROM {relation})"""


def _weekly_sst_feature_sql(relation: str) -> str:
    return f"(SELECT * FROM {_sst_feature_sql(relation)} QUALIFY obs_date = max(obs_date) OVER (PARTITION BY monday))"


def strain_runs_sql(relation: str) -> str:
    """Return SQL for each district-week's dominant ``strains``, run number (``spell``) and ``days_since_switch``."""
    return f"""(
        WITH ranked AS (
            SELECT * FROM {relation} WHERE regexp_full_match(serotype_strain, 'D[0-9]')
            QUALIFY rank() OVER (PARTITION BY district_id, monday ORDER BY serotype_count DESC NULLS FIRST) = 1
        ),
        leading_sets AS (
            SELECT district_id, monday, list_sort(list(DISTINCT serotype_strain[2]::INT)) AS leaders
            FROM ranked GROUP BY ALL
        ),
        dominant AS (
            SELECT district_id, monday,
                   CASE WHEN len(leaders) > 1 AND len(earlier) = 1 AND list_contains(leaders, earlier[1])
                        THEN earlier ELSE leaders END AS strains
            FROM (SELECT *, lag(leaders) OVER (PARTITION BY district_id ORDER BY monday) AS earlier FROM leading_sets)
        ),
        spells AS (
            SELECT *, count(*) FILTER (strains IS DISTINCT FROM earlier)
                          OVER (PARTITION BY district_id ORDER BY monday) AS spell
            FROM (SELECT *, lag(strains) OVER (PARTITION BY district_id ORDER BY monday) AS earlier FROM dominant)
        )
        SELECT district_id, monday, strains, spell,
               (7 * row_number() OVER (PARTITION BY district_id, spell ORDER BY monday) - 7)::INT AS days_since_switch
        FROM spells)"""


def district_cases_sql(relation: str) -> str:
    return f"(SELECT district_id, monday, max(cases_total) AS cases FROM {relation} GROUP BY ALL)"


def _training_table_sql(
    since: int, series_key: str, strains_sql: str, cases_sql: str
) -> str:
    return f"""
    SELECT district_id, {_WEEK_KEY}, max_t_scale_12_wk_avg_0, coalesce(days_since_switch, 0) AS days_since_switch,
           nino34_12_wk_avg_4, days_no_rain_12_wk_total_0, cases, population, monday AS week_date
    FROM {_temperature_feature_sql(with_week_start_sql("temperature", since=since), series_key)}
    LEFT JOIN {strain_runs_sql(strains_sql)} USING (district_id, monday)
    LEFT JOIN {_dry_days_feature_sql(with_week_start_sql("rainfall", since=since), series_key)} USING (district_id, monday)
    LEFT JOIN {cases_sql} USING (district_id, monday)
    LEFT JOIN {_weekly_sst_feature_sql(with_week_start_sql("sea_surface", since=since))} USING (monday)
    LEFT JOIN (SELECT {series_key} AS area, cal_year, sum(population)::BIGINT AS population
               FROM district_population GROUP BY 1, 2) ON area = district_id AND cal_year = isoyear(monday)"""


_TEMPERATURE = with_week_start_sql("temperature", since=2010)
_RAINFALL = with_week_start_sql("rainfall", since=2010)
_SEA_SURFACE = with_week_start_sql("sea_surface", since=2010)
_STRAINS = with_week_start_sql("strain_weeks", "week_date", 2010)
_RECENT_STRAINS = with_week_start_sql("strain_weeks", "week_date", 2020)
_NATIONAL_STRAINS = f"""(
    SELECT 0 AS district_id, monday, serotype_strain, sum(largest) AS serotype_count
    FROM (SELECT district_id, monday, serotype_strain, max(serotype_count) AS largest
          FROM {_RECENT_STRAINS} GROUP BY ALL)
    GROUP BY monday, serotype_strain)"""
_NATIONAL_CASES = f"""(
    SELECT 0 AS district_id, monday, sum(cases)::BIGINT AS cases
    FROM {district_cases_sql(_RECENT_STRAINS)} GROUP BY monday)"""

ROLLING_TEMPERATURE = f"""
    SELECT district_id, {_WEEK_KEY}, max_t_scale_12_wk_avg_0 FROM {_temperature_feature_sql(_TEMPERATURE, "district_id")}"""

ROLLING_SST_ANOMALY = f"SELECT obs_date, {_WEEK_KEY}, nino34_12_wk_avg_4 FROM {_sst_feature_sql(_SEA_SURFACE)}"

ROLLING_DRY_DAYS = f"""
    SELECT district_id, {_WEEK_KEY}, days_no_rain_12_wk_total_0 FROM {_dry_days_feature_sql(_RAINFALL, "district_id")}"""

DAYS_SINCE_SWITCH = f"SELECT district_id, {_WEEK_KEY}, days_since_switch FROM {strain_runs_sql(_STRAINS)}"

WEEKLY_CASES = (
    f"SELECT district_id, {_WEEK_KEY}, cases FROM {district_cases_sql(_STRAINS)}"
)

DISTRICT_TRAINING_TABLE = _training_table_sql(
    2010, "district_id", _STRAINS, district_cases_sql(_STRAINS)
)

NATIONAL_TRAINING_TABLE = f"""
    SELECT * EXCLUDE (district_id) FROM ({_training_table_sql(2020, "0", _NATIONAL_STRAINS, _NATIONAL_CASES)})"""

CLIMATE_FEATURES_FROM_FILES = f"""
    SELECT {_WEEK_KEY}, max_t_scale_12_wk_avg_0, days_no_rain_12_wk_total_0, nino34_12_wk_avg_4
    FROM {_temperature_feature_sql(with_week_start_sql(f"({LOADED_TEMPERATURE})", since=2010), "0")}
    LEFT JOIN {_dry_days_feature_sql(with_week_start_sql(f"({LOADED_RAINFALL})", since=2010), "0")} USING (monday)
    LEFT JOIN {_weekly_sst_feature_sql(with_week_start_sql(f"({LOADED_SEA_SURFACE})", since=2010))} USING (monday)"""

REFRESHED_DRY_DAYS = f"""
    WITH {WEATHER_READINGS_CTES},
    stations AS (SELECT station_id, arg_max(district_id, obs_date) AS district_id FROM rainfall GROUP BY ALL),
    added AS (
        SELECT district_id, obs_date, rainfall_amt_total
        FROM readings JOIN stations USING (station_id) ANTI JOIN rainfall USING (station_id, obs_date)
        WHERE kind = 'rain' AND era = 3 AND obs_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY file_path, line_no) = 1
    ),
    together AS (SELECT district_id, obs_date, rainfall_amt_total FROM rainfall UNION ALL FROM added)
    SELECT district_id, monday AS week_start, new_readings, earlier.value AS dry_days_before,
           later.days AS days_after, later.value AS dry_days_after
    FROM (SELECT district_id, monday, count(*) AS new_readings FROM {with_week_start_sql("added")} GROUP BY ALL)
    JOIN {_dry_days_sql(with_week_start_sql("together"), "district_id")} later USING (district_id, monday)
    LEFT JOIN {_dry_days_sql(with_week_start_sql("rainfall"), "district_id")} earlier USING (district_id, monday)"""

WINDOW_LAG_GRID = f"""
    WITH weekly AS (
        SELECT 'heat' AS feature, district_id, monday, value FROM {_centred_temperature_sql(_TEMPERATURE, "district_id")}
        UNION ALL
        SELECT 'dry_days', district_id, monday, value FROM {_dry_days_sql(_RAINFALL, "district_id")}
    ),
    variants AS (
        SELECT *, unnest([0, 4, 8]) AS lag_weeks FROM (SELECT *, unnest([4, 12, 26]) AS window_weeks FROM weekly)
    )
    SELECT district_id, monday AS week_start, feature, window_weeks, lag_weeks,
           CASE WHEN row_number() OVER lagged <= lag_weeks THEN 0
                WHEN feature = 'heat' THEN avg(value) OVER lagged ELSE sum(value) OVER lagged END AS feature_value
    FROM variants
    WINDOW lagged AS (PARTITION BY feature, district_id, window_weeks, lag_weeks ORDER BY monday
                      ROWS BETWEEN window_weeks + lag_weeks - 1 PRECEDING AND lag_weeks PRECEDING)"""

LAGGED_CORRELATIONS = f"""
    WITH cases AS (
        SELECT *, unnest(range(17))::INT AS lag_weeks
        FROM {district_cases_sql(with_week_start_sql("strain_weeks", "week_date"))} WHERE cases IS NOT NULL
    ),
    climate AS (
        SELECT 'heat' AS driver, district_id, monday, avg(dbt_max) FILTER (NOT isnan(dbt_max)) AS value
        FROM {with_week_start_sql("temperature")} GROUP BY ALL
        UNION ALL
        SELECT 'rain', district_id, monday, avg(rainfall_amt_total) FILTER (NOT isnan(rainfall_amt_total))
        FROM {with_week_start_sql("rainfall")} GROUP BY ALL
    ),
    sea AS (SELECT monday, avg(ssta) FILTER (NOT isnan(ssta)) AS value FROM {with_week_start_sql("sea_surface")} GROUP BY ALL),
    paired AS (
        SELECT c.district_id, driver, lag_weeks, cases, value
        FROM cases c JOIN climate w ON w.district_id = c.district_id AND w.monday = c.monday - 7 * lag_weeks
        UNION ALL
        SELECT district_id, 'sea', lag_weeks, cases, value
        FROM cases c JOIN sea ON sea.monday = c.monday - 7 * lag_weeks
    )
    SELECT district_id, driver, lag_weeks, count(*) AS pairs,
           CASE WHEN max(value) - min(value) >= 1e-9 AND max(cases) > min(cases)
                THEN corr(cases, value) END AS correlation
    FROM paired WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) >= 3"""

SOURCE_GAPS = f"""
    WITH calendar AS (
        SELECT district_id,
               unnest(generate_series(DATE '2009-12-28', DATE '2023-12-25', INTERVAL 7 DAY))::DATE AS week_start
        FROM (SELECT district_id FROM temperature UNION SELECT district_id FROM rainfall
              UNION SELECT district_id FROM strain_weeks)
    ),
    flags AS (
        SELECT *,
            EXISTS (FROM {_TEMPERATURE} s WHERE s.district_id = c.district_id AND monday = week_start)
                AS has_temperature,
            EXISTS (FROM {_RAINFALL} s WHERE s.district_id = c.district_id AND monday = week_start) AS has_rain,
            EXISTS (FROM {_STRAINS} s WHERE s.district_id = c.district_id AND monday = week_start) AS has_strains,
            EXISTS (FROM {_SEA_SURFACE} WHERE monday = week_start) AS has_sea,
            EXISTS (FROM district_population s WHERE s.district_id = c.district_id AND cal_year = isoyear(week_start)
                    AND population IS NOT NULL) AS has_population
        FROM calendar c
    )
    FROM flags WHERE NOT (has_temperature AND has_rain AND has_strains AND has_sea AND has_population)"""

STRAIN_KEY_MISMATCHES = f"""
    WITH dated AS (
        SELECT district_id, days_since_switch, min(week_date) AS day
        FROM {strain_runs_sql(_STRAINS)} JOIN {_STRAINS} USING (district_id, monday)
        WHERE regexp_full_match(serotype_strain, 'D[0-9]') GROUP BY district_id, monday, days_since_switch
    ),
    by_iso AS (
        SELECT district_id, isoyear(day)::INT AS key_year, week(day)::INT AS eweek, days_since_switch AS iso_days
        FROM dated
    ),
    by_calendar AS (
        SELECT district_id, year(day)::INT AS key_year, week(day)::INT AS eweek,
               list(days_since_switch ORDER BY day) AS listed
        FROM dated GROUP BY ALL
    )
    SELECT district_id, key_year, eweek, iso_days, coalesce(listed, []) AS calendar_days
    FROM by_iso FULL JOIN by_calendar USING (district_id, key_year, eweek) WHERE listed IS DISTINCT FROM [iso_days]"""


def _weeks_since_2010_sql(table: str, date_col: str = "obs_date") -> str:
    return with_week_start_sql(
        f"(FROM {table} WHERE {date_col} >= DATE '2010-01-01')", date_col
    )


APPENDED_TRAINING_WEEKS = f"""
    WITH centres AS (
        SELECT district_id, avg(heat) AS centre
        FROM (SELECT district_id, avg(dbt_max) FILTER (NOT isnan(dbt_max)) AS heat
              FROM {_TEMPERATURE} GROUP BY district_id, monday)
        GROUP BY district_id
    ),
    spine AS (
        SELECT district_id, monday,
               avg(heat - centre) OVER (PARTITION BY district_id ORDER BY monday ROWS 11 PRECEDING) AS rolled
        FROM (SELECT district_id, monday, avg(dbt_max) FILTER (NOT isnan(dbt_max)) AS heat
              FROM {_weeks_since_2010_sql("temperature")} GROUP BY ALL) LEFT JOIN centres USING (district_id)
    )
    SELECT district_id, {_WEEK_KEY}, rolled AS max_t_scale_12_wk_avg_0,
           coalesce(days_since_switch, 0) AS days_since_switch, nino34_12_wk_avg_4, days_no_rain_12_wk_total_0, cases,
           population, monday AS week_date
    FROM spine
    LEFT JOIN {strain_runs_sql(_weeks_since_2010_sql("strain_weeks", "week_date"))} USING (district_id, monday)
    LEFT JOIN {_dry_days_feature_sql(_weeks_since_2010_sql("rainfall"), "district_id")} USING (district_id, monday)
    LEFT JOIN {district_cases_sql(_weeks_since_2010_sql("strain_weeks", "week_date"))} USING (district_id, monday)
    LEFT JOIN {_weekly_sst_feature_sql(_weeks_since_2010_sql("sea_surface"))} USING (monday)
    LEFT JOIN (SELECT district_id AS area, cal_year, population FROM district_population)
        ON area = district_id AND cal_year = isoyear(monday)
    WHERE monday >= DATE '2024-01-01'
"""
