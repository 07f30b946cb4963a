"""DuckDB SQL equivalents of the queries in :mod:`fevercast.plans.surveillance`."""

from fevercast.plans.case_loads_sql import CLUSTER_NUMBER, LATEST_REPORTS
from fevercast.plans.training_sql import (
    district_cases_sql,
    strain_runs_sql,
    with_week_start_sql,
)

_REPORTED_WEEKS = with_week_start_sql("strain_weeks", "week_date")

EPIDEMIC_CURVE = """
    SELECT onset_date, count(*) AS ncases FROM case_reports WHERE onset_date > DATE '2019-01-01' GROUP BY onset_date"""

INCIDENCE = f"""
    WITH years AS (
        SELECT district_id, isoyear(monday)::INT AS iso_year, count(*)::INT AS weeks_reported,
               sum(weeks.cases)::BIGINT AS cases,
               first(week(monday) ORDER BY weeks.cases DESC, monday)::INT AS peak_week
        FROM {district_cases_sql(_REPORTED_WEEKS)} weeks WHERE weeks.cases IS NOT NULL GROUP BY ALL
    )
    SELECT years.*, CASE WHEN population > 0 THEN cases * 1e5 / population END AS per_100k
    FROM years LEFT JOIN district_population p ON p.district_id = years.district_id AND cal_year = iso_year"""

OUTBREAK_CLUSTERS = f"""
    SELECT number AS cluster_id, count(*) AS cases, min(onset_date) AS first_onset, max(onset_date) AS last_onset,
           count(DISTINCT postal) AS postals, list_sort(list_distinct(flatten(list(strains)))) AS strains
    FROM (SELECT *, {CLUSTER_NUMBER} AS number FROM ({LATEST_REPORTS})) WHERE number IS NOT NULL GROUP BY number"""

REPORTS_OF_LARGEST_CLUSTER = """
    SELECT report_id, case_id, cluster_id, onset_date, postal, cluster_size FROM case_reports
    QUALIFY cluster_size = max(cluster_size) OVER ()"""

DOMINANT_STRAIN_RUNS = f"""
    SELECT district_id, min(monday) AS first_week, max(monday) AS last_week, count(*) AS n_weeks, strains,
           lag(strains) OVER (PARTITION BY district_id ORDER BY spell) AS previous_strains
    FROM {strain_runs_sql(_REPORTED_WEEKS)} GROUP BY district_id, spell, strains"""
