"""DuckDB SQL for the results of :mod:`fevercast.plans.sites` that don't come from workbooks."""

from fevercast.plans.case_loads_sql import LATEST_REPORTS

DEFAULT_SITE_WITH_REPORTS = """
    SELECT postal, sector_id, premise_type, release_date, total_dwelling, report_id, case_id, onset_date
    FROM site_release LEFT JOIN case_reports USING (postal)
    WHERE postal = (SELECT min(postal) FROM site_release)"""

RELEASE_EFFECT = f"""
    WITH per_site AS (
        SELECT postal, sector_id, total_dwelling,
               count(*) FILTER (release_date - onset_date BETWEEN 1 AND 365) AS earlier,
               count(*) FILTER (onset_date - release_date BETWEEN 0 AND 364) AS later
        FROM site_release LEFT JOIN ({LATEST_REPORTS}) USING (postal)
        WHERE release_date IS NOT NULL GROUP BY ALL
    )
    SELECT sector_id, count(*) AS sites, coalesce(sum(total_dwelling), 0)::BIGINT AS dwellings,
           sum(earlier)::BIGINT AS cases_before, sum(later)::BIGINT AS cases_after
    FROM per_site GROUP BY sector_id"""
