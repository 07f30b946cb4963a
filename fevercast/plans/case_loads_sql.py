"""DuckDB reference queries for :mod:`fevercast.plans.case_loads`, excluding results read from binary files."""

LATEST_REPORTS = """
    SELECT *, list_sort(list_intersect(
        list_transform(string_split(coalesce(serotype, ''), ','), lambda token: trim(token, ' ')),
        ['1', '2', '3', '4']))::INT[] AS strains
    FROM case_reports WHERE case_id <> ''
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY received_at DESC, report_id DESC) = 1"""

CLUSTER_NUMBER = (
    r"nullif(try_cast(regexp_extract(cluster_id, '^ *(\d+) *$', 1) AS BIGINT), 0)"
)

CURRENT_CASES = rf"""
    WITH reports AS (
        SELECT *, if(trim(coalesce(serotype, ''), ' ') = '', [], string_split(serotype, ',')) AS tokens
        FROM case_reports WHERE length(case_id) BETWEEN 1 AND 20
    )
    SELECT case_id, report_id, {CLUSTER_NUMBER} AS cluster_id, onset_date, try_cast(tokens AS INT[]) AS serotype,
           residential, postal, district_id, count(*) OVER (PARTITION BY case_id) AS reports
    FROM reports WHERE len(list_filter(tokens, lambda token: NOT regexp_full_match(token, ' *\d{{1,9}} *'))) = 0
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY received_at DESC, report_id DESC) = 1"""

STRAIN_COUNTS_BY_WEEK = f"""
    WITH cases AS (
        SELECT district_id, date_trunc('week', onset_date)::DATE AS week_date, strains
        FROM ({LATEST_REPORTS}) WHERE onset_date IS NOT NULL
    ),
    totals AS (
        SELECT district_id, week_date, count(*) AS cases_total, count(*) FILTER (len(strains) > 0) AS cases_serotyped
        FROM cases GROUP BY ALL
    ),
    typed AS (
        SELECT district_id, week_date, 'D' || strain AS serotype_strain, count(*) AS n
        FROM (SELECT district_id, week_date, unnest(strains) AS strain FROM cases) GROUP BY ALL
    )
    SELECT t.district_id, t.week_date, serotype_strain, coalesce(n, 0) AS serotype_count, cases_total, cases_serotyped
    FROM totals t LEFT JOIN typed s ON t.district_id IS NOT DISTINCT FROM s.district_id AND t.week_date = s.week_date"""

NATIONAL_POPULATION = """
    SELECT cal_year, sum(population)::BIGINT AS population, count(population) AS districts
    FROM district_population GROUP BY cal_year"""
