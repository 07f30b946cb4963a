"""Tests that sketch estimates are within their stated error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fevercast.model.experiment import builtin_experiment
from fevercast.plans import sketches
from tests.support import connect_duckdb


def test_rain_quantiles_are_within_rank_error_bounds(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT district_id, month(obs_date), list(rainfall_amt_total) FROM rainfall
           WHERE rainfall_amt_total > 0 AND NOT isnan(rainfall_amt_total) GROUP BY ALL"""
    )
    readings = {
        (district, month): np.array(values)
        for district, month, values in exact.fetchall()
    }
    for row in sketches.approx_rain_quantiles(spark, data_dir).collect():
        values = readings.pop((row.district_id, row.month_no))
        assert row.wet_readings == len(values) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.003) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.003) * len(values) - 1
    assert not readings


def test_distinct_counts_merge_across_months(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT label, count(*), count(DISTINCT case_id), count(DISTINCT postal)
           FROM (SELECT *, unnest([strftime(onset_date, '%Y-%m'), strftime(onset_date, '%Y'), 'all']) AS label
                 FROM case_reports WHERE onset_date IS NOT NULL)
           GROUP BY label ORDER BY label"""
    )
    estimates = sorted(sketches.approx_affected_postals(spark, data_dir).collect())
    for estimate, expected in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03, abs=2)


def assert_frequent_postals(estimates_df, reports_df):
    grouped = reports_df.dropna(subset=["postal", "onset_date"]).groupBy(
        F.year("onset_date").alias("onset_year"), "postal"
    )
    exact = grouped.count().toArrow().to_pandas()
    exact["total"] = exact.groupby("onset_year")["count"].transform("sum")
    joined = exact.merge(
        estimates_df.toArrow().to_pandas(), how="outer", validate="1:1"
    )
    has_estimate = joined.reports.notna()
    share = joined["count"] / joined.total
    assert (
        has_estimate.any()
        and has_estimate[share >= 0.005].all()
        and (share[has_estimate] >= 0.004).all()
    )
    assert (joined.year_reports == joined.total)[has_estimate].all()
    assert ((joined.reports - joined["count"]).abs() <= 0.0005 * joined.total)[
        has_estimate
    ].all()


def test_finds_frequent_postal_codes_in_case_reports(spark, data_dir):
    reports_df = spark.read.parquet(f"{data_dir}/case_reports.parquet")
    assert_frequent_postals(sketches.approx_hot_postals(spark, data_dir), reports_df)


def test_finds_frequent_postal_codes_when_cardinality_exceeds_sketch_capacity(spark):
    postal_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    reports_df = spark.range(400_000).selectExpr(
        f"{postal_expr} AS postal", "DATE '2023-05-01' AS onset_date"
    )
    assert_frequent_postals(sketches.find_frequent_postal_codes(reports_df), reports_df)


def test_pooled_bins_have_exact_counts_and_approximate_medians(spark, data_dir):
    inputs_pdf = (
        connect_duckdb(data_dir).sql("SELECT DISTINCT * FROM forecast_inputs").df()
    )
    estimates = {
        (row.feature, row.bin_no): row
        for row in sketches.approx_pooled_bins(spark, data_dir).collect()
    }
    for feature in builtin_experiment("short").features:
        values = inputs_pdf[feature.name].dropna().astype(float)
        bins = (
            np.ceil(
                feature.bins * (values - values.min()) / (values.max() - values.min())
                - 1e-9
            )
            .clip(1)
            .fillna(1)
        )
        for bin_no, bin_values in values.groupby(bins):
            row = estimates.pop((feature.name, bin_no))
            assert row.n_rows == len(bin_values)
            assert (
                max(
                    (bin_values < row.bin_value).sum(),
                    (bin_values > row.bin_value).sum(),
                )
                <= 0.505 * len(bin_values) + 1
            )
    assert not estimates
