"""Approximate aggregations that use fixed-size, mergeable sketches to avoid shuffling a whole table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast.functions.values import is_measured, zero_if_null
from fevercast.model.design import bin_number, deduplicate_weeks
from fevercast.model.experiment import Experiment
from fevercast.operators.frames import union_by_name
from fevercast.plans.model_inputs import load_standard_inputs
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources.stored import read_table

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
# With this many counters, the error in a frequent item's count is less than 0.03% of the total row count.
MAX_TRACKED_ITEMS = 10_000


def compute_wet_day_quantiles(rainfall: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of wet-day rainfall per district and calendar month."""
    amount_col = "rainfall_amt_total"
    wet_readings = rainfall.filter((F.col(amount_col) > 0) & is_measured(amount_col))
    monthly_stats = wet_readings.groupBy(
        "district_id", F.month("obs_date").alias("month_no")
    ).agg(
        F.count("*").alias("wet_readings"),
        F.percentile_approx(amount_col, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: F.col("quantiles")[index]
        for index, name in enumerate(("p50", "p90", "p99"))
    }
    return monthly_stats.withColumns(quantile_cols).drop("quantiles")


def build_monthly_report_sketches(reports: DataFrame) -> DataFrame:
    """Count reports and build HyperLogLog sketches of distinct cases and postal codes for each onset month."""
    # Hash the IDs first: the sketch ignores empty strings, which are valid values here.
    case_hash = F.when(F.col("case_id").isNotNull(), F.xxhash64("case_id"))
    by_month = reports.dropna(subset="onset_date").groupBy(
        F.trunc("onset_date", "month").alias("month")
    )
    return by_month.agg(
        F.count("*").alias("reports"),
        F.hll_sketch_agg(case_hash, DISTINCT_PRECISION).alias("cases"),
        F.hll_sketch_agg("postal", DISTINCT_PRECISION).alias("postals"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into report, distinct case and distinct postal code counts by month, year and overall."""
    agg_exprs = [zero_if_null(F.sum("reports")).alias("reports")]
    agg_exprs += [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("cases", "postals")
    ]
    labels = F.array(F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"))
    period_totals = (
        sketches.withColumn("period_label", F.explode(labels))
        .groupBy("period_label")
        .agg(*agg_exprs)
    )
    return union_by_name(
        [period_totals, sketches.agg(F.lit("all").alias("period_label"), *agg_exprs)]
    )


def find_frequent_postal_codes(
    reports: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find postal codes with at least ``min_share`` of a year's reports. Codes slightly below it may also appear."""
    cutoff = 0.9 * min_share
    top_k = F.call_function(
        "approx_top_k",
        F.col("postal"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(MAX_TRACKED_ITEMS),
    )
    yearly_stats = (
        reports.dropna(subset=["postal", "onset_date"])
        .groupBy(F.year("onset_date").alias("onset_year"))
        .agg(F.count("*").alias("year_reports"), top_k.alias("frequent"))
    )
    postal_counts = yearly_stats.select(
        "onset_year", "year_reports", F.inline("frequent").alias("postal", "reports")
    )
    heavy_hitters = postal_counts.filter(
        F.col("reports") >= F.col("year_reports") * cutoff
    )
    return heavy_hitters.select("onset_year", "postal", "year_reports", "reports")


def compute_pooled_bins(dataset: DataFrame, experiment: Experiment) -> DataFrame:
    """Compute equal-width bins for each feature across all series, with exact row counts and approximate medians."""

    def unpivot_features(df: DataFrame) -> DataFrame:
        features = [
            F.col(term.name).cast("double").alias(term.name)
            for term in experiment.features
        ]
        return df.unpivot([], features, "feature", "value").filter(is_measured("value"))

    bin_count = F.coalesce(
        *[
            F.when(F.col("feature") == term.name, term.bins)
            for term in experiment.features
        ]
    )
    # Duplicates don't affect min or max. The result has one row per feature, so it is safe to broadcast.
    ranges = (
        unpivot_features(dataset)
        .groupBy("feature")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    weeks = deduplicate_weeks(dataset, experiment.series_keys)
    values_with_ranges = unpivot_features(weeks).join(
        F.broadcast(ranges.withColumn("bins", bin_count)), "feature"
    )
    bin_no = bin_number(F.col("value"), F.col("low"), F.col("high"), F.col("bins"))
    return values_with_ranges.groupBy("feature", bin_no.alias("bin_no")).agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx("value", 0.5, QUANTILE_ACCURACY).alias("bin_value"),
    )


def approx_rain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wet-day rainfall quantiles per district and calendar month over the full history."""
    return compute_wet_day_quantiles(read_table(spark, data_dir, "rainfall"))


def approx_affected_postals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cases and affected postal codes by month, year and overall from stored monthly sketches."""
    warehouse = Warehouse.scratch(spark)
    sketches = build_monthly_report_sketches(
        read_table(spark, data_dir, "case_reports")
    )
    warehouse.publish(
        sketches,
        "report_summaries",
        "Monthly sketches of distinct cases and postal codes",
    )
    return roll_up_sketches(warehouse.read("report_summaries"))


def approx_hot_postals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the postal codes that account for at least 0.5% of a year's case reports."""
    return find_frequent_postal_codes(read_table(spark, data_dir, "case_reports"))


def approx_pooled_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one set of feature bins shared by all series."""
    return compute_pooled_bins(*load_standard_inputs(spark, data_dir))
