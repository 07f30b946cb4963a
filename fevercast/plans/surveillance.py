"""Disease surveillance reports: epidemic curve, incidence, clusters and strain dominance periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast.features.cases import current_cases, aggregate_weekly_cases
from fevercast.features.strains import (
    compute_dominance_periods,
    find_weekly_top_strains,
)
from fevercast.features.weeks import DISTRICT_KEYS, with_week_key
from fevercast.functions.codes import SEROTYPES, cluster_number, contains_serotype
from fevercast.functions.values import matching_numbers
from fevercast.model.dispersion import with_dispersion
from fevercast.operators.series import repartition_by_series
from fevercast.sources.stored import read_table


def compute_epidemic_curve(cases_df: DataFrame, after: date) -> DataFrame:
    """Count line list rows per onset date, for dates strictly after the cutoff."""
    return (
        cases_df.filter(F.col("onset_date") > after)
        .groupBy("onset_date")
        .agg(F.count("*").alias("ncases"))
    )


def compute_incidence(
    strain_weeks_df: DataFrame, population_df: DataFrame
) -> DataFrame:
    """Compute total cases, peak week (earliest on ties) and incidence per 100,000 for each district and ISO year."""
    weekly_df = with_week_key(
        aggregate_weekly_cases(
            strain_weeks_df.dropna(subset="cases_total"), keys=DISTRICT_KEYS
        ),
        DISTRICT_KEYS,
    )
    yearly_df = weekly_df.groupBy(*DISTRICT_KEYS, "iso_year").agg(
        F.count("*").cast("int").alias("weeks_reported"),
        F.sum("cases").alias("cases"),
        F.max_by("eweek", F.col("cases").cast("bigint") * 100 - F.col("eweek")).alias(
            "peak_week"
        ),
    )
    valid_population_df = population_df.filter(
        F.col("population") > 0
    ).withColumnRenamed("cal_year", "iso_year")
    per_100k = (F.col("cases") * 100_000.0 / F.col("population")).alias("per_100k")
    return yearly_df.join(
        valid_population_df, [*DISTRICT_KEYS, "iso_year"], "left"
    ).select(*yearly_df.columns, per_100k)


def estimate_dispersion_by_year(strain_weeks_df: DataFrame) -> DataFrame:
    """Estimate the negative binomial size parameter per district and ISO year, from at most 53 weekly counts each."""
    weekly_df = with_week_key(
        aggregate_weekly_cases(
            strain_weeks_df.filter(F.col("cases_total") >= 0), keys=DISTRICT_KEYS
        ),
        DISTRICT_KEYS,
    )
    group_keys = [*DISTRICT_KEYS, "iso_year"]
    yearly_df = (
        repartition_by_series(weekly_df, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count("*").cast("int").alias("n_weeks"),
            F.avg("cases").alias("mean_cases"),
            F.collect_list("cases").alias("counts"),
        )
    )
    return with_dispersion(yearly_df, "counts").drop("counts")


def summarize_outbreak_clusters(reports_df: DataFrame) -> DataFrame:
    """Summarize each cluster's size, duration, spread and strains, using the latest report for each case."""
    cases_df = current_cases(
        reports_df, "cluster_id", "onset_date", "postal", "serotype"
    )
    clustered_df = cases_df.withColumn(
        "cluster_id", cluster_number(F.col("cluster_id"))
    ).dropna(subset="cluster_id")
    serotype_flags = {
        code: F.bool_or(contains_serotype(F.col("serotype"), code))
        for code in SEROTYPES
    }
    return clustered_df.groupBy("cluster_id").agg(
        F.count("*").alias("cases"),
        F.min("onset_date").alias("first_onset"),
        F.max("onset_date").alias("last_onset"),
        F.count_distinct("postal").alias("postals"),
        matching_numbers(serotype_flags).alias("strains"),
    )


def daily_case_counts(
    spark: SparkSession, data_dir: str, after: date = date(2019, 1, 1)
) -> DataFrame:
    """Return the epidemic curve of the raw line list, without deduplicating reports."""
    return compute_epidemic_curve(read_table(spark, data_dir, "case_reports"), after)


def yearly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases per 100,000 residents and the peak week for each district and year."""
    return compute_incidence(
        read_table(spark, data_dir, "strain_weeks"),
        read_table(spark, data_dir, "district_population"),
    )


def yearly_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate overdispersion of weekly counts per district and year, to check the model's distribution family."""
    return estimate_dispersion_by_year(read_table(spark, data_dir, "strain_weeks"))


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per outbreak cluster."""
    return summarize_outbreak_clusters(read_table(spark, data_dir, "case_reports"))


def largest_cluster_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case reports with the maximum reported cluster size."""
    reports_df = read_table(spark, data_dir, "case_reports")
    largest_cluster_df = reports_df.filter(
        F.col("cluster_size") == reports_df.agg(F.max("cluster_size")).scalar()
    )
    return largest_cluster_df.select(
        "report_id", "case_id", "cluster_id", "onset_date", "postal", "cluster_size"
    )


def dominant_strain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's strain dominance periods, with the previously dominant strains."""
    return compute_dominance_periods(
        find_weekly_top_strains(
            read_table(spark, data_dir, "strain_weeks"), keys=DISTRICT_KEYS
        ),
        DISTRICT_KEYS,
    )
