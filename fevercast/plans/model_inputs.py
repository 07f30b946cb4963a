"""Preprocessing steps from a weekly dataset to model inputs, each exposed as a DataFrame for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast.functions.dates import year_week_code
from fevercast.model import design
from fevercast.model.experiment import Experiment, builtin_experiment
from fevercast.sources.stored import read_table

# Short labels for the standard model's terms; other terms fall back to their column name.
TERM_LABELS = {
    "iso_year": "year",
    "eweek": "week",
    "days_since_switch": "switch",
    "max_t_scale_12_wk_avg_0": "heat",
    "nino34_12_wk_avg_4": "sea",
    "days_no_rain_12_wk_total_0": "dry",
}


def build_masked_targets(dataset: DataFrame, experiment: Experiment) -> DataFrame:
    """Return the target in three forms: unmasked, with test weeks masked, and with all non-training weeks masked."""
    target_name = experiment.target
    keys = experiment.series_keys
    year_week = year_week_code(F.col("iso_year"), F.col("eweek"))
    target = F.col(target_name)
    phase = design.phase(experiment, year_week)
    return design.deduplicate_weeks(dataset, keys).select(
        *keys,
        "week_date",
        year_week.alias("year_week"),
        target.alias(f"{target_name}_actual"),
        design.mask_target(target, phase).alias(target_name),
        design.mask_target(target, phase, train_only=True).alias(
            f"{target_name}_train_only"
        ),
    )


def bin_features(dataset: DataFrame, experiment: Experiment) -> DataFrame:
    """Return the bin number and bin median for each series, week and feature."""
    keys = experiment.series_keys
    features = experiment.features
    binned = design.with_levels(design.deduplicate_weeks(dataset, keys), features, keys)
    bin_structs = [
        F.struct(
            F.lit(term.name).alias("feature"),
            F.col(f"{term.name}_level").alias("bin_no"),
            F.col(f"{term.name}_median").alias("bin_value"),
        )
        for term in features
    ]
    return design.with_bin_medians(binned, features, keys).select(
        *keys, "week_date", F.inline(F.array(*bin_structs))
    )


def encoded_terms(dataset: DataFrame, experiment: Experiment) -> DataFrame:
    """Return each week's rank among the observed levels of every term, along with its ``log_exposure``."""
    keys = experiment.series_keys
    ranks = [
        design.level_rank(term, keys).alias(
            f"{TERM_LABELS.get(term.name, term.name)}_level"
        )
        for term in experiment.terms
    ]
    term_levels = design.with_levels(
        design.deduplicate_weeks(dataset, keys), experiment.terms, keys
    )
    return term_levels.select(
        *keys, "week_date", *ranks, design.offset(experiment).alias("log_exposure")
    )


def load_standard_inputs(
    spark: SparkSession, data_dir: str, name: str = "short"
) -> tuple[DataFrame, Experiment]:
    """Read a built-in experiment's dataset from a Parquet folder and return it with the experiment."""
    experiment = builtin_experiment(name)
    return read_table(spark, data_dir, experiment.dataset), experiment


def masked_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the held-out targets of the input series under both masking rules."""
    return build_masked_targets(*load_standard_inputs(spark, data_dir))


def bin_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize the input features into equal-width bins per series."""
    return bin_features(*load_standard_inputs(spark, data_dir))


def encode_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the input series as levels of the standard model's terms."""
    return encoded_terms(*load_standard_inputs(spark, data_dir))
