"""Prepare model input from a weekly dataset: mask held-out targets, bin features and encode terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fevercast.functions.dates import year_week_of
from fevercast.functions.values import log_exposure, nan_to_null
from fevercast.model.experiment import Experiment, Term
from fevercast.operators.series import repartition_by_series

TRAIN, TEST, OUTSIDE = "train", "test", "outside"

# Keeps a value on a bin edge in the lower bin despite floating-point error.
_EDGE_TOLERANCE = 1e-9


def deduplicate_weeks(dataset: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per series and week. Deduplicating before the shuffle bounds a series by its number of weeks."""
    return dataset.dropDuplicates([*keys, "week_date"])


def has_valid_count(experiment: Experiment) -> Column:
    """Return whether a row has a non-negative target and a positive exposure."""
    return (F.col(experiment.target) >= 0) & (F.col(experiment.exposure) > 0)


def phase(experiment: Experiment, year_week: Column) -> Column:
    """Label a ``yyyyww`` week as train, test or outside. Train takes precedence where the periods overlap."""
    in_train = experiment.train.contains_week(year_week)
    in_test = experiment.test.contains_week(year_week)
    return F.when(in_train, TRAIN).when(in_test, TEST).otherwise(OUTSIDE)


def mask_target(target: Column, week_phase: Column, train_only: bool = False) -> Column:
    """Set the target to null in test weeks. With ``train_only``, also mask weeks outside both periods."""
    return F.when(week_phase == TRAIN if train_only else week_phase != TEST, target)


def feature_value(term: Term) -> Column:
    return nan_to_null(term.name).cast("double")


def bin_number(
    value: Column, low: Column, high: Column, n_bins: Column | int
) -> Column:
    """Return a value's 1-based index among ``n_bins`` equal-width, right-closed bins between ``low`` and ``high``.

    Out-of-range values are clamped to the nearest bin. If the range is a single point, all values go to bin 1.
    """
    raw_bin = F.ceil(F.try_divide((value - low) * n_bins, high - low) - _EDGE_TOLERANCE)
    return F.when(
        value.isNotNull(),
        F.least(F.greatest(raw_bin, F.lit(1)), F.lit(n_bins)).cast("int"),
    )


def with_levels(
    weekly_df: DataFrame, terms: Sequence[Term], keys: Sequence[str]
) -> DataFrame:
    """Add each term's ``<name>_level`` (bin or integer value) and per-series range, ``<name>_low`` and ``_high``."""
    series_window = Window.partitionBy(*keys)
    ranges, levels = {}, {}
    for term in terms:
        value = feature_value(term)
        low_col = f"{term.name}_low"
        high_col = f"{term.name}_high"
        ranges |= {
            low_col: F.min(value).over(series_window),
            high_col: F.max(value).over(series_window),
        }
        level = (
            bin_number(value, F.col(low_col), F.col(high_col), term.bins)
            if term.bins
            else value.cast("int")
        )
        levels[f"{term.name}_level"] = level
    return weekly_df.withColumns(ranges).withColumns(levels)


def with_bin_medians(
    binned_df: DataFrame, features: Sequence[Term], keys: Sequence[str]
) -> DataFrame:
    """Add each feature's ``<name>_median``: its exact median per series and bin."""
    return binned_df.withColumns(
        {
            f"{term.name}_median": F.median(feature_value(term)).over(
                Window.partitionBy(*keys, f"{term.name}_level")
            )
            for term in features
        }
    )


def level_rank(term: Term, keys: Sequence[str]) -> Column:
    """Return the 1-based dense rank of a level within its series."""
    level = F.col(f"{term.name}_level")
    return F.when(
        level.isNotNull(),
        F.dense_rank().over(Window.partitionBy(*keys).orderBy(level.asc_nulls_last())),
    )


def offset(experiment: Experiment) -> Column:
    return log_exposure(experiment.exposure, experiment.exposure_unit)


def prepare_model_rows(
    dataset: DataFrame, experiment: Experiment, train_only: bool = False
) -> DataFrame:
    """Return the deduplicated weekly rows with a positive exposure, ready for fitting.

    Adds ``phase``, the target as ``cases_actual``, the masked target as ``fitted_count``, ``offset`` and the term
    levels. Bins are computed over all weeks of a series, so they don't depend on which targets are known.
    """
    keys = experiment.series_keys
    required = [
        *keys,
        "week_date",
        experiment.target,
        experiment.exposure,
        *[term.name for term in experiment.terms],
    ]
    if missing := [name for name in required if name not in dataset.columns]:
        raise ValueError(
            f"The dataset of experiment {experiment.name} has no column named {', '.join(missing)}"
        )
    weekly_df = repartition_by_series(deduplicate_weeks(dataset, keys), keys)
    binned_df = with_bin_medians(
        with_levels(weekly_df, experiment.terms, keys), experiment.features, keys
    )
    target = F.col(experiment.target)
    return (
        binned_df.withColumns(
            {
                "phase": phase(experiment, year_week_of("week_date")),
                "offset": offset(experiment),
            }
        )
        .withColumns(
            {
                "cases_actual": target,
                "fitted_count": mask_target(
                    F.when(target >= 0, target), F.col("phase"), train_only
                ).cast("double"),
            }
        )
        .filter(F.col("offset").isNotNull())
    )
