"""Likelihood family selection, and zero-inflated fits for series where missing reports are recorded as zeros."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fevercast.functions.likelihood import false_zero_probability
from fevercast.model.design import TEST
from fevercast.model.diagnostics import information_criteria
from fevercast.model.experiment import (
    FAMILIES,
    POISSON,
    ZERO_INFLATED,
    ExperimentSource,
    builtin_experiment,
    load_experiment,
)
from fevercast.operators.frames import union_with_label
from fevercast.plans.forecasts import BANDS, fit_and_store
from fevercast.runtime import run_concurrently
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources.stored import ParquetFolder, TableSource

# The information criteria treat the fitted false-zero share as known, so add the usual one-parameter penalty for it.
_ZERO_SHARE_PENALTY = 2.0


def _fit_families(
    warehouse: Warehouse,
    experiments: Sequence[ExperimentSource],
    tables: TableSource | None,
) -> tuple[DataFrame, Sequence[str]]:
    """Fit each experiment and return the fitted weeks, labeled by ``family``, along with the series keys."""
    configs = [load_experiment(source) for source in experiments]
    by_family = {config.family: config for config in configs}
    data_specs = {
        (config.dataset, config.series_keys, config.target, config.train, config.test)
        for config in configs
    }
    if len(by_family) < len(configs) or len(data_specs) != 1:
        raise ValueError(
            "Give experiments on the same weeks, each with another likelihood"
        )
    dataset = (tables or warehouse).read(configs[0].dataset)
    keys = configs[0].series_keys
    tasks = [
        partial(fit_and_store, warehouse, config, family, dataset)
        for family, config in by_family.items()
    ]
    return (
        union_with_label(
            "family", dict(zip(by_family, run_concurrently(warehouse.spark, *tasks)))
        ),
        keys,
    )


def _rank_families(
    fits: DataFrame, keys: Sequence[str], *estimate_cols: str
) -> DataFrame:
    family = F.col("family")
    penalized_waic = F.col("waic") + F.when(
        family.isin(*ZERO_INFLATED), _ZERO_SHARE_PENALTY
    ).otherwise(0)
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(penalized_waic, family != POISSON, family)
    )
    return information_criteria(fits, [*keys, "family", *estimate_cols]).withColumn(
        "preferred", rank == 1
    )


def compare_families(
    warehouse: Warehouse,
    experiments: Sequence[ExperimentSource],
    tables: TableSource | None = None,
) -> DataFrame:
    """Fit the same series under several likelihoods and flag the one with the lowest WAIC for each series.

    Each experiment writes its fitted values to ``<experiment>_<family>``. Ties go to the simpler Poisson model, and
    a zero-inflated likelihood must improve WAIC by more than 2.
    """
    fits, keys = _fit_families(warehouse, experiments, tables)
    ranked = fits.join(_rank_families(fits, keys), [*keys, "family"]).withColumn(
        "masked", F.col("phase") == TEST
    )
    return ranked.select(
        *keys, "family", "week_date", "masked", *BANDS, "waic", "preferred"
    )


def choose_family(
    warehouse: Warehouse,
    experiment: ExperimentSource,
    tables: TableSource | None = None,
) -> DataFrame:
    """Fit one experiment under every likelihood and rank the families as in :func:`compare_families`.

    Writes one row per series and family to ``<experiment>_families``, with the fit's size, false-zero share and
    information criteria.
    """
    experiment = load_experiment(experiment)
    fits, keys = _fit_families(
        warehouse, [replace(experiment, family=family) for family in FAMILIES], tables
    )
    table = f"{experiment.name}_families"
    warehouse.publish(
        _rank_families(fits, keys, "zero_share"),
        table,
        "How well each likelihood suits each series",
    )
    return warehouse.read(table)


def find_false_zeros(
    warehouse: Warehouse,
    experiment: ExperimentSource,
    tables: TableSource | None = None,
) -> DataFrame:
    """Fit a zero-inflated experiment, write the fit to ``<experiment>_inflated`` and return false-zero probabilities.

    The model assumes that any count may be missing and reported as 0. ``zero_share`` is each series' estimated share
    of missing counts, and ``mean`` is the expected count if none were missing. ``false_zero`` is the probability that
    a fitted week's count is missing, which is 0 unless the reported count is 0.
    """
    experiment = load_experiment(experiment)
    if not experiment.zero_inflated:
        raise ValueError(f"The family {experiment.family} has no false zeros")
    fitted = fit_and_store(
        warehouse,
        experiment,
        "inflated",
        (tables or warehouse).read(experiment.dataset),
    )
    false_zero = false_zero_probability(
        *map(F.col, ("fitted_count", "log_mean", "nb_size", "zero_share"))
    )
    return fitted.select(
        *experiment.series_keys,
        "week_date",
        (F.col("phase") == TEST).alias("masked"),
        F.col("cases_actual").alias("cases_reported"),
        "mean",
        "zero_share",
        false_zero.alias("false_zero"),
    ).dropna(subset="mean")


def compare_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each input series with Poisson and negative binomial likelihoods and flag the preferred one."""
    experiments = [builtin_experiment("short"), builtin_experiment("poisson")]
    return compare_families(
        Warehouse.scratch(spark), experiments, ParquetFolder(spark, data_dir)
    )


def likelihood_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all four likelihoods by WAIC to check each input series for overdispersion and zero inflation."""
    return choose_family(
        Warehouse.scratch(spark),
        builtin_experiment("short"),
        ParquetFolder(spark, data_dir),
    )
