"""Joint posterior sampling from stored models, for statistics that span multiple weeks.

Weeks in a series share effects, so their errors are correlated and weekly intervals can't be summed. Each draw
samples all effects from their Gaussian posterior, then samples each week's count from the likelihood.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fevercast.model.experiment import Experiment
from fevercast.model.scoring import score
from fevercast.operators.frames import with_columns_computed_once
from fevercast.operators.series import repartition_by_series

DRAWS_PER_BLOCK = 500
# Blocks in the same task share one copy of the model and its covariance square root.
DRAWS_PER_TASK = 8 * DRAWS_PER_BLOCK
INTERVAL_QUANTILES = {"lower": 0.025, "median": 0.5, "upper": 0.975}

_DRAW_DDL = "draw int, week_date date, expected double, cases bigint"
# Prevents 64-bit overflow in the counts of a degenerate fit and in their sums.
_MAX_RATE = 1e15
# Any two dates differ by fewer than _DAYS days. Counts up to _NARROW_COUNT can be packed with a date into 64 bits.
_DAYS, _NARROW_COUNT = 2**32, 2**30


def _covariance_sqrt(packed_cov: np.ndarray) -> np.ndarray:
    """Return the unique symmetric square root of a packed covariance. It exists even when Cholesky would fail."""
    covariance = np.zeros([math.isqrt(2 * len(packed_cov))] * 2)
    covariance[np.tril_indices_from(covariance)] = packed_cov
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return eigenvectors * np.sqrt(eigenvalues.clip(0)) @ eigenvectors.T


def _factor_loadings(
    weeks: list[dict], packed_cov: np.ndarray, sds: Sequence[float]
) -> np.ndarray:
    """Return the loadings of each week's log mean on independent standard normal factors.

    A level unseen in training, such as a new year, gets one factor from its term's prior, shared by all its weeks.
    """
    cov_sqrt = _covariance_sqrt(packed_cov)
    unseen_loadings = {}
    fitted_loadings = np.tile(cov_sqrt[0], (len(weeks), 1))
    for row, week in enumerate(weeks):
        for term_idx, level_ref in enumerate(week["places"]):
            if level_ref["slot"] is not None:
                fitted_loadings[row] += cov_sqrt[level_ref["slot"]]
            elif level_ref["level"] is not None:
                unseen_loadings.setdefault(
                    (term_idx, level_ref["level"]), np.zeros(len(weeks))
                )[row] = sds[term_idx]
    return np.column_stack([fitted_loadings, *unseen_loadings.values()])


def sample_posterior(
    dataset: DataFrame,
    models_df: DataFrame,
    experiment: Experiment,
    draws: int,
    seed: int = 0,
) -> DataFrame:
    """Return one row per series, ``draw`` and week, with the ``expected`` count and the ``cases`` sampled from it.

    Random numbers depend only on the seed, series key and draw block, so they are unaffected by partitioning, other
    series or task retries. Series without a model produce no rows. False zeros aren't simulated.
    """
    if draws < 1 or seed < 0:
        raise ValueError("Ask for at least one draw, with a seed of 0 or more")
    keys = experiment.series_keys
    task_keys = ["experiment", *experiment.series_keys, "first_draw"]

    def simulate_task(task: dict, packed_cov: np.ndarray) -> Iterator[list]:
        weeks, size = task["weeks"], task["nb_size"]
        loadings = _factor_loadings(weeks, packed_cov, task["sds"])
        log_means = np.array([week["log_mean"] for week in weeks])
        epoch_days = np.array(
            [week["week_date"] for week in weeks], "datetime64[D]"
        ).astype(np.int32)
        for block_start in range(
            task["first_draw"],
            min(task["first_draw"] + DRAWS_PER_TASK, draws + 1),
            DRAWS_PER_BLOCK,
        ):
            rng = np.random.default_rng([seed, task["key_hash"] % 2**64, block_start])
            draw_ids = np.arange(
                block_start,
                min(block_start + DRAWS_PER_BLOCK, draws + 1),
                dtype=np.int32,
            )
            errors = (
                rng.standard_normal((len(draw_ids), loadings.shape[1])) @ loadings.T
            )
            expected = np.exp(errors + log_means).ravel()
            rates = (
                expected
                if size == math.inf
                else rng.standard_gamma(size, len(expected)) * (expected / size)
            )
            dates = pa.array(np.tile(epoch_days, len(draw_ids))).view(pa.date32())
            yield [
                draw_ids.repeat(len(weeks)),
                dates,
                expected,
                rng.poisson(np.fmin(rates, _MAX_RATE)),
            ]

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            packed_cov = task["covariance"][0].values.to_numpy(zero_copy_only=False)
            for draw_cols in simulate_task(
                task.drop_columns("covariance").to_pylist()[0], packed_cov
            ):
                yield pa.record_batch(
                    [
                        *[pa.repeat(task[key][0], len(draw_cols[0])) for key in keys],
                        *draw_cols,
                    ],
                    schema.names,
                )

    def split_into_tasks(df: DataFrame) -> DataFrame:
        first_draws = F.sequence(F.lit(1), F.lit(draws), F.lit(DRAWS_PER_TASK))
        return repartition_by_series(
            df.withColumn("first_draw", F.explode(first_draws)), task_keys
        )

    # Null out the covariance: it accounts for most of a model's size and isn't needed for the weekly log means.
    means_only_df = models_df.withColumn(
        "covariance", F.lit(None).cast("array<double>")
    )
    scored_df = score(dataset, means_only_df, experiment, with_places=True).dropna(
        subset="log_mean"
    )
    sorted_weeks = F.sort_array(
        F.collect_list(F.struct("week_date", "log_mean", "places"))
    ).alias("weeks")
    seasons_df = (
        with_columns_computed_once(scored_df, experiment=F.lit(experiment.name))
        .groupBy("experiment", *keys)
        .agg(sorted_weeks)
    )
    variance_params_df = models_df.select(
        "experiment", *keys, "nb_size", "covariance", F.col("terms.sd").alias("sds")
    )
    tasks_df = split_into_tasks(seasons_df).join(
        split_into_tasks(variance_params_df).hint("merge"), task_keys
    )
    schema = StructType([*dataset.select(*keys).schema, *StructType.fromDDL(_DRAW_DDL)])
    return tasks_df.withColumn("key_hash", F.xxhash64(F.lit(0), *keys)).mapInArrow(
        simulate_partition, schema
    )


def total_and_peak(count: str) -> list[Column]:
    """Return aggregates for the ``total`` of weekly counts and the ``peak``, the earliest week with the maximum count.

    Weeks are ranked by a single numeric key, since a struct of count and date would force a sort-based aggregation.
    The slower decimal key is computed only for counts too large for a 64-bit key.
    """
    weekly_count = F.col(count).cast("long")
    epoch_day = F.unix_date("week_date")
    fits_long_key, max_fits_long_key = (
        value.between(-_NARROW_COUNT, _NARROW_COUNT)
        for value in (weekly_count, F.max(weekly_count))
    )
    peak_by_long = F.max_by(
        "week_date", F.when(fits_long_key, weekly_count * _DAYS - epoch_day)
    )
    peak_by_decimal = F.max_by(
        "week_date",
        F.when(~fits_long_key, weekly_count.cast("decimal(19, 0)") * _DAYS - epoch_day),
    )
    return [
        F.sum(count).cast("long").alias("total"),
        F.when(max_fits_long_key, peak_by_long)
        .otherwise(peak_by_decimal)
        .alias("peak"),
    ]


def season_intervals(
    draws: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = INTERVAL_QUANTILES,
) -> DataFrame:
    """Return per-series quantiles of the sampled totals (``total_<label>``) and peak weeks (``peak_<label>``)."""
    metrics = ("total", "peak")
    per_draw_df = draws.groupBy(*keys, "draw").agg(*total_and_peak("cases"))
    sorted_metrics_df = per_draw_df.groupBy(*keys).agg(
        *[F.sort_array(F.collect_list(name)).alias(name) for name in metrics]
    )
    quantile_cols = [
        F.get(name, F.round((F.size(name) - 1) * level).cast("int")).alias(
            f"{name}_{label}"
        )
        for name in metrics
        for label, level in quantiles.items()
    ]
    return sorted_metrics_df.filter(F.size("total") > 0).select(*keys, *quantile_cols)
