"""One additive model for all series: shared smooth curves, and a level (random intercept) for each series.

The number of series is unbounded, so their levels are never collected to the driver. In each pass a task solves for
the levels of its series given the curves and eliminates them from the Newton equations. Spark sums the reduced
system, whose size depends only on the terms.
"""

from __future__ import annotations

import logging
import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fevercast.functions.values import zero_if_null
from fevercast.model import solver
from fevercast.model.design import bin_number, feature_value, offset
from fevercast.model.experiment import Experiment, Term
from fevercast.model.fitting import INTERCEPT, all_levels
from fevercast.model.solver import DesignMatrix, Likelihood, Prior
from fevercast.operators.frames import create_local_df
from fevercast.operators.series import repartition_by_series
from fevercast.runtime import staged

log = logging.getLogger(__name__)

MAX_PASSES = 30
_TOLERANCE = 0.02
_SERIES_PER_BATCH = 128
_CURVES_DDL = "term string, low double, high double, effects array<double>, nb_size double, converged boolean"


@dataclass(frozen=True)
class PooledModel:
    """``curves`` has one row per term, with its effects by level, and ``levels`` one per series with training rows."""

    curves: DataFrame
    levels: DataFrame


class _FitState(NamedTuple):
    effects: np.ndarray
    size: float
    level_sd: float


def _keep_shared_terms(experiment: Experiment) -> Experiment:
    """Restrict the experiment to terms whose levels are the same in every series: features and seasonality."""
    return replace(
        experiment,
        random_effects=tuple(term for term in experiment.random_effects if term.cyclic),
    )


def _term_level(term: Term, low: float | None, high: float | None) -> Column:
    value = feature_value(term)
    if term.bins:
        return bin_number(
            value, F.lit(low).cast("double"), F.lit(high).cast("double"), term.bins
        )
    return F.when(value.between(1, len(all_levels(term))), value.cast("int"))


class _SolvedBatch:
    """A batch of series, with the posterior mode of each series' level given the shared curves."""

    def __init__(self, batch: pa.RecordBatch, state: _FitState) -> None:
        weeks = batch["weeks"].flatten()
        self.state = state
        counts, offsets, *slots = (column.to_numpy() for column in weeks.flatten())
        self.owner = np.arange(len(batch)).repeat(
            batch["weeks"].value_lengths().to_numpy()
        )
        self.design = DesignMatrix(np.column_stack(slots), len(state.effects))
        shared_log_mean = offsets + self.design.predict(state.effects)
        level_precision = state.level_sd**-2
        self.levels = np.log(
            (self.per_series(counts) + 0.5)
            / (self.per_series(np.exp(shared_log_mean)) + 0.5)
        )
        for _ in range(solver.MAX_ITERATIONS):
            self.likelihood = Likelihood(
                counts, shared_log_mean + self.levels[self.owner], state.size
            )
            self.curvatures = self.per_series(self.likelihood.weight) + level_precision
            step = (
                self.per_series(self.likelihood.slope) - level_precision * self.levels
            ) / self.curvatures
            if np.abs(step).max() < 1e-8:
                break
            self.levels += np.clip(step, -1, 1)

    def per_series(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, values)

    def sums(self) -> np.ndarray:
        """Pack size slopes, the levels' degrees of freedom and sum of squares, and the curves' gradient and curvature."""
        design = self.design
        likelihood = self.likelihood
        padded_width = self.design.width + 1
        indices = (self.owner[:, None] * padded_width + design.slots).ravel()
        coupling = np.bincount(
            indices,
            likelihood.weight.repeat(design.slots.shape[1]),
            len(self.levels) * padded_width,
        )
        coupling = coupling.reshape(-1, padded_width)[:, :-1]
        curvature = design.gram(likelihood.weight) - coupling.T @ (
            coupling / self.curvatures[:, None]
        )
        effective_dof = (1 - self.state.level_sd**-2 / self.curvatures).sum()
        size_slopes = (
            likelihood.size_slopes(1 / self.curvatures[self.owner])
            if self.state.size < math.inf
            else (0, 0)
        )
        gradient = design.totals(likelihood.slope)
        return np.r_[
            size_slopes,
            effective_dof,
            self.levels @ self.levels,
            gradient,
            curvature.ravel(),
        ]


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _SERIES_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _SERIES_PER_BATCH)
    )


def _sum_over_series(series_df: DataFrame, state: _FitState) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.atleast_1d(
            sum(
                (
                    _SolvedBatch(batch, state).sums()
                    for batch in _slice_batches(batches)
                ),
                0.0,
            )
        )
        yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    partial_df = series_df.select("weeks").mapInArrow(
        sum_partition, "place bigint, value double"
    )
    return (
        partial_df.groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )


def _update_state(
    state: _FitState, sums: np.ndarray, prior: Prior, sd_rate: float
) -> _FitState:
    """Return the next state. Smoothness is tuned on the quadratic approximation, avoiding another pass over the data."""
    size_slopes, (effective_dof, sum_of_squares), gradient, curvature = np.split(
        sums, [2, 4, 4 + prior.width]
    )
    curvature = curvature.reshape(prior.width, prior.width)
    for _ in range(solver.MAX_ITERATIONS):
        covariance = np.linalg.inv(curvature + prior.precision())
        effects = covariance @ (gradient + curvature @ state.effects)
        if prior.learn(effects, covariance) < solver.HYPER_TOLERANCE:
            break
    step = effects - state.effects
    return _FitState(
        state.effects + step / max(1, np.abs(step).max()),
        state.size * math.exp(solver.size_step(state.size, size_slopes)),
        math.sqrt(
            (sum_of_squares + state.level_sd**2)
            / (effective_dof + sd_rate * state.level_sd)
        ),
    )


def fit_pooled(training_df: DataFrame, experiment: Experiment) -> PooledModel:
    """Fit the pooled model. Weeks must be deduplicated, each with a non-null count and a positive exposure."""
    spark = training_df.sparkSession
    experiment = _keep_shared_terms(experiment)
    keys = list(experiment.series_keys)
    terms = experiment.terms
    count = F.col(experiment.target).cast("double")
    rate, *ranges = training_df.agg(
        (F.sum(count) + 0.5) / (F.sum(F.exp(offset(experiment))) + 0.5),
        *[
            F.struct(F.min(feature_value(term)), F.max(feature_value(term)))
            for term in terms
        ],
    ).first()

    prior = Prior(experiment, [all_levels(term) for term in terms])
    first_slots = np.cumsum([1, *[len(all_levels(term)) for term in terms]]).tolist()
    slots = [
        F.coalesce(_term_level(term, *bounds) + (first_slot - 1), F.lit(prior.width))
        for term, bounds, first_slot in zip(terms, ranges, first_slots)
    ]
    weeks = F.collect_list(F.struct(count, offset(experiment), F.lit(0), *slots)).alias(
        "weeks"
    )
    series_df = staged(
        repartition_by_series(training_df, keys).groupBy(*keys).agg(weeks)
    )

    size = solver.INITIAL_SIZE if experiment.overdispersed else math.inf
    state = _FitState(
        np.r_[math.log(rate or 1), np.zeros(prior.width - 1)], size, level_sd=1.0
    )
    converged = False
    for _ in range(MAX_PASSES if rate else 0):
        previous, state = state, _update_state(
            state, _sum_over_series(series_df, state), prior, experiment.sd_rate
        )
        ratios = [
            state.level_sd / previous.level_sd,
            state.size / previous.size if experiment.overdispersed else 1,
        ]
        changes = np.r_[state.effects - previous.effects, np.log(ratios)]
        if converged := bool(np.abs(changes).max() < _TOLERANCE):
            break
    if not converged:
        log.warning("The pooled model of %s did not converge", experiment.name)

    def solve_final_levels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            yield batch.select(keys).append_column(
                "series_level", pa.array(_SolvedBatch(batch, state).levels)
            )

    names = [INTERCEPT, *[term.name for term in terms]]
    effects = np.split(state.effects, first_slots[:-1])
    curves = [
        (name, *bounds, values.tolist(), state.size, converged)
        for name, bounds, values in zip(names, [(None, None), *ranges], effects)
    ]
    levels_df = series_df.mapInArrow(
        solve_final_levels, series_df.select(*keys).schema.add("series_level", "double")
    )
    return PooledModel(create_local_df(spark, curves, _CURVES_DDL), levels_df)


def score_pooled(
    weeks_df: DataFrame, model: PooledModel, experiment: Experiment
) -> DataFrame:
    """Add the expected count as ``mean``. Null features have no effect, and unseen series get the average level."""
    curves = {curve["term"]: curve for curve in model.curves.collect()}
    components = [
        offset(experiment),
        F.lit(curves[INTERCEPT]["effects"][0]),
        zero_if_null("series_level", "double"),
    ]
    for term in _keep_shared_terms(experiment).terms:
        curve = curves[term.name]
        effect = F.get(
            F.lit(curve["effects"]), _term_level(term, curve["low"], curve["high"]) - 1
        )
        components.append(zero_if_null(effect, "double"))
    joined_df = weeks_df.join(model.levels, list(experiment.series_keys), "left")
    return joined_df.select(
        *weeks_df.columns, F.exp(reduce(operator.add, components)).alias("mean")
    )
