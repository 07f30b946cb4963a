"""Fit one additive model per series.

Spark groups the output of ``prepare_model_rows`` by series and fits each group within a single task. Group size is
bounded by the number of calendar weeks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fevercast.model.banded import build_tridiagonal
from fevercast.model.experiment import (
    AUTOREGRESSIVE,
    INDEPENDENT,
    WALK,
    Experiment,
    Term,
)
from fevercast.model.solver import (
    DesignMatrix,
    Posterior,
    ar1_precision,
    curvature_penalty,
    fit_posterior,
    posterior_mode,
    series_prior,
    step_penalty,
)

CONVERGED = "converged"
NOT_CONVERGED = "not converged"
TOO_SHORT = "too short"
INTERCEPT = "intercept"
WEEKS_IN_CYCLE = 53

_MODEL_DDL = """,
    terms array<struct<term: string, sd: double, low: double, high: double, slots: map<int, int>>>,
    effects array<struct<term: string, level_no: int, fitted_rows: bigint, effect: double, effect_sd: double>>,
    covariance array<double>"""
_WEEKS_DDL = (
    ", weeks array<struct<week_date: date, log_mean: double, log_variance: double>>"
)


def optional_estimate_columns(experiment: Experiment) -> list[str]:
    """Return the model-specific column names: ``zero_share`` if zero-inflated, and ``<term>_rho`` per AR(1) term."""
    rho_cols = [
        f"{term.name}_rho" for term in experiment.terms if term.model == AUTOREGRESSIVE
    ]
    return ["zero_share"] * experiment.zero_inflated + rho_cols


def _fit_ddl(experiment: Experiment) -> str:
    """Return the DDL schema of the fit summary columns. ``nb_size`` is infinite for Poisson models."""
    estimate_fields = [
        f"{name} double" for name in ("nb_size", *optional_estimate_columns(experiment))
    ]
    return ", ".join(["status string", "fitted_rows bigint", *estimate_fields])


def all_levels(term: Term) -> np.ndarray | None:
    """Return every feature bin or week of the cycle, including empty ones, or None if the levels depend on the data."""
    num_levels = term.bins or (WEEKS_IN_CYCLE if term.cyclic else 0)
    return np.arange(1.0, num_levels + 1) if num_levels else None


class _SeriesArrays:
    """Array representation of one series, with a coefficient slot for the intercept and each level of each term."""

    def __init__(
        self, table: pa.Table, experiment: Experiment, fill_levels: bool = False
    ) -> None:
        self.table, self.experiment = table, experiment
        self.levels, self.first_slots = [], []
        slot_cols = [np.zeros(len(table), dtype=int)]
        num_slots = 1
        for term in experiment.terms:
            values = self.numbers(f"{term.name}_level")
            levels = all_levels(term) if fill_levels else None
            levels = np.unique(values[~np.isnan(values)]) if levels is None else levels
            slot_cols.append(
                np.where(
                    np.isin(values, levels), num_slots + levels.searchsorted(values), -1
                )
            )
            self.levels.append(levels)
            self.first_slots.append(num_slots)
            num_slots += len(levels)
        slots = np.column_stack(slot_cols)
        slots[slots < 0] = num_slots

        counts = self.numbers("fitted_count")
        self.offsets = self.numbers("offset")
        has_count = ~np.isnan(counts)
        self.design = DesignMatrix(slots, num_slots)
        self.fitted_rows = int(has_count.sum())
        self.fitted = (
            DesignMatrix(slots[has_count], num_slots),
            counts[has_count],
            self.offsets[has_count],
        )

    def numbers(self, column: str) -> np.ndarray:
        return self.table[column].to_numpy().astype(float)

    def positions(self, term: Term, levels: np.ndarray) -> np.ndarray:
        """Return level coordinates: bin medians for binned terms other than AR(1), otherwise the level values."""
        if not term.bins or term.model == AUTOREGRESSIVE:
            return levels
        medians = dict(
            zip(
                self.numbers(f"{term.name}_level").tolist(),
                self.numbers(f"{term.name}_median").tolist(),
            )
        )
        return np.array([medians[level] for level in levels])

    def fit(self) -> tuple[dict, Posterior | None]:
        if self.fitted_rows < self.experiment.min_fitted_rows:
            return {"status": TOO_SHORT, "fitted_rows": self.fitted_rows}, None
        try:
            prior = series_prior(
                self.experiment,
                list(map(self.positions, self.experiment.terms, self.levels)),
            )
            posterior = fit_posterior(
                *self.fitted,
                prior,
                self.experiment.overdispersed,
                self.experiment.zero_inflated,
            )
        except np.linalg.LinAlgError:
            # Report a degenerate series as not converged instead of failing the whole job.
            return {"status": NOT_CONVERGED, "fitted_rows": self.fitted_rows}, None
        status = CONVERGED if posterior.converged else NOT_CONVERGED
        estimates = {
            f"{self.experiment.terms[i].name}_rho": rho
            for i, rho in posterior.correlations.items()
        }
        estimates |= {"nb_size": posterior.size, "zero_share": posterior.zero_share}
        return {
            "status": status,
            "fitted_rows": self.fitted_rows,
            **estimates,
        }, posterior

    def scores(self, posterior: Posterior | None) -> dict:
        """Return each row's ``log_mean`` and ``log_variance``, or an empty dict if there is no posterior."""
        if not posterior:
            return {}
        log_mean = self.offsets + self.design.predict(posterior.effects)
        return {
            "log_mean": log_mean,
            "log_variance": self.design.variances(posterior.covariance),
        }

    def describe(self, posterior: Posterior) -> dict:
        """Serialize the posterior into the ``terms``, ``effects`` and ``covariance`` fields of a stored model."""
        terms, labels = [], [(INTERCEPT, 0)]
        for term, levels, start, sd in zip(
            self.experiment.terms, self.levels, self.first_slots, posterior.sds
        ):
            # New data may fall into a bin that was empty at fit time, so map it to the nearest non-empty bin's effect.
            scoring_levels = all_levels(term) if term.bins and len(levels) else levels
            slots = [
                (int(level), start + int(np.abs(levels - level).argmin()))
                for level in scoring_levels
            ]
            low, high = (
                self.table[f"{term.name}_{bound}"][0].as_py()
                for bound in ("low", "high")
            )
            terms.append((term.name, sd, low, high, slots))
            labels += [(term.name, int(level)) for level in levels]
        rows_per_level = self.fitted[0].totals(np.ones(self.fitted_rows)).astype(int)
        covariance = posterior.dense_covariance()
        estimates = zip(
            rows_per_level, posterior.effects, np.sqrt(covariance.diagonal())
        )
        return {
            "terms": terms,
            "effects": [
                (*label, *estimate) for label, estimate in zip(labels, estimates)
            ],
            "covariance": covariance[np.tril_indices(self.design.width)],
        }


def _input_columns(experiment: Experiment, *suffixes: str) -> list[str]:
    """Return the ``prepare_model_rows`` columns a fit needs. Selecting only these lets Spark prune unused windows."""
    term_cols = [
        f"{term.name}_{suffix}"
        for term in experiment.terms
        for suffix in suffixes
        if term.bins or suffix != "median"
    ]
    return [*experiment.series_keys, "week_date", "fitted_count", "offset", *term_cols]


def _predict_per_series(
    df: DataFrame,
    experiment: Experiment,
    input_cols: Sequence[str],
    prediction_ddl: str,
    predict: Callable[[pa.Table], Mapping],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``predict`` to each series and append its outputs as columns, repeating scalars for every row."""
    passthrough_cols = [
        *experiment.series_keys,
        "week_date",
        "phase",
        "cases_actual",
        "fitted_count",
        *keep,
    ]
    schema = StructType(
        [*df.select(*passthrough_cols).schema, *StructType.fromDDL(prediction_ddl)]
    )
    prediction_schema = to_arrow_schema(StructType.fromDDL(prediction_ddl))

    def predict_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("week_date")
        predictions = predict(table)
        result = table.select(passthrough_cols)
        for field in prediction_schema:
            value = predictions.get(field.name)
            column = (
                pa.array(value)
                if np.ndim(value)
                else pa.repeat(pa.scalar(value, field.type), len(table))
            )
            result = result.append_column(field, column)
        return result

    return (
        df.select(*dict.fromkeys([*passthrough_cols, *input_cols]))
        .groupBy(*experiment.series_keys)
        .applyInArrow(predict_group, schema)
    )


def fit_and_score(
    df: DataFrame, experiment: Experiment, keep: Sequence[str] = ()
) -> DataFrame:
    """Fit each series and add the posterior ``log_mean`` and ``log_variance`` of each week's expected count.

    Each row also includes its series' ``status``, ``fitted_rows`` and ``nb_size``, plus the columns in ``keep``. This
    is cheaper than :func:`fit_models` followed by scoring when the models won't be reused.
    """

    def predict(table: pa.Table) -> dict:
        series = _SeriesArrays(table, experiment)
        fit_summary, posterior = series.fit()
        return fit_summary | series.scores(posterior)

    prediction_ddl = f"{_fit_ddl(experiment)}, log_mean double, log_variance double"
    return _predict_per_series(
        df,
        experiment,
        _input_columns(experiment, "level", "median"),
        prediction_ddl,
        predict,
        keep,
    )


def fit_models(
    df: DataFrame, experiment: Experiment, with_weeks: bool = False
) -> DataFrame:
    """Return one fitted model row per series, ready for scoring. Series that are too short get a status but no model.

    ``terms`` maps each term's levels to indices into ``effects``. ``covariance`` stores the lower triangle of their
    covariance matrix in row-major order. ``with_weeks`` adds ``weeks``, the series' input rows as scored by the fit.
    """
    keys = experiment.series_keys
    ddl = _fit_ddl(experiment) + _MODEL_DDL + _WEEKS_DDL * with_weeks
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(ddl)])
    arrow_schema = to_arrow_schema(schema)

    def fit_group(table: pa.Table) -> pa.Table:
        series = _SeriesArrays(table.sort_by("week_date"), experiment)
        model, posterior = series.fit()
        model |= {key: table[key][0].as_py() for key in keys} | (
            series.describe(posterior) if posterior else {}
        )
        if with_weeks:
            model["weeks"] = pa.table(
                {"week_date": series.table["week_date"], **series.scores(posterior)}
            ).to_pylist()
        return pa.Table.from_pylist([model], arrow_schema)

    input_df = df.select(*_input_columns(experiment, "level", "median", "low", "high"))
    return (
        input_df.groupBy(*keys)
        .applyInArrow(fit_group, schema)
        .select(F.lit(experiment.name).alias("experiment"), "*")
    )


@dataclass(frozen=True)
class Penalties:
    """A fixed negative-binomial size and L2 penalty weights for the effects and their first and second differences.

    AR(1) terms have the same variance as ``independent`` effects, with correlation ``rho`` between adjacent levels.
    """

    size: float = 10.0
    intercept: float = 1.0
    independent: float = 25.0
    smooth: float = 1.0
    curvature: float = 100.0
    step: float = 100.0
    rho: float = 0.8

    def __post_init__(self) -> None:
        if (
            min(
                self.size,
                self.intercept,
                self.independent,
                self.smooth,
                self.curvature,
                self.step,
            )
            <= 0
        ):
            raise ValueError("The size and all penalty weights must be positive")
        if not -1 < self.rho < 1:
            raise ValueError("The correlation must lie between -1 and 1")

    def precision(self, term: Term, levels: np.ndarray) -> np.ndarray:
        """Return the precision matrix that defines the quadratic penalty on a term's effects."""
        if term.model == INDEPENDENT or not len(levels):
            return self.independent * np.eye(len(levels))
        if term.model == AUTOREGRESSIVE:
            return self.independent * build_tridiagonal(
                *ar1_precision(levels, self.rho)[:2]
            )
        weight, penalty_fn = (
            (self.step, step_penalty)
            if term.model == WALK
            else (self.curvature, curvature_penalty)
        )
        return self.smooth * np.eye(len(levels)) + weight * penalty_fn(
            levels, term.cyclic
        )


def fit_with_penalties(
    df: DataFrame, experiment: Experiment, penalties: Penalties
) -> DataFrame:
    """Fit with fixed hyperparameters and return each week's expected count (``mean``) and its series' ``status``."""
    experiment.refuse_false_zeros("A fit with fixed penalties")
    size = penalties.size if experiment.overdispersed else np.inf

    def predict(table: pa.Table) -> dict:
        series = _SeriesArrays(table, experiment, fill_levels=True)
        precision = np.eye(series.design.width) * penalties.intercept
        for term, levels, start in zip(
            experiment.terms, series.levels, series.first_slots
        ):
            precision[start : start + len(levels), start : start + len(levels)] = (
                penalties.precision(term, levels)
            )
        effects, _, converged = posterior_mode(*series.fitted, size, precision)
        mean = np.exp(series.offsets + series.design.predict(effects))
        return {
            "status": CONVERGED if converged else NOT_CONVERGED,
            "fitted_rows": series.fitted_rows,
            "mean": mean,
        }

    prediction_ddl = "status string, fitted_rows bigint, mean double"
    return _predict_per_series(
        df, experiment, _input_columns(experiment, "level"), prediction_ddl, predict
    )


def find_failed_series(fits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the series that were too short or didn't converge. Accepts either models or scored rows."""
    return (
        fits_df.where(F.col("status") != CONVERGED)
        .select(*keys, "status", "fitted_rows")
        .distinct()
    )
