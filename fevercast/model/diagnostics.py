"""Model diagnostics from scored rows: information criteria, leave-one-out scores and forecast errors.

Each week's log mean has a Gaussian posterior, so posterior expectations are computed with Gauss-Hermite quadrature as
column expressions. No sampling is involved, so results are deterministic. Rows with a ``zero_share`` are evaluated on
the likelihood of their reported count, which makes fits with and without zero inflation comparable.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from numpy.polynomial.hermite_e import hermegauss
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fevercast.functions.likelihood import (
    false_zero_probability,
    zero_inflated_log_probability,
    log_kernel,
    log_normalizer,
)
from fevercast.model.predictive import reported_count_cdf, get_zero_share
from fevercast.operators.frames import with_columns_computed_once

_NODES, _WEIGHTS = (values.tolist() for values in hermegauss(9))
_NODE_LOG_LIKELIHOOD_COLUMNS = [f"at_node_{i}" for i in range(len(_NODES))]
# Cap leverage: a week that alone determines its effect leaves almost no information for a leave-one-out prediction.
_MAX_LEVERAGE = 0.99


def _filter_fitted_weeks(scored_df: DataFrame) -> DataFrame:
    return scored_df.dropna(subset=["fitted_count", "nb_size"]).withColumn(
        "log_sd", F.sqrt("log_variance")
    )


def _with_node_log_likelihoods(weeks_df: DataFrame) -> DataFrame:
    """Add the log-likelihood at each quadrature node and at the posterior mean of the expected count (``at_mean``)."""
    count = F.col("fitted_count")
    size = F.col("nb_size")
    log_mean = F.col("log_mean")
    points = {
        name: log_mean + node * F.col("log_sd")
        for name, node in zip(_NODE_LOG_LIKELIHOOD_COLUMNS, _NODES)
    }
    points["at_mean"] = log_mean + F.col("log_variance") / 2
    log_lik_df = weeks_df.withColumn(
        "normalizer", log_normalizer(count, size)
    ).withColumns(
        {
            name: F.col("normalizer") + log_kernel(count, point, size)
            for name, point in points.items()
        }
    )
    if "zero_share" not in weeks_df.columns:
        return log_lik_df
    return with_columns_computed_once(
        log_lik_df,
        **{
            name: zero_inflated_log_probability(
                F.col(name), count, get_zero_share(weeks_df)
            )
            for name in points
        },
    )


def _posterior_mean(integrand: Callable[[Column, float], Column]) -> Column:
    terms = [
        weight * integrand(F.col(name), node)
        for name, node, weight in zip(_NODE_LOG_LIKELIHOOD_COLUMNS, _NODES, _WEIGHTS)
    ]
    return reduce(operator.add, terms) / sum(_WEIGHTS)


def information_criteria(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' ``nb_size``, deviance at the posterior mean, effective parameter count, DIC and WAIC."""
    weeks_df = _with_node_log_likelihoods(_filter_fitted_weeks(scored_df)).withColumns(
        {
            "average": _posterior_mean(lambda log_lik, _: log_lik),
            "peak": F.greatest(*_NODE_LOG_LIKELIHOOD_COLUMNS),
        }
    )
    log_lik_at_mean = F.col("at_mean")
    mean_log_lik = F.col("average")
    max_log_lik = F.col("peak")
    log_predictive = max_log_lik + F.ln(
        _posterior_mean(lambda log_lik, _: F.exp(log_lik - max_log_lik))
    )
    variance = _posterior_mean(
        lambda log_lik, _: (log_lik - mean_log_lik) * (log_lik - mean_log_lik)
    )
    deviance = -2 * F.sum(log_lik_at_mean)
    effective_params = 2 * F.sum(log_lik_at_mean - mean_log_lik)
    return weeks_df.groupBy(*keys, "fitted_rows", "nb_size").agg(
        deviance.alias("deviance"),
        effective_params.alias("effective_parameters"),
        (deviance + 2 * effective_params).alias("dic"),
        (-2 * F.sum(log_predictive - variance)).alias("waic"),
    )


def _with_influence(weeks_df: DataFrame) -> DataFrame:
    """Add each week's log-likelihood gradient (``pull``) and curvature (``leverage``), in posterior SD units.

    These two values define the week's contribution to the Gaussian posterior. Dividing out that factor gives the
    leave-one-out posterior without refitting.
    """
    count, size, log_mean, variance = map(
        F.col, ("fitted_count", "nb_size", "log_mean", "log_variance")
    )
    mean = F.exp(log_mean)
    nb_prob = mean / (size + mean)
    weeks_df = with_columns_computed_once(
        weeks_df,
        slope=(count - mean) * (1 - nb_prob),
        curvature=(1 + count / size) * mean * (1 - nb_prob) ** 2,
        doubt=F.coalesce(
            false_zero_probability(count, log_mean, size, get_zero_share(weeks_df)),
            F.lit(0.0),
        ),
    )
    slope, curvature, false_zero_prob = map(F.col, ("slope", "curvature", "doubt"))
    gradient = (
        (1 - false_zero_prob)
        * (slope + curvature * (2 * nb_prob - 1) * variance / 2)
        * F.col("log_sd")
    )
    information = (1 - false_zero_prob) * F.greatest(
        curvature - false_zero_prob * slope * slope, F.lit(0.0)
    )
    return weeks_df.withColumns(
        {
            "pull": gradient,
            "leverage": F.least(information * variance, F.lit(_MAX_LEVERAGE)),
        }
    )


def with_predictive_ordinate(scored_df: DataFrame) -> DataFrame:
    """Return the fitted rows with ``cpo``, the leave-one-out predictive probability of the observed count."""
    gradient = F.col("pull")
    leverage = F.col("leverage")
    weeks_df = _with_node_log_likelihoods(
        _with_influence(_filter_fitted_weeks(scored_df))
    )
    weeks_df = weeks_df.withColumn(
        "base", (F.log1p(-leverage) - gradient * gradient / (1 - leverage)) / 2
    )
    cpo = _posterior_mean(
        lambda log_lik, node: F.exp(
            F.col("base") + log_lik - gradient * node + leverage * node**2 / 2
        )
    )
    return weeks_df.select(*scored_df.columns, F.least(cpo, F.lit(1.0)).alias("cpo"))


def with_pit(scored_df: DataFrame) -> DataFrame:
    """Return the fitted rows with ``pit``, the leave-one-out predictive CDF at the observed count.

    ``pit_below`` is the probability of a strictly lower count. A count is unusually low if ``pit`` is near 0, and
    unusually high if ``pit_below`` is near 1.
    """
    precision_ratio = 1 - F.col("leverage")
    count = F.col("fitted_count")
    loo_moments = (
        F.col("log_mean") - F.col("pull") * F.col("log_sd") / precision_ratio,
        F.col("log_variance") / precision_ratio,
    )
    pit_cols = [
        reported_count_cdf(
            limit, *loo_moments, F.col("nb_size"), get_zero_share(scored_df)
        ).alias(name)
        for name, limit in {"pit_below": count - 1, "pit": count}.items()
    ]
    return _with_influence(_filter_fitted_weeks(scored_df)).select(
        *scored_df.columns, *pit_cols
    )


def pit_histogram(pit_df: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Return the non-randomised PIT histogram: the ``share`` of weeks for each series and ``bin_no``.

    Each week is distributed uniformly between its ``pit_below`` and ``pit``, so a calibrated model has a flat histogram
    even for small counts (Czado, Gneiting and Held 2009).
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin")
    low = F.col("pit_below")
    high = F.col("pit")
    bin_no = F.col("bin_no")

    def pit_cdf(edge: Column) -> Column:
        boundary_cases = (
            F.when(edge == 0, 0.0).when(edge >= high, 1.0).when(edge <= low, 0.0)
        )
        return boundary_cases.otherwise((edge - low) / (high - low))

    share = F.avg(pit_cdf(bin_no / bins) - pit_cdf((bin_no - 1) / bins))
    grouped = pit_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).groupBy(*keys, "bin_no")
    return grouped.agg(F.count("*").alias("fitted_rows"), share.alias("share"))


def with_baseline(
    scored_df: DataFrame, keys: Sequence[str], exposure_col: str
) -> DataFrame:
    """Add a ``baseline`` forecast: the exposure times the series' overall rate across its fitted weeks."""
    series_window = Window.partitionBy(*keys)
    fitted_exposure = F.when(
        F.col("fitted_count").isNotNull(), F.col(exposure_col).cast("double")
    )
    rate = F.try_divide(
        F.sum("fitted_count").over(series_window),
        F.sum(fitted_exposure).over(series_window),
    )
    return scored_df.withColumn("baseline", F.col(exposure_col) * rate)


def forecast_errors(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' median ``|ln(1 + forecast) - ln(1 + cases)|`` for the baseline and the model."""

    def median_log_error(forecast_col: str) -> Column:
        return F.median(F.abs(F.log1p(forecast_col) - F.log1p("cases_actual")))

    return predictions_df.groupBy(*keys, "train_rows").agg(
        F.count("*").alias("test_rows"),
        median_log_error("baseline").alias("baseline_error"),
        median_log_error("mean").alias("model_error"),
    )
