"""Score weeks with stored models and extract their effects. No Python runs on the executors here."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fevercast.functions.values import zero_if_null
from fevercast.model.design import bin_number, deduplicate_weeks, feature_value, offset
from fevercast.model.experiment import SMOOTH, WALK, Experiment, Term
from fevercast.operators.frames import with_columns_computed_once

BAND_Z_SCORE = NormalDist().inv_cdf(0.975)


def _triangle_row_offset(slot_col: str) -> Column:
    """Return the start index of a slot's row in a packed lower-triangular matrix."""
    return F.shiftright(F.col(slot_col) * (F.col(slot_col) + 1), 1)


def _with_term(weeks_df: DataFrame, term: Term, term_index: int) -> DataFrame:
    """Look up one term's slot, and add its effect, variance and covariances with earlier terms to the running sums."""
    stored_term = F.col("stored")
    level = feature_value(term)
    slot_col = f"slot_{term_index}"
    if term.bins:
        level = bin_number(level, stored_term["low"], stored_term["high"], term.bins)
    elif term.model in (SMOOTH, WALK):
        level = F.when(
            level.isNotNull(),
            F.least(F.greatest(level, stored_term["low"]), stored_term["high"]),
        )
    previous_slots = ["0", *[f"slot_{i}" for i in range(term_index)]]
    covariances = " + ".join(
        f"coalesce(get(covariance, row_start + {slot}), 0)" for slot in previous_slots
    )
    fallback_variance = F.when(
        feature_value(term).isNotNull(), stored_term["sd"] ** 2
    ).otherwise(0)
    variance = F.coalesce(
        F.expr(f"get(covariance, row_start + {slot_col}) + 2 * ({covariances})"),
        fallback_variance,
    )
    indexed_df = (
        weeks_df.withColumn("stored", F.get("terms", term_index))
        .withColumn(slot_col, F.try_element_at(stored_term["slots"], level.cast("int")))
        .withColumn("row_start", _triangle_row_offset(slot_col))
    )
    # Inlining all terms into one expression would generate a Java method too large for the JVM to compile.
    return with_columns_computed_once(
        indexed_df,
        log_mean=F.col("log_mean")
        + zero_if_null(F.get("estimates", slot_col), "double"),
        log_variance=F.col("log_variance") + variance,
    )


def score(
    df: DataFrame,
    models_df: DataFrame,
    experiment: Experiment,
    with_places: bool = False,
) -> DataFrame:
    """Add ``log_mean``, ``log_variance`` and ``nb_size`` to each distinct week with a positive exposure.

    The weeks need not be in the training data. Features are binned by the stored ranges, and an unseen level, such
    as a new year, has effect 0 and its term's prior variance. The columns are null for series without a model.
    ``with_places`` adds ``places``: for each term, the week's ``slot`` in the stored effects, if any, and its ``level``.
    """
    join_keys = ["experiment", *experiment.series_keys]
    weeks_df = deduplicate_weeks(df, experiment.series_keys).filter(
        offset(experiment).isNotNull()
    )
    # Including the experiment name in the join keys keeps this an equi-join when there are no series keys.
    keyed_df = with_columns_computed_once(weeks_df, experiment=F.lit(experiment.name))
    params_df = models_df.select(
        *join_keys,
        "nb_size",
        "terms",
        "covariance",
        F.col("effects.effect").alias("estimates"),
    )
    scored_df = with_columns_computed_once(
        keyed_df.join(params_df.hint("merge"), join_keys, "left"),
        log_mean=offset(experiment) + F.get("estimates", 0),
        log_variance=F.get("covariance", 0),
    )
    for term_index, term in enumerate(experiment.terms):
        scored_df = _with_term(scored_df, term, term_index)
    slot_structs = [
        F.struct(
            F.col(f"slot_{term_index}").alias("slot"),
            feature_value(term).alias("level"),
        )
        for term_index, term in enumerate(experiment.terms)
    ]
    score_cols = [
        "nb_size",
        "log_mean",
        "log_variance",
        *[F.array(*slot_structs).alias("places")] * with_places,
    ]
    return scored_df.select(*weeks_df.columns, *score_cols)


def with_credible_bands(scored_df: DataFrame) -> DataFrame:
    """Add the expected count's posterior ``mean`` and its 2.5% and 97.5% quantiles, ``lower`` and ``upper``."""
    log_mean = F.col("log_mean")
    variance = F.col("log_variance")
    margin = BAND_Z_SCORE * F.sqrt(variance)
    return scored_df.withColumns(
        {
            "mean": F.exp(log_mean + variance / 2),
            "lower": F.exp(log_mean - margin),
            "upper": F.exp(log_mean + margin),
        }
    )


def explode_effects(models_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series, term and level, with its number of training weeks and its effect on the log scale."""
    return models_df.select(*keys, F.inline("effects"))


def summarize_terms(models_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series and term, with its fitted standard deviation and effect size.

    ``rate_ratio`` is the ratio of the expected counts at the term's largest and smallest effects.
    """
    terms_df = models_df.select(*keys, "effects", F.explode("terms").alias("entry"))
    term_effects = F.filter(
        "effects", lambda effect: effect["term"] == F.col("entry.term")
    )["effect"]
    return terms_df.withColumn("own", term_effects).select(
        *keys,
        "entry.term",
        F.size("own").alias("levels"),
        F.col("entry.sd").alias("term_sd"),
        F.exp(F.array_max("own") - F.array_min("own")).alias("rate_ratio"),
    )


def term_correlations(models_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize the posterior correlations between effects for each series and pair of terms.

    The result names the two levels that are most strongly correlated, and gives the root mean square over all levels.
    The stored matrix, whose size depends only on the terms, is aggregated in the task that reads it.
    """
    other_effect = F.get("effects", "other_slot")
    covariance = F.get("covariance", _triangle_row_offset("slot") + F.col("other_slot"))
    correlation = covariance / (F.col("this.effect_sd") * other_effect["effect_sd"])
    pairs_df = (
        models_df.select(
            *keys,
            "effects",
            "covariance",
            F.posexplode("effects").alias("slot", "this"),
        )
        .withColumn("other_slot", F.explode(F.sequence(F.lit(0), F.col("slot"))))
        .select(
            *keys,
            other_effect["term"].alias("term_a"),
            F.col("this.term").alias("term_b"),
            other_effect["level_no"].alias("level_a"),
            F.col("this.level_no").alias("level_b"),
            correlation.alias("correlation"),
        )
        .filter(F.col("term_a") != F.col("term_b"))
    )
    strongest_pair = [
        F.max_by(name, F.abs("correlation")).alias(name)
        for name in ("level_a", "level_b", "correlation")
    ]
    rms_correlation = F.sqrt(F.avg(F.col("correlation") * F.col("correlation"))).alias(
        "rms_correlation"
    )
    return pairs_df.groupBy(*keys, "term_a", "term_b").agg(
        *strongest_pair, rms_correlation
    )
