"""URL classification by rules, falling back to a character n-gram likelihood ratio, using only DataFrame functions.

The rules label URLs as allowed or blocked, and each class trains a variable-order Markov model: a context is used only
if it has frequent continuations. Both models back off with Witten-Bell weights from their pooled counts, so an n-gram
unseen by both favours neither, regardless of class imbalance. A URL's score is its log-likelihood ratio per character,
where positive values favour allowing it.

The threshold is calibrated on a holdout set: the labelled URLs of a fifth of the hosts. If there are so few hosts that
either split would lack a class, a fifth of the URLs is held out instead. If that also lacks a class, or no threshold
beats chance, the models block nothing. Each distinct URL counts once, and a null URL is treated as empty. Long URLs are
not truncated and cost one row per character.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fevercast.llm.documents import (
    KEY_COLUMNS,
    key_columns,
    let,
    null_to_empty,
    join_by_document_key,
)
from fevercast.llm.skew import find_broadcast_threshold, salted_left_join
from fevercast.llm.staging import stage, stage_result

VERDICTS = ("allow", "block")
_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
_FOLDS = 5
# Threshold search grid: the number of steps per unit of score, and the maximum absolute score.
_GRID_STEPS, _GRID_LIMIT = 200, 10


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule. A ``pattern`` like ``example.org/en/`` matches a host or subdomain and a path prefix."""

    verdict: str
    pattern: str

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(f"A verdict is one of {VERDICTS}, not {self.verdict!r}")

    def fits(self, host: Column, path: Column) -> Column:
        domain, slash, path_prefix = self.pattern.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + path_prefix
        )


@dataclass(frozen=True)
class UrlModelSettings:
    """Settings for the character models, which keep every n-gram seen at least ``min_count`` times.

    At most ``max_strings`` n-grams are broadcast. This affects only the join strategy, never the result. For each
    character that can follow a context, ``shared_weight`` pseudo-counts from the pooled distribution are added to a
    model's counts for that context, so that the minority class doesn't overfit to a few hosts.
    """

    max_order: int = 5
    min_count: int = 2
    max_strings: int = 250_000
    max_false_block: float = 0.01
    shared_weight: float = 4.0


class CharacterModels(NamedTuple):
    """Discounted probabilities of each ``gram``'s last character per verdict, and each ``context``'s backoff weight.

    Rows flagged ``is_frequent`` are few enough to broadcast, and ``has_rare`` indicates whether other rows exist.
    """

    grams: DataFrame
    contexts: DataFrame
    max_order: int
    has_rare: bool


def apply_url_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict``. Block rules win ties.

    The host follows the first ``://``, and the path runs from there to ``?`` or ``#``. Without ``://`` both are empty.
    """
    host, path = (
        F.regexp_extract(null_to_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = urls.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.pattern), rule.verdict, rule.pattern),
        reverse=True,
    )

    def get_best_match(field: str) -> Column:
        matches = [
            F.when(rule.fits(F.col("host"), F.col("path")), getattr(rule, field))
            for rule in sorted_rules
        ]
        return F.coalesce(*matches, F.lit(None).cast("string"))

    return parsed.withColumns(
        {"rule": get_best_match("pattern"), "verdict": get_best_match("verdict")}
    )


def _explode_char_windows(max_order: int) -> Column:
    """Explode ``url`` into sliding windows, one ending at each character and one at the end marker."""

    def build_windows(chars: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(chars) - max_order)
        return F.transform(
            starts, lambda start: F.concat_ws("", F.slice(chars, start, max_order + 1))
        )

    padded = F.concat(F.lit(_START * max_order), null_to_empty("url"), F.lit(_END))
    return F.explode(let(F.split(padded, ""), build_windows)).alias("window")


def _suffix_ngrams(max_order: int) -> list[Column]:
    """Return the suffix n-grams of ``window``, shortest first."""
    return [F.right("window", F.lit(order + 1)) for order in range(max_order + 1)]


def _ngram_context(ngram: Column) -> Column:
    return F.left(ngram, F.length(ngram) - 1)


def fit_models(
    examples: DataFrame, settings: UrlModelSettings = UrlModelSettings()
) -> CharacterModels:
    """Fit smoothed, pruned character n-gram models on examples with ``url`` and ``verdict`` columns."""
    windows = examples.select(
        "verdict", _explode_char_windows(settings.max_order)
    ).groupBy("window")
    window_counts = windows.agg(
        *[
            F.count_if(F.col("verdict") == verdict).alias(verdict)
            for verdict in VERDICTS
        ]
    )
    ngrams = window_counts.withColumn(
        "gram", F.explode(F.array(*_suffix_ngrams(settings.max_order)))
    ).groupBy("gram")
    counts = ngrams.agg(*[F.sum(verdict).alias(verdict) for verdict in VERDICTS])
    counts = stage(
        counts.withColumns(
            {
                "total": sum(map(F.col, VERDICTS)),
                "context": _ngram_context(F.col("gram")),
            }
        )
    )
    has_min_count = F.col("total") >= settings.min_count
    broadcast_threshold = find_broadcast_threshold(
        counts.filter(has_min_count), "total", settings.max_strings
    )
    is_frequent = F.col("total") >= broadcast_threshold

    sums = [
        F.sum(F.when(has_min_count, F.col(name))).alias(f"kept_{name}")
        for name in ("total", *VERDICTS)
    ]
    escape = (
        1
        - F.sum(F.when(has_min_count, F.col("total"))) / (F.sum("total") + F.count("*"))
    ).alias("escape")
    prior_mass = (settings.shared_weight * F.count_if(has_min_count)).alias("added")
    stats = counts.groupBy("context").agg(
        F.bool_or(is_frequent).alias("is_frequent"), escape, prior_mass, *sums
    )
    contexts = stage(stats.dropna(subset="escape"))
    pseudo_count = F.col("added") * F.col("total") / F.col("kept_total")
    weight = 1 - F.col("escape")
    probs = [
        weight * (F.col(name) + pseudo_count) / (F.col(f"kept_{name}") + F.col("added"))
        for name in VERDICTS
    ]
    ngram_probs = (
        counts.filter(has_min_count)
        .join(contexts, "context")
        .select("gram", is_frequent, *probs)
    )
    return CharacterModels(
        stage(ngram_probs.toDF("gram", "is_frequent", *VERDICTS)),
        contexts,
        settings.max_order,
        broadcast_threshold > 1,
    )


def _lookup_interpolation_terms(
    models: CharacterModels, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the n-gram probabilities (``own``) and context backoff weights (``escape``) matching ``condition``."""
    ngrams = models.grams.filter(condition).select(
        "gram", F.struct(*VERDICTS).alias("own")
    )
    return ngrams, models.contexts.filter(condition).select("context", "escape")


def _interpolate_probability(
    discounted_prob: Column, escape: Column, lower_order_prob: Column
) -> Column:
    return (
        F.coalesce(discounted_prob, F.lit(0.0))
        + F.coalesce(escape, F.lit(1.0)) * lower_order_prob
    )


def _with_broadcast_probabilities(
    windows: DataFrame, models: CharacterModels
) -> DataFrame:
    """Add each verdict's probability of a ``window``'s last character. Only valid for windows without rare n-grams."""
    ngrams, contexts = map(
        F.broadcast, _lookup_interpolation_terms(models, F.col("is_frequent"))
    )
    probs = windows.withColumns(
        {verdict: F.lit(_UNSEEN_PROBABILITY) for verdict in VERDICTS}
    )
    interpolated = [
        _interpolate_probability(
            F.col("own")[name], F.col("escape"), F.col(name)
        ).alias(name)
        for name in VERDICTS
    ]
    for ngram in _suffix_ngrams(models.max_order):
        keyed = probs.withColumns({"gram": ngram, "context": _ngram_context(ngram)})
        joined = keyed.join(ngrams, "gram", "left").join(contexts, "context", "left")
        probs = joined.select(*windows.columns, *interpolated)
    return probs


def _with_shuffle_probabilities(
    windows: DataFrame, models: CharacterModels, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`_with_broadcast_probabilities`, but valid for any window.

    Each distinct window is looked up once in the full models.
    """
    ngrams, contexts = _lookup_interpolation_terms(models, F.lit(True))
    distinct = stage(windows.select("window").distinct())
    suffixes = distinct.select(
        "window",
        F.posexplode(F.array(*_suffix_ngrams(models.max_order))).alias("order", "gram"),
    )
    lookup_keys = (
        suffixes.select("gram")
        .distinct()
        .withColumn("context", _ngram_context(F.col("gram")))
    )
    terms = (
        lookup_keys.join(ngrams, "gram", "left")
        .join(contexts, "context")
        .drop("context")
    )
    grouped = salted_left_join(suffixes, terms, ["gram"], ["window"]).groupBy("window")
    levels = grouped.agg(
        F.sort_array(F.collect_list(F.struct("order", "own", "escape"))).alias("levels")
    )

    def compute_prob(verdict: str) -> Column:
        def interpolate(acc: Column, level: Column) -> Column:
            return _interpolate_probability(level["own"][verdict], level["escape"], acc)

        return F.aggregate("levels", F.lit(_UNSEEN_PROBABILITY), interpolate).alias(
            verdict
        )

    return salted_left_join(
        windows,
        stage(levels.select("window", *map(compute_prob, VERDICTS))),
        ["window"],
        keys,
    )


def score_urls(
    urls: DataFrame, models: CharacterModels, keys: Sequence[str]
) -> DataFrame:
    """Compute the ``score`` of each row's ``url``. The ``keys`` columns must uniquely identify a row."""
    windows = urls.select(*keys, _explode_char_windows(models.max_order))
    if models.has_rare:
        # A suffix is at least as frequent as its window, so frequent windows need only the broadcast tables.
        frequent = F.broadcast(
            models.grams.filter("is_frequent").select(F.col("gram").alias("window"))
        )
        common, rare = (
            windows.join(frequent, "window", how) for how in ("left_semi", "left_anti")
        )
        probs = _with_broadcast_probabilities(common, models).unionByName(
            _with_shuffle_probabilities(rare, models, keys)
        )
    else:
        probs = _with_broadcast_probabilities(windows, models)
    return probs.groupBy(*keys).agg(
        F.avg(F.ln(F.col("allow") / F.col("block"))).alias("score")
    )


def calibrate_threshold(holdout: DataFrame, max_false_block: float) -> float | None:
    """Return the score below which to block, or ``None`` if no threshold qualifies.

    ``holdout`` needs ``score`` and ``verdict`` columns. The threshold maximises the true positive rate minus the false
    positive rate (Youden's J), with the latter capped at ``max_false_block``, and lies midway between adjacent scores.
    """
    clamped = F.greatest(F.least("score", F.lit(_GRID_LIMIT)), F.lit(-_GRID_LIMIT))
    bins = holdout.groupBy(F.floor(clamped * _GRID_STEPS).alias("step"))
    histogram = bins.agg(
        *[
            F.count_if(F.col("verdict") == verdict).alias(verdict)
            for verdict in VERDICTS
        ]
    )
    by_step = Window.orderBy("step")
    all_steps = by_step.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rates = [
        F.try_divide(F.sum(name).over(by_step), F.sum(name).over(all_steps)).alias(name)
        for name in VERDICTS
    ]
    midpoint = (F.col("step") + 1 + F.lead("step").over(by_step)) / (2 * _GRID_STEPS)
    candidates = histogram.select(midpoint.alias("cutoff"), *rates).withColumn(
        "gain", F.col("block") - F.col("allow")
    )
    eligible = candidates.filter(
        (F.col("allow") <= max_false_block) & (F.col("gain") > 0)
    )
    return eligible.select(
        F.min_by("cutoff", F.struct(-F.col("gain"), "cutoff"))
    ).first()[0]


def _is_holdout(labelled_urls: DataFrame) -> Column:
    """Return whether a labelled URL is held out from training to calibrate the threshold."""
    by_host, by_url = (
        F.pmod(hashed, F.lit(_FOLDS)) == 0
        for hashed in (F.xxhash64("host"), F.col("variant"))
    )
    return (
        by_host
        if labelled_urls.select(by_host, "verdict").distinct().count()
        == 2 * len(VERDICTS)
        else by_url
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    settings: UrlModelSettings = UrlModelSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (or null), ``score`` and ``verdict`` to rows with ``page_id`` and ``url``."""

    def classify() -> DataFrame:
        distinct_urls = pages.select(
            *key_columns("page_id", "url"), null_to_empty("url").alias("url")
        ).distinct()
        urls = stage(apply_url_rules(distinct_urls, rules))
        has_rule = F.col("rule").isNotNull()
        is_holdout = _is_holdout(urls.filter(has_rule))
        models = fit_models(
            urls.filter(has_rule & ~is_holdout).select("url", "verdict").distinct(),
            settings,
        )
        scored = stage(
            urls.drop("url").join(
                score_urls(urls, models, KEY_COLUMNS), list(KEY_COLUMNS)
            )
        )
        threshold = calibrate_threshold(
            scored.filter(has_rule & is_holdout).dropDuplicates(["variant"]),
            settings.max_false_block,
        )
        model_verdict = F.when(F.col("score") < F.lit(threshold), "block").otherwise(
            "allow"
        )
        return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))

    return join_by_document_key(
        pages, stage_result(pages.sparkSession, classify), "page_id", "url"
    )
