"""Quality filtering with a bounded false rejection rate, using only built-in DataFrame functions.

Two fixed base rules reject texts that are too short or too repetitive. Each additional rule rejects a text whose
signal exceeds a cutoff. Cutoffs are calibrated per stratum on labelled documents ("Learn then Test", Angelopoulos
et al. 2021). Candidate cutoffs are fixed in advance, so all labels serve as holdout data: the false rejection rate of
every cutoff combination is checked with an exact binomial test, with a Bonferroni correction across all combinations
and strata. The passing combination with the fewest misclassifications is selected.

The guarantee applies to good documents that pass the base rules. A stratum with too few labels to pass any test falls
back to the corpus-wide cutoffs, whose guarantee holds only for the corpus as a whole. If there are none, or fallback is
disabled, only the base rules apply. Null is treated as a regular stratum. Null labels are ignored, duplicate texts
count once, and a text with conflicting labels counts as good. Very long texts are measured without truncation, by
sorting their word trigrams.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fevercast.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from fevercast.llm.documents import (
    KEY_COLUMNS,
    WHITESPACE,
    rank_to_id,
    key_columns,
    let,
    null_to_empty,
    exclude_by_keys,
    with_struct_fields,
    join_by_document_key,
)
from fevercast.llm.skew import salted_left_join
from fevercast.llm.staging import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"
MAX_BROADCAST_STRATA = 100_000


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text when the ratio of two signals exceeds a cutoff. Candidates are ordered loosest to strictest."""

    numerator: str
    denominator: str
    candidates: Sequence[float]

    def ratio(self) -> Column:
        return F.col(self.numerator) / F.greatest(self.denominator, F.lit(1))

    def ladder(self) -> Column:
        """Return an array of cutoffs indexed by strictness level. Level 0 disables the rule."""
        return F.array(
            *[F.lit(float(cutoff)) for cutoff in (math.inf, *self.candidates)]
        )


QUALITY_RULES = (
    QualityRule("n_symbols", "n_words", (2, 1, 0.5, 0.2, 0.1, 0.05)),
    QualityRule("n_dup_lines", "n_lines", (0.9, 0.7, 0.5, 0.3, 0.2, 0.1)),
    QualityRule("n_repeat_words", "n_words", (0.45, 0.4, 0.35, 0.3, 0.2, 0.1)),
    QualityRule("word_chars", "n_words", (20, 15, 12, 10, 9, 8)),
)


@dataclass(frozen=True)
class RiskPolicy:
    """Settings for cutoff calibration.

    With probability ``confidence``, no stratum's own cutoffs reject over ``max_false_rejection`` of its good texts.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[QualityRule] = QUALITY_RULES
    borrow_for_thin_strata: bool = True

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "The false rejection rate must lie between 0 and 1, and the confidence between 0.5 and 1"
            )
        if any(
            list(rule.candidates) != sorted(rule.candidates, reverse=True)
            for rule in self.rules
        ):
            raise ValueError("The candidates of a rule must go from loose to strict")


def _duplicate_key_starts(
    sorted_array: Column,
    key: Callable[[Column], Column],
    start: Callable[[Column], Column],
) -> Column:
    """Return the distinct start positions of the elements with duplicate keys in a sorted array."""

    def find_duplicate_starts(elements: Column) -> Column:
        def match_previous(element: Column, index: Column) -> Column:
            previous = F.get(elements, index - 1)
            return F.when(
                key(element) == key(previous), F.array(start(previous), start(element))
            )

        return F.array_distinct(
            F.flatten(F.array_compact(F.transform(elements, match_previous)))
        )

    return let(sorted_array, find_duplicate_starts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting makes duplicate trigrams adjacent. All trigrams are first sorted as longs, with a hash in the high bits and
    the start position in the low bits. Only the few with matching hashes are then sorted by their text.
    """

    def pack_trigram_hash(start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(words[start], words[start + 1], words[start + 2]), 32
        ).bitwiseOR(start)

    def build_trigram(start: Column) -> Column:
        text = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(text.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(start - F.get(starts, index - 1), F.lit(3)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    sorted_hashes = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_trigram_hash)
    )
    candidate_starts = _duplicate_key_starts(
        sorted_hashes,
        lambda n: F.shiftright(n, 32),
        lambda n: n.bitwiseAND(2**32 - 1).cast("int"),
    )
    duplicate_starts = _duplicate_key_starts(
        F.sort_array(F.transform(candidate_starts, build_trigram)),
        itemgetter("words"),
        itemgetter("start"),
    )
    return F.when(
        F.size(words) > 3, let(F.sort_array(duplicate_starts), count_covered_words)
    ).otherwise(0)


def compute_text_signals(text: Column) -> Column:
    """Return a struct of quality signals for the full text, splitting words on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (duplicates of an earlier non-blank line) and ``n_repeat_words`` (words in repeated trigrams).
    """

    def build_signals(words: Column, lines: Column) -> Column:
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in signals.items()]
        )

    all_words = F.array_remove(F.split(text, f"[{WHITESPACE}]"), "")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_signals(words, lines)),
    )


def measure(docs: DataFrame, policy: RiskPolicy = RiskPolicy()) -> DataFrame:
    """Return one row per document with its key, ``stratum``, quality signals and ``base_failed`` flag.

    If a document's rows have different strata, the minimum is used. If the column is missing, the stratum is null.
    """
    stratum = F.col(policy.stratum) if policy.stratum in docs.columns else F.lit(None)
    texts = docs.select(*key_columns(), stratum.cast("string").alias("stratum"), "text")
    signals = with_struct_fields(texts, compute_text_signals(null_to_empty())).drop(
        "text"
    )
    deduplicated = signals.groupBy(*KEY_COLUMNS).agg(
        *[
            F.min(name).alias(name)
            for name in signals.columns
            if name not in KEY_COLUMNS
        ]
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return deduplicated.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _cutoff_scope(stratum: Column | None) -> Column:
    """Build the ``scope`` key for one stratum's cutoffs, or for the corpus-wide cutoffs if ``stratum`` is ``None``."""
    name = F.lit(None).cast("string") if stratum is None else stratum
    return F.struct(
        F.lit(stratum is None).alias("is_corpus"), name.alias("stratum")
    ).alias("scope")


def _count_holdout_cells(
    signals: DataFrame, labels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count good and bad texts by scope and ``levels``, the strictest level they pass for each rule."""

    def max_passing_level(rule: QualityRule) -> Column:
        return (
            F.size(F.filter(rule.ladder(), lambda cutoff: rule.ratio() <= cutoff)) - 1
        )

    non_null_labels = labels.filter(F.col("quality").isNotNull())
    doc_labels = non_null_labels.groupBy("doc_id").agg(
        F.max(F.col("quality").cast("int") == 1).alias("is_good")
    )
    holdout = signals.filter(~F.col("base_failed")).join(
        doc_labels, rank_to_id(F.col("rank")) == F.col("doc_id")
    )
    levels = F.array(*map(max_passing_level, rules)).alias("levels")
    distinct_texts = holdout.groupBy("stratum", "variant", levels).agg(
        F.max("is_good").alias("is_good")
    )
    scoped_texts = distinct_texts.withColumn(
        "scope",
        F.explode(F.array(_cutoff_scope(F.col("stratum")), _cutoff_scope(None))),
    )
    return scoped_texts.groupBy("scope", "levels").agg(
        F.count_if("is_good").alias("good"), F.count_if(~F.col("is_good")).alias("bad")
    )


def _evaluate_candidate_cutoffs(
    cells: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count false rejects and false accepts on the labelled texts for each scope and cutoff combination."""
    level_columns = [f"level_{index}" for index in range(len(rules))]
    for index, name in enumerate(level_columns):
        cells = cells.withColumn(
            name, F.explode(F.sequence(F.lit(0), F.col("levels")[index]))
        )
    pass_counts = cells.groupBy("scope", *level_columns).agg(
        F.sum("good").alias("good"), F.sum("bad").alias("false_accepts")
    )
    n_good = F.max("good").over(Window.partitionBy("scope"))
    return pass_counts.select(
        "scope",
        F.array(
            *[rule.ladder()[F.col(name)] for rule, name in zip(rules, level_columns)]
        ).alias("cutoffs"),
        sum(map(F.col, level_columns)).alias("strictness"),
        n_good.alias("n_good"),
        (n_good - F.col("good")).alias("false_rejects"),
        "false_accepts",
    )


def select_cutoffs(
    signals: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Select ``cutoffs``, one per rule, for each ``scope`` with enough labels. Ties go to the loosest combination.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good). ``false_rejection_bound`` is the Bonferroni-corrected
    Clopper-Pearson upper bound, given ``false_rejects`` out of the scope's ``n_good`` texts labelled good.
    """
    cells = stage(_count_holdout_cells(signals, labels, policy.rules))
    n_combinations = math.prod(len(rule.candidates) + 1 for rule in policy.rules)
    corrected_alpha = (1 - policy.confidence) / (
        n_combinations * max(cells.select("scope").distinct().count(), 1)
    )

    false_rejects = F.col("false_rejects")
    n_good = F.col("n_good")
    max_rate = F.lit(policy.max_false_rejection)
    is_significant = F.when(
        false_rejects < max_rate * n_good,
        binomial_cdf(false_rejects, n_good, max_rate) <= corrected_alpha,
    )
    sort_key = F.struct(
        (false_rejects + F.col("false_accepts")).alias("mistakes"),
        "strictness",
        "cutoffs",
        false_rejects,
        n_good,
    )
    best = (
        _evaluate_candidate_cutoffs(cells, policy.rules)
        .filter(is_significant)
        .groupBy("scope")
        .agg(F.min(sort_key).alias("best"))
    )
    selected = best.select("scope", "best.cutoffs", "best.n_good", "best.false_rejects")
    return selected.withColumn(
        "false_rejection_bound",
        clopper_pearson_upper_bound(false_rejects, n_good, corrected_alpha),
    )


def apply_cutoffs(
    signals: DataFrame, cutoffs: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Add the ``kept`` flag, and ``false_rejection_bound`` for strata that have their own cutoffs."""
    cutoff_lookup = cutoffs.select("scope", "cutoffs", "false_rejection_bound")
    scoped_signals = signals.select("*", _cutoff_scope(F.col("stratum")))
    if cutoff_lookup.count() <= MAX_BROADCAST_STRATA:
        joined = scoped_signals.join(F.broadcast(cutoff_lookup), "scope", "left")
    else:
        joined = salted_left_join(scoped_signals, cutoff_lookup, ["scope"], KEY_COLUMNS)

    fallback_row = (
        cutoffs.filter(F.col("scope.is_corpus")).first()
        if policy.borrow_for_thin_strata
        else None
    )
    effective_cutoffs = F.coalesce(
        "cutoffs",
        F.lit(fallback_row.cutoffs if fallback_row else [math.inf] * len(policy.rules)),
    )
    passes_rules = ~F.col("base_failed")
    for index, rule in enumerate(policy.rules):
        passes_rules &= rule.ratio() <= effective_cutoffs[index]
    return joined.withColumn("kept", passes_rules).drop("scope", "stratum", "cutoffs")


def _compute_verdicts(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy
) -> DataFrame:
    signals = stage(measure(docs, policy))
    return apply_cutoffs(
        signals, stage(select_cutoffs(signals, labels, policy)), policy
    )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Add the signals from :func:`compute_text_signals`, ``base_failed``, ``false_rejection_bound`` and ``kept``."""
    return join_by_document_key(docs, _compute_verdicts(docs, labels, policy))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` flags as ``kept``, unchanged."""
    return exclude_by_keys(
        docs,
        _compute_verdicts(docs, labels, policy).filter(~F.col("kept")).hint("merge"),
    )
