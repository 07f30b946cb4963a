"""Two interpolated Kneser-Ney bigram models, one per class, that back off to pooled counts.

A class's count of an n-gram (a unigram or bigram) interpolates between its own count and its share of the pooled count.
The interpolation weight, ``trust``, increases from 0 towards 1 with the evidence that the classes use the n-gram
differently: the G statistic (Dunning 1993) of its document frequencies, with James-Stein shrinkage.

An n-gram with positive ``trust`` is distinctive. Other bigrams pass their counts to the unigram level, and other
unigrams use only pooled continuation counts. A rare n-gram therefore carries little or no class signal, and an n-gram
unseen in a class still has a nonzero probability in it.

In arrays with one row per class, the toxic class comes first. ``word`` is a word's 64-bit hash, and ``before`` is the
previous word's hash, or 0 for a unigram. ``gram`` combines the two into a single 64-bit key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fevercast.llm.batches import (
    distinct_per_run,
    split_lowercase_words,
    map_slices,
    lengths_to_offsets,
    lookup_indices,
)
from fevercast.llm.skew import find_broadcast_threshold
from fevercast.llm.staging import stage
from fevercast.operators.frames import union_by_name

CLASSES = ("toxic", "ordinary")
_WORD_ID_MASK = 0xFFFFFFFF
_NO_WORD, _TEXT_BOUNDARY = 0, 1


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing parameters. An n-gram with statistic G has a ``trust`` of ``max(0, 1 - chance_evidence / G)``.

    At most ``max_expressions`` distinctive n-grams are broadcast. This affects only execution, never the result.
    The default ``chance_evidence`` is the critical value for p = 0.001. Tune it with ``toxicity.validation_error``.
    """

    discount: float = 0.75
    chance_evidence: float = 10.83
    max_expressions: int = 200_000

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.chance_evidence <= 0:
            raise ValueError(
                "The discount must lie between 0 and 1, and the evidence of chance must be positive"
            )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word ids (including end-of-text markers), the number of ids per text, and an id-to-hash lookup array."""
    words = split_lowercase_words(texts)
    word_ids = words.ids.astype(np.int64) + _TEXT_BOUNDARY + 1
    hashes = np.arange(len(words.vocabulary) + _TEXT_BOUNDARY + 1)
    hashes[word_ids] = words.hashes().view(np.int64)
    return (
        np.insert(word_ids, lengths_to_offsets(words.counts)[1:], _TEXT_BOUNDARY),
        words.counts + 1,
        hashes,
    )


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a ``(before, word)`` row for each word and end-of-text marker, and the number of rows per text."""
    word_ids, lengths, hashes = _encode_words(texts)
    word_hashes = hashes.take(word_ids)
    return np.column_stack([np.roll(word_hashes, 1), word_hashes]), lengths


def bigrams_to_ngrams(bigrams: np.ndarray) -> np.ndarray:
    """Return three rows of n-gram keys: the bigrams, their first words and their second words."""
    prev_word, word = bigrams.T
    return np.array([prev_word << 1 ^ word, prev_word, word])


class ClassModels(NamedTuple):
    """The parameters of both models. Each value array has one column per key, plus a fallback column for unknown keys.

    For unknown words, the fallback column omits the shared factor, which cancels in the likelihood ratio.
    """

    pairs: np.ndarray
    discounted: np.ndarray
    words: np.ndarray
    backoff_weights: np.ndarray
    continuations: np.ndarray

    @classmethod
    def of(cls, ngrams: pa.Table, totals: np.ndarray, discount: float) -> ClassModels:
        """Build the models from rows of :class:`DistinctiveNgrams`, which must include both words of every bigram."""
        is_bigram = ngrams["before"].to_numpy() != _NO_WORD
        bigrams = ngrams.filter(is_bigram)
        unigrams = ngrams.filter(~is_bigram)
        unigram_keys = unigrams["gram"].to_numpy()
        pad_width = [(0, 0), (0, 1)]
        backoff_mass = np.maximum(
            _stack_class_columns(unigrams, "count"), 1
        ) - _stack_class_columns(unigrams, "spent")
        context_totals = backoff_mass + _stack_class_columns(unigrams, "blended")
        discounted = (
            _stack_class_columns(bigrams, "blended")
            / context_totals[
                :, lookup_indices(bigrams["before"].to_numpy(), unigram_keys)
            ]
        )
        backoff_weights = np.pad(
            backoff_mass / context_totals, pad_width, constant_values=1
        )
        continuations = _continuation_probabilities(unigrams, totals, discount)
        return cls(
            bigrams["gram"].to_numpy(),
            np.pad(discounted, pad_width),
            unigram_keys,
            backoff_weights,
            continuations,
        )

    def log_ratios(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the toxic-to-ordinary log-likelihood ratio of each bigram's second word.

        ``ngrams`` is the output of :func:`bigrams_to_ngrams`.
        """
        bigram_indices = lookup_indices(ngrams[0], self.pairs)
        context_indices, word_indices = np.split(
            lookup_indices(ngrams[1:].ravel(), self.words), 2
        )
        backoff_probs = self.backoff_weights.take(
            context_indices, axis=1
        ) * self.continuations.take(word_indices, axis=1)
        toxic, ordinary = self.discounted.take(bigram_indices, axis=1) + backoff_probs
        return np.log(toxic / ordinary)


class DistinctiveNgrams(NamedTuple):
    """Counts of all distinctive n-grams and their words, split into ``strong`` (to broadcast) and ``weak`` (staged).

    ``totals`` holds per-class continuation counts summed over all words, over distinctive words, and over distinctive
    words weighted by ``trust``.
    """

    strong: pa.Table
    weak: DataFrame
    totals: np.ndarray
    discount: float


class NgramCounts(NamedTuple):
    """Counts of all unigrams and distinctive bigrams in a set of examples, and each class's share of the total bytes.

    ``rows`` holds per-class occurrence and continuation counts. ``evidence`` is null unless the n-gram is distinctive.
    """

    rows: DataFrame
    shares: Sequence[float]


def assign_fold(folds: int) -> Column:
    """Assign each example to a cross-validation fold by hashing its text."""
    return F.crc32("text") % folds


def _count_slice(
    examples: pa.RecordBatch, partition_id: int, n_partitions: int
) -> pa.RecordBatch:
    word_ids, lengths, hashes = _encode_words(examples["text"])
    in_partition = (hashes % n_partitions == partition_id).take(word_ids)
    unigram_keys = word_ids[in_partition] << 32
    lengths = np.diff(lengths_to_offsets(in_partition)[lengths_to_offsets(lengths)])
    cells, batches = examples["cell"].to_numpy(), []
    for packed in (unigram_keys | np.roll(word_ids, 1)[in_partition], unigram_keys):
        distinct_per_text, n_distinct = distinct_per_run(packed, lengths)
        for cell in np.unique(cells):
            distinct, counts = np.unique(
                packed[(cells == cell).repeat(lengths)], return_counts=True
            )
            _, doc_freqs = np.unique(
                distinct_per_text[(cells == cell).repeat(n_distinct)],
                return_counts=True,
            )
            key = {
                "before": hashes.take(distinct & _WORD_ID_MASK),
                "word": hashes.take(distinct >> 32),
            }
            columns = {
                **key,
                "cell": np.full(len(distinct), cell),
                "count": counts,
                "texts": doc_freqs,
            }
            batches.append(pa.record_batch(columns))
    return pa.concat_batches(batches)


class _FoldSubset(NamedTuple):
    """A subset of folds, with each class's ``cells`` and share of the bytes. A cell identifies a (fold, class) pair."""

    cells: list[list[int]]
    shares: list[float]

    @classmethod
    def of(cls, folds: Sequence[int], cell_bytes: Mapping[int, int]) -> _FoldSubset:
        cells = [
            [fold * len(CLASSES) + class_index for fold in folds]
            for class_index in range(len(CLASSES))
        ]
        sizes = [
            sum(cell_bytes.get(cell, 0) for cell in class_cells)
            for class_cells in cells
        ]
        return cls(cells, [size / max(sum(sizes), 1) for size in sizes])

    def per_class(self, metric: str) -> list[Column]:
        return [
            sum(F.col(f"{metric}_{cell}") for cell in class_cells)
            for class_cells in self.cells
        ]

    def evidence(self) -> Column:
        """Return the G statistic of an n-gram, or 0 if either class has no examples."""
        if not all(self.shares):
            return F.lit(0.0)
        doc_freqs = self.per_class("texts")
        terms = [
            freq * F.ln(F.try_divide(freq, sum(doc_freqs)) / share)
            for freq, share in zip(doc_freqs, self.shares)
        ]
        return 2 * sum(F.coalesce(term, F.lit(0.0)) for term in terms)


def _count_partition(
    examples: DataFrame,
    subsets: Mapping[str, _FoldSubset],
    g_threshold: float,
    partition_id: int,
    n_partitions: int,
) -> DataFrame:
    """Count one hash partition of the words and the bigrams ending in them.

    The result has one struct column per subset, holding the count fields of its :class:`NgramCounts` rows.
    """

    def count_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _count_slice(batch, partition_id, n_partitions)

    partial_counts = map_slices(
        examples,
        count_slice,
        "before long, word long, cell int, count long, texts long",
    )
    sums = [
        F.sum(F.when(F.col("cell") == cell, F.col(metric)).otherwise(0)).alias(
            f"{metric}_{cell}"
        )
        for cell in sorted(
            {
                cell
                for subset in subsets.values()
                for class_cells in subset.cells
                for cell in class_cells
            }
        )
        for metric in ("count", "texts")
    ]
    g_statistics = {label: subset.evidence() for label, subset in subsets.items()}
    ngrams = (
        partial_counts.groupBy("before", "word").agg(*sums).withColumns(g_statistics)
    )

    # A bigram adds to its second word's continuation count, and keeps its own row only if distinctive in some subset.
    is_distinctive = F.greatest(F.lit(0.0), *subsets) > g_threshold
    is_original_row = F.col("level") == F.col("before")
    both_levels = F.when(
        is_distinctive & (F.col("before") != _NO_WORD),
        F.array(F.lit(_NO_WORD), "before"),
    )
    exploded = ngrams.withColumn(
        "level", F.explode(both_levels.otherwise(F.array(F.lit(_NO_WORD))))
    )

    def aggregate_subset(label: str) -> Column:
        fields = [
            F.max(
                F.when(is_original_row & (F.col(label) > g_threshold), F.col(label))
            ).alias("evidence")
        ]
        for name, count in zip(CLASSES, subsets[label].per_class("count")):
            fields.append(
                F.sum(F.when(is_original_row, count).otherwise(0)).alias(
                    f"{name}_count"
                )
            )
            fields.append(
                F.count_if(~is_original_row & (count > 0)).alias(f"{name}_contexts")
            )
        return F.struct(*fields).alias(label)

    return (
        exploded.groupBy("level", "word")
        .agg(*map(aggregate_subset, subsets))
        .withColumnRenamed("level", "before")
    )


def count_ngrams(
    examples: DataFrame, g_threshold: float, folds: int = 1, passes: int = 1
) -> list[NgramCounts]:
    """Return n-gram counts for all staged examples, followed by the counts with each fold held out if ``folds > 1``.

    Examples have a binary ``text`` and ``is_toxic``. Each is counted once, regardless of how many results include it.
    Each of the ``passes`` counts one partition of the words and then frees its shuffle files, which reduces disk usage
    without affecting the counts.
    """
    cell = assign_fold(folds) * len(CLASSES) + F.when(F.col("is_toxic"), 0).otherwise(1)
    cell_examples, subset_folds = examples.select(
        "text", cell.cast("int").alias("cell")
    ), {"whole": range(folds)}
    if folds > 1:
        subset_folds |= {
            f"without_{fold}": [other for other in range(folds) if other != fold]
            for fold in range(folds)
        }
    cell_bytes = dict(
        cell_examples.groupBy("cell").agg(F.sum(F.length("text"))).collect()
    )
    subsets = {
        label: _FoldSubset.of(fold_ids, cell_bytes)
        for label, fold_ids in subset_folds.items()
    }
    counts = union_by_name(
        stage(
            _count_partition(cell_examples, subsets, g_threshold, partition_id, passes)
        )
        for partition_id in range(passes)
    )
    is_included = (F.col("before") == _NO_WORD) & (
        sum(F.col(f"{name}_count") for name in CLASSES) > 0
    )
    is_included |= F.col("evidence").isNotNull()
    subset_counts = [
        counts.select("before", "word", f"{label}.*").filter(is_included)
        for label in subsets
    ]
    return [
        NgramCounts(df, subset.shares)
        for df, subset in zip(subset_counts, subsets.values())
    ]


def _stack_class_columns(table: pa.Table, metric: str) -> np.ndarray:
    return np.array([table[f"{name}_{metric}"].to_numpy() for name in CLASSES], float)


def _continuation_probabilities(
    unigrams: pa.Table, totals: np.ndarray, discount: float
) -> np.ndarray:
    """Normalize the interpolated unigram continuation counts. Each class reserves one discount for unseen words."""
    overall_total, distinctive_total, weighted_total = totals
    sizes = overall_total + discount
    contexts = _stack_class_columns(unigrams, "contexts")
    trust = unigrams["trust"].to_numpy()
    shares = sizes / sizes.sum()
    interpolated = trust * contexts + (1 - trust) * shares * contexts.sum(axis=0)
    fallback_mass = shares * (sizes.sum() - distinctive_total.sum())
    return np.hstack([interpolated, fallback_mass]) / (
        sizes + weighted_total - shares * weighted_total.sum()
    )


def _compute_totals(counts: DataFrame) -> np.ndarray:
    weights = 1, F.col("evidence").isNotNull().cast("int"), F.col("trust")
    sums = counts.select(
        *[
            F.sum(weight * F.col(f"{name}_contexts"))
            for weight in weights
            for name in CLASSES
        ]
    ).first()
    return np.array([total or 0 for total in sums], float).reshape(-1, len(CLASSES), 1)


def _compute_ngram_terms(
    distinctive: DataFrame, shares: Sequence[float], discount: float
) -> DataFrame:
    """Return the n-grams and their words, each with the maximum ``strength`` of any n-gram containing it.

    For a bigram, ``spent`` is its discounted count and ``blended`` is its interpolated count. For a word, both are
    summed over the bigrams that start with it.
    """
    part, trust = F.col("part"), F.col("trust")
    exploded = distinctive.withColumn(
        "part", F.explode(F.array_distinct(F.array("gram", "before", "word")))
    )
    is_bigram_or_context = (F.col("before") != _NO_WORD) & part.isin(
        F.col("gram"), F.col("before")
    )
    pooled_count = sum(F.col(f"{name}_count") for name in CLASSES) - discount
    aggregates = [F.max("strength").alias("strength")]
    for name, share in zip(CLASSES, shares):
        class_count = F.greatest(F.col(f"{name}_count") - discount, F.lit(0.0))
        for metric, value in {
            "spent": class_count,
            "blended": trust * class_count + (1 - trust) * share * pooled_count,
        }.items():
            aggregates.append(
                F.sum(F.when(is_bigram_or_context, value).otherwise(0.0)).alias(
                    f"{name}_{metric}"
                )
            )
    return exploded.groupBy("part").agg(*aggregates).withColumnRenamed("part", "gram")


def select_distinctive_ngrams(
    ngram_counts: NgramCounts, smoothing: SmoothingConfig
) -> DistinctiveNgrams:
    """Select the distinctive n-grams. The counts must have used ``smoothing.chance_evidence`` as their G threshold."""
    shares = ngram_counts.shares
    g_threshold = smoothing.chance_evidence
    counts = ngram_counts.rows.withColumns(
        {
            "gram": F.shiftleft("before", 1).bitwiseXOR(F.col("word")),
            "trust": F.coalesce(1 - g_threshold / F.col("evidence"), F.lit(0.0)),
        }
    )
    distinctive = counts.filter(F.col("evidence").isNotNull()).withColumn(
        "strength", F.ceil("evidence")
    )
    ngrams = stage(
        counts.drop("word", "evidence").join(
            _compute_ngram_terms(distinctive, shares, smoothing.discount), "gram"
        )
    )
    is_strong = F.col("strength") >= find_broadcast_threshold(
        distinctive, "strength", smoothing.max_expressions
    )
    strong, weak = (
        ngrams.filter(condition).drop("strength")
        for condition in (is_strong, ~is_strong)
    )
    return DistinctiveNgrams(
        strong.toArrow(), weak, _compute_totals(counts), smoothing.discount
    )


def fit_models(
    examples: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> DistinctiveNgrams:
    """Count n-grams in staged examples (with a binary ``text`` and ``is_toxic``) and return the distinctive ones."""
    return select_distinctive_ngrams(
        *count_ngrams(examples, smoothing.chance_evidence), smoothing
    )
