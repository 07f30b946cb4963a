"""Score documents for toxicity by comparing class-conditional Kneser-Ney models.

The models are trained on all labelled texts. Their per-word likelihood ratio is calibrated to a probability by isotonic
regression, fitted on out-of-fold ratios: each labelled text is scored by models trained on the other folds.

A document's score depends only on its text, and a text without words scores 0. Null labels and labels without a
document are ignored, duplicate texts count once, and a text with conflicting labels counts as toxic. If a class is
missing from the labels, all texts score roughly the toxic base rate, or 0 if there are no labels. Very long texts are
scored whole, using memory proportional to their length.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fevercast.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    flatten_bytes,
    map_slices,
    lengths_to_offsets,
    cache_per_worker,
    lookup_indices,
)
from fevercast.llm.documents import (
    KEY_COLUMNS,
    KEY_DDL,
    key_columns,
    text_bytes,
    join_by_document_key,
)
from fevercast.llm.kneser_ney import (
    ClassModels,
    NgramCounts,
    DistinctiveNgrams,
    SmoothingConfig,
    count_ngrams,
    assign_fold,
    bigrams_to_ngrams,
    select_distinctive_ngrams,
    extract_bigrams,
)
from fevercast.llm.staging import stage, stage_result
from fevercast.operators.frames import union_by_name

MAX_BROADCAST_LABELS = 2_000_000
# Ratios are calibrated on a grid that is linear within one grid unit of 0, and logarithmic beyond it.
_GRID_UNIT = 1e-3
_GRID_STEPS = 16
_GRID_LIMIT = 160
# Weight of the uncalibrated ratio in the score, which preserves the ranking of texts within a calibration bin.
_TIE_BREAK = 0.01
# A denser bitmap sends more false positives through the join, but does not change the result.
_BITMAP_BYTES_PER_GRAM = 32
_MAX_BITMAP_BYTES = 16 << 20
_PARTIAL_DDL = f"{KEY_DDL}, length long, total double, pending binary"
_PARTIAL_ROW_BYTES = 40


def _labels_by_rank(labels: DataFrame) -> DataFrame:
    grouped = labels.dropna(subset=["doc_id", "toxic"]).groupBy(
        F.col("doc_id").cast("long").alias("rank")
    )
    doc_labels = stage(
        grouped.agg(F.max(F.col("toxic").cast("int") == 1).alias("is_toxic"))
    )
    return (
        F.broadcast(doc_labels)
        if doc_labels.count() <= MAX_BROADCAST_LABELS
        else doc_labels
    )


def _build_bitmap(weak_ngrams: DataFrame, n_ngrams: int) -> np.ndarray:
    """Build an approximate membership bitmap, setting the bit for each ``gram`` modulo the number of usable bits."""
    n_cells = min(n_ngrams * _BITMAP_BYTES_PER_GRAM, _MAX_BITMAP_BYTES) // 8 + 1
    bits = weak_ngrams.select(
        F.pmod("gram", F.lit(64 * n_cells - 1)).cast("int").alias("bit")
    )
    cells = (
        bits.groupBy(F.shiftright("bit", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")))
        .toArrow()
    )
    bitmap = np.zeros(n_cells, np.int64)
    bitmap[cells[0].to_numpy()] = cells[1].to_numpy()
    return bitmap


def _may_be_weak(ngrams: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    bits = ngrams % (64 * len(bitmap) - 1)
    return (bitmap.take(bits >> 6) >> (bits & 63) & 1).astype(bool)


def _unpack_pending_grams(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of all pending bigrams, and the start offset of each row."""
    data, offsets = flatten_bytes(rows["pending"])
    return bigrams_to_ngrams(data.view(np.int64).reshape(-1, 2)), offsets[:-1] // 16


def _distinct_grams(ngrams: np.ndarray) -> np.ndarray:
    return pa.array(ngrams.ravel()).unique().to_numpy()


def _add_pending_to_totals(
    sums: DataFrame, distinctive_ngrams: DistinctiveNgrams, bitmap: Broadcast
) -> DataFrame:
    """Add pending bigram scores to each ``total``. Each document block looks up a candidate weak n-gram only once."""
    strong_ngrams, weak_ngrams, totals, discount = distinctive_ngrams
    strong_broadcast = sums.sparkSession.sparkContext.broadcast(strong_ngrams)

    def build_lookup_keys(rows: pa.Table) -> pa.Table:
        ngrams = _distinct_grams(_unpack_pending_grams(rows)[0])
        ngrams = ngrams[_may_be_weak(ngrams, bitmap.value)]
        return pa.table(
            {"block": pa.repeat(rows["block"][0], len(ngrams)), "gram": ngrams}
        )

    def score_pending(rows: pa.Table, weak_matches: pa.Table) -> pa.Table:
        ngrams, starts = _unpack_pending_grams(rows)
        strong_matches = strong_broadcast.value.filter(
            lookup_indices(strong_broadcast.value["gram"], _distinct_grams(ngrams)) >= 0
        )
        matches = pa.concat_tables(
            [
                strong_matches,
                weak_matches.select(strong_matches.column_names).cast(
                    strong_matches.schema
                ),
            ]
        )
        pending_sums = np.add.reduceat(
            ClassModels.of(matches, totals, discount).log_ratios(ngrams), starts
        )
        return rows.select([*KEY_COLUMNS, "length"]).append_column(
            "total", pa.array(rows["total"].to_numpy() + pending_sums)
        )

    is_complete = F.length("pending") == 0
    pending = sums.filter(~is_complete)
    n_bytes = (
        pending.select(F.sum(F.length("pending") + _PARTIAL_ROW_BYTES)).first()[0] or 0
    )
    blocks = pending.withColumn(
        "block", F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(n_bytes // SLICE_BYTES + 1))
    ).groupBy("block")
    weak_matches = (
        blocks.applyInArrow(build_lookup_keys, "block long, gram long")
        .join(weak_ngrams, "gram")
        .groupBy("block")
    )
    completed = blocks.cogroup(weak_matches).applyInArrow(
        score_pending, f"{KEY_DDL}, length long, total double"
    )
    return sums.filter(is_complete).drop("pending").unionByName(completed)


def log_ratios(docs: DataFrame, distinctive_ngrams: DistinctiveNgrams) -> DataFrame:
    """Compute the per-word log-likelihood ratio (toxic vs. non-toxic) by document key. Null for texts without words.

    Bigrams known to need only the broadcast n-grams are scored map-side. The remaining bigrams are deferred to a join.
    """
    spark, (strong_ngrams, weak_ngrams, totals, discount) = (
        docs.sparkSession,
        distinctive_ngrams,
    )
    get_models = cache_per_worker(
        spark, ClassModels, *ClassModels.of(strong_ngrams, totals, discount)
    )
    n_weak = weak_ngrams.count()
    bitmap = (
        spark.sparkContext.broadcast(_build_bitmap(weak_ngrams, n_weak))
        if n_weak
        else None
    )

    def score_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        bigrams, lengths = extract_bigrams(rows["text"])
        ngrams = bigrams_to_ngrams(bigrams)
        offsets = lengths_to_offsets(lengths)
        is_pending = (
            _may_be_weak(ngrams, bitmap.value).any(axis=0)
            if n_weak
            else np.zeros(len(bigrams), bool)
        )
        total = np.add.reduceat(
            np.where(is_pending, 0, get_models().log_ratios(ngrams)), offsets[:-1]
        )
        pending = to_binary_array(
            2 * lengths_to_offsets(is_pending)[offsets], bigrams[is_pending]
        )
        key = {name: rows[name] for name in KEY_COLUMNS}
        return pa.record_batch(
            {**key, "length": lengths, "total": total, "pending": pending}
        )

    texts = docs.select(*key_columns(), text_bytes().alias("text"))
    sums = map_slices(texts, score_batch, _PARTIAL_DDL).dropDuplicates(
        list(KEY_COLUMNS)
    )
    if n_weak:
        sums = _add_pending_to_totals(stage(sums), distinctive_ngrams, bitmap)
    return sums.select(
        *KEY_COLUMNS,
        F.when(F.col("length") > 1, F.col("total") / F.col("length")).alias(
            "log_ratio"
        ),
    )


def _grid_index(ratio: Column) -> Column:
    step = F.round(F.asinh(ratio / _GRID_UNIT) * _GRID_STEPS).cast("int")
    return (
        F.greatest(F.least(step, F.lit(_GRID_LIMIT)), F.lit(-_GRID_LIMIT)) + _GRID_LIMIT
    )


def fit_isotonic_regression(events: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Fit non-decreasing rates to the observed rates using the pool adjacent violators algorithm (PAVA)."""
    pools = []
    for pool in np.column_stack([events, trials, np.ones_like(trials)]):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.array(
        [events / trials for events, trials, n_bins in pools for _ in range(n_bins)]
    )


def _fit_calibration_curve(examples: DataFrame) -> list[float]:
    """Estimate the probability of toxicity for each grid bin from rows with ``log_ratio`` and ``is_toxic``."""
    bins = examples.dropna(subset="log_ratio").groupBy(_grid_index(F.col("log_ratio")))
    histogram = sorted(bins.agg(F.count_if("is_toxic"), F.count("*")).collect()) or [
        (0, 0, 1)
    ]
    bin_indices, n_toxic, n_texts = np.array(histogram).T
    return np.interp(
        np.arange(2 * _GRID_LIMIT + 1),
        bin_indices,
        fit_isotonic_regression(n_toxic, n_texts),
    ).tolist()


def _log_ratios_from_counts(
    texts: DataFrame, counts: NgramCounts, smoothing: SmoothingConfig
) -> DataFrame:
    return log_ratios(texts, select_distinctive_ngrams(counts, smoothing))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    smoothing: SmoothingConfig = SmoothingConfig(),
    folds: int = 2,
) -> DataFrame:
    """Add ``log_ratio`` and a ``score`` from 0 to 1, trained on ``labels`` with ``doc_id`` and ``toxic`` (1 or 0).

    N-grams are counted once for both the final and the per-fold models. The count rows get wider as ``folds`` grows.
    """
    if folds < 2:
        raise ValueError("The calibration needs at least two folds")
    spark = docs.sparkSession
    fold = assign_fold(folds)

    def compute_scores() -> DataFrame:
        doc_labels = _labels_by_rank(labels)
        ratio = F.col("log_ratio")
        labelled = docs.select(*key_columns(), text_bytes().alias("text")).join(
            doc_labels, "rank"
        )
        dedup_aggs = F.max("is_toxic").alias("is_toxic"), F.max_by(
            "rank", "is_toxic"
        ).alias("doc_id")
        examples = stage(labelled.groupBy("text").agg(*dedup_aggs))
        full_counts, *train_counts = count_ngrams(
            examples, smoothing.chance_evidence, folds, passes=2
        )
        fold_scorers = [
            partial(
                _log_ratios_from_counts,
                examples.filter(fold == n),
                train_counts[n],
                smoothing,
            )
            for n in range(folds)
        ]
        probabilities = _fit_calibration_curve(
            union_by_name(stage_result(spark, scorer) for scorer in fold_scorers).join(
                doc_labels, "rank"
            )
        )
        ratios = _log_ratios_from_counts(docs, full_counts, smoothing)
        calibrated = (1 - _TIE_BREAK) * F.lit(probabilities)[
            _grid_index(ratio)
        ] + _TIE_BREAK / (1 + F.exp(-ratio))
        return ratios.withColumn("score", F.coalesce(calibrated, F.lit(0.0)))

    return join_by_document_key(docs, stage_result(spark, compute_scores))


def validation_error(
    docs: DataFrame, labels: DataFrame, smoothing: SmoothingConfig, folds: int = 3
) -> float | None:
    """Return the cross-validated mean squared error of the labelled texts' scores.

    Use this on the training labels to tune hyperparameters, so that held-out test labels do not affect model selection.
    """
    joined = docs.select("doc_id", "text").join(
        labels.select("doc_id", "toxic").dropna(), "doc_id"
    )
    labelled = stage(joined)
    fold = F.pmod(F.xxhash64("text"), F.lit(folds))
    scored = [
        score_toxicity(labelled, labelled.filter(fold != n), smoothing).filter(
            fold == n
        )
        for n in range(folds)
    ]
    return (
        union_by_name(scored)
        .select(F.avg((F.col("score") - F.col("toxic").cast("int")) ** 2))
        .first()[0]
    )
