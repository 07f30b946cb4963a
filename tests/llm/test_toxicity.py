"""Test that the class models are valid distributions and classify held-out texts. The insults are synthetic."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from fevercast.llm import toxicity
from fevercast.llm.kneser_ney import (
    ClassModels,
    SmoothingConfig,
    count_ngrams,
    fit_models,
    assign_fold,
    bigrams_to_ngrams,
    extract_bigrams,
)
from fevercast.llm.toxicity import (
    fit_isotonic_regression,
    score_toxicity,
    validation_error,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_labels_df,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal

# The last insult is toxic only as a bigram: non-toxic texts use the same words in reverse order.
INSULTS = ["Blorf!", "snarg", "go vanish"]
N_TEXTS, N_LABELLED = 900, 600


def is_toxic(doc_id):
    return doc_id % 5 == 0


def text_of(doc_id):
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randint(20, 120)).split()
    words.insert(
        rng.randrange(len(words)),
        INSULTS[doc_id % 3] if is_toxic(doc_id) else "vanish go" * (doc_id % 2),
    )
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [
            *map(text_of, range(N_TEXTS)),
            *EDGE_CASE_TEXTS,
            f"{generate_text(0, 50_000)}{' snarg' * 900}",
        ],
    )


def test_classifies_held_out_texts_by_unigrams_and_bigrams(spark, docs):
    labels = [(doc_id, int(is_toxic(doc_id))) for doc_id in range(N_LABELLED)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (-5, 1),
    ]
    scores = dict(
        score_toxicity(docs, make_labels_df(spark, "toxic", labels))
        .select("doc_id", "score")
        .collect()
    )
    assert all(
        (scores[doc_id] >= 0.7) == is_toxic(doc_id)
        for doc_id in range(N_LABELLED, N_TEXTS)
    )
    assert all(0 <= scores[N_TEXTS + i] < 0.1 for i in range(len(EDGE_CASE_TEXTS)))
    assert 0.7 <= scores[max(scores)] <= 1


@pytest.mark.parametrize("max_expressions", [100, 2])
def test_probabilities_sum_to_one_per_context_and_class(docs, max_expressions):
    examples = docs.select(
        F.col("text").cast("binary"), is_toxic(F.col("doc_id")).alias("is_toxic")
    ).dropna()
    top_ngrams, overflow_df, totals, discount = fit_models(
        examples, SmoothingConfig(max_expressions=max_expressions)
    )
    broadcast_models = ClassModels.of(top_ngrams, totals, discount)
    assert (
        len(broadcast_models.pairs) <= max_expressions
        and len(broadcast_models.words) <= 2 * max_expressions
    )
    all_ngrams = pa.concat_tables([top_ngrams, overflow_df.toArrow()])
    models = ClassModels.of(all_ngrams, totals, discount)
    contexts = all_ngrams["before"].to_numpy()
    for i, word in enumerate(models.words):
        discounted_mass = models.discounted[:, :-1][
            :, contexts[contexts != 0] == word
        ].sum(axis=1)
        assert discounted_mass + models.backoff_weights[:, i] == pytest.approx([1, 1])
    ratios = models.continuations[0] / models.continuations[1]
    is_distinctive = ~np.isclose(ratios, ratios[-1])
    assert models.continuations[:, is_distinctive].sum(axis=1) + models.continuations[
        :, -1
    ] == pytest.approx([1, 1])
    assert models.continuations.min() > 0 and models.backoff_weights.min() > 0


def test_out_of_fold_counts_match_separately_computed_counts(docs):
    examples = docs.select(
        F.col("text").cast("binary"), is_toxic(F.col("doc_id")).alias("is_toxic")
    ).dropna()
    full_counts, _, out_of_fold_counts, _ = count_ngrams(
        examples, 3.0, folds=3, passes=2
    )
    for actual, train_df in [
        (full_counts, examples),
        (out_of_fold_counts, examples.where(assign_fold(3) != 1)),
    ]:
        (expected,) = count_ngrams(train_df, 3.0)
        assert actual.shares == expected.shares
        assert_rows_equal(actual.rows, expected.rows)


@pytest.fixture(scope="module")
def known_labels(spark):
    return make_labels_df(
        spark,
        "toxic",
        [(doc_id, int(is_toxic(doc_id))) for doc_id in range(N_LABELLED)],
    )


@pytest.fixture(scope="module")
def broadcast_scores(docs, known_labels):
    return score_toxicity(docs, known_labels).drop("text").collect()


@pytest.mark.parametrize(
    "max_expressions, sizes",
    [
        (2, {"MAX_BROADCAST_LABELS": 0}),
        (0, {"SLICE_BYTES": 1000}),
        (2, {"SLICE_BYTES": 1, "_MAX_BITMAP_BYTES": 0}),
    ],
)
def test_scores_are_independent_of_broadcast_limit(
    docs, known_labels, broadcast_scores, monkeypatch, max_expressions, sizes
):
    for name, size in sizes.items():
        monkeypatch.setattr(toxicity, name, size)
    scored = score_toxicity(
        docs.union(docs), known_labels, SmoothingConfig(max_expressions=max_expressions)
    )
    assert_rows_equal(scored.drop("text"), broadcast_scores * 2)


def get_bigrams(text):
    return list(
        pairwise(["", *split_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), ""])
    )


def fit_reference_bigram_models(texts_by_class, smoothing=SmoothingConfig()):
    """Return a P(word | context) function for each class, computed directly from the model definition."""
    discount = smoothing.discount
    sizes = [len("".join(texts).encode()) for texts in texts_by_class]
    bigram_counts = [
        Counter(pair for text in texts for pair in get_bigrams(text))
        for texts in texts_by_class
    ]
    doc_ngrams = [
        [
            {*get_bigrams(text), *[word for _, word in get_bigrams(text)]}
            for text in texts
        ]
        for texts in texts_by_class
    ]
    doc_freqs = [
        Counter(ngram for ngrams in class_docs for ngram in ngrams)
        for class_docs in doc_ngrams
    ]
    weights = Counter()
    for ngram, total in (doc_freqs[0] + doc_freqs[1]).items():
        rates = [
            freqs[ngram] * sum(sizes) / size for freqs, size in zip(doc_freqs, sizes)
        ]
        g_statistic = 2 * sum(
            freqs[ngram] * math.log(rate / total)
            for freqs, rate in zip(doc_freqs, rates)
            if rate
        )
        if g_statistic > smoothing.chance_evidence:
            weights[ngram] = 1 - smoothing.chance_evidence / g_statistic
    pooled_bigrams = bigram_counts[0] + bigram_counts[1]
    pooled_continuations = Counter(
        word for counts in bigram_counts for _, word in counts
    )
    pooled_continuations[None] = 2 * discount

    def interpolate(ngram, class_count, pooled_count):
        return weights[ngram] * class_count + (1 - weights[ngram]) * pooled_count

    def fit_class_model(counts, size):
        continuations = Counter(word for _, word in counts)
        totals = Counter(context for context, _ in counts.elements())
        share = (continuations.total() + discount) / pooled_continuations.total()
        unigrams = Counter(
            {
                word: interpolate(word, continuations[word], share * count)
                for word, count in pooled_continuations.items()
            }
        )
        discounted = {
            pair: max(counts[pair] - discount, 0)
            for pair in pooled_bigrams
            if weights[pair]
        }
        smoothed = {
            pair: interpolate(
                pair,
                discounted[pair],
                size / sum(sizes) * (pooled_bigrams[pair] - discount),
            )
            for pair in discounted
        }
        unigram_total = unigrams.total()

        def probability(context, word):
            backoff_mass = max(totals[context], 1) - sum(
                count for pair, count in discounted.items() if pair[0] == context
            )
            normalizer = backoff_mass + sum(
                count for pair, count in smoothed.items() if pair[0] == context
            )
            return (
                smoothed.get((context, word), 0)
                + backoff_mass * unigrams.get(word, unigrams[None]) / unigram_total
            ) / normalizer

        return probability

    return map(fit_class_model, bigram_counts, sizes)


def test_log_ratios_match_reference_kneser_ney(broadcast_scores):
    p_toxic, p_non_toxic = fit_reference_bigram_models(
        [
            [text_of(n) for n in range(N_LABELLED) if is_toxic(n) == label]
            for label in (1, 0)
        ]
    )
    ratios = {row.doc_id: row.log_ratio for row in broadcast_scores}
    for doc_id in range(N_LABELLED - 30, N_LABELLED + 30):
        expected = [
            math.log(p_toxic(*pair) / p_non_toxic(*pair))
            for pair in get_bigrams(text_of(doc_id))
        ]
        assert ratios[doc_id] == pytest.approx(np.mean(expected))


def compute_word_ratios(spark, insults, words):
    """Return each word's log ratio after training on 100 toxic texts (with `insults` appended) and 400 non-toxic ones."""
    texts = [f"{generate_text(n, 30)} {insults.get(n, '')}" for n in range(500)]
    examples = documents(spark, texts).select(
        F.col("text").cast("binary"), (F.col("doc_id") < 100).alias("is_toxic")
    )
    top_ngrams, _, totals, discount = fit_models(examples)
    return ClassModels.of(top_ngrams, totals, discount).log_ratios(
        bigrams_to_ngrams(extract_bigrams(pa.array(words))[0])
    )[::2]


def test_log_ratio_increases_with_toxic_document_frequency(spark):
    doc_freqs = [1, 4, 5, 8, 20, 60]
    insults = dict(
        enumerate(f"blorf{count}" for count in doc_freqs for _ in range(count))
    )
    unseen_ratio, *ratios = compute_word_ratios(
        spark, insults, [f"blorf{count}" for count in (0, *doc_freqs)]
    )
    assert ratios[0] == pytest.approx(unseen_ratio) and (np.diff(ratios) > 0).all()
    assert ratios[1] < 1 < 4 < ratios[-1]


def test_distinguishes_words_with_32_bit_hash_collision(spark):
    word_by_hash = {}
    for word in map("w{}".format, range(10**6)):
        if (
            colliding_word := word_by_hash.setdefault(
                xxhash.xxh3_64_intdigest(word.encode()) >> 32, word
            )
        ) != word:
            break
    toxic_ratio, non_toxic_ratio = compute_word_ratios(
        spark, dict.fromkeys(range(100), word), [word, colliding_word]
    )
    assert toxic_ratio > 4 and abs(non_toxic_ratio) < 0.1


def test_overfitted_models_do_not_produce_confident_scores(spark):
    docs = documents(spark, [generate_text(doc_id, 40) for doc_id in range(400)])
    labels = make_labels_df(
        spark, "toxic", [(doc_id, int(is_toxic(doc_id))) for doc_id in range(400)]
    )
    scored = (
        score_toxicity(docs, labels, SmoothingConfig(chance_evidence=0.5))
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    ratios_by_class = scored.groupby(is_toxic(scored.doc_id)).log_ratio
    assert ratios_by_class.min()[True] > ratios_by_class.max()[False]
    assert scored.score[is_toxic(scored.doc_id)].mean() < 0.7


def test_validation_error_is_lower_for_config_that_detects_insults(docs, known_labels):
    configs = SmoothingConfig(), SmoothingConfig(chance_evidence=1e6)
    default_error, underfit_error = (
        validation_error(docs, known_labels, config, 2) for config in configs
    )
    assert default_error < 0.01 < 0.1 < underfit_error


@pytest.mark.parametrize(
    "known, level", [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_scores_equal_base_rate_for_single_class_or_empty_labels(spark, known, level):
    scored = score_toxicity(
        documents(spark, ["a b", "c d", "e"]), make_labels_df(spark, "toxic", known)
    )
    assert [row.score for row in scored.collect()] == pytest.approx(
        [level] * 3, abs=0.01
    )


def test_isotonic_regression_pools_adjacent_violators():
    assert fit_isotonic_regression(
        np.array([0, 3, 1, 0, 2]), np.array([1, 4, 2, 2, 2])
    ).tolist() == [0, 0.5, 0.5, 0.5, 1]
