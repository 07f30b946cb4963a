"""Test the Jaccard similarity join and connected components against brute-force implementations."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fevercast.llm import jaccard_join
from fevercast.llm.components import connected_components
from fevercast.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    with_components,
)
from fevercast.llm.shingles import SimilarityConfig, count_overlap, overlap_upper_bound
from fevercast.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for low, high in edges:
        merged = components[low] | components[high]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def make_corpus():
    """Build exact duplicates, variants above and below the threshold, and a similarity chain with disjoint ends."""
    rng = random.Random(0)
    chain_words = generate_text(9, 260).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO ",
        "one two one",
        "É",
        "é",
    ]
    texts += [generate_text(1, 30_000), generate_text(1, 29_000)]
    for base_seed, n_words in enumerate([12, 40, 90, 200], start=20):
        texts += [
            replace_random_words(generate_text(base_seed, n_words), seed % 25, seed % 4)
            for seed in range(40)
        ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 7)]
    texts += [" ".join(rng.choices("abcde", k=rng.randint(1, 6))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, threshold", [(4, 0.85), (1, 0.6)])
def test_pairs_and_components_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_SALT", 8)
    texts = make_corpus()
    shingle_sets = [shingles(text, width) for text in texts]
    scores = {
        (a, b): Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b in combinations(range(len(texts)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
    }
    edges = {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }
    docs = documents(spark, texts)
    config = SimilarityConfig(width, threshold)

    components = find_connected_components(range(len(texts)), edges)
    assert_rows_equal(
        with_components(docs, config).drop("text"),
        [(n, len(shingle_sets[n]), components[n]) for n in components],
    )

    canonical_ids = [
        texts.index(text) if shingle_sets[doc_id] else doc_id
        for doc_id, text in enumerate(texts)
    ]
    pairs, members = find_similar_pairs(docs, config)
    assert_rows_equal(
        members,
        [
            (n, len(shingle_sets[n]), canonical_id)
            for n, canonical_id in enumerate(canonical_ids)
        ],
    )
    assert_rows_equal(
        pairs,
        [
            (a, b, score)
            for (a, b), score in edges.items()
            if canonical_ids[a] == a and canonical_ids[b] == b
        ],
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(23)]
    texts = [" ".join(words[:20]), " ".join(words), " ".join(words[4:])]
    components_df = with_components(documents(spark, texts), SimilarityConfig(4, 0.85))
    assert_rows_equal(components_df.drop("text"), [(0, 17, 0), (1, 20, 0), (2, 16, 2)])


def test_candidate_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    original_verified = jaccard_join.verified
    candidate_counts = []

    def verified_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verified(candidates, *args)

    monkeypatch.setattr(jaccard_join, "verified", verified_spy)
    template = generate_text(0, 120)
    components_df = with_components(
        documents(spark, [f"{template} page {i}" for i in range(1500)])
    )
    assert_rows_equal(components_df.groupBy("component_id").count(), [(0, 1500)])
    assert sum(candidate_counts) < 3000


def test_prefix_join_scales_linearly_with_variants_above_and_below_threshold(
    spark, monkeypatch
):
    original_visits = jaccard_join.component_visits
    row_counts = []

    def visits_spy(*args):
        row_counts.append(original_visits(*args).count())
        return original_visits(*args)

    def make_variant(seed):
        """Replace 13 template words for odd seeds, or one for even seeds, using a small vocabulary."""
        rng = random.Random(seed)
        words = generate_text(0, 200).split()
        for slot in range(7, 200, 15) if seed % 2 else [rng.randrange(200)]:
            words[slot] = f"slot{rng.randrange(12)}"
        return " ".join(words)

    monkeypatch.setattr(jaccard_join, "component_visits", visits_spy)
    for n_texts in (400, 2000):
        with_components(
            documents(spark, [make_variant(seed) for seed in range(n_texts)])
        )
        assert row_counts[-1] < 10 * n_texts


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(0, 200)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 1)),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
        (7, ""),
        (8, ""),
        (9, None),
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, rows)), [rows[1], *rows[4:]]
    )


@given(*[st.sets(st.integers(0, 40), min_size=1)] * 2)
def test_suffix_filter_never_underestimates_overlap(left, right):
    arrays = np.array(sorted(left)), np.array(sorted(right))
    assert (
        min(len(left), len(right))
        >= overlap_upper_bound(*arrays)
        >= count_overlap(*arrays)
        == len(left & right)
    )


def test_connected_components_on_path_star_and_sparse_graphs(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(20)] + [
        (leaf, 200) for leaf in range(100, 200)
    ] * 2
    edges += [tuple(sorted(rng.sample(range(300, 500), 2))) for _ in range(120)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(create_local_df(spark, edges, "low long, high long"))
    assert_rows_equal(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )
