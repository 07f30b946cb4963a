"""Test quality signals, exact binomial bounds and cutoff selection. The low-quality texts are synthetic."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from fevercast.llm import quality
from fevercast.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from fevercast.llm.quality import (
    RiskPolicy,
    QualityRule,
    drop_low_quality,
    evaluate_quality,
)
from fevercast.operators.frames import create_local_df
from tests.llm.corpus import documents, make_labels_df, generate_text
from tests.support import assert_rows_equal

SYMBOLS_ONLY = [QualityRule("n_symbols", "n_words", (0.5, 0.1))]


def binomial_tail(events, trials, rate):
    return sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )


def test_binomial_cdf_and_upper_bound_are_exact(spark):
    cases = create_local_df(
        spark, [(0, 10), (3, 100), (20, 900), (44, 900)], "k long, n long"
    )
    k, n = F.col("k"), F.col("n")
    results = cases.select(
        k, n, binomial_cdf(k, n, F.lit(0.05)), clopper_pearson_upper_bound(k, n, 0.01)
    )
    for events, trials, tail, bound in results.collect():
        assert tail == pytest.approx(binomial_tail(events, trials, 0.05), rel=1e-8)
        assert binomial_tail(events, trials, bound) == pytest.approx(0.01, rel=1e-6)


def test_signals_match_hand_computed_values(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        None,
        " \n\n\t",
        "a b c x a b c\x0bé🙂 #|",
        "x\n \nx\n \nx \nx",
        "a a a",
        " ".join(unique_words[:49]),
        " ".join(unique_words),
        " ".join(unique_words[:45] + unique_words[:15]),
        " ".join(unique_words[:44] + unique_words[:15]),
    ]
    quality_df = evaluate_quality(
        documents(spark, texts), make_labels_df(spark, "quality", [])
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    expected = [
        (0, 0, 0, 0, 0, 0, True, False),
        (1, 0, 0, 0, 0, 0, True, False),
        (2, 9, 11, 2, 0, 6, True, False),
        (3, 4, 4, 0, 2, 4, True, False),
        (4, 3, 3, 0, 0, 0, True, False),
        (5, 49, 137, 0, 0, 0, True, False),
        (6, 50, 140, 0, 0, 0, False, True),
        (7, 60, 160, 0, 0, 30, False, True),
        (8, 59, 157, 0, 0, 30, True, False),
    ]
    assert_rows_equal(quality_df.select(*columns), expected)


@pytest.fixture(scope="module")
def labelled(spark):
    """Build documents and labels from (stratum, symbols per 100 words, label, size) groups.

    Symbols are normal in code but indicate low quality in prose.
    """
    groups = [
        ("prose", 0, 1, 400),
        ("prose", 30, 0, 30),
        ("code", 0, 1, 180),
        ("code", 30, 1, 12),
        ("code", 30, 0, 60),
        ("code", 80, 0, 20),
        (None, 0, 1, 5),
        (None, 80, None, 5),
    ]
    rows = [group[:3] for group in groups for _ in range(group[3])]
    doc_rows = [
        (n, generate_text(n, 100) + "#" * symbols, lang, symbols)
        for n, (lang, symbols, _) in enumerate(rows)
    ]
    docs = create_local_df(
        spark, doc_rows, "doc_id long, text string, lang string, symbols int"
    )
    return docs, make_labels_df(
        spark, "quality", [(None, 0), *[(n, row[2]) for n, row in enumerate(rows)]]
    )


def test_stricter_cutoff_is_skipped_when_it_exceeds_false_rejection_limit(labelled):
    results = evaluate_quality(*labelled, RiskPolicy(rules=SYMBOLS_ONLY)).collect()
    assert {(row.lang, row.symbols) for row in results if not row.kept} == {
        ("prose", 30),
        ("code", 80),
        (None, 80),
    }
    bounds = {row.lang: row.false_rejection_bound for row in results}
    corrected_alpha = 0.05 / (3 * 4)
    expected = {
        "prose": 1 - corrected_alpha ** (1 / 400),
        "code": 1 - corrected_alpha ** (1 / 192),
        None: None,
    }
    assert bounds == pytest.approx(expected)


def test_small_stratum_uses_only_base_rules_without_pooled_fallback(labelled):
    filtered_df = drop_low_quality(
        *labelled, RiskPolicy(rules=SYMBOLS_ONLY, borrow_for_thin_strata=False)
    )
    assert_rows_equal(
        filtered_df.groupBy("lang").count(), [("prose", 400), ("code", 252), (None, 10)]
    )


@pytest.mark.parametrize("max_broadcast", [0, quality.MAX_BROADCAST_STRATA])
def test_cutoffs_for_all_rules_match_grid_search(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(quality, "MAX_BROADCAST_STRATA", max_broadcast)
    rng = np.random.default_rng(0)
    sizes = {"a": 900, "b": 700, "thin": 60}
    strata = np.repeat(list(sizes), list(sizes.values()))
    is_good = rng.random(len(strata)) < 0.8
    scales = np.where(is_good, 1, 5) * np.where(strata == "b", 1.7, 1)
    counts = (
        rng.exponential([3, 4, 4, 60], (len(strata), 4)) * scales[:, None]
        + [0, 0, 0, 500]
    ).astype(int)
    rule_candidates = [
        list(enumerate((math.inf, *rule.candidates))) for rule in quality.QUALITY_RULES
    ]
    grid = [tuple(zip(*combination)) for combination in product(*rule_candidates)]

    def find_best_cutoffs(mask):
        n_good = int(is_good[mask].sum())
        alpha = 0.05 / len(grid) / (len(sizes) + 1)
        feasible = []
        allowed_rejections = [
            k for k in range(n_good // 20) if binomial_tail(k, n_good, 0.05) <= alpha
        ]
        for levels, cutoffs in grid:
            is_kept = (counts / 100 <= cutoffs).all(axis=1)
            if (mask & is_good & ~is_kept).sum() in allowed_rejections:
                feasible.append(
                    ((mask & (is_kept != is_good)).sum(), sum(levels), cutoffs)
                )
        return min(feasible)[-1] if feasible else None

    best_cutoffs = {
        name: find_best_cutoffs(strata == name) or find_best_cutoffs(strata == strata)
        for name in sizes
    }
    assert best_cutoffs["a"] != best_cutoffs["b"] and math.inf not in best_cutoffs["a"]
    rows = [
        (n, n, str(name), 100, 100, False, *doc_counts)
        for n, (name, doc_counts) in enumerate(zip(strata, counts.tolist()))
    ]
    ddl = "rank long, variant long, stratum string, n_words long, n_lines long, base_failed boolean"
    signals = create_local_df(
        spark,
        rows,
        ddl + "".join(f", {rule.numerator} long" for rule in quality.QUALITY_RULES),
    )
    cutoffs = quality.select_cutoffs(
        signals, make_labels_df(spark, "quality", enumerate(map(int, is_good)))
    )
    expected = (counts / 100 <= [best_cutoffs[name] for name in strata]).all(axis=1)
    assert_rows_equal(
        quality.apply_cutoffs(signals, cutoffs).select("rank", "kept"),
        enumerate(expected.tolist()),
    )


def test_risk_policy_rejects_invalid_arguments():
    for kwargs in (
        {"max_false_rejection": 0},
        {"confidence": 1},
        {"rules": [QualityRule("n_symbols", "n_words", (1, 2))]},
    ):
        with pytest.raises(ValueError):
            RiskPolicy(**kwargs)
