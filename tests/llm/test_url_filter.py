"""Tests for URL rules, character n-gram models and threshold calibration. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import mean

import pytest

from fevercast.llm.queries import URL_RULES
from fevercast.llm.url_filter import (
    UrlModelSettings,
    UrlRule,
    calibrate_threshold,
    fit_models,
    classify_urls,
    score_urls,
)
from fevercast.operators.frames import create_local_df
from tests.support import assert_rows_equal


def make_pages_df(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id long, url string")


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://com/de/\n://a.org/": ("com", "/de/\n://a.org/", "com/de/", "block"),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://É.org:80/": ("É.org:80", "/", None, None),
        "example.org/es/": ("", "", None, None),
        "http://a.com/fr/"
        + "x" * 50_000: ("a.com", "/fr/" + "x" * 50_000, "com/fr/", "allow"),
        None: ("", "", None, None),
    }
    classified_rows = classify_urls(make_pages_df(spark, cases), URL_RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.rule and row.verdict)
        for row in classified_rows
    } == cases
    assert all(
        row.verdict in ("allow", "block") and math.isfinite(row.score)
        for row in classified_rows
    )


def build_reference_scorer(urls_by_verdict, max_order):
    """Build a pure-Python reference scorer from the training URLs for each verdict."""

    def extract_ngrams(url):
        padded = "\x02" * max_order + url + "\x03"
        positions = range(max_order, len(padded))
        return [
            (padded[i], [padded[i - order : i] for order in range(max_order + 1)])
            for i in positions
        ]

    counts = {verdict: defaultdict(Counter) for verdict in urls_by_verdict}
    for verdict, urls in urls_by_verdict.items():
        for character, contexts in (
            ngram for url in urls for ngram in extract_ngrams(url)
        ):
            for context in contexts:
                counts[verdict][context][character] += 1

    def probability(verdict, character, contexts):
        prob = 1 / 256
        for context in contexts:
            class_counts, pooled = (
                counts[verdict][context],
                counts["allow"][context] + counts["block"][context],
            )
            if frequent := Counter(
                {char: count for char, count in pooled.items() if count >= 2}
            ):
                smoothed = Counter(
                    {
                        char: class_counts[char]
                        + 4 * len(frequent) * n / frequent.total()
                        for char, n in frequent.items()
                    }
                )
                weight = frequent.total() / (pooled.total() + len(pooled))
                prob = (
                    weight * smoothed[character] / smoothed.total()
                    + (1 - weight) * prob
                )
        return prob

    return lambda url: mean(
        math.log(probability("allow", *ngram) / probability("block", *ngram))
        for ngram in extract_ngrams(url)
    )


def test_scores_match_witten_bell_reference(spark):
    urls_by_verdict = {
        "allow": ["abab", "abc", "b", "cab"],
        "block": ["ccab", "cc", "é", "acc"],
    }
    score = build_reference_scorer(urls_by_verdict, max_order=2)
    rows = [(url, verdict) for verdict, urls in urls_by_verdict.items() for url in urls]
    models = fit_models(
        create_local_df(spark, rows, "url string, verdict string"),
        UrlModelSettings(max_order=2),
    )
    urls = ["abab", "ccc", "", "z🙂é"]
    assert_rows_equal(
        score_urls(make_pages_df(spark, urls), models, ["page_id"]),
        [(n, score(url)) for n, url in enumerate(urls)],
    )


@pytest.mark.parametrize("max_strings", [0, 100])
def test_broadcast_limit_does_not_change_scores(spark, max_strings):
    rng = random.Random(0)
    hosts = {
        "".join(rng.choices("abcdefghé", k=7)): verdict
        for verdict in ("allow", "block")
        for _ in range(15)
    }
    rows = [
        (f"http://{host}.test/{page}", verdict)
        for host, verdict in hosts.items()
        for page in range(3)
    ]
    train_df = create_local_df(spark, rows, "url string, verdict string")
    default_models = fit_models(train_df)
    capped_models = fit_models(train_df, UrlModelSettings(max_strings=max_strings))
    urls_df = make_pages_df(
        spark, [*(f"http://{host}.example/1" for host in hosts), "z🙂é", "", None]
    )
    assert_rows_equal(
        score_urls(urls_df, capped_models, ["page_id"]),
        score_urls(urls_df, default_models, ["page_id"]),
    )
    assert capped_models.grams.count() == default_models.grams.count() > max_strings
    assert all(
        df.filter("is_frequent").count() <= max_strings
        for df in (capped_models.grams, capped_models.contexts)
    )


def test_threshold_respects_max_false_block_rate(spark):
    rows = [
        (-3.0, "block"),
        (-2.0, "allow"),
        *[(-1.0, "block")] * 4,
        *[(1.0, "allow")] * 9,
    ]
    holdout_df = create_local_df(spark, rows, "score double, verdict string")
    assert calibrate_threshold(holdout_df, 0.05) == pytest.approx(-2.5, abs=0.01)
    assert calibrate_threshold(holdout_df, 0.1) == pytest.approx(0, abs=0.01)
    assert calibrate_threshold(holdout_df.filter("verdict = 'block'"), 0.1) is None


def test_models_generalize_to_hosts_without_rules(spark):
    rng = random.Random(0)
    topics = {
        "allow": ["news", "science", "garden", "recipes"],
        "block": ["casino", "pills", "jackpot", "xxx"],
    }

    def make_url(domain, verdict):
        return f"http://{rng.choice(topics[verdict])}.{domain}/{'-'.join(rng.choices(topics[verdict], k=4))}"

    matched_urls = [
        make_url(f"{verdict}.test", verdict) for verdict in topics for _ in range(300)
    ]
    unmatched_urls = {
        make_url("other.test", verdict): verdict
        for verdict in topics
        for _ in range(50)
    }
    rules = [UrlRule(verdict, f"{verdict}.test/") for verdict in topics]
    classified_df = classify_urls(
        make_pages_df(spark, [*matched_urls, *unmatched_urls]), rules
    ).filter("rule IS NULL")
    assert dict(classified_df.select("url", "verdict").collect()) == unmatched_urls


def test_unseen_domain_alone_does_not_block_and_verdicts_match_brute_force(spark):
    rng = random.Random(1)

    def make_urls(domain, section, num_hosts):
        hosts = [
            "".join(rng.choices("abcdefgh", k=6)) + f".{domain}"
            for _ in range(num_hosts)
        ]
        return [
            f"http://{host}/{section}/{rng.randrange(999)}"
            for host in hosts
            for _ in range(4)
        ]

    labeled = {
        "allow": set(make_urls("com", "fr", 400)),
        "block": set(make_urls("com", "de", 40)),
    }
    unlabeled = make_urls("zzq.net", "fr", 30) + make_urls("zzq.net", "de", 30)
    classified_df = classify_urls(
        make_pages_df(spark, [*labeled["allow"], *labeled["block"], *unlabeled]),
        URL_RULES,
    )
    holdout = {
        row.url for row in classified_df.filter("pmod(xxhash64(host), 5) = 0").collect()
    }
    score = build_reference_scorer(
        {verdict: urls - holdout for verdict, urls in labeled.items()}, max_order=5
    )
    buckets = {
        verdict: [math.floor(200 * score(url)) for url in urls & holdout]
        for verdict, urls in labeled.items()
    }
    candidates = []
    for bucket, next_bucket in pairwise(sorted({*buckets["allow"], *buckets["block"]})):
        fpr, tpr = (
            mean(other <= bucket for other in buckets[verdict])
            for verdict in ("allow", "block")
        )
        candidates += [(fpr - tpr, (bucket + 1 + next_bucket) / 400)] * (fpr <= 0.01)
    blocked = [url for url in unlabeled if score(url) < min(candidates)[1]]
    assert all("/de/" in url for url in blocked) and len(blocked) > len(unlabeled) / 3
    expected = [(url, "block" if url in blocked else "allow") for url in unlabeled]
    assert_rows_equal(
        classified_df.filter("rule IS NULL").select("url", "verdict"), expected
    )
