"""Test benchmark overlap detection against a brute-force reference. All benchmark items are synthetic."""

import random

import pytest

from fevercast.llm import decontamination
from fevercast.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from fevercast.operators.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import assert_rows_equal

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RNG = random.Random(0)
QUESTION = generate_text(1, 30).split()
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:20])),
    (10, "Short, ITEM!"),
    (None, "nameless item"),
    (3, None),
    (4, "?!"),
    (5, "ab " * 25),
    *[
        (item_id, " ".join(RNG.choices("pq", k=RNG.randint(7, 14))))
        for item_id in range(20, 40)
    ],
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "-".join(QUESTION),
    " ".join(QUESTION[:9]),
    " ".join(QUESTION[9:18]),
    f"{generate_text(2, 3000)} {' '.join(QUESTION[6:16])} and short_item short item",
    "short items",
    "A Nameless Item.",
    *[" ".join(RNG.choices("pq", k=RNG.randint(1, 60))) for _ in range(40)],
]


def find_matching_spans():
    """Yield (doc_id, start, item_id, item_start, length, window size) for each span shared by a document and an item."""
    items = [
        (None if item_id is None else str(item_id), split_words(item, WORD_PATTERN))
        for item_id, item in BENCHMARK_ITEMS
    ]
    for doc_id, text in enumerate(TEXTS):
        words = [*split_words(text, WORD_PATTERN), None]
        for item_id, item_words in items:
            for start, item_start in [
                (i, j)
                for i, w in enumerate(words)
                for j, v in enumerate(item_words)
                if w == v
            ]:
                length = 1
                while (
                    item_start + length < len(item_words)
                    and words[start + length] == item_words[item_start + length]
                ):
                    length += 1
                yield doc_id, start, item_id, item_start, length, min(
                    len(item_words), 10
                )


@pytest.fixture(
    params=[300, decontamination.BENCHMARK_BLOCK_BYTES], ids=["in blocks", "at once"]
)
def inputs(request, spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 1000)
    benchmark_df = create_local_df(
        spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1], "item_id long, text string"
    )
    return {
        "docs": documents(spark, TEXTS),
        "benchmark": benchmark_df,
        "block_bytes": request.param,
    }


def test_per_document_contamination_matches_brute_force(inputs):
    spans, expected = list(find_matching_spans()), []
    for doc_id, text in enumerate(TEXTS):
        doc_spans = [span[1:] for span in spans if span[0] == doc_id]
        windows = [
            (start, item_id, width)
            for start, item_id, _, length, width in doc_spans
            if length >= width
        ]
        hit_positions = {
            start + offset for start, _, width in windows for offset in range(width)
        }
        item_ids = sorted({item_id for _, item_id, _ in windows} - {None})
        best_span = min(
            doc_spans,
            key=lambda span: (-span[3], span[0], span[1] is None, span[1] or ""),
            default=None,
        )
        longest_match = best_span and {
            "n_words": best_span[3],
            "start": best_span[0],
            "item_id": best_span[1],
        }
        expected.append(
            (
                doc_id,
                len(split_words(text, WORD_PATTERN)),
                len(hit_positions),
                item_ids,
                longest_match,
                bool(hit_positions),
            )
        )
    assert_rows_equal(find_contamination(**inputs).drop("text"), expected)
    assert_rows_equal(
        drop_contaminated(**inputs),
        [(row[0], TEXTS[row[0]]) for row in expected if not row[-1]],
    )


def test_finds_longest_match_per_item_across_shards(inputs):
    best_by_item = {}
    for doc_id, start, item_id, item_start, length, _ in find_matching_spans():
        best_by_item[item_id] = min(
            best_by_item.get(item_id, (0,)), (-length, doc_id, start, item_start)
        )
    expected = [
        (item_id, -length, item_start, doc_id, start)
        for item_id, (length, doc_id, start, item_start) in best_by_item.items()
    ]
    assert_rows_equal(find_longest_matches(**inputs), expected)


def test_empty_benchmark_drops_no_documents(spark):
    benchmark_df = create_local_df(spark, [], "item_id long, text string")
    assert drop_contaminated(documents(spark, TEXTS), benchmark_df).count() == len(
        TEXTS
    )
