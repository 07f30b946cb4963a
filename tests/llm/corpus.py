"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fevercast.operators.frames import create_local_df

SYLLABLES = ["ka", "to", "mi", "ra", "su", "ne", "lo", "vi", "ßa", "é", "th", "ing"]
FRAGMENTS = [
    *"aeinst'.,!?:; \n\x0b1éΣ\u0301\u00a0語-=",
    "'s",
    "'ll",
    "the",
    "Ing",
    "<|endoftext|>",
    "    ",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "It's <|endoftext|> <s>, isn't it?! <|ENDOFTEXT|>'ll</s>",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ﬁ cafe\u0301. \u0301a क़. \x00\x1f",
    "no\u00a0break\u2028line\x85next\u3000日本語のテキスト、🙂👍🏽 \U0010ffff ▁▁ ▁x",
    "12,345.67 ###  a|b   <c>\r\n\r\n" + " " * 70 + "end ",
    "a" * 700,
    "ab " * 400,
]


def generate_text(seed, n_words):
    """Generate random words, so that texts share a passage only when a test introduces one."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_fuzz_texts(n_texts):
    """Generate short random combinations of :data:`FRAGMENTS` to cover tokenizer boundary cases."""
    return [
        "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 60))
        for seed in range(n_texts)
    ]


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with up to ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(SYLLABLES)
    return " ".join(words)


def documents(spark, texts, n_partitions=3):
    """Create a documents DataFrame from (id, text) pairs, or from plain texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(docs):
    """Add columns whose names collide with the operators' output and temporary columns. Each holds its own name."""
    names = """
        rank variant _key _found _fields _rank _variant _salt _outline _rare _spans start end key value row head word
        position count size node block check stratum kept score verdict rule host n_words n_tokens n_lines n_bytes
        n_spans removed_spans kept_bytes component component_id contaminated token_ids decoded quality toxic a.b"""
    return docs.withColumns({name: F.lit(name) for name in names.split()})


def make_labels_df(spark, label_col, rows):
    """Create a labels DataFrame from (id, value) pairs."""
    return create_local_df(spark, rows, f"doc_id long, {label_col} int")


def split_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    """Split ``text`` into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def read_stored_rows(data_dir, name):
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(sql, data_dir):
    """Run ``sql`` in DuckDB against the corpus tables in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql).to_arrow_table()
