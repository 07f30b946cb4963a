"""BPE encoding using a lookup table of distinct words, and decoding using a join with the vocabulary.

Spark splits the texts into words and counts them, and each distinct word is encoded once. Token ids are joined back to
word positions in two ways. A bounded set of short, frequent words is broadcast. Only the remaining word occurrences go
through a shuffle join, with hot keys salted, and their token ids then replace placeholders. This avoids data skew.

The two broadcast joins (frequent words to ids, and ids to pieces) operate on whole Arrow lists within each task.
Exploding to one row per token would require sorting or regrouping by document, which costs far more than the join.

Results match the ``tokenizers`` library with no added special tokens, truncation or padding. Special token strings that
appear in a text are encoded as those tokens. The tokenizer must discard whitespace between words.
Very long texts are encoded in full, using time and memory proportional to their length.
"""

from __future__ import annotations

import os
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fevercast.llm.batches import (
    BATCH_BYTES,
    to_binary_array,
    flatten_bytes,
    configure_batch_size,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    lookup_indices,
    ranges,
    make_sliced_udf,
)
from fevercast.llm.documents import (
    KEY_COLUMNS,
    unused_column_name,
    key_columns,
    sanitize_utf8,
    with_struct_fields,
)
from fevercast.llm.skew import find_broadcast_threshold
from fevercast.llm.staging import stage, stage_result
from fevercast.operators.keys import SALT_BUCKETS

# Tokens never span these separators. During encoding, the tokenizer also splits on punctuation and other whitespace.
WORD_SEPARATOR = "[ \n]"
MAX_BROADCAST_WORDS = 500_000
MAX_BROADCAST_WORD_BYTES = 40
MAX_SALTED_WORDS = 1000
MIN_SALTED_COUNT = 100_000
_PROBE_TEXT = " It's  a café, isn't it?!\n\tOK.\x0b12:30 x;y "
_IDS_TYPE = pa.list_(pa.int32())
_GAP_ID = 0
# Unpacking word ids and tokenizing words both need many times the input size in memory.
_DENSE_SLICE_BYTES = 256 << 10


def load_tokenizer(tokenizer_file: str | os.PathLike) -> Tokenizer:
    """Load a tokenizer and validate that it encodes words independently and decodes to space-separated pieces."""
    tokenizer = Tokenizer.from_file(os.fspath(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probes = [_PROBE_TEXT, *re.split(WORD_SEPARATOR, _PROBE_TEXT)]
    full_encoding, *word_encodings = [
        tokenizer.encode(text, add_special_tokens=False) for text in probes
    ]
    if tokenizer.decoder is not None or full_encoding.ids != [
        token_id for enc in word_encodings for token_id in enc.ids
    ]:
        raise ValueError(
            "The tokenizer must split at white space, drop it and have no decoder"
        )
    return tokenizer


def _split_words() -> Column:
    return F.split(sanitize_utf8(), WORD_SEPARATOR)


def build_word_table(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``count`` and token ``ids``."""
    get_tokenizer = cache_per_worker(
        docs.sparkSession,
        lambda serialized: Tokenizer.from_str(serialized),
        tokenizer.to_str(),
    )

    def encode_words(words: pa.Array) -> pa.Array:
        encode = get_tokenizer().encode
        return pa.array(
            [encode(word, add_special_tokens=False).ids for word in words.to_pylist()],
            _IDS_TYPE,
        )

    counts = (
        docs.select(F.explode(_split_words()).alias("word")).groupBy("word").count()
    )
    return counts.withColumn(
        "ids", make_sliced_udf(encode_words, "array<int>", _DENSE_SLICE_BYTES)("word")
    )


def salt_frequent_words(
    occurrences: DataFrame, words: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the most frequent words on both sides of a join on ``word`` to reduce skew.

    The salt is appended after a space. Words never contain spaces, so other keys can stay unchanged without collisions.
    """
    most_frequent = (
        words.filter(F.col("count") >= MIN_SALTED_COUNT)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_WORDS)
    )
    is_hot_key = F.xxhash64("word").isin(
        [row[0] for row in most_frequent.select(F.xxhash64("word")).collect()]
    )

    def add_salt(salt: Column) -> Column:
        return F.when(is_hot_key, F.concat_ws(" ", "word", salt)).otherwise(
            F.col("word")
        )

    row_salt = F.pmod(F.xxhash64(*KEY_COLUMNS, "position"), F.lit(SALT_BUCKETS))
    replicated = words.withColumn(
        "salt",
        F.explode(
            F.sequence(F.lit(0), F.when(is_hot_key, SALT_BUCKETS - 1).otherwise(0))
        ),
    )
    return occurrences.withColumn("word", add_salt(row_salt)), replicated.select(
        add_salt(F.col("salt")).alias("word"), "ids"
    )


def _lookup_rare_word_ids(
    docs: DataFrame, words: DataFrame, is_frequent: Column
) -> DataFrame:
    """Collect the token ids of non-broadcast words for each document key, ordered by word position."""
    occurrences = docs.select(*key_columns(), "text").select(
        *KEY_COLUMNS, F.posexplode(_split_words()).alias("position", "word")
    )
    rare_occurrences = occurrences.join(
        F.broadcast(words.filter(is_frequent).select("word")), "word", "left_anti"
    )
    rare_occurrences, rare_words = salt_frequent_words(
        rare_occurrences, words.filter(~is_frequent)
    )
    joined = stage(
        rare_occurrences.join(rare_words, "word").select(
            *KEY_COLUMNS, "position", "ids"
        )
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("position", "ids")))
    return (
        joined.repartition(*KEY_COLUMNS)
        .distinct()
        .groupBy(*KEY_COLUMNS)
        .agg(sorted_words["ids"].alias("ids"))
    )


def _encode_varints(word_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode word ids as base-128 varints, with the high bit marking the last byte. Frequent words take 1-2 bytes."""
    n_digits = np.searchsorted(128 ** np.arange(1, 5), word_ids, "right") + 1
    byte_offsets = lengths_to_offsets(n_digits)
    data = np.empty(byte_offsets[-1], np.uint8)
    data[byte_offsets[1:] - 1] = word_ids & 127 | 128
    for digit in range(1, n_digits.max(initial=0)):
        indices = np.flatnonzero(n_digits > digit)
        data[byte_offsets[indices + 1] - 1 - digit] = (
            word_ids[indices] >> 7 * digit & 127
        )
    return to_binary_array(byte_offsets[offsets], data)


def _decode_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints into a flat array of word ids and the row offsets into it."""
    data, offsets = flatten_bytes(packed)
    end_positions = np.flatnonzero(data >= 128)
    word_ids = (data[end_positions] & 127).astype(np.int32)
    n_digits = np.diff(end_positions, prepend=-1)
    for digit in range(1, n_digits.max(initial=0)):
        indices = np.flatnonzero(n_digits > digit)
        word_ids[indices] |= (
            data[end_positions[indices] - digit].astype(np.int32) << 7 * digit
        )
    return word_ids, np.searchsorted(end_positions, offsets)


class FrequentWords(NamedTuple):
    """The broadcast part of the word table. Word ids start at 1 by descending count; 0 is the rare-word placeholder."""

    words: pa.Array
    id_offsets: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> FrequentWords:
        table = table.sort_by([("count", "descending")])
        ids = np.append(_GAP_ID, pc.list_flatten(table["ids"]).to_numpy()).astype(
            np.int32
        )
        return cls(
            table["word"].combine_chunks(),
            lengths_to_offsets(np.append(1, list_lengths(table["ids"]))),
            ids,
        )

    def outlines(self, texts: pa.ListArray) -> pa.Array:
        """Encode each list of words as packed word ids. The hash table is built from ``texts``, the smaller side."""
        batch_words = texts.flatten().dictionary_encode()
        matches = lookup_indices(self.words, batch_words.dictionary)
        word_ids = np.full(len(batch_words.dictionary), _GAP_ID, np.int32)
        word_ids[matches[matches >= 0]] = np.flatnonzero(matches >= 0) + 1
        return _encode_varints(
            word_ids[batch_words.indices.to_numpy()],
            lengths_to_offsets(list_lengths(texts)),
        )

    def spliced(self, packed_word_ids: pa.Array, rare_ids: pa.ListArray) -> pa.Array:
        """Expand packed word ids into token ids, replacing placeholders with the rare words' token ids in order."""
        word_ids, word_offsets = _decode_varints(packed_word_ids)
        is_rare = word_ids == _GAP_ID
        rare_tokens = rare_ids.flatten()
        starts = self.id_offsets[word_ids]
        lengths = self.id_offsets[word_ids + 1] - starts
        lengths[is_rare] = list_lengths(rare_tokens)
        token_ids = self.ids.take(ranges(starts, lengths), mode="clip")
        token_ids[is_rare.repeat(lengths)] = rare_tokens.flatten().to_numpy()
        return to_list_array(lengths_to_offsets(lengths)[word_offsets], token_ids)


def encode(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Replace ``text`` with ``token_ids``. ``max_broadcast_words`` affects only the join strategy, not the result."""
    spark = docs.sparkSession
    configure_batch_size(spark)
    words = stage(build_word_table(docs, load_tokenizer(tokenizer_file)))
    is_short = F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES
    is_frequent = is_short & (
        F.col("count")
        >= find_broadcast_threshold(
            words.filter(is_short), "count", max_broadcast_words
        )
    )
    get_frequent_words = cache_per_worker(
        spark, FrequentWords, *FrequentWords.of(words.filter(is_frequent).toArrow())
    )

    def pack_word_ids(texts: pa.Array) -> pa.Array:
        return get_frequent_words().outlines(texts)

    def expand_to_token_ids(rows: pa.Array) -> pa.Array:
        return get_frequent_words().spliced(*rows.flatten())

    *join_keys, packed_col, rare_col = (
        unused_column_name(docs, f"_{name}")
        for name in (*KEY_COLUMNS, "outline", "rare")
    )
    packed_word_ids = make_sliced_udf(pack_word_ids, "binary", 2 * BATCH_BYTES)(
        _split_words()
    )
    packed_docs = docs.withColumns(
        {**dict(zip(join_keys, key_columns())), packed_col: packed_word_ids}
    )
    rare_ids = stage_result(
        spark, lambda: _lookup_rare_word_ids(docs, words, is_frequent)
    ).toDF(*join_keys, rare_col)
    token_ids = make_sliced_udf(expand_to_token_ids, "array<int>", _DENSE_SLICE_BYTES)(
        F.struct(packed_col, rare_col)
    )
    encoded = with_struct_fields(
        packed_docs.join(rare_ids, join_keys, "left"),
        F.struct(token_ids.alias("token_ids")),
    )
    return encoded.drop("text", *join_keys, packed_col, rare_col)


def decode(df: DataFrame, tokenizer_file: str | os.PathLike) -> DataFrame:
    """Add a ``decoded`` column with the space-separated pieces of ``token_ids``, including special tokens.

    Null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
    """
    vocabulary = load_tokenizer(tokenizer_file).get_vocab()
    table = pa.record_batch(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
    )
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(table)

    def join_pieces(ids: pa.Array) -> pa.Array:
        matches = lookup_indices(ids.flatten(), broadcast_vocab.value["id"])
        offsets = lengths_to_offsets(matches >= 0)[
            lengths_to_offsets(list_lengths(ids))
        ]
        return pc.binary_join(
            to_list_array(
                offsets, broadcast_vocab.value["piece"].take(matches[matches >= 0])
            ),
            " ",
        )

    return df.withColumn("decoded", make_sliced_udf(join_pieces, "string")("token_ids"))
