"""An exact similarity join on word shingles using prefix filtering (PPJoin+, Xiao et al. 2008).

Texts are split into words on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size becomes a
single shingle. A text with no words has an empty set and matches nothing, not even its exact duplicates.

Exact duplicates are joined once, represented by the earliest document. Each set is sorted by document frequency, so
similar sets must share a shingle in their prefixes. Candidate pairs go through the length, positional and bitmap
filters inside the join, and are then deduplicated, suffix-filtered and verified. Shingles unique to one text sort
first and can never match, so only their count is stored. Shingles are compared by hash. Very long texts are not
chunked, so comparing them takes memory proportional to their length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fevercast.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
)
from fevercast.llm.components import connected_components
from fevercast.llm.documents import (
    KEY_COLUMNS,
    rank_to_id,
    key_columns,
    select_one_per_key,
    text_bytes,
    join_by_document_key,
)
from fevercast.llm.repeats import (
    DuplicateHashes,
    assign_blocks,
    map_with_duplicate_hashes,
)
from fevercast.llm.shingles import (
    CLASSES_PER_DOUBLING,
    HASH_BITS,
    PARITY_WORDS,
    SimilarityConfig,
    count_overlap,
    overlap_upper_bound,
    build_parity_bitmaps,
    encode_tokens_by_rarity,
    build_shingle_sets,
)
from fevercast.llm.skew import salted_left_join
from fevercast.llm.staging import stage, stage_result
from fevercast.operators.keys import SALT_BUCKETS, with_key_aggregates
from fevercast.runtime import get_parallelism

POSTINGS_PER_SALT = 128
TOKENS_PER_VERIFICATION = 1 << 20

# Each distinct text is a node, identified by its earliest document's key and matched to other documents on two hashes.
_NODE_DDL = "struct<rank: long, variant: long>"
_TEXT_ID_COLUMNS = ("variant", "check")


def _second_hash(text: Column) -> Column:
    return F.xxhash64(F.lit("check"), text).alias("check")


def build_ordered_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text with its ``node``, set ``size`` and the ``tokens`` shared with other texts.

    ``prefix`` holds those of the ``n_tokens`` shared tokens that could be the first match with a similar set. If the
    prefix is empty, no tokens are stored.
    """

    def hash_shingles(texts: pa.Array) -> np.ndarray:
        return build_shingle_sets(texts, similarity.shingle_words)[0]

    def build_block_sets(texts: pa.Table, duplicates: DuplicateHashes) -> pa.Table:
        hashes, sizes = build_shingle_sets(texts["text"], similarity.shingle_words)
        frequencies = duplicates.totals_of(hashes)
        row_ids = lengths_to_run_ids(sizes)
        n_tokens = np.bincount(row_ids[frequencies > 1], minlength=len(sizes))
        n_tokens[~similarity.is_reached(n_tokens, sizes)] = 0
        shared_indices = np.flatnonzero(
            (frequencies > 1) & (n_tokens > 0).repeat(sizes)
        )
        tokens = encode_tokens_by_rarity(
            hashes[shared_indices], frequencies[shared_indices]
        )
        row_ids = row_ids[shared_indices]
        tokens = tokens[np.lexsort((tokens, row_ids))]
        in_prefix = similarity.is_reached(
            n_tokens[row_ids] - ranges(0, n_tokens), sizes[row_ids]
        )
        n_prefix = np.bincount(row_ids[in_prefix], minlength=len(sizes))
        return pa.table(
            {
                "node": texts.select(KEY_COLUMNS).to_struct_array(),
                "check": texts["check"],
                "size": sizes,
                "n_tokens": n_tokens,
                "prefix": to_list_array(
                    lengths_to_offsets(n_prefix), tokens[in_prefix]
                ),
                "parities": build_parity_bitmaps(tokens, row_ids, len(sizes)),
                "tokens": to_binary_array(lengths_to_offsets(n_tokens), tokens),
            }
        )

    texts = docs.select(*key_columns(), text_bytes().alias("text"))
    distinct_texts = texts.groupBy("variant", "text").agg(F.min("rank").alias("rank"))
    blocks = assign_blocks(distinct_texts.select("*", _second_hash(F.col("text"))))
    ddl = f"node {_NODE_DDL}, check long, size long, n_tokens long, prefix array<long>, parities array<long>, tokens binary"
    return map_with_duplicate_hashes(blocks, hash_shingles, 5, build_block_sets, ddl)


def _build_postings(sets: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per prefix token. ``entry`` describes the set; ``entry.rest`` counts this and all later tokens."""
    tokens = sets.select("*", F.posexplode("prefix").alias("position", "token"))
    entry = F.struct(
        "size",
        "node",
        (F.col("n_tokens") - F.col("position")).alias("rest"),
        "n_tokens",
        "parities",
    )
    return tokens.select("token", entry.alias("entry"), *extra_columns)


def _passes_bitmap_filter(
    left_column: str, right_column: str, similarity: SimilarityConfig
) -> Column:
    """Apply the bitmap filter (Sandes et al. 2020): each differing parity bit implies a token in only one set."""
    left = F.col(left_column)
    right = F.col(right_column)
    hamming_distance = sum(
        F.bit_count(left["parities"][i].bitwiseXOR(right["parities"][i]))
        for i in range(PARITY_WORDS)
    )
    max_overlap = F.shiftright(
        left["n_tokens"] + right["n_tokens"] - hamming_distance, 1
    )
    return similarity.suffices(max_overlap, left["size"], right["size"])


def _filter_candidate_pairs(
    matches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct pairs of ``entry`` and ``other`` that pass the length, positional and bitmap filters."""
    size = F.col("entry.size")
    other_size = F.col("other.size")
    nodes = (F.col("entry.node"), F.col("other.node"))
    passes_length = similarity.is_reached(
        F.least(size, other_size), F.greatest(size, other_size)
    )
    passes_position = similarity.suffices(
        F.least("entry.rest", "other.rest"), size, other_size
    )
    passes_bitmap = _passes_bitmap_filter("entry", "other", similarity)
    filtered = matches.filter(
        passes_length & passes_position & passes_bitmap & (nodes[0] != nodes[1])
    )
    pair_columns = [
        F.least(*nodes).alias("low"),
        F.greatest(*nodes).alias("high"),
        (size + other_size).alias("both_sizes"),
    ]
    return filtered.select(*pair_columns).distinct()


def find_leader_candidates(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each set with the leader of each of its prefix tokens, producing a linear number of likely matches.

    A token's leader is the set in which it has the lowest position.
    """
    sort_key = F.struct(
        (F.col("entry.size") - F.col("entry.rest")).alias("position"), "entry"
    )
    with_leaders = with_key_aggregates(
        _build_postings(sets), ["token"], ["entry"], leader=(F.min, sort_key)
    )
    return _filter_candidate_pairs(
        with_leaders.withColumn("other", F.col("leader.entry")), similarity
    )


def _n_salts() -> Column:
    frequency = F.pow(2, F.shiftright("token", HASH_BITS) / CLASSES_PER_DOUBLING)
    return F.least(F.ceil(frequency / POSTINGS_PER_SALT), F.lit(SALT_BUCKETS))


def component_visits(
    postings: DataFrame, indexed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join each posting to the other components that contain its token in a set that could pass the filters.

    Components are pruned using per-token min/max statistics of their sets, so there are no false negatives. For a
    single-set component, these checks are equivalent to the pairwise filters.
    """
    component_stats = indexed.groupBy("token", "other_component").agg(
        F.min("other").alias("smallest"),
        F.max("other.size").alias("largest_size"),
        F.max("other.rest").alias("longest_rest"),
        (F.count("*") > 1).alias("are_several"),
        F.collect_set("other_salt").alias("salts"),
    )
    size = F.col("entry.size")
    smallest_size = F.col("smallest.size")
    is_candidate = (
        (F.col("component") != F.col("other_component"))
        & (F.col("smallest") < F.col("entry"))
        & similarity.is_reached(F.col("largest_size"), size)
        & similarity.suffices(
            F.least("entry.rest", "longest_rest"), size, smallest_size
        )
        & (
            F.col("are_several")
            | _passes_bitmap_filter("entry", "smallest", similarity)
        )
    )
    salted = component_stats.withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), _n_salts() - 1))
    )
    return postings.join(salted, ["token", "salt"]).filter(is_candidate)


def find_cross_component_candidates(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all candidate pairs whose sets differ in ``component``, without generating pairs within a component.

    Postings are joined first to the other components that contain their token, then to those components' members. Both
    joins are salted in proportion to token frequency. The smaller set of a pair is indexed on a shorter prefix.
    """
    postings = _build_postings(sets, "component").withColumn(
        "salt", F.pmod(F.xxhash64("entry.node"), _n_salts())
    )
    size = F.col("entry.size")
    indexed = postings.filter(similarity.suffices(F.col("entry.rest"), size, size))
    indexed = indexed.toDF("token", "other", "other_component", "other_salt")
    probes = component_visits(postings, indexed, similarity)
    probes = probes.select(
        "token", "entry", "other_component", F.explode("salts").alias("other_salt")
    )
    matches = probes.join(indexed, ["token", "other_component", "other_salt"])
    return _filter_candidate_pairs(
        matches.filter(F.col("other") < F.col("entry")), similarity
    )


def _node_tuples(nodes: pa.ChunkedArray) -> list[tuple[int, int]]:
    return list(zip(*[field.to_pylist() for field in nodes.flatten()]))


def verified(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify staged candidates in hash buckets of bounded size and return the similar pairs with their ``jaccard``."""

    def verify_group(pairs: pa.Table, members: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(members["tokens"])
        tokens = dict(
            zip(
                _node_tuples(members["node"]),
                np.split(data.view(np.int64), offsets[1:-1] // 8),
            )
        )
        set_pairs = [
            (tokens[low], tokens[high])
            for low, high in zip(*map(_node_tuples, (pairs["low"], pairs["high"])))
        ]
        size_sums = pairs["both_sizes"].to_numpy()
        overlap = np.array([overlap_upper_bound(*pair) for pair in set_pairs])
        candidate_indices = np.flatnonzero(
            similarity.is_reached(overlap, size_sums - overlap)
        )
        overlap[candidate_indices] = [
            count_overlap(*set_pairs[i]) for i in candidate_indices
        ]
        scored = pairs.select(["low", "high"]).append_column(
            "jaccard", pa.array(overlap / (size_sums - overlap))
        )
        return scored.filter(similarity.is_reached(overlap, size_sums - overlap))

    n_tokens = candidates.select(F.sum("both_sizes")).first()[0] or 0
    n_groups = max(
        math.ceil(n_tokens / TOKENS_PER_VERIFICATION),
        get_parallelism(sets.sparkSession),
    )
    group = F.pmod(F.xxhash64("low", "high"), F.lit(n_groups))
    required_nodes = candidates.select(
        group.alias("wanted_in"), F.explode(F.array("low", "high")).alias("node")
    ).distinct()
    members = required_nodes.join(
        sets.filter(F.col("n_tokens") > 0).select("node", "tokens"), "node"
    )
    groups = (
        candidates.withColumn("group", group)
        .groupBy("group")
        .cogroup(members.groupBy("wanted_in"))
    )
    return groups.applyInArrow(
        verify_group, f"low {_NODE_DDL}, high {_NODE_DDL}, jaccard double"
    )


def _join_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    return sets.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _compute_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build initial connected components from leader pairs, then verify every candidate that could merge them."""
    nonempty_sets = sets.filter(F.col("n_tokens") > 0)
    leader_pairs = stage(find_leader_candidates(nonempty_sets, similarity))
    initial_components = connected_components(verified(leader_pairs, sets, similarity))
    cross_pairs = find_cross_component_candidates(
        _join_components(nonempty_sets, initial_components), similarity
    )
    cross_edges = verified(
        stage(cross_pairs.join(leader_pairs, ["low", "high"], "left_anti")),
        sets,
        similarity,
    )
    return connected_components(
        cross_edges.select("low", "high").union(
            initial_components.select("component", "node")
        )
    )


def _join_sets_to_documents(
    docs: DataFrame, sets: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per document key with ``n_shingles`` and the requested ``columns`` of its shingle set."""
    keys = stage(docs.select(*key_columns(), _second_hash(text_bytes())).distinct())
    set_attributes = sets.select(
        "node.variant", "check", F.col("size").alias("n_shingles"), *columns
    )
    return salted_left_join(keys, set_attributes, _TEXT_ID_COLUMNS, ["rank"])


def _node_or_own_key(node: str) -> Column:
    return F.when(F.col("n_shingles") > 0, F.col(node)).otherwise(
        F.struct(*KEY_COLUMNS)
    )


def _compute_document_components(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def build() -> DataFrame:
        sets = stage_result(
            docs.sparkSession, lambda: build_ordered_sets(docs, similarity)
        )
        members = _join_sets_to_documents(
            docs,
            _join_components(sets, _compute_components(sets, similarity)),
            "component",
        )
        return members.select(
            *KEY_COLUMNS, "n_shingles", _node_or_own_key("component").alias("component")
        )

    return stage_result(docs.sparkSession, build)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity edges between distinct texts, and the member documents of each text.

    Edges have ``class_id``, ``other_class_id`` and ``jaccard``. Members have ``doc_id``, ``n_shingles`` and
    ``class_id``, the smallest id among their exact duplicates. The edge count is quadratic in the number of mutually
    similar texts, so prefer :func:`with_components` if only the clusters are needed.
    """
    sets = stage_result(docs.sparkSession, lambda: build_ordered_sets(docs, similarity))
    candidates = stage(
        find_cross_component_candidates(
            sets.withColumn("component", F.col("node")), similarity
        )
    )
    edge_columns = [
        rank_to_id(F.col("low.rank")).alias("class_id"),
        rank_to_id(F.col("high.rank")).alias("other_class_id"),
    ]
    member_columns = [
        rank_to_id(F.col("rank")).alias("doc_id"),
        "n_shingles",
        rank_to_id(_node_or_own_key("node")["rank"]).alias("class_id"),
    ]
    edges = verified(candidates, sets, similarity)
    members = _join_sets_to_documents(docs, sets, "node")
    return edges.select(*edge_columns, "jaccard"), members.select(*member_columns)


def with_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the document's component (its own if unmatched)."""
    components = _compute_document_components(docs, similarity)
    return join_by_document_key(
        docs,
        components.select(
            *KEY_COLUMNS,
            "n_shingles",
            rank_to_id(F.col("component.rank")).alias("component_id"),
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the earliest document of each connected component, as a single unchanged row."""
    return select_one_per_key(
        docs,
        _compute_document_components(docs, similarity).filter(
            F.col("component") == F.struct(*KEY_COLUMNS)
        ),
    )
