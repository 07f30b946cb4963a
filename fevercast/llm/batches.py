"""Working on many texts at once inside a task, as flat Arrow and NumPy arrays of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
BATCH_BYTES = 4 << 20
_BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def configure_batch_size(spark: SparkSession) -> None:
    """Have Spark send Python batches of :data:`BATCH_BYTES`, unless the session has a limit of its own.

    Spark's default lets the JVM and each worker hold some hundred megabytes of long rows outside the heap. The limit
    is read when a plan runs, so it has to stay set. It changes no result.
    """
    if spark.conf.get(_BATCH_LIMIT_CONF, None) is None:
        spark.conf.set(_BATCH_LIMIT_CONF, BATCH_BYTES)


def iter_bounded_slices(values: Any, max_bytes: int = SLICE_BYTES) -> Iterator[Any]:
    """Cut an Arrow array or batch into slices, in order, of at most ``max_bytes`` or else of one row."""
    if len(values) > 1 and values.nbytes > max_bytes:
        yield from iter_bounded_slices(values[: len(values) // 2], max_bytes)
        yield from iter_bounded_slices(values[len(values) // 2 :], max_bytes)
    elif len(values):
        yield values


def _apply_to_slices(
    compute: Callable[[Any], Any], batches: Iterator[Any], max_bytes: int
) -> Iterator[Any]:
    for batch in batches:
        yield from map(compute, iter_bounded_slices(batch, max_bytes))
        # Workers are reused, and would otherwise keep all the memory that Arrow has ever needed in them.
        pa.default_memory_pool().release_unused()


def make_sliced_udf(
    compute: Callable[[pa.Array], pa.Array], ddl: str, max_bytes: int = SLICE_BYTES
) -> Callable:
    """An Arrow UDF of one column that hands ``compute`` bounded slices, however large Spark's batches are."""

    def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _apply_to_slices(compute, batches, max_bytes)

    over_slices.__name__ = compute.__name__
    return F.arrow_udf(over_slices, ddl)


def map_slices(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], pa.RecordBatch],
    ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace each bounded slice of ``rows`` by the batch that ``compute`` makes of it."""

    def over_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _apply_to_slices(compute, batches, max_bytes)

    over_slices.__name__ = compute.__name__
    return rows.mapInArrow(over_slices, ddl)


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Any], *arguments: Any
) -> Callable[[], Any]:
    """Broadcast the arguments. The returned function gives ``build(*arguments)``, made once in each Python worker.

    The arguments must not be instances of this package's classes, which executors can't import.
    """
    shared = spark.sparkContext.broadcast({"arguments": arguments})

    def built() -> Any:
        box = shared.value
        if "built" not in box:
            box["built"] = build(*box["arguments"])
        return box["built"]

    return built


def to_struct_array(**fields: Any) -> pa.StructArray:
    """Arrays of one length as the fields of a struct array."""
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: Any) -> pa.ListArray:
    """A list array whose row ``i`` holds the values from ``offsets[i]`` up to ``offsets[i + 1]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each list; 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def gather_lists(
    lists: pa.ListArray, picks: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Row ``i`` strings together the lists that the picks from ``offsets[i]`` up to ``offsets[i + 1]`` name."""
    picked = lists.take(picks)
    return to_list_array(
        lengths_to_offsets(list_lengths(picked))[offsets], picked.flatten()
    )


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of several consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of integers with these starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true flags starts, and where it ends."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def lookup_indices(values: Any, table: Any) -> np.ndarray:
    """The position of each value in a table of distinct values, or -1."""
    value_set = table if isinstance(table, pa.Array) else pa.array(table)
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit integers: the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and the offsets of the rows in them."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Like :func:`lists_of`, with each row's values as raw bytes, which Spark moves without looking at them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Words(NamedTuple):
    """The words of several texts: the distinct ones, each occurrence's place among them, and each text's count."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each occurrence."""
        distinct = map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist())
        return np.fromiter(distinct, np.uint64, len(self.vocabulary)).take(self.ids)


def split_lowercase_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = NOT_ALPHANUMERIC
) -> Words:
    """Lower-case A to Z and split at the given ASCII characters, which must include all white space."""
    data, offsets = flatten_bytes(texts)
    folding = bytes.maketrans(separators, b" " * len(separators)).lower()
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(folding)),
    ]
    parts = pc.split_pattern(
        pa.Array.from_buffers(pa.large_binary(), len(texts), buffers), b" "
    )
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    encoded = parts.flatten().filter(is_word).dictionary_encode()
    counts = np.diff(
        lengths_to_offsets(is_word)[lengths_to_offsets(list_lengths(parts))]
    )
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def distinct_per_run(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each of several consecutive runs, in order, and their number per run."""
    values = values.copy()
    offsets = lengths_to_offsets(lengths)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    return values[is_new[:-1]], np.diff(lengths_to_offsets(is_new)[offsets])
