"""Arrow batch helpers for Python tasks: batch slicing, word splitting and numpy conversion."""

import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import fadeout

# Approximate number of text bytes or list elements that a task processes at a time.
SLICE_SIZE = 2 << 20


class ArrayMemo:
    """Applies a function to arrays of distinct words, caching the results for short words.

    The cache is stored in Arrow arrays, at about 40 bytes per entry. When it exceeds ``entries``,
    all words are evicted except those of the latest call, which include the frequent ones.
    """

    LONGEST_WORD = 40

    def __init__(
        self,
        func: Callable[[str], object],
        return_type: pa.DataType,
        entries: int = 1_000_000,
    ):
        self._compute, self._entries = func, entries
        self._known = pa.schema(
            {"word": pa.large_string(), "result": return_type}
        ).empty_table()

    def __call__(self, words: pa.LargeStringArray) -> pa.Array:
        # Hash the small input and probe with the cached words so the hash table fits in CPU cache.
        indices = pc.index_in(self._known["word"], words)
        hits = self._known.filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        misses = words.take(miss_indices)
        new_results = pa.array(
            map(self._compute, misses.to_numpy(False)), hits["result"].type
        )
        new_entries = pa.table([misses, new_results], hits.schema)

        cacheable = new_entries.filter(
            pc.less_equal(pc.binary_length(misses), self.LONGEST_WORD)
        )
        has_capacity = len(self._known) + len(cacheable) <= self._entries
        self._known = pa.concat_tables(
            [self._known if has_capacity else hits, cacheable]
        ).combine_chunks()
        results = pa.concat_arrays([*hits["result"].chunks, new_results])
        return results.take(np.argsort(np.r_[hit_indices, miss_indices]))


def add_package_to_worker_path() -> None:
    """Let a local session's Python workers import this package; clusters use ``--py-files``."""
    context = SparkSession.active().sparkContext
    if context.master.startswith("local"):
        existing_paths = context.environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys(
            [*existing_paths, str(Path(fadeout.__file__).resolve().parents[1])]
        )
        context.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))


def bounded_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or list array into slices of about ``SLICE_SIZE``, keeping values intact."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = (
        sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1] // SLICE_SIZE
    )
    return itertools.starmap(slice, itertools.pairwise(run_offsets(slice_ids).tolist()))


def apply_in_batches(
    func: Callable[[pa.Array], pa.Array], values: Column, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of a string or array column."""
    add_package_to_worker_path()

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in bounded_slices(batch):
                yield func(batch[batch_slice])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, plus each occurrence's word index and text index, in order."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_nonempty).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_nonempty)
    return words.dictionary, words.indices.to_numpy(), text_indices.to_numpy()


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def split_texts(
    texts: list[str], boundary_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the segments of all texts in order, and the offsets delimiting each text's segments.

    ``boundary_fn`` takes code points and returns whether to split between each adjacent pair.
    """
    joined = "".join(texts)
    text_offsets = sizes_to_offsets(list(map(len, texts)))
    is_boundary = np.ones(len(joined) + 1, bool)
    is_boundary[1:-1] = boundary_fn(code_points(joined))
    is_boundary[text_offsets] = True
    encoded = joined.encode()
    is_char_start = np.r_[np.frombuffer(encoded, np.uint8) >> 6 != 0b10, True]
    is_segment_start = np.zeros_like(is_char_start)
    is_segment_start[is_char_start] = is_boundary
    byte_offsets = np.flatnonzero(is_segment_start)
    segments = pa.LargeStringArray.from_buffers(
        len(byte_offsets) - 1, *map(pa.py_buffer, (byte_offsets, encoded))
    )
    return segments.dictionary_encode(), np.searchsorted(
        np.flatnonzero(is_boundary), text_offsets
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists of ``width`` numbers to a float64 matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), np.float64).reshape(len(lists), width)


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
