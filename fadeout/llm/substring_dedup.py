"""Substring deduplication using Rabin-Karp hashes over a sliding window of words.

1. Each task hashes its windows and flags duplicates within its slice of texts. A very common
   passage is therefore shuffled by hash once per slice, not once per document.
2. Windows are packed into blocks, at about ten bytes per window, and shuffled to buckets of a fixed
   expected size. Each bucket counts its hashes and emits every occurrence after the first.
3. The duplicates are shuffled in blocks by document and merged into maximal intervals to remove.

One hash selects the bucket and an independent 64-bit hash is compared within it. The false positive
probability per window is therefore about 2**-44, regardless of corpus size.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    flatten,
    isnotnull,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    transform,
    when,
    zip_with,
)

from fadeout.llm.arrays import slice_array, total
from fadeout.llm.batches import (
    bounded_slices,
    add_package_to_worker_path,
    run_offsets,
    split_words,
    to_lists,
)
from fadeout.llm.blocks import BLOCK_SCHEMA, FAN_OUT, Buckets
from fadeout.llm.corpus import (
    SPACE,
    WORD,
    materialize_and_release_shuffle,
    sanitized_text,
)
from fadeout.session import get_shuffle_partitions

_WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("doc_id", "<i8"), ("start", "<i4")])
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_BYTES_PER_WORD = 6
_INTERVAL_SCHEMA = "doc_id long, removed array<struct<start:int, end:int>>"

# Sentinel hash for a window that is already known to duplicate an earlier one.
_KNOWN_DUPLICATE = 0


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    windows_per_bucket: int = 1 << 20,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position. Returns ``doc_id``, ``n_words``,
    ``n_removed``, the ``removed`` intervals and ``text`` for each input row. Remaining words keep
    their trailing whitespace, and texts with no duplicates are returned unchanged.

    Null text is treated as empty. Rows with a null id are not matched and keep their full text.
    Rows with the same id count as one document: none precedes another, and the same word positions
    are removed from all. Other columns are ignored, and empty input returns an empty result. Texts
    are hashed in full regardless of length. ``windows_per_bucket`` and ``fan_out`` size the
    ``Buckets`` and do not affect the result.
    """
    intervals = find_duplicate_intervals(docs, window, windows_per_bucket, fan_out)
    joined = docs.select("doc_id", sanitized_text().alias("text")).join(
        intervals, "doc_id", "left"
    )
    tokenized = joined.withColumn(
        "words", regexp_extract_all("text", lit(f"{WORD}{SPACE}*"), 0)
    )
    words = col("words")
    n_words = size("words")
    removed = col("removed")

    clipped = transform(
        F.filter(removed, lambda span: span["start"] < n_words),
        lambda span: span.withField("end", least(span["end"], n_words)),
    )
    retained_segments = zip_with(
        array_prepend(removed["end"], 0),
        array_append(removed["start"], n_words),
        lambda start, end: slice_array(words, start, end),
    )
    text = when(
        size(removed) > 0, array_join(flatten(retained_segments), "")
    ).otherwise(col("text"))
    return tokenized.withColumn("removed", coalesce(clipped, array())).select(
        "doc_id",
        n_words.cast("long").alias("n_words"),
        (total(removed["end"]) - total(removed["start"])).alias("n_removed"),
        "removed",
        text.alias("text"),
    )


def find_duplicate_intervals(
    docs: DataFrame,
    window: int = 20,
    windows_per_bucket: int = 1 << 20,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return maximal, end-exclusive ``removed`` word intervals per ``doc_id`` with duplicates."""
    if window < 1:
        raise ValueError("A window has at least one word")
    add_package_to_worker_path()
    docs_with_id = docs.filter(isnotnull("doc_id"))
    texts = docs_with_id.select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    # Sort so that a retried task produces the same slices and routes windows the same way.
    texts = texts.sortWithinPartitions("doc_id", "text")
    total_bytes = docs_with_id.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_buckets = math.ceil(total_bytes / _BYTES_PER_WORD / windows_per_bucket)
    buckets = Buckets(
        _WINDOW_DTYPE,
        max(min_buckets, get_shuffle_partitions(docs.sparkSession)),
        fan_out,
    )
    partition_fn = functools.partial(_partition_windows, window=window, buckets=buckets)

    def emit_duplicates(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for duplicates in _find_duplicate_windows(
            buckets.portions(blocks, 2 * windows_per_bucket)
        ):
            yield buckets.pack(duplicates, _route_by_document(duplicates))

    def merge_intervals(blocks: pa.Table) -> pa.Table:
        return _merge_windows(buckets.unpack(blocks), window)

    duplicate_blocks = buckets.deliver(
        texts.mapInArrow(partition_fn, BLOCK_SCHEMA)
    ).applyInArrow(emit_duplicates, BLOCK_SCHEMA)
    return materialize_and_release_shuffle(
        buckets.deliver(duplicate_blocks).applyInArrow(
            merge_intervals, _INTERVAL_SCHEMA
        )
    )


def rolling_hashes(values: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of every ``window`` consecutive values.

    ``base`` must be odd. Uses differences of prefix sums, so cost is independent of window size.
    """
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * inverse_powers, out=prefix_sums[1:])
    return (prefix_sums[window:] - prefix_sums[:-window]) * powers[window - 1 :]


def _hash_windows(docs: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all hashed windows in a batch of documents, plus a separate routing hash for each."""
    vocabulary, word_ids, doc_indices = split_words(docs["text"])
    digests = b"".join(
        map(xxhash.xxh3_128_digest, vocabulary.cast(pa.binary()).to_pylist())
    )
    lanes = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    end_doc_indices = doc_indices[window - 1 :]
    starts = np.flatnonzero(doc_indices[: len(end_doc_indices)] == end_doc_indices)
    hashes, routing_hashes = (
        rolling_hashes(lane[word_ids], window, base)[starts]
        for lane, base in zip(lanes, _HASH_BASES)
    )
    windows = np.empty(len(starts), _WINDOW_DTYPE)
    windows["hash"] = np.maximum(hashes, _KNOWN_DUPLICATE + 1)
    windows["doc_id"] = docs["doc_id"].to_numpy()[doc_indices[starts]]
    windows["start"] = (
        starts - np.searchsorted(doc_indices, np.arange(len(docs)))[doc_indices[starts]]
    )
    return windows, routing_hashes


def _classify_occurrences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each hash's later occurrences, and of exact copies of its first."""
    order = np.argsort(windows["hash"])
    counts = np.diff(run_offsets(windows["hash"][order]))
    repeated_idx = order[np.repeat(counts > 1, counts)]
    repeated_idx = repeated_idx[
        np.lexsort([windows[key][repeated_idx] for key in ("start", "doc_id", "hash")])
    ]
    counts = counts[counts > 1]
    first_idx = np.repeat(repeated_idx[np.cumsum(counts) - counts], counts)
    is_later = windows[repeated_idx] != windows[first_idx]
    return repeated_idx[is_later], repeated_idx[~is_later & (repeated_idx != first_idx)]


def _partition_windows(
    batches: Iterator[pa.RecordBatch], window: int, buckets: Buckets
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in bounded_slices(batch["text"]):
            windows, routing_hashes = _hash_windows(batch[row_slice], window)
            later_idx, redundant_idx = _classify_occurrences(windows)
            windows["hash"][later_idx] = _KNOWN_DUPLICATE
            routing_hashes[later_idx] = _route_by_document(windows[later_idx])
            yield buckets.pack(
                np.delete(windows, redundant_idx),
                np.delete(routing_hashes, redundant_idx),
            )


def _route_by_document(windows: np.ndarray) -> np.ndarray:
    return windows["doc_id"].astype(np.uint64) * np.uint64(_HASH_BASES[0])


def _find_duplicate_windows(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield duplicates, retaining only each hash's earliest window so hot keys add no memory."""
    earliest = np.empty(0, _WINDOW_DTYPE)
    for windows in chunks:
        is_known_duplicate = windows["hash"] == _KNOWN_DUPLICATE
        candidates = np.concatenate([earliest, windows[~is_known_duplicate]])
        later_idx, redundant_idx = _classify_occurrences(candidates)
        earliest = np.delete(candidates, np.r_[later_idx, redundant_idx])
        duplicates = np.concatenate(
            [windows[is_known_duplicate], candidates[later_idx]]
        )
        duplicates["hash"] = _KNOWN_DUPLICATE
        yield duplicates


def _merge_windows(duplicates: np.ndarray, window: int) -> pa.Table:
    """Merge each document's overlapping or adjacent windows into disjoint intervals."""
    order = np.lexsort([duplicates["start"], duplicates["doc_id"]])
    doc_ids = duplicates["doc_id"][order]
    starts = duplicates["start"][order]
    is_boundary = (doc_ids[1:] != doc_ids[:-1]) | (np.diff(starts) > window)
    is_start = np.r_[True, is_boundary]
    is_end = np.r_[is_boundary, True]
    spans = pa.StructArray.from_arrays(
        [starts[is_start], starts[is_end] + window], ["start", "end"]
    )
    offsets = run_offsets(doc_ids[is_start])
    return pa.table(
        {"doc_id": doc_ids[is_start][offsets[:-1]], "removed": to_lists(spans, offsets)}
    )
