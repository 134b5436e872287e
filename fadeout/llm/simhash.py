"""Near-duplicate clustering using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each bit position is assigned a non-zero vector of ``radius + 1`` bits. Each non-zero vector v then
defines a mask: the positions whose vector has an odd dot product with v. Any ``radius`` vectors are
all orthogonal to some v, so two fingerprints within that Hamming distance match under its mask.
There are no false negatives.

Only distinct fingerprints are bucketed, so exact duplicates add no cost. Oversized buckets are
split recursively by applying the same construction to their unmasked bits, until all are small.
"""

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    size,
)

from fadeout.llm.batches import apply_in_batches, add_package_to_worker_path
from fadeout.llm.components import connected_components, min_reachable_nodes
from fadeout.llm.corpus import (
    KEY,
    join_selected_documents,
    document_key,
    materialize_and_release_shuffle,
    sanitized_text,
)
from fadeout.operators.joins import join_lookup

_SEED = 42
_SHINGLES_PER_BATCH = 65_535
_BUCKET_KEYS = ["mask", "bits"]


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, as a long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed
    with XXH64. A bit is set if it is set in more than half of the hashes. A shorter text forms a
    single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        packed = b"".join(
            _fingerprint(text_bytes or b"", shingle_words) for text_bytes in encoded
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return apply_in_batches(fingerprint_batch, text, "long")


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest id in the connected component. Null text is treated as empty, and texts with no words
    are clustered like any other. Duplicate rows are preserved. Null ids sort last, so
    ``component_id`` is null only if the component has no other id. Other columns are ignored, and
    empty input returns an empty result.
    """
    fingerprinted, distinct, representatives = _cluster_documents(
        docs, shingle_words, radius
    )
    component_lookup = join_lookup(
        distinct.drop(KEY), representatives, ["component"], rows_per_key="members"
    )
    doc_fingerprints = fingerprinted.select(f"{KEY}.doc_id", "fingerprint")
    clustered = join_lookup(
        doc_fingerprints, component_lookup, ["fingerprint"], rows_per_key="copies"
    )
    return clustered.select(
        "doc_id", "fingerprint", col(f"{KEY}.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the ``near_duplicate_classes``."""
    *_, representatives = _cluster_documents(docs, shingle_words, radius)
    return join_selected_documents(docs, representatives.select(KEY)).select(
        "document.*"
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks extending ``base_mask`` such that any ``radius`` other bits are unset in one."""
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    # The highest bit is the sign bit of a long, so its value is negative.
    free_bits = [
        bit
        for bit in (*(1 << pos for pos in range(63)), -1 << 63)
        if not base_mask & bit
    ]
    assignments = list(zip(free_bits, itertools.cycle(vectors)))
    return [
        base_mask
        | sum(bit for bit, vector in assignments if (vector & v).bit_count() % 2)
        for v in vectors
    ]


def spanning_links(
    fingerprints: DataFrame, radius: int, bucket_size: int = 256
) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all fingerprints within ``radius`` bits.

    The fingerprints must be distinct. Once a bucket has at most ``bucket_size`` members, they are
    compared pairwise in a single task, which emits at most one edge per member.
    """
    add_package_to_worker_path()
    # A bucket with over 2**radius members has more than ``radius`` free bits, so every mask grows.
    is_oversized = col("count") > max(bucket_size, 2**radius)
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    masks = [0]
    buckets = []
    while masks:
        members = _assign_buckets(pending, masks, radius)
        oversized = materialize_and_release_shuffle(
            members.groupBy(*_BUCKET_KEYS).count().filter(is_oversized)
        )
        flagged = join_lookup(members, oversized, _BUCKET_KEYS, rows_per_key="count")
        small_buckets = flagged.filter(isnull("count")).groupBy(*_BUCKET_KEYS)
        buckets.append(
            small_buckets.agg(collect_list("fingerprint").alias("members")).select(
                "members"
            )
        )
        if masks := [row.mask for row in oversized.select("mask").distinct().collect()]:
            pending = materialize_and_release_shuffle(flagged.filter(is_oversized))
    candidate_buckets = functools.reduce(DataFrame.union, buckets).filter(
        size("members") > 1
    )
    return candidate_buckets.mapInArrow(
        functools.partial(_link_bucket_members, radius=radius), "a long, b long"
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row, per-fingerprint and per-component tables with their minimum document keys."""
    fingerprint = simhash(sanitized_text(), shingle_words).alias("fingerprint")
    fingerprinted = materialize_and_release_shuffle(
        docs.select(document_key(), fingerprint)
    )
    min_key = F.min(KEY).alias(KEY)
    distinct = materialize_and_release_shuffle(
        fingerprinted.groupBy("fingerprint").agg(min_key, count("*").alias("copies"))
    )
    components = connected_components(spanning_links(distinct, radius))
    distinct = materialize_and_release_shuffle(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
    ).withColumn("component", coalesce("component", "fingerprint"))
    return (
        fingerprinted,
        distinct,
        distinct.groupBy("component").agg(min_key, count("*").alias("members")),
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    # On bytes, ``lower`` and ``split`` only handle ASCII letters and whitespace.
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _assign_buckets(members: DataFrame, masks: Iterable[int], radius: int) -> DataFrame:
    """Assign each fingerprint to one bucket per mask that extends its current mask."""
    entries = (
        f"{mask}L, array({', '.join(f'{extended}L' for extended in set(covering_masks(radius, mask)))})"
        for mask in masks
    )
    extended_masks = expr(f"map({', '.join(entries)})")[col("mask")]
    exploded = members.select("fingerprint", explode(extended_masks).alias("mask"))
    return exploded.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def _link_bucket_members(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bucket_ids = np.r_[pc.list_parent_indices(batch["members"]).to_numpy(), -1]
        left = right = np.arange(len(members))
        edges = [np.empty((2, 0), np.int64)]
        while len(left):
            same_bucket = bucket_ids[left] == bucket_ids[right + 1]
            left = left[same_bucket]
            right = right[same_bucket] + 1
            within_radius = (
                np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
                <= radius
            )
            edges.append(np.stack([left[within_radius], right[within_radius]]))
        roots = members[min_reachable_nodes(len(members), *np.hstack(edges))]
        yield pa.record_batch(
            {"a": members[roots != members], "b": roots[roots != members]}
        )
