"""Tests that covering LSH and graph contraction find the same clusters as an all-pairs comparison."""

import itertools
import random
from collections import Counter

import pytest
import xxhash

from fadeout.llm.components import connected_components
from fadeout.llm.queries import simhash_classes
from fadeout.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_classes,
    spanning_links,
)
from fadeout.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def compute_simhash(text) -> int:
    words = split_words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def find_near_duplicate_pairs(fingerprints: dict, radius: int = 2):
    for (a, left), (b, right) in itertools.combinations(fingerprints.items(), 2):
        if ((left ^ right) % 2**64).bit_count() <= radius:
            yield a, b


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_any_bit_flips_within_radius_are_excluded_by_some_mask(radius):
    for fixed_bits in (0, covering_masks(radius)[-1]):
        masks = covering_masks(radius, fixed_bits)
        free_bits = [
            1 << position for position in range(64) if not fixed_bits >> position & 1
        ]
        for bits in itertools.combinations(free_bits, radius):
            assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize("radius, bucket_size", [(2, 256), (2, 12), (1, 2)])
def test_oversized_buckets_preserve_connected_components(
    spark, at_scale, radius, bucket_size
):
    rng, fingerprints = random.Random(6), set()
    for centre in (0, rng.getrandbits(64)):
        for _ in range(400):
            flip_mask = sum(
                1 << position
                for position in rng.sample(range(36, 64), rng.randint(3, 6))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = create_small_df(
        spark, ({"fingerprint": value} for value in fingerprints), "fingerprint long"
    )
    expected = find_connected_components(
        find_near_duplicate_pairs(dict(zip(fingerprints, fingerprints)), radius)
    )
    assert len(expected) > 5
    assert (
        find_connected_components(
            spanning_links(fingerprints_df, radius, bucket_size).collect()
        )
        == expected
    )


def test_contracts_path_and_star_graphs_in_small_tasks(spark):
    edges = [*itertools.pairwise(range(120)), *((-1, leaf) for leaf in range(200, 260))]
    edges += [(300, 301), (301, 300), (400, 401), (5, 5)]
    edges_df = create_small_df(
        spark, ({"a": a, "b": b} for a, b in edges), "a long, b long"
    )
    actual = connected_components(edges_df, links_per_task=25).collect()
    assert find_connected_components(actual) == find_connected_components(edges)
    assert len(actual) == 185 and len({component for _, component in actual}) == 4


def test_handles_edge_case_long_and_duplicate_rows(spark, at_scale):
    long_text = generate_text(70_000, 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (40, long_text.upper() + " more"),
    ]
    rows += [
        (4, "one"),
        (4, "a text of its own"),
        (None, "ONE"),
        (None, "without any id"),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    cluster_ids = {"ONE": 4, long_text: 40} | dict.fromkeys(EDGE_CASE_TEXTS[:4], 0)
    expected = [
        (doc_id, compute_simhash(text), cluster_ids.get(text, doc_id))
        for doc_id, text in rows
    ]
    actual = near_duplicate_classes(docs).collect()
    assert Counter(
        (doc_id, simhash % 2**64, cluster_id) for doc_id, simhash, cluster_id in actual
    ) == Counter(expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    canonical_rows = {
        (doc_id, text)
        for doc_id, text in rows
        if cluster_ids.get(text, doc_id) == doc_id
    }
    assert Counter(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == Counter(
        canonical_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(corpus(spark, [])).collect() == []


def test_query_matches_all_pairs_comparison(spark, sample_dir):
    hashes = {
        doc_id: compute_simhash(text)
        for doc_id, text in load_sample_texts(spark, sample_dir).items()
    }
    min_ids = {
        node: min(ids)
        for ids in find_connected_components(find_near_duplicate_pairs(hashes))
        for node in ids
    }
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", min_ids.get(doc_id, doc_id))
        for doc_id in sorted(hashes)
    ]
    assert collect_sorted_rows(simhash_classes(spark, sample_dir)) == expected
