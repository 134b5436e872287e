"""Tests for multi-index nearest neighbour search, compared against brute force."""

import math

import numpy as np
import pytest

from fadeout.llm.cells import Codebooks
from fadeout.llm.corpus import read_dataset_table
from fadeout.llm.multi_index import MultiIndex, nearest_neighbours, filter_valid_vectors
from fadeout.llm.queries import similar_vectors
from fadeout.session import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows


def make_vectors_df(spark, rows):
    records = ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows)
    embeddings = create_small_df(spark, records, "vec_id long, embedding array<double>")
    return filter_valid_vectors(with_conflicting_columns(embeddings))


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id) for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def recall(neighbours, ground_truth) -> float:
    retrieved_pairs = {(query_id, vec_id) for query_id, _, vec_id, *_ in neighbours}
    return np.mean(
        [(query_id, vec_id) in retrieved_pairs for query_id, _, vec_id in ground_truth]
    )


def test_walk_visits_all_cells_in_summed_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(200, 7)), 9)
    query = rng.normal(size=7)
    cell_distances = -np.add.outer(
        codebooks.first @ query[:4], codebooks.second @ query[4:]
    )
    assert list(codebooks.walk(query)) == np.argsort(cell_distances.ravel()).tolist()


def test_exhaustive_search_is_exact_with_many_duplicate_vectors(spark, at_scale):
    matrix = np.random.default_rng(1).normal(size=(900, 9))
    matrix[::3] = matrix[0] * 2
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = MultiIndex.build(vectors, shard_rows=100)
    assert (
        max(size for _, size in index.entries.groupBy("shard").count().collect()) < 150
    )
    neighbours = collect_sorted_rows(index.search(vectors, 5, candidates=900))
    assert [row[:3] for row in neighbours] == list(
        brute_force_top_k(matrix, range(900), 5)
    )
    assert all(
        score == pytest.approx(matrix[query_id] @ matrix[vec_id])
        for query_id, _, vec_id, score in neighbours
    )


def test_clustered_vectors_with_varying_norms_need_few_candidates(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(40, 16)) * rng.uniform(0.5, 2, (40, 1))
    matrix = centroids[rng.integers(40, size=6000)] + rng.normal(size=(6000, 16)) / 10
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = MultiIndex.build(vectors, training_rows=2000)
    queries = vectors.filter("vec_id % 9 = 0")
    num_candidates = index.candidates_for(queries, 10, recall=0.95)
    neighbours = index.search(queries, 10, num_candidates)
    actual_recall = recall(
        neighbours.collect(), brute_force_top_k(matrix, range(0, 6000, 9), 10)
    )
    assert num_candidates < 1000 and actual_recall > 0.9
    assert index.recall_of(neighbours, queries, 10) == pytest.approx(
        actual_recall, abs=0.04
    )


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [-1.0, 5.0]),
        (3, [9.0, 9.0]),
    ]
    vectors = make_vectors_df(
        spark, [*rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours = nearest_neighbours(
        vectors, vectors.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert collect_sorted_rows(neighbours) == [(1, 1, 2, 2.0), (1, 2, 3, -1.0)]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3.0])]])
def test_returns_no_neighbours_with_fewer_than_two_valid_vectors(spark, rows):
    vectors = make_vectors_df(spark, rows)
    assert nearest_neighbours(vectors, vectors).collect() == []


def test_similar_vectors_meets_recall_target(spark, large_sample_dir):
    embeddings = read_dataset_table(spark, large_sample_dir, "embeddings").orderBy(
        "vec_id"
    )
    matrix = np.array([row.embedding for row in embeddings.collect()])
    neighbours = similar_vectors(spark, large_sample_dir).collect()
    ground_truth = list(brute_force_top_k(matrix, range(0, len(matrix), 20), 20))
    assert (
        len(neighbours) == len(ground_truth) and recall(neighbours, ground_truth) >= 0.9
    )
