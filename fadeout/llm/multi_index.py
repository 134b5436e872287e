"""Approximate maximum inner product search with an inverted multi-index (Babenko and Lempitsky).

Each vector is assigned to a cell defined by a pair of centroids. Cells are packed into equal-sized
shards, and a large cell spans several. A query traverses cells until it has enough candidates and
is routed only to the shards containing them. Each shard processes its queries in blocks, reranking
the candidates by exact inner product.

The number of candidates needed depends on how clustered the vectors are, so it is calibrated to
the requested recall against a brute-force search on a sample of the queries.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fadeout.llm.batches import (
    add_package_to_worker_path,
    sizes_to_offsets,
    run_offsets,
    to_lists,
    to_matrix,
)
from fadeout.llm.cells import Codebooks
from fadeout.llm.corpus import materialize_and_release_shuffle
from fadeout.operators.joins import join_lookup
from fadeout.operators.ordering import top_per_group
from fadeout.session import create_small_df

_ROWS_PER_CELL = 16
# The array of cell sizes is sent to every task; this limit keeps it within 8 MB.
_MAX_CENTROIDS = 1024
# A shard is replicated once per query block, and each block is scored in smaller batches.
_QUERIES_PER_BLOCK, _QUERIES_AT_ONCE = 8192, 256
_PROBE_SCHEMA = "vec_id long, vector array<double>, shard long, cells array<long>"
_CANDIDATE_SCHEMA = "query_id long, vec_id long, cell long, score double"
_NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` (renamed to ``vector``) for each searchable row.

    Drops rows with a null id, and vectors that are null, are all zeros, contain a null or
    non-finite component, or differ from the most common length (the shorter on a tie).
    Deduplicates by id, keeping the minimum vector. Other columns are ignored.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    valid_rows = embeddings.filter(isnotnull("vec_id") & is_valid)
    length_counts = valid_rows.groupBy(F.size(vector).alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    same_length_rows = valid_rows.filter(
        F.size(vector) == (most_common.length if most_common else 0)
    )
    by_id = same_length_rows.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return materialize_and_release_shuffle(by_id.agg(F.min(vector).alias("vector")))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95
) -> DataFrame:
    """Index ``vectors`` and find each query's top ``k`` neighbours at the target ``recall``.

    Both inputs must come from ``filter_valid_vectors``. The result is empty if either is empty.
    """
    if vectors.isEmpty() or queries.isEmpty():
        return create_small_df(vectors.sparkSession, [], _NEIGHBOUR_SCHEMA)
    index = MultiIndex.build(vectors)
    return index.search(queries, k, index.candidates_for(queries, k, recall))


@dataclass(frozen=True)
class MultiIndex:
    """A sharded index whose ``entries`` have ``vec_id``, ``vector``, ``cell`` and ``shard``."""

    layout: "_Layout"
    entries: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, training_rows: int = 32_768, shard_rows: int = 8192
    ) -> "MultiIndex":
        """Index a non-empty set of vectors, fitting centroids on at most ``training_rows`` rows.

        Shards hold about ``shard_rows`` entries, or fewer if that would leave cores idle.
        """
        add_package_to_worker_path()
        num_centroids = min(
            math.ceil(math.sqrt(vectors.count() / _ROWS_PER_CELL)), _MAX_CENTROIDS
        )
        codebooks = Codebooks.fit(
            _sample_vectors(vectors, training_rows, "centroids")[1], num_centroids
        )

        @arrow_udf("long")
        def assign_cell(batch: pa.Array) -> pa.Array:
            return pa.array(codebooks.assign(to_matrix(batch, codebooks.dimension)))

        entries = materialize_and_release_shuffle(
            vectors.select("vec_id", "vector", assign_cell("vector").alias("cell"))
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.cells, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        rows_per_core = math.ceil(
            cell_sizes.sum() / vectors.sparkSession.sparkContext.defaultParallelism
        )
        layout = _Layout(codebooks, cell_sizes, min(shard_rows, rows_per_core))

        @arrow_udf("long")
        def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            return pa.array(layout.shard_of(cells.to_numpy(), hashes.to_numpy()))

        return cls(
            layout,
            entries.withColumn("shard", assign_shard("cell", xxhash64("vec_id"))),
        )

    def search(self, queries: DataFrame, k: int, candidates: int) -> DataFrame:
        """Find each query's top ``k`` among at least ``candidates`` entries, excluding itself.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id.
        """
        route = functools.partial(self.layout.route, candidates=max(candidates, k + 1))
        probes = materialize_and_release_shuffle(
            queries.mapInArrow(route, _PROBE_SCHEMA)
        )
        probe_counts = probes.groupBy("shard").agg(count("*").alias("visits"))
        num_blocks = ceil(col("visits") / _QUERIES_PER_BLOCK)
        salted_probes = join_lookup(
            probes, probe_counts, ["shard"], rows_per_key="visits"
        )
        salted_probes = salted_probes.withColumn(
            "block", pmod(xxhash64("vec_id"), num_blocks)
        )
        replicated_entries = join_lookup(self.entries, probe_counts, ["shard"], "inner")
        replicated_entries = replicated_entries.withColumn(
            "block", explode(sequence(lit(0), num_blocks - 1))
        )
        dimension = self.layout.codebooks.dimension

        def rerank(block: pa.Table, shard: pa.Table) -> pa.Table:
            shard, starts = shard.sort_by("vec_id"), range(
                0, len(block) + 1, _QUERIES_AT_ONCE
            )
            batches = (block.slice(start, _QUERIES_AT_ONCE) for start in starts)
            return pa.concat_tables(
                [_rerank(batch, shard, dimension, k) for batch in batches]
            )

        cogrouped = salted_probes.groupBy("shard", "block").cogroup(
            replicated_entries.groupBy("shard", "block")
        )
        return _rank_top_k(cogrouped.applyInArrow(rerank, _CANDIDATE_SCHEMA), k).drop(
            "cell"
        )

    def candidates_for(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> int:
        """Estimate the candidate count needed to reach ``recall`` from a sample of the queries."""
        ids, vectors = _sample_vectors(queries, sample_size, "depth")
        ground_truth = self._brute_force(ids, vectors, k).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        depths = [
            depth
            for query_id, vector in zip(ids, vectors)
            for depth in self.layout.depths(
                vector, cells[query_ids == query_id].tolist()
            )
        ]
        return int(np.quantile(depths or [1], recall, method="higher"))

    def recall_of(
        self, results: DataFrame, queries: DataFrame, k: int, sample_size: int = 256
    ) -> float:
        """Measure recall@k of ``results`` on a query sample independent of the calibration one."""
        ground_truth = materialize_and_release_shuffle(
            self._brute_force(*_sample_vectors(queries, sample_size, "recall"), k)
        )
        missed = ground_truth.join(results, ["query_id", "vec_id"], "left_anti")
        return 1 - missed.count() / max(ground_truth.count(), 1)

    def _brute_force(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> DataFrame:
        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = pa.table(batch).sort_by("vec_id")
                scores = _inner_products(
                    queries, to_matrix(entries["vector"], queries.shape[1])
                )
                yield from _top_entries(query_ids, entries, scores, k).to_batches()

        return _rank_top_k(
            self.entries.drop("shard").mapInArrow(score_batches, _CANDIDATE_SCHEMA), k
        )


@dataclass(frozen=True)
class _Layout:
    """Maps cells to contiguous slot ranges, split into shards of ``shard_rows`` slots."""

    codebooks: Codebooks
    sizes: np.ndarray
    shard_rows: int

    @functools.cached_property
    def _first_slots(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes)

    def shard_of(self, cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return (
            self._first_slots[cells] + hashes % self.sizes[cells]
        ) // self.shard_rows

    def depths(self, query: np.ndarray, cells: list[int]) -> list[int]:
        """Return the minimum candidate count at which the query probes each of ``cells``."""
        target_cells = set(cells)
        cell_depths = (
            (cell, num_seen + 1)
            for cell, num_seen in self._walk(query)
            if cell in target_cells
        )
        depth_by_cell = dict(itertools.islice(cell_depths, len(target_cells)))
        return [depth_by_cell[cell] for cell in cells]

    def route(
        self, batches: Iterator[pa.RecordBatch], candidates: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per query and probed shard, listing the cells to search in that shard."""
        for batch in batches:
            for row_index, query in enumerate(
                to_matrix(batch["vector"], self.codebooks.dimension)
            ):
                probed = itertools.takewhile(
                    lambda step: step[1] < candidates, self._walk(query)
                )
                cells = np.sort([cell for cell, _ in probed])
                first_shards = self.shard_of(cells, 0)
                last_shards = self.shard_of(cells, -1)
                shard_counts = last_shards - first_shards + 1
                shards = np.repeat(
                    first_shards - sizes_to_offsets(shard_counts)[:-1], shard_counts
                ) + np.arange(shard_counts.sum())
                offsets = run_offsets(shards)
                yield (
                    batch.select(["vec_id", "vector"])
                    .take(np.full(len(offsets) - 1, row_index))
                    .append_column("shard", pa.array(shards[offsets[:-1]]))
                    .append_column(
                        "cells", to_lists(np.repeat(cells, shard_counts), offsets)
                    )
                )

    def _walk(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield non-empty cells, nearest first, each with the total size of the cells before it."""
        num_seen, get_size = 0, self.sizes.item
        for cell in self.codebooks.walk(query):
            if size := get_size(cell):
                yield cell, num_seen
                num_seen += size


def _sample_vectors(
    vectors: DataFrame, sample_size: int, salt: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors of a deterministic sample of up to ``sample_size`` rows."""
    bucket = pmod(xxhash64(lit(salt), "vec_id"), lit(vectors.count()))
    rows = (
        vectors.filter(bucket < 2 * sample_size)
        .orderBy(bucket, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    return rows["vec_id"].to_numpy(), to_matrix(rows["vector"], len(rows["vector"][0]))


def _inner_products(queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
    # Unlike BLAS, einsum uses a fixed summation order, so identical vectors tie exactly.
    return np.einsum("qd,ed->qe", queries, entries)


def _rerank(block: pa.Table, shard: pa.Table, dimension: int, k: int) -> pa.Table:
    """Score each query in a block against the entries in its probed cells; keep the top ``k``."""
    queries, entries = (
        to_matrix(table["vector"], dimension) for table in (block, shard)
    )
    query_indices = pc.list_parent_indices(block["cells"].combine_chunks()).to_numpy()
    entry_indices_by_cell = _group_indices_by_value(shard["cell"].to_numpy())
    scores = np.full((len(queries), len(entries)), -np.inf)
    for cell, probe_indices in _group_indices_by_value(
        pc.list_flatten(block["cells"]).to_numpy()
    ).items():
        if cell in entry_indices_by_cell:
            rows = query_indices[probe_indices]
            columns = entry_indices_by_cell[cell]
            scores[rows[:, None], columns] = _inner_products(
                queries[rows], entries[columns]
            )
    return _top_entries(block["vec_id"].to_numpy(), shard, scores, k)


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values)
    offsets = run_offsets(values[order])
    return dict(
        zip(values[order[offsets[:-1]]].tolist(), np.split(order, offsets[1:-1]))
    )


def _top_entries(
    query_ids: np.ndarray, entries: pa.Table, scores: np.ndarray, k: int
) -> pa.Table:
    """Return the top ``k`` entries per query. ``entries`` must be sorted by id to break ties."""
    entry_ids = entries["vec_id"].to_numpy()
    scores[query_ids[:, None] == entry_ids] = -np.inf
    is_selected = scores > -np.inf
    if len(entry_ids) > k:
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        is_higher = scores > kth_score
        is_tied = scores == kth_score
        remaining_slots = k - is_higher.sum(axis=1, keepdims=True)
        is_selected &= is_higher | is_tied & (
            is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots
        )
    rows, columns = np.nonzero(is_selected)
    arrays = (
        query_ids[rows],
        entry_ids[columns],
        entries["cell"].take(columns),
        scores[rows, columns],
    )
    return pa.table(list(arrays), ["query_id", "vec_id", "cell", "score"])


def _rank_top_k(scored_candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_per_group(scored_candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select(
        "query_id", col("position").alias("rank"), "vec_id", "score", "cell"
    )
