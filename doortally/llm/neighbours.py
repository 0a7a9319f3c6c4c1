"""Approximate nearest neighbour search by cosine similarity, using a k-means tree calibrated to a target recall.

The tree is fitted on a bounded sample and broadcast, and every row is assigned to a leaf. At search time, leaves are
grouped into *cells* of bounded size, with oversized leaves split across several cells. Each query is routed to the
cells of the leaves it probes. A task holds one cell in memory at a time and streams that cell's queries against it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    forall,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from doortally.functions.numbers import array_literal
from doortally.llm.arrays import (
    split_batches_by_bytes,
    group_by_label,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack,
    ranges,
    run_offsets,
    unpack,
)
from doortally.llm.kmeans_tree import KMeansTree
from doortally.llm.runtime import Batches, map_batches, ship_library, store
from doortally.workspace import get_shuffle_partitions

_CELL_BYTES = 32 << 20
_MIN_CELL_ROWS = 256
_MAX_BATCH_ELEMENTS = 1 << 21
# Well above the floating-point error of a matrix product of unit vectors.
_ROUNDING_TOLERANCE = 1e-9
_PROBE_GROWTH_FACTOR = 1.1


@dataclass(frozen=True)
class VectorIndex:
    """A broadcast k-means tree and the indexed ``rows``, with columns ``id``, ``vector`` (packed) and ``leaf``."""

    tree: Broadcast
    rows: DataFrame
    leaf_sizes: np.ndarray
    dimension: int


def build_index(
    vectors_df: DataFrame,
    max_sample: int = 20_000,
    branching: int = 16,
    leaf_size: int = 96,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over ``vec_id`` and ``embedding``, fitting the tree on at most ``max_sample`` rows.

    Each leaf holds up to ``leaf_size`` sampled vectors. A row is skipped if its id is null, or if its vector is
    null, all zeros, has a null or non-finite component, or does not have the most common dimension.
    """
    spark = vectors_df.sparkSession
    ship_library(spark)
    dimension_counts_df = (
        _filter_valid_vectors(vectors_df)
        .groupBy(F.size("vector").alias("dimension"))
        .count()
    )
    dimension, count = dimension_counts_df.orderBy(
        desc("count"), "dimension"
    ).first() or (1, 0)
    rows = _filter_valid_vectors(vectors_df).filter(F.size("vector") == dimension)

    sample = _to_scaled_matrix(
        _sample_by_hash(rows, count, max_sample, seed)
        .toArrow()["vector"]
        .combine_chunks(),
        dimension,
    )
    tree = spark.sparkContext.broadcast(
        KMeansTree.fit(_l2_normalize(sample), branching, leaf_size, seed)
    )
    rows = _index_vectors(rows, tree, dimension)
    leaf_counts = dict(rows.groupBy("leaf").count().collect())
    return VectorIndex(
        tree,
        rows,
        np.array([leaf_counts.get(leaf, 0) for leaf in range(tree.value.leaves)]),
        dimension,
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    max_calibration: int = 256,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

    An exact search on up to ``max_calibration`` queries determines how many leaves must be probed to reach
    ``recall``, and that probe count is used for all queries. A recall of 1 probes every leaf. A query always keeps
    probing until it has ``k`` candidates. Ties are broken by the smaller id. Queries have the same schema and
    validity rules as indexed rows. A query never matches a row with its own id, and queries that share an id are
    ranked together in one result list.
    """
    if k < 1 or not 0 <= recall <= 1:
        raise ValueError("k must be positive, and the recall between 0 and 1.")
    queries = (
        _filter_valid_vectors(queries)
        .filter(F.size("vector") == index.dimension)
        .distinct()
    )
    queries = _index_vectors(queries, index.tree, index.dimension)
    visits = (
        index.tree.value.leaves
        if recall == 1
        else _calibrate_probe_count(index, queries, k, recall, max_calibration)
    )
    return _search(index, queries, k, visits).drop("leaf")


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    rows = vectors_df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    ).toDF("id", "vector")
    # Spark orders NaN above infinity, so the first condition also rejects NaN.
    is_valid = forall("vector", lambda x: F.abs(x) < math.inf) & exists(
        "vector", lambda x: x != 0
    )
    return rows.filter(col("id").isNotNull() & is_valid)


def _sample_by_hash(rows: DataFrame, count: int, size: int, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` of ``count`` rows by hash. Pre-filtering avoids sending ``size`` rows from every task."""
    id_hash = pmod(xxhash64("id", lit(seed)), lit(1 << 52))
    return (
        rows.filter(id_hash / (1 << 52) * count < 1.1 * size + 20)
        .orderBy(id_hash, "vector")
        .limit(size)
    )


def _index_vectors(rows: DataFrame, tree: Broadcast, dimension: int) -> DataFrame:
    return store(
        map_batches(
            rows,
            _assign_leaves,
            "id long, vector binary, leaf int",
            tree=tree,
            dimension=dimension,
        )
    )


def _calibrate_probe_count(
    index: VectorIndex, queries: DataFrame, k: int, recall: float, max_queries: int
) -> int:
    """Estimate how many leaves a query must probe to reach ``recall``.

    Collects up to ``max_queries`` vectors to the driver, with ``k`` leaf ids for each.
    """
    tree = index.tree.value
    sample_df = store(_sample_by_hash(queries, queries.count(), max_queries))
    exact_df = _search(index, sample_df, k, tree.leaves)
    true_leaves = dict(exact_df.groupBy("query_id").agg(collect_list("leaf")).collect())
    required_probes = []
    for query in sample_df.collect():
        probe_ranks = np.argsort(list(tree.best_bin_first(np.frombuffer(query.vector))))
        required_probes += (probe_ranks[true_leaves.get(query.id, [])] + 1).tolist()
    visits = 1
    while np.count_nonzero(np.array(required_probes) <= visits) < recall * len(
        required_probes
    ):
        visits = math.ceil(visits * _PROBE_GROWTH_FACTOR)
    return visits


def _search(index: VectorIndex, queries: DataFrame, k: int, visits: int) -> DataFrame:
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    rows_per_cell = max(
        min(
            index.leaf_sizes.sum() // num_partitions,
            _CELL_BYTES // (8 * index.dimension),
        ),
        _MIN_CELL_ROWS,
    )
    first_cells, cell_counts = _plan_cells(index.leaf_sizes, rows_per_cell)
    first_cell, cell_count = (
        array_literal(a.tolist(), "bigint")[col("leaf")]
        for a in (first_cells, cell_counts)
    )
    indexed_df = index.rows.withColumn(
        "cell", first_cell + pmod(xxhash64("id", "vector"), cell_count)
    )

    routing_kwargs = {
        "tree": index.tree,
        "leaf_sizes": index.leaf_sizes,
        "cells": (first_cells, cell_counts),
    }
    schema = "cell long, id long, vector binary, leaves binary"
    routed_df = map_batches(
        queries.repartition(num_partitions, "id"),
        _route,
        schema,
        visits=visits,
        k=k,
        **routing_kwargs,
    )
    cells_df = indexed_df.unionByName(routed_df, allowMissingColumns=True).repartition(
        num_partitions, "cell"
    )
    cells_df = cells_df.sortWithinPartitions("cell", col("leaf").asc_nulls_last())
    candidates_df = map_batches(
        cells_df, _scan_cells, "query_id long, vec_id long, score double, leaf int", k=k
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    ).filter(col("rank") <= k)


def _plan_cells(
    leaf_sizes: np.ndarray, rows_per_cell: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first cell id and cell count. A cell's expected size is below ``3 * rows_per_cell``."""
    return lengths_to_offsets(leaf_sizes)[:-1] // rows_per_cell, np.maximum(
        leaf_sizes // rows_per_cell, leaf_sizes > 0
    )


def _to_scaled_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Convert vectors to matrix rows, scaling each by a power of two.

    Scaling preserves cosine similarity and prevents overflow or underflow when the components are squared.
    """
    matrix = vectors.flatten().to_numpy().reshape(-1, dimension)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unpack_vectors(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return unpack(rows["vector"], np.float64)[0].reshape(len(rows), -1)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_leaves(batches: Batches, tree: Broadcast, dimension: int) -> Batches:
    for batch in batches:
        matrix = _to_scaled_matrix(batch["vector"], dimension)
        vectors = pack(matrix.ravel(), np.arange(len(batch) + 1) * dimension)
        yield pa.record_batch(
            {"id": batch["id"], "vector": vectors, "leaf": tree.value.leaves_of(matrix)}
        )


def _probe_leaves(
    tree: KMeansTree, query: np.ndarray, leaf_sizes: list[int], visits: int, k: int
) -> Iterator[int]:
    num_candidates = 0
    for num_probed, leaf in enumerate(tree.best_bin_first(query)):
        # Require more than k candidates, since one may be the query itself.
        if num_probed >= visits and num_candidates > k:
            break
        num_candidates += leaf_sizes[leaf]
        yield leaf


def _route(
    batches: Batches,
    tree: Broadcast,
    leaf_sizes: np.ndarray,
    cells: tuple[np.ndarray, np.ndarray],
    visits: int,
    k: int,
) -> Batches:
    """Yield one row per (query, cell) pair, with the ``leaves`` to probe in that cell."""
    (first_cells, cell_counts), sizes = cells, leaf_sizes.tolist()
    for batch in split_batches_by_bytes(
        batches, "vector", _CELL_BYTES // (first_cells[-1] + cell_counts[-1] + 1) + 1
    ):
        leaves_per_query = [
            sorted(_probe_leaves(tree.value, query, sizes, visits, k))
            for query in _unpack_vectors(batch)
        ]
        leaf_ids = np.concatenate(leaves_per_query).astype(np.int32)
        query_idx = offsets_to_segment_ids(
            lengths_to_offsets([len(leaves) for leaves in leaves_per_query])
        )
        cell_ids = ranges(first_cells[leaf_ids], cell_counts[leaf_ids])
        leaf_ids, query_idx = np.repeat(leaf_ids, cell_counts[leaf_ids]), np.repeat(
            query_idx, cell_counts[leaf_ids]
        )
        offsets = run_offsets(query_idx, cell_ids)
        routed = batch.take(query_idx[offsets[:-1]])
        columns = [
            cell_ids[offsets[:-1]],
            routed["id"],
            routed["vector"],
            pack(leaf_ids, offsets),
        ]
        yield pa.record_batch(columns, names=["cell", "id", "vector", "leaves"])


def _scan_cells(batches: Batches, k: int) -> Batches:
    """Yield each query's top ``k`` candidates per cell.

    Input must be sorted by cell, with each cell's indexed vectors (sorted by leaf) before its queries.
    """

    def iter_runs() -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
        for batch in batches:
            cell_ids = batch["cell"].to_numpy()
            is_query = batch["leaf"].is_null().to_numpy(zero_copy_only=False)
            for start, end in pairwise(run_offsets(cell_ids, is_query)):
                yield (cell_ids[start], is_query[start]), batch.slice(
                    start, end - start
                )

    current_cell = None
    for (cell_id, is_query), group in groupby(iter_runs(), itemgetter(0)):
        run_batches = map(itemgetter(1), group)
        if not is_query:
            current_cell = _Cell(
                cell_id, _prune_duplicate_vectors(pa.Table.from_batches(run_batches), k)
            )
        elif current_cell and current_cell.number == cell_id:
            chunk_size = _MAX_BATCH_ELEMENTS // len(current_cell.ids) + 1
            for queries in run_batches:
                yield from (
                    current_cell.nearest(queries.slice(start, chunk_size), k)
                    for start in range(0, len(queries), chunk_size)
                )


def _prune_duplicate_vectors(rows: pa.Table, k: int) -> pa.Table:
    """Keep the ``k + 1`` smallest ids among identical vectors.

    Only the ``k`` smallest ids other than the query's own can appear in its top ``k``.
    """
    vector_codes = (
        rows["vector"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    ids = rows["id"].to_numpy()
    order = np.lexsort([ids, vector_codes])
    dense_rank = offsets_to_segment_ids(run_offsets(vector_codes[order], ids[order]))
    group_offsets = run_offsets(vector_codes[order])
    rank_in_group = dense_rank - np.repeat(
        dense_rank[group_offsets[:-1]], np.diff(group_offsets)
    )
    return rows.take(np.sort(order[rank_in_group <= k]))


class _Cell:
    def __init__(self, number: int, rows: pa.Table):
        self.number = number
        self.ids = rows["id"].to_numpy()
        self.leaves = rows["leaf"].to_numpy()
        self.vectors = _unpack_vectors(rows)
        self.directions = _l2_normalize(self.vectors)

    def nearest(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each query's ``k`` nearest neighbours within the leaves it probes."""
        query_ids = queries["id"].to_numpy()
        vectors = _unpack_vectors(queries)
        approx_scores = self._rough_scores(queries, _l2_normalize(vectors))
        approx_scores[query_ids[:, None] == self.ids] = -np.inf
        kth_score = np.partition(approx_scores, -min(k, len(self.ids)), axis=1)[
            :, [-min(k, len(self.ids))]
        ]
        query_idx, row_idx = np.nonzero(approx_scores > kth_score - _ROUNDING_TOLERANCE)

        # Rescore element-wise: unlike a matrix product, this scores identical vectors equally regardless of position.
        scores = np.empty(len(query_idx))
        chunk_size = _MAX_BATCH_ELEMENTS // vectors.shape[1] + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(query_idx), chunk_size)
        ):
            a = vectors[query_idx[chunk]]
            b = self.vectors[row_idx[chunk]]
            scores[chunk] = (a * b).sum(axis=1) / (
                np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
            )
        order = np.lexsort([self.ids[row_idx], -scores, query_idx])
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        columns = [
            query_ids[query_idx[top_k]],
            self.ids[row_idx[top_k]],
            scores[top_k],
            self.leaves[row_idx[top_k]],
        ]
        return pa.record_batch(columns, names=["query_id", "vec_id", "score", "leaf"])

    def _rough_scores(
        self, queries: pa.RecordBatch, unit_vectors: np.ndarray
    ) -> np.ndarray:
        """Score each leaf against the queries that probe it in one matrix product. Unprobed pairs score ``-inf``."""
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        probed_leaves, offsets = unpack(queries["leaves"], np.int32)
        order, leaves, group_offsets = group_by_label(probed_leaves)
        for leaf, query_idx in zip(
            leaves,
            np.split(offsets_to_segment_ids(offsets)[order], group_offsets[1:-1]),
            strict=True,
        ):
            leaf_slice = slice(*np.searchsorted(self.leaves, [leaf, leaf + 1]))
            scores[query_idx, leaf_slice] = (
                unit_vectors[query_idx] @ self.directions[leaf_slice].T
            )
        return scores
