"""Approximate nearest neighbour search by Euclidean distance, with balanced posting lists.

The design follows Chen et al., "SPANN" (2021). Only centroids are held in memory. Each vector is
assigned to its nearest centroid's posting list, and replicated to others if it lies near a boundary.
A query traverses the centroid graph and probes the lists within a ratio of its nearest centroid's distance.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    lit,
    size,
)

from perilscope.llm.centroid_graph import CentroidGraph, squared_distances
from perilscope.llm.sampling import bounded_sample
from perilscope.runtime import broadcast_if_small, repartition_for_compute, stage

SAMPLES_PER_LIST = 32
# Approximate number of posting list vectors, and of queries, that a task compares at a time.
PAGE_ROWS = 2048

_QUERIES_PER_MATMUL = 64
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


def stage_valid_vectors(df: DataFrame) -> DataFrame:
    """Stage the `vec_id` and `embedding` of the rows that are valid for search.

    Drops rows with a null id, and vectors that are null, empty or all zero, contain a null or
    non-finite component, or do not have the most common dimension. Rows are deduplicated by id,
    keeping the vector that sorts first. Extra columns are ignored regardless of name.
    """
    valid = df.select(col("vec_id").cast("long"), "embedding").where(
        """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
           AND forall(embedding, x -> abs(x) < double('inf'))"""
    )
    modal_dim = (
        valid.groupBy(size("embedding").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    matching_dim = valid.where(
        size("embedding") == (modal_dim.length if modal_dim else 0)
    )
    return stage(
        matching_dim.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


@dataclass(frozen=True)
class VectorIndex:
    """An index of `vectors`, with their `postings` by `list` and the centroid `graph` (None if empty)."""

    graph: CentroidGraph | None
    vectors: DataFrame
    postings: DataFrame

    def search(
        self, queries: DataFrame, k: int, ratio: float, page_rows: int = PAGE_ROWS
    ) -> DataFrame:
        """Return the approximate `k` nearest neighbours of `queries`, which have the same schema as `vectors`.

        To avoid skew, even from heavily duplicated vectors, long posting lists are split into pages and
        the queries of a hot list into blocks. Every page is compared with every block of the same list.

        Returns:
            `query_id`, a one-based `rank`, `vec_id` and `score`, the exact distance in double precision.
            Ties are broken by the smaller id, and the query's own id is excluded. A query has fewer than
            `k` rows only if there are fewer candidates. An empty index returns no rows.
        """
        queries = queries if self.graph else queries.limit(0)
        probes = stage(
            _assign_to_lists(
                queries, partial(_select_probe_lists, self.graph, ratio, k + 1)
            )
        )
        page_counts, block_counts = (
            df.groupBy("list").agg(ceil(count("*") / page_rows).alias(name))
            for df, name in ((self.postings, "pages"), (probes, "blocks"))
        )
        layout = broadcast_if_small(stage(page_counts.join(block_counts, "list")))
        tiles = _group_by_tile(probes, layout, "block", "page").cogroup(
            _group_by_tile(self.postings, layout, "page", "block")
        )
        return _rank_candidates(
            tiles.applyInArrow(
                lambda block, page: _find_top_k_in_page(block, page, k),
                _CANDIDATE_SCHEMA,
            ),
            k,
        )

    def calibrate(self, k: int, recall: float = 0.97, num_queries: int = 500) -> float:
        """Return the smallest search ratio that achieves the target `recall` on a sample of the vectors."""
        queries = stage(bounded_sample(self.vectors, "vec_id", num_queries, seed=1))
        ground_truth = broadcast(
            find_exact_neighbours(self.vectors, queries, k, num_queries)
        )
        true_postings = (
            self.postings.join(ground_truth, "vec_id")
            .select("query_id", "vec_id", "list")
            .toArrow()
            .to_pandas()
        )
        embedding_by_id = dict(queries.collect())
        min_ratios = []
        for query_id, postings in true_postings.groupby("query_id"):
            distances = np.linalg.norm(
                self.graph.centroids - embedding_by_id[query_id], axis=1
            )
            min_list_distance = (
                postings["list"].map(distances.item).groupby(postings["vec_id"]).min()
            )
            # The nearest k + 1 lists are always probed, and the ratio has no effect on a query that equals a centroid.
            pruned = (min_list_distance > np.sort(distances)[: k + 1][-1]) & (
                distances.min() > 0
            )
            min_ratios.extend((min_list_distance / distances.min()).where(pruned, 1.0))
        return (
            float(np.quantile(min_ratios, recall, method="higher"))
            if min_ratios
            else 1.0
        )


def build_index(
    vectors: DataFrame,
    max_lists: int = 8192,
    max_replicas: int = 4,
    closure: float = 1.1,
) -> VectorIndex:
    """Index all n `vectors` in approximately sqrt(n) posting lists.

    Args:
        vectors: The result of `stage_valid_vectors`.
        max_lists: Caps the target number of lists. Centroids are fitted on `SAMPLES_PER_LIST` vectors per list.
        max_replicas: The maximum number of lists that can contain the same vector.
        closure: A vector is replicated to another list if that centroid is within this ratio of the nearest distance.
    """
    num_lists = min(max_lists, math.isqrt(vectors.count()))
    sample = bounded_sample(vectors, "vec_id", SAMPLES_PER_LIST * num_lists).toArrow()
    graph = (
        CentroidGraph.fit(_to_embedding_matrix(sample), num_lists)
        if num_lists
        else None
    )
    postings = _assign_to_lists(
        vectors, lambda matrix: graph.assign(matrix, max_replicas, closure)
    )
    return VectorIndex(graph, vectors, stage(postings))


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, max_queries: int = 10_000
) -> DataFrame:
    """Find the exact `k` nearest neighbours of up to `max_queries` queries by brute force, as ground truth for `search`."""
    query_table = queries.limit(max_queries + 1).toArrow()
    if len(query_table) > max_queries:
        raise ValueError(f"An exact search takes at most {max_queries} queries")

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_in_page(query_table, pa.table(batch), k).to_batches()

    return _rank_candidates(vectors.mapInArrow(search_batches, _CANDIDATE_SCHEMA), k)


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours present in `retrieved`, or 1 if `exact` is empty."""
    hits = exact.join(
        retrieved.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _to_embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(table["embedding"]), float).reshape(
        len(table), -1
    )


def _assign_to_lists(
    df: DataFrame, assign_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Emit each row once for every posting `list` that `assign_fn` assigns it to."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_MATMUL):
                chunk = batch.slice(start, _QUERIES_PER_MATMUL)
                row_indices, list_ids = assign_fn(_to_embedding_matrix(chunk))
                yield chunk.take(row_indices).append_column("list", pa.array(list_ids))

    vectors = df.select("vec_id", "embedding")
    return vectors.mapInArrow(
        assign_batches, vectors.withColumn("list", lit(None).cast("long")).schema
    )


def _group_by_tile(
    df: DataFrame, layout: DataFrame, salt_col: str, replica_col: str
) -> GroupedData:
    """Group each list into tiles by hashing rows into `salt_col` and replicating them across `replica_col`."""
    tile_keys = "list", "page", "block"
    salted = df.join(layout, "list").selectExpr(
        *df.columns,
        f"pmod(xxhash64(vec_id), {salt_col}s) AS {salt_col}",
        f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
    )
    return repartition_for_compute(salted, *tile_keys).groupBy(*tile_keys)


def _select_probe_lists(
    graph: CentroidGraph, ratio: float, min_lists: int, queries: np.ndarray
) -> tuple[np.ndarray, ...]:
    probe_lists = [graph.select(query, ratio, min_lists) for query in queries]
    return np.repeat(
        np.arange(len(queries)), list(map(len, probe_lists))
    ), np.concatenate(probe_lists)


def _find_top_k_in_page(query_block: pa.Table, page: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest rows in a page, computing distances only once for duplicate vectors."""
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    if len(query_block) and len(page):
        ids = page["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(page)
        as_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
        _, unique_indices, inverse = np.unique(
            as_bytes, return_index=True, return_inverse=True
        )
        for queries in query_block.combine_chunks().to_batches(_QUERIES_PER_MATMUL):
            query_ids = queries["vec_id"].to_numpy()
            distances = _compute_top_k_distances(
                _to_embedding_matrix(queries), vectors[unique_indices], k + 1
            )[:, inverse]
            rows, columns = np.nonzero(
                (distances < np.inf) & (query_ids[:, None] != ids)
            )
            scores = distances[rows, columns]
            top_k = np.lexsort((ids[columns], scores, rows))[
                np.arange(len(rows)) - np.searchsorted(rows, rows) < k
            ]
            results.append((query_ids[rows[top_k]], ids[columns[top_k]], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        ["query_id", "vec_id", "score"],
    )


def _compute_top_k_distances(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return exact distances to each query's `k` nearest vectors, and infinity for the rest.

    Candidates are selected by matrix multiplication. Any within rounding error of the cutoff also get exact distances.
    """
    approx_squared = squared_distances(queries, vectors)
    kth = min(k, len(vectors)) - 1
    tolerance = 1e-12 * (
        (queries**2).sum(axis=1).max() + (vectors**2).sum(axis=1).max()
    )
    rows, columns = np.nonzero(
        approx_squared
        <= np.partition(approx_squared, kth, axis=1)[:, [kth]] + tolerance
    )
    distances = np.full_like(approx_squared, np.inf)
    distances[rows, columns] = np.linalg.norm(queries[rows] - vectors[columns], axis=1)
    return distances


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top `k` per query. Replicas share a dense rank, so we can limit before the shuffle and deduplicate after."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
        .distinct()
    )
