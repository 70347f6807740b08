import math

import numpy as np
import pytest

from perilscope.llm import queries
from perilscope.llm.centroid_graph import CentroidGraph
from perilscope.llm.neighbours import (
    build_index,
    find_exact_neighbours,
    compute_recall,
    stage_valid_vectors,
)
from tests.llm.support import row_multiset, with_conflicting_columns
from tests.support import table


def build_test_index(spark, rows, **index_options):
    embeddings = with_conflicting_columns(
        table(spark, "vec_id long, embedding array<double>", rows), "list", "query_id"
    )
    return build_index(stage_valid_vectors(embeddings), **index_options)


def brute_force_neighbours(vectors, query_ids, k=10):
    neighbours = []
    for query_id in sorted(query_ids):
        candidates = sorted(
            (math.dist(vectors[query_id], vector), i)
            for i, vector in vectors.items()
            if i != query_id
        )
        neighbours += [
            (query_id, rank, i, pytest.approx(score, rel=1e-12))
            for rank, (score, i) in enumerate(candidates[:k], 1)
        ]
    return neighbours


def make_clustered_vectors(count, seed=0):
    """Generate vectors from 40 clusters with highly skewed sizes."""
    rng = np.random.default_rng(seed)
    return rng.normal(0, 3, (40, 16))[rng.zipf(1.3, count) % 40] + rng.normal(
        0, 1, (count, 16)
    )


def test_query_meets_recall_target_with_exact_distances(spark, data_dir):
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet").filter(
        "embedding IS NOT NULL"
    )
    vectors = dict(embeddings_df.select("vec_id", "embedding").collect())
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    actual = sorted(queries.nearest_embeddings(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    assert [row.score for row in actual] == pytest.approx(
        [math.dist(vectors[row[0]], vectors[row[2]]) for row in actual]
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_posting_lists_are_balanced_and_graph_finds_centroids_within_distance_ratio():
    vectors = make_clustered_vectors(20_000)
    graph = CentroidGraph.fit(vectors[:9600], 300)
    list_sizes = np.bincount(graph.assign(vectors, max_replicas=1, closure=1)[1])
    assert len(list_sizes) > 280 and list_sizes.max() < 3 * list_sizes.mean()

    num_expected = num_retrieved = 0
    for query in vectors[-300:]:
        distances = np.linalg.norm(graph.centroids - query, axis=1)
        expected_ids = np.flatnonzero(distances <= 1.2 * distances.min())
        num_expected = num_expected + len(expected_ids)
        num_retrieved = (
            num_retrieved + np.isin(expected_ids, graph.select(query, 1.2, 11)).sum()
        )
    assert num_retrieved >= 0.99 * num_expected


def test_calibrated_search_meets_recall_target_and_probes_few_lists(spark):
    vectors = make_clustered_vectors(10_000)
    index = build_test_index(spark, list(enumerate(vectors.tolist())))
    replica_counts = row_multiset(index.postings, "vec_id")
    assert len(replica_counts) == 10_000 and set(replica_counts.values()) == {
        1,
        2,
        3,
        4,
    }

    ratio = index.calibrate(k=10)
    query_df = index.vectors.filter("vec_id % 20 = 0")
    assert (
        np.mean([len(index.graph.select(query, ratio, 11)) for query in vectors[::20]])
        < 20
    )
    assert (
        compute_recall(
            index.search(query_df, 10, ratio),
            find_exact_neighbours(index.vectors, query_df, 10),
        )
        >= 0.95
    )


def test_search_pages_heavily_duplicated_vectors_and_breaks_ties_by_smallest_id(spark):
    vectors = {
        i: [1e6, 1e6] if i % 3 == 0 else [1e6 + i % 17, 1e6 + i % 29]
        for i in range(900)
    }
    index = build_test_index(spark, list(vectors.items()))
    query_df = index.vectors.filter("vec_id % 4 = 0")
    expected = brute_force_neighbours(vectors, range(0, 900, 4))
    assert (
        sorted(row_multiset(find_exact_neighbours(index.vectors, query_df, 10)))
        == expected
    )
    assert (
        sorted(row_multiset(index.search(query_df, 10, ratio=3, page_rows=50)))
        == expected
    )


def test_search_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_vectors = {-100: [1.0, 0.0], 0: [0.0, 2.0], 5: [3.0, 4.0], 7: [3.0, 4.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    duplicate_or_null_id_rows = [(5, [3.0, 4.0]), (7, [9.0, 9.0]), (None, [1.0, 1.0])]
    index = build_test_index(
        spark,
        [
            *valid_vectors.items(),
            *duplicate_or_null_id_rows,
            *enumerate(invalid_vectors, 100),
        ],
    )
    neighbours_df = index.search(index.vectors, 10, index.calibrate(k=10))
    assert sorted(row_multiset(neighbours_df)) == brute_force_neighbours(
        valid_vectors, valid_vectors
    )


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_index_with_fewer_than_two_vectors_returns_no_rows(spark, rows):
    index = build_test_index(spark, rows)
    assert index.search(index.vectors, 10, index.calibrate(k=10)).collect() == []
    assert (
        index.search(
            table(spark, "vec_id long, embedding array<float>", [(0, [2.0])]), 10, 1.0
        ).collect()
        == []
    )
