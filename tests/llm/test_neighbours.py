"""Tests for approximate nearest neighbour search against brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtab.llm.centroid_graph import CentroidGraph
from crowdtab.llm.neighbours import SearchSettings, find_nearest_neighbours
from tests.llm.corpus import table
from tests.support.compare import rows_of
from tests.support.plain import group_by

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
SAMPLE_FILTER = "vec_id % 20 = 0"


def test_graph_search_finds_nearest_centroids():
    rng = np.random.default_rng(0)
    graph = CentroidGraph.fit(rng.normal(size=(8000, 8)).astype(np.float32), 1000)
    points = rng.normal(size=(200, 8)).astype(np.float32)
    nearest = ((points[:, None] - graph.centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (graph.search(points, 16)[0][:, 0] == nearest).mean() >= 0.99
    assert sorted(graph.search(points[:1], 5000)[0][0]) == list(range(1000))


def test_recall_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16)).repeat(100, 0)
    scales = rng.uniform(0.5, 2, (3000, 1))
    vectors = (centres + rng.normal(size=(3000, 16))) * scales
    vectors[::3] = 3 * vectors[0]
    embeddings_df = table(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    settings = SearchSettings(
        list_size=64, tile_rows=40, trial_queries=60, sample_cells=20_000
    )
    neighbours_by_query = group_by(
        rows_of(
            find_nearest_neighbours(embeddings_df, F.expr(SAMPLE_FILTER), settings)
        ),
        "query_id",
    )

    assert sorted(neighbours_by_query) == [
        (query_id,) for query_id in range(0, 3000, 20)
    ]
    hits = 0
    for (query_id,), rows in neighbours_by_query.items():
        dot_products = (vectors * vectors[query_id]).sum(axis=1)
        exact_ids = [
            vec_id
            for vec_id in np.argsort(-dot_products, kind="stable")
            if vec_id != query_id
        ]
        ranked_ids = [
            row["vec_id"] for row in sorted(rows, key=lambda row: row["rank"])
        ]
        assert (
            ranked_ids == [vec_id for vec_id in exact_ids if vec_id in set(ranked_ids)]
            and len(ranked_ids) == 20
        )
        assert all(row["score"] == dot_products[row["vec_id"]] for row in rows)
        hits += len(set(ranked_ids) & set(exact_ids[:20]))
    assert hits / (20 * len(neighbours_by_query)) >= 0.9


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (1, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    result = find_nearest_neighbours(
        table(spark, rows, EMBEDDINGS_SCHEMA),
        F.expr(SAMPLE_FILTER),
        SearchSettings(list_size=1),
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_no_queries_or_no_candidates(spark, rows):
    assert find_nearest_neighbours(
        table(spark, rows, EMBEDDINGS_SCHEMA), F.expr(SAMPLE_FILTER)
    ).isEmpty()
