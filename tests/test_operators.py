"""Test the generic operators against brute-force implementations on adversarial inputs."""

import random
import statistics
from collections import Counter
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crowdtab.operators.components import connected_components
from crowdtab.operators.groups import exact_median
from crowdtab.operators.itemsets import frequent_itemsets
from crowdtab.operators.ordered import max_before, sum_before
from crowdtab.operators.overlap import BBOX_COLUMNS, best_overlaps
from crowdtab.operators.proximity import cluster_points
from crowdtab.session import overridden
from tests.support import plain
from tests.support.compare import assert_same_rows, rows_of


def table(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def collect_member_sets(label_col, member_col, df):
    return {
        frozenset(row[member_col] for row in rows)
        for rows in plain.group_by(rows_of(df), label_col).values()
    }


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.setdefault(a, frozenset([a])):
            merged = component_by_node[a] | component_by_node.get(b, {b})
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@pytest.mark.parametrize(
    "batch_rows",
    ["10000", "2"],
    ids=["edges seen together", "edges seen in small pieces"],
)
@pytest.mark.parametrize("last_pass_edges", [0, 1000])
def test_connected_components_of_chain_star_and_random_edges(
    spark, batch_rows, last_pass_edges
):
    rng = random.Random(1)
    nodes = rng.sample(range(-(2**61), 2**61), 3000)
    edges = [
        *pairwise(nodes[:1500]),
        *((nodes[1500], node) for node in nodes[1501:2300]),
    ]
    edges += [tuple(rng.sample(nodes[2300:], 2)) for _ in range(300)]
    a, b = zip(*edges, *edges[:50], (7, 7), (8, None), strict=True)
    with overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        components_df = connected_components(table(spark, a=a, b=b), last_pass_edges)
        assert collect_member_sets(
            "component", "node", components_df
        ) == find_connected_components(edges)


def test_point_clusters_match_brute_force(spark):
    rng = np.random.default_rng(2)
    arc = np.linspace(-0.6, 0.6, 41)
    points = np.concatenate(
        [
            rng.uniform(-400, 400, (900, 2)),
            rng.normal(700, 3, (300, 2)),
            # Points spaced exactly at the distance threshold, plus one just beyond it.
            [
                (1000, 0),
                (1020, 0),
                (1032, 16),
                (1032, 16),
                (1052.0001, 16),
                (1e15, 1e15),
                (1e15 + 20, 1e15),
            ],
            # Arc pairs just within or beyond the threshold, whose closest points are not their cells' extreme points.
            *(
                np.column_stack([np.cos(angle + arc), np.sin(angle + arc)]) * 3 * side
                - np.array([np.cos(angle), np.sin(angle)]) * (3 + gap / 2) * side
                + (2002 + 140 * index, 2002 * (gap > 20))
                for index, angle in enumerate([0.3, 0.39, 1.2, 2.0])
                for gap in (19.999, 20.001)
                for side in (1, -1)
            ),
        ]
    )
    edges = np.argwhere(
        ((points[:, None] - points[None]) ** 2).sum(axis=2) <= 400
    ).tolist()
    points_df = table(spark, point=range(len(points)), x=points[:, 0], y=points[:, 1])
    clustered_df = cluster_points(
        points_df.withColumn("canvas", F.lit(None).cast("int")), ["canvas"], 20.0
    )
    assert collect_member_sets(
        "cluster", "point", clustered_df
    ) == find_connected_components(edges)


def test_dense_cells_merge_only_within_distance_threshold(spark):
    # Two slanted lines of 50,000 points each. In the linked case, a single point in the middle connects them.
    parallel_offset = (F.col("id") % 50_000) / 10_000
    side = F.floor(F.col("id") / 50_000)
    normal_offset = side * F.when(
        F.col("linked") & (F.col("id") == 71_234), 19.99
    ).otherwise(20.01)
    df = spark.range(100_000).withColumn("linked", F.explode(F.lit([True, False])))
    points_df = df.withColumns(
        {
            "x": 0.96 * normal_offset - 0.28 * parallel_offset - 3,
            "y": 0.28 * normal_offset + 0.96 * parallel_offset - 5,
        }
    )
    cluster_counts_df = (
        cluster_points(points_df, ["linked"], 20.0)
        .groupBy("linked")
        .agg(F.count_distinct("cluster"))
    )
    assert dict(cluster_counts_df.collect()) == {True: 1, False: 2}


@pytest.mark.parametrize("crowded_above", [10, 10_000])
def test_best_overlaps_of_dense_and_sparse_boxes(spark, crowded_above):
    rng = np.random.default_rng(3)
    corners = rng.uniform(-300, 300, (300, 2))
    sparse_boxes = np.hstack([corners, corners + np.exp(rng.uniform(-2, 7, (300, 2)))])
    dense_boxes = np.round((100, 100, 180, 140) + rng.normal(0, 1.5, (600, 4)))
    boxes = np.concatenate([sparse_boxes, dense_boxes, sparse_boxes[:20]])
    record_ids = rng.integers(0, 12, len(boxes))

    overlap_dims = np.minimum(boxes[:, None, 2:], boxes[None, :, 2:]) - np.maximum(
        boxes[:, None, :2], boxes[None, :, :2]
    )
    intersections = overlap_dims.clip(0).prod(axis=2)
    areas = (boxes[:, 2:] - boxes[:, :2]).prod(axis=1)
    expected_iou = (
        intersections
        / (areas[:, None] + areas - intersections)
        * (record_ids[:, None] != record_ids)
    ).max(axis=1)

    marks_df = table(
        spark,
        id=record_ids,
        canvas=[1] * len(boxes),
        **dict(zip(BBOX_COLUMNS, boxes.T, strict=True)),
    )
    actual = rows_of(best_overlaps(marks_df, ["canvas"], crowded_above))
    assert sorted(
        row["best"] for row in actual for _ in range(row["marks"])
    ) == pytest.approx(sorted(expected_iou))


@pytest.mark.parametrize("block_bits", [(), (4,), (3, 5, 30)])
def test_running_aggregates_cross_block_boundaries(spark, block_bits):
    rng = random.Random(4)
    positions = sorted({*rng.sample(range(-300, 300), 200), -(2**62), 2**40, 2**62})
    values = [rng.randint(-9, 9) for _ in positions]
    df = table(
        spark,
        key=[None] * len(values) + [1] * len(values),
        position=positions * 2,
        value=values * 2,
    )
    df = sum_before(df, ["key"], "position", F.col("value"), "total", block_bits)
    df = max_before(df, ["key"], "position", F.col("value"), "peak", block_bits)
    expected = list(
        zip(
            positions,
            [None, *accumulate(values)],
            [None, *accumulate(values, max)],
            strict=False,
        )
    )
    assert (
        df.orderBy("key", "position").select("position", "total", "peak").collect()
        == expected * 2
    )


def test_exact_median_within_and_across_buckets(spark):
    rng = random.Random(5)
    groups = [
        [5],
        [1, 2],
        [65535, 65536],
        [0, 0, 10**9, 10**9],
        [3, 3, 3, 9],
        [-70000, -1, 70000],
    ]
    groups += [
        [rng.randrange(10**digits) for _ in range(count)]
        for digits in (1, 5, 7)
        for count in (200, 201)
    ]
    keys, values = zip(
        *(
            (key, value)
            for key, group in enumerate([*groups, []])
            for value in [*group, None]
        )
    )
    expected = [
        {"key": key, "median": float(statistics.median(group))}
        for key, group in enumerate(groups)
    ]
    assert_same_rows(
        exact_median(table(spark, key=keys, value=values), ["key"], "value"), expected
    )


def test_finds_frequent_itemsets_of_all_sizes_with_oversized_basket(spark):
    rng = random.Random(6)
    baskets = [
        tuple(sorted(rng.sample(range(7), rng.randint(1, 6)))) for _ in range(60)
    ]
    basket_counts = Counter([*baskets, tuple(range(300))])
    baskets_df = table(
        spark,
        key=[1] * len(basket_counts),
        items=basket_counts,
        baskets=basket_counts.values(),
    )
    expected = [
        {"key": 1, "itemset": list(items), "baskets": support}
        for size in range(1, 8)
        for items in combinations(range(7), size)
        if (support := 1 + sum(set(items) <= set(basket) for basket in baskets)) >= 3
    ]
    assert_same_rows(
        frequent_itemsets(baskets_df, ["key"], F.col("baskets") >= 3), expected
    )
