"""Consensus shapes for objects outlined by multiple volunteers.

A mark with two points is a line; a mark with more is a closed polygon. Drawings vary in vertex count, starting point
and winding order, so shapes are first normalised to a canonical form and then fused vertex by vertex. No pairwise
shape comparison is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtab.functions.geometry import (
    between,
    distance,
    path_length,
    point,
    signed_area,
    sum_over_segments,
)
from crowdtab.operators.canvases import CANVAS_KEYS, count_per_canvas, subject_marks
from crowdtab.operators.groups import attach
from crowdtab.operators.hints import compute_once
from crowdtab.operators.normalize import Tables
from crowdtab.operators.proximity import cluster_points
from crowdtab.scratch import materialize

_MEDIAN_ACCURACY = 1000

# Centre and stretch tolerances as fractions of an object's radius, and a minimum tolerance in pixels for hand jitter.
_CENTRE_SHARE = 0.75
_STRETCH_SHARE = 0.35
_TREMOR_PIXELS = 4.0
# Ratio between consecutive log-scale size bins. An empty bin separates two objects.
_SIZE_STEP = 1.2


def outline_consensus(
    tables: Tables,
    tolerance: float = 20.0,
    n_vertices: int = 24,
    min_volunteers: int = 2,
) -> DataFrame:
    """Return one row per object drawn by at least ``min_volunteers`` volunteers, with its fused ``outline``.

    Shapes of the same ``kind`` belong to one object if they are transitively close in centre, size and stretch
    (elongation and its direction). Linkage thresholds scale with shape size, and are capped at ``tolerance`` pixels
    for centres. Only each volunteer's first record of an object is used, and distinct shapes within a record are
    treated as separate objects. The outline has two points for a line and ``n_vertices`` for a polygon. Each point is
    the median of the volunteers' points, which makes it robust to outliers. ``spread`` is the volunteers' RMS distance
    from the outline; ``support`` is the fraction of volunteers drawing on the canvas who drew this object.
    """
    features = _compute_shape_features(
        subject_marks(tables).filter(F.size("marking") > 1)
    )
    shapes = materialize(features.withColumn("shape", F.monotonically_increasing_id()))
    # Clustering shuffles its input many times, so select only the features that each pass compares.
    coarse_clusters = cluster_points(
        shapes.select("shape", *CANVAS_KEYS, "kind", "radius", "centre.*"),
        [*CANVAS_KEYS, "kind"],
        tolerance,
    )
    size_clusters = _split_by_size(
        _split_by_gaps(coarse_clusters, _CENTRE_SHARE, "radius")
    )
    with_stretch = materialize(
        size_clusters.join(shapes.select("shape", "stretch.*"), "shape")
    )
    clustered = _split_by_gaps(with_stretch, _STRETCH_SHARE)
    clustered = materialize(
        clustered.join(
            shapes.select("shape", "id", "drawer", "centre", "radius"), "shape"
        )
    )
    drawings = materialize(
        _deduplicate_per_volunteer(
            clustered, shapes.select("shape", *CANVAS_KEYS, "kind", "path", "stretch")
        )
    )

    objects = drawings.groupBy(*CANVAS_KEYS, "kind", "cluster").agg(
        F.count("*").alias("volunteers"),
        (F.atan2(F.avg("stretch.y"), F.avg("stretch.x")) / 2).alias("heading"),
    )
    objects = objects.filter(F.col("volunteers") >= min_volunteers)
    aligned = _align_vertices(
        attach(drawings, objects.select("cluster", "heading"), ["cluster"]), n_vertices
    )
    volunteer_counts = count_per_canvas(shapes, "drawer", "drawers")
    return (
        attach(
            objects.join(_fuse_outlines(aligned), "cluster"),
            volunteer_counts,
            CANVAS_KEYS,
        )
        .withColumn(
            "object_no",
            F.row_number().over(Window.partitionBy(*CANVAS_KEYS).orderBy("outline")),
        )
        .withColumn("support", F.col("volunteers") / F.col("drawers"))
        .select(
            *CANVAS_KEYS,
            "object_no",
            "kind",
            "volunteers",
            "support",
            "outline",
            "spread",
        )
    )


def _split_by_gaps(
    shapes: DataFrame, radius_fraction: float, *passthrough_cols: str
) -> DataFrame:
    """Split each cluster at gaps in (``x``, ``y``) wider than ``radius_fraction`` of its geometric mean radius."""
    max_gap = F.greatest(
        radius_fraction * F.exp(F.avg(F.log("radius"))), F.lit(_TREMOR_PIXELS)
    )
    with_unit = attach(
        shapes, shapes.groupBy("cluster").agg(max_gap.alias("unit")), ["cluster"]
    )
    scaled_coords = ((F.col(axis) / F.col("unit")).alias(axis) for axis in "xy")
    points = with_unit.select(
        "shape", F.col("cluster").alias("whole"), *scaled_coords, *passthrough_cols
    )
    return cluster_points(points, ["whole"], 1.0).select(
        "shape", "cluster", *passthrough_cols
    )


def _split_by_size(shapes: DataFrame) -> DataFrame:
    binned = shapes.withColumn(
        "size", F.floor(F.log(_SIZE_STEP, F.col("radius") + _TREMOR_PIXELS))
    )
    run_id = F.col("size") - F.row_number().over(
        Window.partitionBy("cluster").orderBy("size")
    )
    runs = binned.select("cluster", "size").distinct().withColumn("run", run_id)
    cluster_key = F.struct("cluster", "run").alias("cluster")
    return attach(binned, runs, ["cluster", "size"]).select(
        "shape", cluster_key, "radius"
    )


def _deduplicate_per_volunteer(shapes: DataFrame, paths: DataFrame) -> DataFrame:
    """Keep each volunteer's first record per cluster and assign its distinct shapes to separate objects.

    Shapes are assigned in order of the cluster's highest-variance feature: centre x, centre y or radius.
    """
    features = [F.col("centre.x"), F.col("centre.y"), F.col("radius")]
    variances = F.array(*map(F.var_pop, features))
    axes = shapes.groupBy("cluster").agg(
        F.array_position(variances, F.array_max(variances)).cast("int").alias("axis")
    )
    first_ids = (
        shapes.groupBy("cluster", "drawer").agg(F.min("id").alias("id")).drop("drawer")
    )
    earliest = attach(
        attach(shapes, first_ids, ["cluster", "id"], "left_semi"), axes, ["cluster"]
    )
    sort_keys = earliest.select(
        "shape",
        "cluster",
        "id",
        F.element_at(F.array(*features), F.col("axis")).alias("place"),
    )
    window = Window.partitionBy("cluster", "id").orderBy("place", "path")
    rank_cols = {
        "turn": F.dense_rank().over(window),
        "repeated": F.rank().over(window) < F.row_number().over(window),
    }
    deduplicated = (
        sort_keys.join(paths, "shape").withColumns(rank_cols).filter(~F.col("repeated"))
    )
    return deduplicated.select(
        *paths.drop("shape").columns, F.struct("cluster", "turn").alias("cluster")
    )


def _compute_shape_features(marks: DataFrame) -> DataFrame:
    """Compute each shape's ``path``, ``centre``, ``radius`` and ``stretch``.

    Polygon paths are closed and given a consistent winding order. The other features come from the path's first and
    second moments. The stretch vector's angle is twice that of the major axis, so it is the same for both directions
    of the axis. Its magnitude ranges from 0 for a round shape to the radius for a line.
    """
    marking = F.col("marking")
    path = F.col("path")
    is_line = F.size("marking") == 2
    ring = F.array_append(marking, marking[0])
    oriented_path = (
        F.when(is_line, marking)
        .when(signed_area(marking) < 0, F.reverse(ring))
        .otherwise(ring)
    )

    def centroid(axis: str) -> Column:
        moment = sum_over_segments(
            path,
            lambda start, end: distance(start, end) * (start[axis] + end[axis]) / 2,
        )
        return moment / F.col("length")

    def second_moment(axis_u: str, axis_v: str) -> Column:
        def edge_moment(start: Column, end: Column) -> Column:
            u, v = (
                [vertex[axis] - F.col("centre")[axis] for vertex in (start, end)]
                for axis in (axis_u, axis_v)
            )
            return (
                distance(start, end)
                * ((u[0] + u[1]) * (v[0] + v[1]) + u[0] * v[0] + u[1] * v[1])
                / 6
            )

        return sum_over_segments(path, edge_moment) / F.col("length")

    radius = F.sqrt(F.col("xx") + F.col("yy"))
    stretch = (
        F.zeroifnull(F.try_divide(term, radius))
        for term in (F.col("xx") - F.col("yy"), 2 * F.col("xy"))
    )
    return (
        marks.filter(F.size(F.array_distinct(marking)) > 1)
        .transform(compute_once, path=oriented_path)
        .transform(compute_once, length=path_length(path))
        .filter(F.col("length") > 0)
        .transform(compute_once, centre=point(centroid("x"), centroid("y")))
        .transform(
            compute_once, **{axes: second_moment(*axes) for axes in ("xx", "xy", "yy")}
        )
        .select(
            *CANVAS_KEYS,
            "id",
            F.coalesce(
                "volunteer", F.concat(F.lit("record:"), F.col("id").cast("string"))
            ).alias("drawer"),
            F.when(is_line, "line").otherwise("polygon").alias("kind"),
            "path",
            "centre",
            radius.alias("radius"),
            point(*stretch).alias("stretch"),
        )
    )


def _align_vertices(drawings: DataFrame, n_vertices: int) -> DataFrame:
    """Explode drawings into one row per ``vertex``, giving corresponding points on an object the same index."""
    path = F.col("path")
    projection = (path[1]["x"] - path[0]["x"]) * F.cos("heading") + (
        path[1]["y"] - path[0]["y"]
    ) * F.sin("heading")
    lines = drawings.filter(F.col("kind") == "line")
    oriented_path = F.when(projection < 0, F.reverse(path)).otherwise(path)
    endpoints = lines.select(
        "cluster", F.posexplode(oriented_path).alias("vertex", "at")
    )
    return endpoints.union(
        _resample_polygons(drawings.filter(F.col("kind") == "polygon"), n_vertices)
    )


def _resample_polygons(polygons: DataFrame, n_vertices: int) -> DataFrame:
    """Resample each closed path to ``n_vertices`` evenly spaced points.

    The starting point is set by the phase of the path's first Fourier coefficient, as in Kuhl and Giardina (1982),
    so it depends on the overall shape rather than on where the volunteer started drawing.
    """
    path = F.col("path")
    arc_lengths = F.col("reached")
    edge_lengths = F.transform(
        F.slice(path, 2, F.size(path)), lambda end, i: distance(path[i], end)
    )
    cumulative_lengths = F.aggregate(
        edge_lengths,
        F.array(F.lit(0.0)),
        lambda acc, length: F.array_append(acc, F.element_at(acc, -1) + length),
    )
    perimeter = F.element_at(arc_lengths, -1)

    def add_fourier_term(acc: Column, i: Column) -> Column:
        start, end = (
            math.tau * arc_lengths[i + offset] / perimeter for offset in (0, 1)
        )
        d_cos = F.cos(end) - F.cos(start)
        d_sin = F.sin(end) - F.sin(start)
        dx, dy = (
            F.zeroifnull(F.try_divide(path[i + 1][axis] - path[i][axis], end - start))
            for axis in "xy"
        )
        return point(
            acc["x"] + dx * d_sin - dy * d_cos, acc["y"] + dx * d_cos + dy * d_sin
        )

    edges = F.sequence(F.lit(0), F.size(path) - 2)
    phase = F.aggregate(
        edges,
        point(F.lit(0.0), F.lit(0.0)),
        add_fourier_term,
        lambda acc: F.atan2(acc["y"], acc["x"]),
    )

    # Measure arc length from the starting point in sample intervals; each edge emits the integer positions it covers.
    edge, sample_idx = F.col("edge"), F.col("tick")
    start, end = (
        (arc_lengths[edge + offset] / perimeter + F.col("phase") / math.tau)
        * n_vertices
        for offset in (0, 1)
    )
    edge_fraction = (sample_idx - F.col("start")) / (F.col("end") - F.col("start"))
    return (
        polygons.transform(compute_once, reached=cumulative_lengths)
        .transform(compute_once, phase=phase)
        .withColumn("edge", F.explode(edges))
        .select(
            "cluster",
            start.alias("start"),
            end.alias("end"),
            path[edge].alias("p"),
            path[edge + 1].alias("q"),
        )
        .filter(F.ceil("start") < F.ceil("end"))
        .withColumn("tick", F.explode(F.sequence(F.ceil("start"), F.ceil("end") - 1)))
        .select(
            "cluster",
            F.pmod(sample_idx, F.lit(n_vertices)).cast("int").alias("vertex"),
            between(F.col("p"), F.col("q"), edge_fraction).alias("at"),
        )
    )


def _fuse_outlines(aligned: DataFrame) -> DataFrame:
    def median(axis: str) -> Column:
        median_bounds = F.percentile_approx(
            f"at.{axis}", [0.5, 0.500001], _MEDIAN_ACCURACY
        )
        return (median_bounds[0] + median_bounds[1]) / 2

    def mean_squared_error(axis: str) -> Column:
        return F.var_pop(f"at.{axis}") + (F.avg(f"at.{axis}") - median(axis)) ** 2

    fused = aligned.groupBy("cluster", "vertex").agg(
        point(median("x"), median("y")).alias("at"),
        (mean_squared_error("x") + mean_squared_error("y")).alias("mean_square"),
    )
    return fused.groupBy("cluster").agg(
        F.sort_array(F.collect_list(F.struct("vertex", "at")))["at"].alias("outline"),
        F.sqrt(F.avg("mean_square")).alias("spread"),
    )
