"""Reports on drawing-task annotations (marks)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtab.functions.geometry import bounding_box, path_length, signed_area
from crowdtab.functions.records import image_size
from crowdtab.operators.ballots import most_voted
from crowdtab.operators.canvases import CANVAS_KEYS, count_per_canvas, subject_marks
from crowdtab.operators.groups import attach, share_within
from crowdtab.operators.normalize import Tables
from crowdtab.operators.overlap import best_overlaps
from crowdtab.operators.proximity import cluster_points
from crowdtab.scratch import materialize

_AREA_EPSILON = 1e-6
_CLICK_DISTANCE = 20.0


def compute_geometry(annotations: DataFrame) -> DataFrame:
    """Compute each mark's bounding box, path length and area as a closed polygon."""
    marking = F.col("marking")
    metrics = {
        "points": F.size(marking).cast("long"),
        **bounding_box(marking),
        "length": path_length(marking),
        "area": F.abs(signed_area(marking)),
    }
    return (
        annotations.filter(F.array_size(marking) > 0)
        .withColumns(metrics)
        .withColumn(
            "area", F.when(F.col("area") < _AREA_EPSILON, 0.0).otherwise(F.col("area"))
        )
        .select("id", "workflow_id", "task", "frame", "tool", *metrics)
    )


def compute_heatmap(tables: Tables, grid_size: int = 10) -> DataFrame:
    """Bin each tool's points into a square grid. Cells -1 and ``grid_size`` hold points outside the image."""

    def cell_index(axis: str, size_col: str) -> Column:
        position = F.greatest(
            F.least(grid_size * F.col(axis) / F.col(size_col), F.lit(grid_size)),
            F.lit(-1),
        )
        return F.floor(position).cast("int").alias(f"cell_{axis}")

    tool_keys = ["workflow_id", "task", "tool"]
    image_sizes = tables.metadata.select(
        "id",
        image_size("naturalWidth").alias("width"),
        image_size("naturalHeight").alias("height"),
    ).filter((F.col("width") > 0) & (F.col("height") > 0))
    return (
        tables.annotations.filter(F.array_size("marking") > 0)
        .join(image_sizes, "id")
        .select("id", *tool_keys, "width", "height", F.inline("marking"))
        .groupBy(*tool_keys, cell_index("x", "width"), cell_index("y", "height"))
        .agg(F.count("*").alias("points"), F.count_distinct("id").alias("records"))
        .withColumn("share", share_within("points", *tool_keys))
    )


def compute_overlap(tables: Tables) -> DataFrame:
    """Summarize, per canvas, each bounding box's highest intersection over union with a box from another record."""
    boxes = subject_marks(tables).withColumns(bounding_box(F.col("marking")))
    boxes = materialize(
        boxes.drop("marking", "details", "volunteer").filter(
            "min_x < max_x AND min_y < max_y"
        )
    )
    return (
        best_overlaps(boxes, CANVAS_KEYS)
        .groupBy(*CANVAS_KEYS)
        .agg(
            F.sum("marks").alias("marks"),
            (F.sum(F.col("best") * F.col("marks")) / F.sum("marks")).alias(
                "mean_overlap"
            ),
            F.max("best").alias("max_overlap"),
        )
        .transform(attach, count_per_canvas(boxes, "id", "records"), CANVAS_KEYS)
        .select(*CANVAS_KEYS, "marks", "records", "mean_overlap", "max_overlap")
    )


def find_clusters(tables: Tables, max_distance: float = _CLICK_DISTANCE) -> DataFrame:
    """Group clicks into objects using single-linkage clustering with a threshold of ``max_distance`` pixels.

    ``support`` is the fraction of the canvas's records that have a click in the cluster.
    """
    clusters = _aggregate_clusters(_cluster_clicks(tables, max_distance))
    return clusters.select(
        *CANVAS_KEYS, "cluster_no", "marks", "records", "x", "y", "support"
    )


def compute_detail_consensus(
    tables: Tables, max_distance: float = _CLICK_DISTANCE
) -> DataFrame:
    """Return the plurality answer to each follow-up question for each cluster from :func:`find_clusters`.

    A mark's ``details`` array holds its answers, indexed by ``detail_no``. A record contributes one vote per distinct
    answer for each cluster and question. Ties resolve to the smallest answer value.
    """
    clicks = _cluster_clicks(tables, max_distance)
    consensus = (
        clicks.select(
            "cluster", "id", F.posexplode("details").alias("detail_no", "value")
        )
        .groupBy("cluster", "detail_no", "value")
        .agg(F.count_distinct("id").alias("votes"))
        .groupBy("cluster", "detail_no")
        .agg(
            most_voted("value").alias("value"),
            F.max("votes").alias("votes"),
            (F.max("votes") / F.sum("votes")).alias("share"),
        )
    )
    cluster_consensus = _aggregate_clusters(clicks).join(consensus, "cluster")
    return cluster_consensus.select(
        *CANVAS_KEYS, "cluster_no", "detail_no", "value", "votes", "share"
    )


def compute_click_accuracy(
    tables: Tables, max_distance: float = _CLICK_DISTANCE, min_records: int = 3
) -> DataFrame:
    """Compute click precision and recall against the consensus clusters, per workflow and volunteer.

    ``found``, ``missed`` and ``stray`` count true positives, false negatives and false positives. A consensus cluster
    is one clicked by more than half of its canvas's records. Only canvases with at least ``min_records`` records are
    evaluated, and a record is scored only on canvases where it has a click.
    """
    clicks = _cluster_clicks(tables, max_distance)
    clusters = (
        _aggregate_clusters(clicks)
        .filter(F.col("canvas_records") >= min_records)
        .withColumn("agreed", F.col("support") > 0.5)
        .select(
            "cluster",
            "agreed",
            F.count_if("agreed")
            .over(Window.partitionBy(*CANVAS_KEYS))
            .alias("to_find"),
        )
    )
    tp = F.col("found")
    fn = F.col("missed")
    fp = F.col("stray")
    return (
        clicks.filter(F.col("volunteer").isNotNull())
        .select(*CANVAS_KEYS, "id", "volunteer", "cluster")
        .distinct()
        .transform(attach, clusters, ["cluster"])
        .groupBy(*CANVAS_KEYS, "id", "volunteer", "to_find")
        .agg(
            F.count_if("agreed").alias("found"),
            F.count_if(~F.col("agreed")).alias("stray"),
        )
        .withColumn("missed", F.col("to_find") - tp)
        .groupBy("workflow_id", "volunteer")
        .agg(*(F.sum(name).alias(name) for name in ("found", "missed", "stray")))
        .withColumns({"precision": tp / (tp + fp), "recall": F.try_divide(tp, tp + fn)})
    )


def _cluster_clicks(tables: Tables, max_distance: float) -> DataFrame:
    """Return the single-point marks with their assigned ``cluster``."""
    point_marks = subject_marks(tables).filter(F.size("marking") == 1)
    return cluster_points(
        point_marks.select(
            *CANVAS_KEYS, "id", "volunteer", "details", F.inline("marking")
        ),
        CANVAS_KEYS,
        max_distance,
    )


def _aggregate_clusters(clicks: DataFrame) -> DataFrame:
    clusters = clicks.groupBy(*CANVAS_KEYS, "cluster").agg(
        F.min(F.struct("x", "y")).alias("smallest"),
        F.count("*").alias("marks"),
        F.count_distinct("id").alias("records"),
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
    )
    # Clusters are a minimum distance apart, so the image size bounds the number of rows per window partition.
    return (
        attach(clusters, count_per_canvas(clicks, "id", "canvas_records"), CANVAS_KEYS)
        .withColumn(
            "cluster_no",
            F.row_number().over(Window.partitionBy(*CANVAS_KEYS).orderBy("smallest")),
        )
        .withColumn("support", F.col("records") / F.col("canvas_records"))
    )
