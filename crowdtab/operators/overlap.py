"""Compute each box's exact maximum overlap with a box from another record, without an all-pairs comparison per group.

Overlap is intersection over union (IoU). The search has two stages:

* In dense regions, almost every box has a near-duplicate. Boxes with a high IoU must be similar in size and
  position, so a grid over size and position narrows the search for the best match to a few candidates.
* The remaining boxes are locally sparse, and are compared with every box that they could intersect.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab.operators.groups import attach
from crowdtab.scratch import materialize, materialize_with_metrics

BBOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")

_MAX_TOLERANCE = 0.5
_MIN_TOLERANCE = 1e-9
_ROUNDING_ALLOWANCE = 0.99
_BOXES_PER_CELL = 16
_SIMILARITY_CELL_KEYS = ["group", "size_x", "place_x", "size_y", "place_y"]


def best_overlaps(
    marks: DataFrame, keys: Sequence[str], large_group_threshold: int = 1000
) -> DataFrame:
    """Return one row per group and distinct box, with its mark count (``marks``) and maximum IoU (``best``).

    The input must have the record ``id`` and the ``BBOX_COLUMNS`` of a box with positive area. Groups with more than
    ``large_group_threshold`` distinct boxes are searched for near-duplicates first; this affects only performance.
    """
    sole_record_id = F.when(F.min("id") == F.max("id"), F.min("id"))
    distinct_boxes = marks.groupBy(*keys, *BBOX_COLUMNS).agg(
        F.count("*").alias("marks"), sole_record_id.alias("record")
    )
    longest_side = F.greatest(
        F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y")
    )
    boxes = materialize(
        distinct_boxes.select(
            F.struct(*keys).alias("group"),
            F.monotonically_increasing_id().alias("box_no"),
            F.struct(*BBOX_COLUMNS, "record").alias("box"),
            F.ceil(F.log2(longest_side)).alias("level"),
            "marks",
        )
    )
    groups, max_counts = materialize_with_metrics(
        boxes.groupBy("group").agg(
            F.count("*").alias("boxes"), F.collect_set("level").alias("levels")
        ),
        boxes=F.zeroifnull(F.max("boxes")),
    )
    candidates = attach(boxes, groups.filter(F.col("boxes") > 1), ["group"])

    # A box that appears identically in multiple records has an IoU of 1, so it needs no search.
    is_shared = F.col("box.record").isNull()
    query_boxes = candidates.filter(~is_shared)
    matches = boxes.filter(is_shared).select("box_no", F.lit(1.0).alias("best"))
    if max_counts.boxes > large_group_threshold:
        is_large_group = F.col("boxes") > large_group_threshold
        near_duplicates = _match_near_duplicates(
            query_boxes.filter(is_large_group),
            candidates.filter(is_large_group),
            _MAX_TOLERANCE,
        )
        query_boxes = query_boxes.join(near_duplicates, "box_no", "left_anti")
        matches = matches.union(near_duplicates)
    matches = matches.union(_match_on_grids(query_boxes, candidates))
    return boxes.join(matches, "box_no", "left").select(
        "group.*", "marks", F.zeroifnull("best").alias("best")
    )


def _match_near_duplicates(
    query_boxes: DataFrame, candidates: DataFrame, tolerance: float
) -> DataFrame:
    """Return ``box_no`` and ``best`` for query boxes whose maximum IoU is roughly ``1 / (1 + tolerance)`` or higher.

    Query boxes in cells that are too dense at this tolerance are first searched recursively at half the tolerance.
    """
    with_cells = _assign_similarity_cells(query_boxes, tolerance, shifts=[0.0])
    dense_cells = (
        with_cells.groupBy(*_SIMILARITY_CELL_KEYS)
        .count()
        .filter(F.col("count") > _BOXES_PER_CELL)
    )
    dense_boxes = materialize(
        attach(with_cells, dense_cells, _SIMILARITY_CELL_KEYS).select(
            "group", "box_no", "box"
        )
    )
    closer_matches = (
        None
        if tolerance < _MIN_TOLERANCE or dense_boxes.isEmpty()
        else _match_near_duplicates(dense_boxes, candidates, tolerance / 2)
    )

    unmatched = (
        query_boxes
        if closer_matches is None
        else query_boxes.join(closer_matches, "box_no", "left_anti")
    )
    max_ious = _match_within_cells(
        _assign_similarity_cells(unmatched, tolerance, shifts=[-0.5, 0.5]),
        _assign_similarity_cells(candidates, tolerance, shifts=[0.0]),
        _SIMILARITY_CELL_KEYS,
    )
    matches = max_ious.filter(
        F.col("best") >= 1 / (1 + tolerance * _ROUNDING_ALLOWANCE)
    )
    return materialize(
        matches if closer_matches is None else matches.union(closer_matches)
    )


def _assign_similarity_cells(
    boxes: DataFrame, tolerance: float, shifts: list[float]
) -> DataFrame:
    """Explode each box into the cells it falls in when offset by ``shifts`` (in cell units) along each dimension.

    If two boxes have an IoU of ``1 / (1 + tolerance)``, their sides differ by a factor of at most ``1 + tolerance``
    and their centres by at most ``tolerance / 2`` side lengths. Cells are twice that wide, so half-cell shifts are
    enough to put either box in the other's cell.
    """
    size_step = 2 * math.log1p(tolerance)

    def explode_cells(position: Column) -> Column:
        return F.explode(F.array(*(F.floor(position + shift) for shift in shifts)))

    for axis in "xy":
        low = F.col(f"box.min_{axis}")
        high = F.col(f"box.max_{axis}")
        position_step = tolerance * F.exp((F.col(f"size_{axis}") + 1) * size_step)
        boxes = boxes.withColumn(
            f"size_{axis}", explode_cells(F.ln(high - low) / size_step)
        )
        boxes = boxes.withColumn(
            f"place_{axis}",
            explode_cells(F.try_divide((low + high) / 2, position_step)),
        )
    return boxes


def _match_on_grids(query_boxes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``box_no`` and ``best`` for query boxes that share a grid cell with a candidate.

    There is one grid per power of two. Each pair is joined on the grid of the larger box, where each covers at most
    four cells. ``seeker_is_larger`` is part of the join key so two small boxes are not joined again on coarser grids.
    """

    def assign_grid_cells(
        boxes: DataFrame, own_grid_flags: list[bool], coarser_grid_flags: list[bool]
    ) -> DataFrame:
        boxes = boxes.withColumn("grid", F.explode("levels")).filter(
            F.col("grid") >= F.col("level")
        )
        for axis in "xy":
            cell_bounds = (
                F.floor(F.col(f"box.{bound}_{axis}") / F.pow(2.0, "grid"))
                for bound in ("min", "max")
            )
            boxes = boxes.withColumn(
                f"square_{axis}", F.explode(F.sequence(*cell_bounds))
            )
        flags = F.when(
            F.col("grid") == F.col("level"), F.lit(own_grid_flags)
        ).otherwise(F.lit(coarser_grid_flags))
        return boxes.withColumn("seeker_is_larger", F.explode(flags))

    return _match_within_cells(
        assign_grid_cells(
            query_boxes, own_grid_flags=[True, False], coarser_grid_flags=[False]
        ),
        assign_grid_cells(
            candidates, own_grid_flags=[False], coarser_grid_flags=[True]
        ),
        ["group", "grid", "square_x", "square_y", "seeker_is_larger"],
    )


def _match_within_cells(
    query_boxes: DataFrame, candidates: DataFrame, cell_keys: list[str]
) -> DataFrame:
    box, other = F.col("box"), F.col("other")

    def intersection_length(axis: str) -> Column:
        low, high = f"min_{axis}", f"max_{axis}"
        return F.greatest(
            F.least(box[high], other[high]) - F.greatest(box[low], other[low]),
            F.lit(0.0),
        )

    def area(bbox: Column) -> Column:
        return (bbox["max_x"] - bbox["min_x"]) * (bbox["max_y"] - bbox["min_y"])

    intersection = intersection_length("x") * intersection_length("y")
    return (
        query_boxes.join(candidates.select(*cell_keys, box.alias("other")), cell_keys)
        .filter(~box["record"].eqNullSafe(other["record"]))
        .groupBy("box_no")
        .agg(
            F.max(
                F.try_divide(intersection, area(box) + area(other) - intersection)
            ).alias("best")
        )
    )
