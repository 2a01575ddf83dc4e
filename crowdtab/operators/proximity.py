"""Exact single-linkage clustering of 2D points, without an all-pairs comparison per group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab.operators.components import connected_components
from crowdtab.operators.groups import attach
from crowdtab.scratch import materialize, materialize_with_metrics

# Just under 1/sqrt(2): a cell's diagonal is shorter than the linking distance, and links span at most two cells.
_CELL_SIDE = 0.7
_NEIGHBOUR_RADIUS_CELLS = 2
# Side length, in cells, of the square tiles used as join keys. Only cells near an edge are replicated to other tiles.
_TILE_CELLS = 16
# Box pairs with more than _MOST_COMPARISONS point pairs are subdivided into _CUTS parts along each axis.
_MOST_COMPARISONS, _CUTS = 4096, 8


def cluster_points(
    points: DataFrame, keys: Sequence[str], max_distance: float
) -> DataFrame:
    """Add ``cluster``, the single-linkage cluster id of each point (``x``, ``y``) within its group.

    Points up to ``max_distance`` apart are linked. They are assigned to a grid fine enough that all points in a cell
    are connected. This reduces the problem to a graph of cells, which stays small regardless of point density.
    """
    cell_keys = [*keys, "cell_x", "cell_y"]
    cell_coords = {
        f"cell_{axis}": F.rint(F.col(axis) / (max_distance * _CELL_SIDE))
        for axis in "xy"
    }
    with_cells = materialize(points.withColumns(cell_coords))
    cells = materialize(
        with_cells.groupBy(*cell_keys)
        .agg(_cell_outline())
        .withColumn("node", F.monotonically_increasing_id())
    )
    with_nodes = attach(with_cells, cells.select(*cell_keys, "node"), cell_keys).select(
        "node", "x", "y"
    )
    components = connected_components(
        _find_cell_links(cells, with_nodes, keys, max_distance)
    )
    clusters = cells.join(components, "node", "left").select(
        *cell_keys, F.coalesce("component", "node").alias("cluster")
    )
    return materialize(attach(with_cells, clusters, cell_keys).drop("cell_x", "cell_y"))


def _cell_outline() -> Column:
    """Compute a cell's bounding box and extreme points in eight directions; ``complete`` means it has no others."""
    x, y = F.col("x"), F.col("y")
    extreme_points = F.array_distinct(
        F.array(
            *(
                aggregate(F.struct(x, y), projection)
                for projection in (x, y, x + y, x - y)
                for aggregate in (F.min_by, F.max_by)
            )
        )
    )
    return F.struct(
        *(
            bound(axis).alias(f"{bound.__name__}_{axis}")
            for axis in "xy"
            for bound in (F.min, F.max)
        ),
        extreme_points.alias("outermost"),
        F.count("*").alias("points"),
        (F.size(extreme_points) == F.count("*")).alias("complete"),
    ).alias("outline")


def _find_cell_links(
    cells: DataFrame, points: DataFrame, keys: Sequence[str], max_distance: float
) -> DataFrame:
    """Return the cell pairs linked by two points within ``max_distance`` of each other.

    Bounding boxes prune most pairs, and extreme points confirm most of the rest. Undecided pairs are checked using
    only their boundary points: those within ``max_distance`` of the other cell's bounding box.
    """
    classified = _classify_pairs(_find_neighbour_cells(cells, keys), max_distance)
    pairs, metrics = materialize_with_metrics(
        classified, undecided=F.count_if("undecided")
    )
    links = pairs.filter("witnessed").select("a", "b")
    if not metrics.undecided:
        return links

    def get_boundary_points(side: str, other_outline_col: str) -> DataFrame:
        is_near = _within_distance(
            *(
                _axis_gap(axis, F.col(axis), F.col(axis), F.col(other_outline_col))
                for axis in "xy"
            ),
            max_distance,
        )
        boundary_points = attach(
            points.withColumnRenamed("node", side), pairs.filter("undecided"), [side]
        ).filter(is_near)
        return boundary_points.select("a", "b", F.lit(side).alias("side"), "x", "y")

    return links.union(
        _find_boundary_links(
            materialize(
                get_boundary_points("a", "there")
                .union(get_boundary_points("b", "here"))
                .distinct()
            ),
            max_distance,
        )
    )


def _find_neighbour_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each pair of neighbouring cells once, as nodes ``a`` and ``b`` with outlines ``here`` and ``there``."""

    def get_tile(dx: int, dy: int) -> Column:
        # Adding 0.0 normalizes -0.0 to 0.0.
        x, y = (
            F.rint((F.col(f"cell_{axis}") + offset) / _TILE_CELLS) + 0.0
            for axis, offset in zip("xy", (dx, dy))
        )
        return F.struct(x.alias("x"), y.alias("y"))

    search_tiles = F.array_distinct(
        F.array(
            *(
                get_tile(dx, dy)
                for dx in (0, _NEIGHBOUR_RADIUS_CELLS)
                for dy in (-_NEIGHBOUR_RADIUS_CELLS, _NEIGHBOUR_RADIUS_CELLS)
            )
        )
    )
    query_cells = cells.withColumn("tile", F.explode(search_tiles))
    query_cells = query_cells.withColumnsRenamed(
        {"node": "a", "outline": "here", "cell_x": "from_x", "cell_y": "from_y"}
    )
    candidates = cells.withColumn("tile", get_tile(0, 0)).withColumnsRenamed(
        {"node": "b", "outline": "there"}
    )
    dx, dy = (F.col(f"cell_{axis}") - F.col(f"from_{axis}") for axis in "xy")
    is_forward_neighbour = (
        dx.between(0, _NEIGHBOUR_RADIUS_CELLS)
        & dy.between(-_NEIGHBOUR_RADIUS_CELLS, _NEIGHBOUR_RADIUS_CELLS)
        & ((dx > 0) | (dy > 0))
    )
    return (
        attach(query_cells, candidates, [*keys, "tile"])
        .filter(is_forward_neighbour)
        .select("a", "b", "here", "there")
    )


def _find_boundary_links(boundary_points: DataFrame, max_distance: float) -> DataFrame:
    """Find links by subdividing boundary points into boxes until each pair is decided or small enough to compare."""
    root_box = F.struct(F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    pairs = boundary_points.select(
        "a", "b", root_box.alias("box_a"), root_box.alias("box_b")
    ).distinct()
    links = boundary_points.select("a", "b").limit(0)
    parent_box = root_box
    child_box = root_box
    # Box sizes are powers of two, so boxes nest exactly.
    box_size = 2.0 ** math.floor(math.log2(max_distance))
    while True:
        with_boxes = boundary_points.withColumns(
            {"outer": parent_box, "inner": child_box}
        )
        boxes = with_boxes.groupBy("a", "b", "side", "outer", "inner").agg(
            _cell_outline()
        )
        for side, outline_col in (("a", "here"), ("b", "there")):
            child_outlines = (
                boxes.filter(F.col("side") == side)
                .drop("side")
                .toDF("a", "b", f"box_{side}", "inner", outline_col)
            )
            pairs = attach(pairs, child_outlines, ["a", "b", f"box_{side}"])
            pairs = pairs.drop(f"box_{side}").withColumnRenamed("inner", f"box_{side}")
        is_large = F.col("here.points") * F.col("there.points") > _MOST_COMPARISONS
        classified = materialize(
            _classify_pairs(pairs, max_distance)
            .withColumn("large", is_large)
            .drop("here", "there")
        )

        point_pairs = classified.filter("undecided AND NOT large")
        for side, outline_col in (("a", "p"), ("b", "q")):
            box_points = with_boxes.filter(F.col("side") == side).select(
                "a", "b", "inner", F.struct("x", "y")
            )
            point_pairs = point_pairs.join(
                box_points.toDF("a", "b", f"box_{side}", outline_col),
                ["a", "b", f"box_{side}"],
            )
        close_pairs = point_pairs.filter(
            _are_close(F.col("p"), F.col("q"), max_distance)
        )
        new_links = close_pairs.select("a", "b").union(
            classified.filter("witnessed").select("a", "b")
        )
        links = materialize(links.union(new_links).distinct())

        pairs = classified.filter("undecided AND large").select(
            "a", "b", "box_a", "box_b"
        )
        pairs = pairs.join(links, ["a", "b"], "left_anti")
        if pairs.isEmpty():
            return links
        box_size /= _CUTS
        parent_box = child_box
        child_box = F.struct(
            *((F.col(axis) - F.col(axis) % box_size).alias(axis) for axis in "xy")
        )


def _classify_pairs(pairs: DataFrame, max_distance: float) -> DataFrame:
    """Keep pairs whose ``here`` and ``there`` bounding boxes are in range; flag confirmed links as ``witnessed``."""
    outline_a = F.col("here")
    outline_b = F.col("there")
    is_confirmed = F.exists(
        "here.outermost",
        lambda p: F.exists("there.outermost", lambda q: _are_close(p, q, max_distance)),
    )
    return (
        pairs.filter(
            _within_distance(
                *(
                    _axis_gap(
                        axis,
                        outline_a[f"min_{axis}"],
                        outline_a[f"max_{axis}"],
                        outline_b,
                    )
                    for axis in "xy"
                ),
                max_distance,
            )
        )
        .withColumn("witnessed", is_confirmed)
        .withColumn(
            "undecided",
            ~F.col("witnessed") & ~(outline_a["complete"] & outline_b["complete"]),
        )
    )


def _axis_gap(axis: str, low: Column, high: Column, outline: Column) -> Column:
    return F.greatest(
        outline[f"min_{axis}"] - high, low - outline[f"max_{axis}"], F.lit(0.0)
    )


def _are_close(p: Column, q: Column, max_distance: float) -> Column:
    return _within_distance(p["x"] - q["x"], p["y"] - q["y"], max_distance)


def _within_distance(dx: Column, dy: Column, max_distance: float) -> Column:
    return dx * dx + dy * dy <= max_distance * max_distance
