"""Geometry functions for drawings represented as arrays of points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def distance(start: Column, end: Column) -> Column:
    return F.hypot(end["x"] - start["x"], end["y"] - start["y"])


def between(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate the point ``fraction`` of the way from ``start`` to ``end``."""
    return point(*(start[axis] + fraction * (end[axis] - start[axis]) for axis in "xy"))


def bounding_box(points: Column) -> dict[str, Column]:
    return {
        "min_x": F.array_min(points["x"]),
        "min_y": F.array_min(points["y"]),
        "max_x": F.array_max(points["x"]),
        "max_y": F.array_max(points["y"]),
    }


def sum_over_segments(
    points: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``func(start, end)`` over each pair of consecutive points."""
    terms = F.transform(
        F.slice(points, 2, F.size(points)), lambda end, i: func(points[i], end)
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def path_length(points: Column) -> Column:
    """Return the length of the open polyline through ``points``."""
    return sum_over_segments(points, distance)


def signed_area(points: Column) -> Column:
    """Return the signed area of the closed polygon, positive if it winds from the x axis toward the y axis.

    Uses fan triangulation from the first point to preserve precision far from the origin.
    """

    def cross_product(start: Column, end: Column) -> Column:
        x, y = points[0]["x"], points[0]["y"]
        return (start["x"] - x) * (end["y"] - y) - (end["x"] - x) * (start["y"] - y)

    return sum_over_segments(points, cross_product) / 2
