"""Optimizer helpers that avoid repeated expression evaluation and enable file skipping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated once per row, however often they are referenced.

    The optimizer inlines a regular column's expression into every filter on it. It cannot inline generator output,
    so the columns are wrapped in a generator that yields exactly one row.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(fields)))


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate that bounds ``column`` by its minimum and maximum in ``rows``, as literals.

    Apply it to a large table before joining with a small batch, so that the scan can skip most files.
    """
    min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(min_value, max_value)
