"""Order-dependent operations that avoid skew by never putting a whole group in one window partition.

A window over a high-volume volunteer, address or log partition would run in a single task. These operators split each
group into bounded blocks, process the blocks in parallel, and propagate only what crosses a block boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtab.functions.clock import floor_div, to_micros
from crowdtab.operators.groups import attach


def sum_before(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: Column,
    output_col: str,
    block_bits: Sequence[int] = (),
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value`` within each group (null for the first row).

    Rows are ordered by ``position_col``, an integer column that must be unique within a group. A first-level block
    spans ``2 ** block_bits[0]`` positions, a second-level block ``2 ** block_bits[1]`` first-level blocks, and so on.
    Sparse positions need more levels than dense ones; groups of bounded size need none.
    """

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.coalesce(left + right, left, right)

    return _scan(
        df, keys, position_col, value, output_col, block_bits, F.sum, null_safe_add
    )


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: Column,
    output_col: str,
    block_bits: Sequence[int] = (),
) -> DataFrame:
    """Add ``output_col``, the maximum ``value`` over the group's preceding rows. See :func:`sum_before`."""
    return _scan(
        df, keys, position_col, value, output_col, block_bits, F.max, F.greatest
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: Column,
    output_col: str,
    block_bits: Sequence[int],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    def aggregate_preceding(*partition_cols: str) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(position_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return aggregate(value).over(preceding_window)

    if not block_bits:
        return df.withColumn(output_col, aggregate_preceding(*keys))

    block_col = f"_block_{len(block_bits)}"
    carry_col = f"_carry_{len(block_bits)}"
    with_blocks = df.withColumn(block_col, F.shiftright(position_col, block_bits[0]))
    block_totals = with_blocks.groupBy(*keys, block_col).agg(
        aggregate(value).alias("_total")
    )
    carries = _scan(
        block_totals,
        keys,
        block_col,
        F.col("_total"),
        carry_col,
        block_bits[1:],
        aggregate,
        combine,
    ).drop("_total")
    local_scan = with_blocks.withColumn(
        output_col, aggregate_preceding(*keys, block_col)
    )
    with_carry = attach(local_scan, carries, [*keys, block_col])
    return with_carry.withColumn(
        output_col, combine(F.col(output_col), F.col(carry_col))
    ).drop(block_col, carry_col)


def in_time_blocks(df: DataFrame, length: timedelta, reach: timedelta) -> DataFrame:
    """Assign each row a time ``block`` from its ``instant`` (microseconds), for use as a window partition key.

    A row can affect others up to ``reach`` later (earlier, if negative). If that range crosses a block boundary, the
    row is duplicated into the adjacent block with ``is_copy`` set. ``reach`` must not be longer than ``length``.
    """
    own_block = floor_div(F.col("instant"), to_micros(length))
    reach_block = floor_div(F.col("instant") + to_micros(reach), to_micros(length))
    with_blocks = df.withColumn(
        "block", F.explode(F.array_distinct(F.array(own_block, reach_block)))
    )
    return with_blocks.withColumn("is_copy", F.col("block") != own_block)


def session_slot(time_col: str, gap: timedelta) -> Column:
    """Bucket time into slots the length of the session gap. Events in the same slot always share a session."""
    return floor_div(F.col(time_col), to_micros(gap))


def number_sessions(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Sessionize intervals from ``start`` to ``end`` (microseconds), adding a 1-based ``session_no`` per group.

    Inactivity longer than ``gap`` starts a new session; intervals may overlap. Pass one interval per
    :func:`session_slot` rather than individual events, so that even a hot key has only a few dozen rows per day.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        F.col("start") - max_previous_end > to_micros(gap), F.lit(True)
    )
    flagged = intervals.withColumn("_opens", is_session_start)
    return flagged.withColumn("session_no", F.count_if("_opens").over(window)).drop(
        "_opens"
    )
