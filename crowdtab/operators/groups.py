"""Per-group operations that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtab.scratch import materialize

_MEDIAN_BAND_BITS = 16


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the column ``rank``.

    Spark also applies a constant limit of up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000) before the
    shuffle, so each input partition shuffles at most ``limit`` rows per group.
    """
    ranked = rows.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank) <= limit)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_per_group(rows, keys, order_by, 1, rank="_rank").drop("_rank")


def attach(
    rows: DataFrame, per_group: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back onto ``rows``. The join is null-safe, matching ``groupBy`` semantics.

    Adaptive query execution splits a skewed key only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. Neither holds next to an aggregation on the same keys. A struct join key hides
    the shared partitioning from the planner, so the join can be broadcast or split based on runtime statistics.
    """
    join_key = F.struct(*keys)
    aggregates = per_group.withColumn("_group", join_key).drop(*keys)
    return (
        rows.withColumn("_group", join_key)
        .join(aggregates, "_group", how)
        .drop("_group")
    )


def number_groups(
    rows: DataFrame, keys: Sequence[str], id_col: str, *aggregates: Column
) -> DataFrame:
    """Materialize one row per group, with ``aggregates`` and an arbitrary unique surrogate key in ``id_col``.

    Iterative algorithms shuffle the surrogate key instead of the original keys.
    """
    return materialize(
        rows.groupBy(*keys)
        .agg(*aggregates)
        .withColumn(id_col, F.monotonically_increasing_id())
    )


def share_within(count_col: str, *keys: str) -> Column:
    """Return ``count_col`` as a fraction of its total per ``keys``. Intended for pre-aggregated rows."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))


def exact_median(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of integer ``value_col`` per group, averaging the middle two for even counts.

    A histogram locates the one or two buckets containing the median. Only those buckets are then sorted, as counts
    per distinct value, so no task sorts or holds a whole group. Groups with only nulls are omitted.
    """
    bucket = F.shiftright(value_col, _MEDIAN_BAND_BITS)
    bucketed = rows.filter(F.col(value_col).isNotNull()).select(
        *keys, value_col, bucket.alias("band")
    )
    window = Window.partitionBy(*keys)
    lower_rank = F.floor((F.col("total") + 1) / 2)
    upper_rank = F.floor(F.col("total") / 2) + 1
    contains_median = (F.col("through") >= lower_rank) & (
        F.col("through") - F.col("count") < upper_rank
    )

    median_buckets = (
        bucketed.groupBy(*keys, "band")
        .count()
        .withColumns(
            {
                "total": F.sum("count").over(window),
                "through": F.sum("count").over(window.orderBy("band")),
            }
        )
        .filter(contains_median)
        .select(
            *keys,
            "band",
            "total",
            (F.col("through") - F.col("count")).alias("before_band"),
        )
    )
    bucket_running_count = F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    return (
        attach(
            bucketed.groupBy(*keys, "band", value_col).count(),
            median_buckets,
            [*keys, "band"],
        )
        .repartition(*keys)
        .withColumn("through", F.col("before_band") + bucket_running_count)
        .filter(contains_median)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )
