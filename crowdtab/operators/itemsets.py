"""Frequent itemset mining across many groups at once, with a support threshold per group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab.scratch import materialize


def frequent_itemsets(
    baskets: DataFrame, keys: Sequence[str], is_frequent: Column
) -> DataFrame:
    """Return every frequent ``itemset`` (a sorted array) per group, with its support count in ``baskets``.

    Each input row has a sorted array of distinct ``items`` and the number of ``baskets`` with exactly those items.
    ``is_frequent`` is a predicate on ``baskets`` and the keys.

    Each pass extends only frequent itemsets, by one item. Candidates are pruned to items that are frequent together
    with the itemset's prefix, so the cost of a large basket depends on its frequent subsets rather than all subsets.
    """
    prefix_keys = [*keys, "items", "baskets", "prefix"]
    frontier = baskets.withColumns(
        {"prefix": F.slice("items", 1, 0), "candidates": F.col("items")}
    )
    frequent_by_level = []
    while True:
        candidates = frontier.select(
            *prefix_keys, F.explode("candidates").alias("item")
        )
        candidates = candidates.withColumn(
            "itemset", F.array_append("prefix", F.col("item"))
        )
        support_counts = candidates.groupBy(*keys, "itemset").agg(
            F.sum("baskets").alias("baskets")
        )
        frequent_by_level.append(materialize(support_counts.filter(is_frequent)))

        frequent = candidates.join(
            frequent_by_level[-1], [*keys, "itemset"], "left_semi"
        )
        extensions = frequent.groupBy(*prefix_keys).agg(
            F.sort_array(F.collect_list("item")).alias("siblings")
        )
        frontier = materialize(
            extensions.select("*", F.posexplode("siblings").alias("place", "item"))
            .filter(F.col("place") + 1 < F.size("siblings"))
            .withColumn("prefix", F.array_append("prefix", F.col("item")))
            .select(
                *prefix_keys,
                F.slice("siblings", F.col("place") + 2, F.size("siblings")).alias(
                    "candidates"
                ),
            )
        )
        if frontier.isEmpty():
            return reduce(DataFrame.union, frequent_by_level)
