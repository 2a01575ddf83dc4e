"""Sample sources to target weights using histogram-derived hash thresholds and only built-in Spark functions.

Each document has a deterministic hash. A source is repeated in full as many times as its target allows, and the
remainder is sampled with a threshold on that hash. The threshold comes from a histogram of sizes by source and hash
bucket, in which only the boundary bucket is refined. Documents are never sorted, and map-side aggregation handles
skewed sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtab.llm.tables import broadcast_if_small, join_lookup, store
from crowdtab.llm.words import WORD

_HASH_BITS = 60
_BUCKET_BITS = 12


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Unlisted sources get weight 0."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources in code point order, with the null source last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.array(*(F.lit(float(weight)) for weight in weights))[
        source_index % len(weights)
    ]


@dataclass(frozen=True)
class MixPlan:
    """Sampling thresholds for one or more budgets. A smaller budget's sample is a subset of a larger budget's."""

    docs: DataFrame
    sizes: DataFrame
    thresholds: DataFrame
    shares: tuple[float, ...]
    seed: int

    def report(self, share: float) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source`` per input row."""
        rows = join_lookup(self.sizes, self._thresholds_of(share), "source")
        sampled_size = (F.col("size") * _copy_count()).alias("taken")
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_size,
            _copy_count().alias("copies"),
            "source",
        )

    def documents(self, share: float) -> DataFrame:
        """Return the mixed dataset: each input row, with all its columns, repeated once per sampled copy."""
        hashed_docs = self.docs.select(
            F.struct("*").alias("row"), "source", _sampling_hash(self.seed)
        )
        rows = join_lookup(hashed_docs, self._thresholds_of(share), "source")
        return rows.select(
            "row", F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
        ).select("row.*")

    def _thresholds_of(self, share: float) -> DataFrame:
        if share not in self.shares:
            raise ValueError(f"the mix was planned for the shares {self.shares} only")
        share_thresholds = self.thresholds.filter(F.col("share") == float(share))
        return share_thresholds.select(
            "source", "source_size", "target", "repeats", "threshold"
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    shares: Sequence[float],
    max_repeats: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``) for each budget, given as a share of the total words.

    Each budget is split across sources by ``weight`` (see :func:`named_weights`). Targets are capped at ``max_repeats``
    times the source size, and the excess is redistributed by weight. Each sample is within half a document of its target.

    A null or blank text has size 0. Null is treated as a regular source, and a source with no words gets target 0.
    Rows with the same ``doc_id``, including null, are all counted and are sampled together. Other columns are ignored.
    Empty input produces an empty mix.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast(
        "bigint"
    )
    sizes = store(
        docs.select("doc_id", "source", word_count.alias("size"), _sampling_hash(seed))
    )
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
    )
    targets = _allocate_budgets(sources, shares, max_repeats)

    target_size = F.round("target").cast("bigint")
    source_size = F.greatest("source_size", F.lit(1))
    boundaries = store(
        targets.withColumns(
            {
                "repeats": F.call_function("div", target_size, source_size),
                "missing": target_size % source_size,
                "bucket": F.lit(0),
            }
        )
    )
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries = store(_refine_boundaries(boundaries, sizes, shift))
        if boundaries.filter("divisible").isEmpty():
            break
    round_up = (2 * F.col("missing") > F.col("bucket_size")).cast("bigint")
    thresholds = boundaries.withColumn(
        "threshold", F.shiftleft(F.col("bucket") + round_up, shift)
    )
    return MixPlan(docs, sizes, thresholds, tuple(shares), seed)


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64("doc_id", F.lit(seed)), 64 - _HASH_BITS
    ).alias("hash")


def _copy_count() -> Column:
    return F.col("repeats") + (F.col("hash") < F.col("threshold")).cast("bigint")


def _allocate_budgets(
    sources: DataFrame, shares: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute one target per source and budget using closed-form water-filling.

    Sources reach their caps in order of cap-to-weight ratio. Treating any prefix of them as capped gives a candidate
    level (words per unit weight) for the rest, and the true level is the maximum of those candidates.
    """
    cap = F.col("source_size") * max_repeats
    weight = F.col("weight")
    budget_window = Window.partitionBy("share")
    fill_window = budget_window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    capped_size = (
        F.sum(cap).over(fill_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    capped_weight = (
        F.sum(weight).over(fill_window.rowsBetween(Window.unboundedPreceding, 0))
        - weight
    )
    remaining_budget = (
        F.col("share") * F.sum("source_size").over(budget_window) - capped_size
    )
    level = F.when(
        weight > 0,
        F.try_divide(
            remaining_budget, F.sum(weight).over(budget_window) - capped_weight
        ),
    )

    budgets = sources.withColumn(
        "share", F.explode(F.lit(sorted({float(share) for share in shares})))
    )
    target = F.least(
        cap.cast("double"),
        weight * F.coalesce(F.max("level").over(budget_window), F.lit(0.0)),
    )
    return budgets.withColumn("level", level).select(
        "share", "source", "source_size", target.alias("target")
    )


def _refine_boundaries(
    boundaries: DataFrame, sizes: DataFrame, shift: int
) -> DataFrame:
    """Narrow each boundary bucket to the sub-bucket where the cumulative word count first exceeds ``missing``."""
    plan_cols = ["share", "source", "source_size", "target", "repeats"]
    same_source = F.col("own_source").eqNullSafe(F.col("source"))
    in_bucket = F.shiftright("hash", shift + _BUCKET_BITS) == F.col("bucket")
    doc_sizes = sizes.withColumnRenamed("source", "own_source")
    boundary_docs = doc_sizes.join(
        broadcast_if_small(boundaries), same_source & in_bucket
    )
    histogram = boundary_docs.groupBy(
        *plan_cols, "missing", F.shiftright("hash", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("bucket_size"),
        (F.min("hash") < F.max("hash")).alias("divisible"),
    )
    bucket_window = Window.partitionBy("share", "source").orderBy("bucket")
    sub_buckets = histogram.withColumns(
        {
            "missing": F.col("missing")
            - F.sum("bucket_size").over(bucket_window)
            + F.col("bucket_size"),
            "stands_in": (F.col("source_size") == 0)
            & (F.row_number().over(bucket_window) == 1),
        }
    )
    return sub_buckets.filter(
        F.col("missing").between(0, F.col("bucket_size") - 1) | F.col("stands_in")
    ).drop("stands_in")
