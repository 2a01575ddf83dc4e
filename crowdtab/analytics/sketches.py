"""Approximate aggregations using sketches that each task builds locally, to avoid shuffling input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtab.functions.clock import duration_seconds, utc_month
from crowdtab.functions.records import first_subject_id, volunteer_key
from crowdtab.operators.hints import compute_once
from crowdtab.scratch import materialize

# Standard error is about 0.8% for a 16 KB HLL sketch and 0.55% for a 256 KB theta sketch.
_HLL_BITS = 14
_THETA_BITS = 15

_QUANTILE_PROBABILITIES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MERGE_GROUPS = 256


def build_monthly_sketches(classifications: DataFrame) -> DataFrame:
    """Build record counts and mergeable HyperLogLog sketches of volunteers and subjects per project and month."""
    return (
        classifications.dropna(subset=["project_id", "created_at"])
        .groupBy("project_id", utc_month("created_at").alias("month"))
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg(volunteer_key(), _HLL_BITS).alias("volunteers"),
            F.hll_sketch_agg(first_subject_id(), _HLL_BITS).alias("subjects"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per project and month, per project and overall.

    ``sketches`` can be any subset of the rows returned by :func:`build_monthly_sketches`.
    """
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("volunteers", "subjects")
    ]
    aggs = [F.zeroifnull(F.sum("records")).alias("records"), *estimates]
    project_counts = sketches.groupingSets(
        [["project_id", "month"], ["project_id"]], "project_id", "month"
    ).agg(*aggs)
    return project_counts.unionByName(sketches.agg(*aggs), allowMissingColumns=True)


def estimate_duration_quantiles(metadata: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate record duration quantiles per workflow, with a relative rank error of at most ``1 / accuracy``."""
    durations = compute_once(
        metadata.filter(F.col("workflow_id").isNotNull()), seconds=duration_seconds()
    )
    quantiles = F.percentile_approx(
        "seconds", list(_QUANTILE_PROBABILITIES.values()), accuracy
    )
    return (
        durations.filter(F.col("seconds").isNotNull())
        .groupBy("workflow_id")
        .agg(
            F.count("*").alias("records"),
            F.min("seconds").alias("min_seconds"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_QUANTILE_PROBABILITIES)
            ),
            F.max("seconds").alias("max_seconds"),
        )
    )


def find_heavy_hitter_ips(
    records: DataFrame, min_share: float = 0.003, max_items_tracked: int = 10_000
) -> DataFrame:
    """Find IP addresses whose estimated share of records is at least ``min_share``.

    The frequent-items sketch has a count error of at most ``2.7 / max_items_tracked`` of the total.
    Per-partition sketches are merged in two stages so that no single task has to read them all.
    """
    partial_sketches = (
        records.filter(F.col("user_ip").isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("records"),
            F.call_function(
                "approx_top_k_accumulate", F.col("user_ip"), F.lit(max_items_tracked)
            ).alias("sketch"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant key skips the combine on empty partitions.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("records").alias("total_records"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        ).alias("sketch"),
    )
    estimates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_items_tracked)
    )
    return merged.select(
        F.inline(estimates).alias("user_ip", "records"), "total_records"
    ).filter(F.col("records") >= min_share * F.col("total_records"))


def estimate_project_overlap(classifications: DataFrame) -> DataFrame:
    """Estimate the volunteer intersection, union and Jaccard similarity of each project pair using theta sketches."""
    sketches = materialize(
        classifications.select("project_id", volunteer_key().alias("volunteer"))
        .dropna()
        .groupBy("project_id")
        .agg(F.theta_sketch_agg("volunteer", _THETA_BITS).alias("sketch"))
    )
    # The output inherently has one row per pair. Generate the pairs from IDs only, then join the sketches.
    project_ids = sketches.agg(F.sort_array(F.collect_list("project_id")).alias("ids"))
    pairs = (
        project_ids.select("ids", F.posexplode("ids").alias("place", "project_a"))
        .select(
            "project_a",
            F.explode(F.slice("ids", F.col("place") + 2, F.size("ids"))).alias(
                "project_b"
            ),
        )
        .repartition(classifications.sparkSession.sparkContext.defaultParallelism)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", _THETA_BITS)
    )
    return (
        pairs.join(sketches.toDF("project_a", "sketch_a"), "project_a")
        .join(sketches.toDF("project_b", "sketch_b"), "project_b")
        .withColumn("combined", union_size)
        .withColumn("shared", F.least(intersection_size, F.col("combined")))
        .withColumn("similarity", F.col("shared") / F.col("combined"))
        .select("project_a", "project_b", "shared", "combined", "similarity")
    )
