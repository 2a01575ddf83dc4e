"""Reports on volunteer participation: activity, retention, time of day and device usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtab.functions.clock import (
    duration_millis,
    utc_day,
    utc_month,
    utc_offset_seconds,
    utc_week,
)
from crowdtab.functions.records import (
    image_size,
    first_subject_id,
    viewport_size,
    volunteer_key,
)
from crowdtab.operators.groups import attach, exact_median, share_within, top_per_group
from crowdtab.operators.normalize import Tables
from crowdtab.scratch import materialize

_DAYS_PER_WEEK = 7

# Minimum viewport width, in pixels, for each screen size category.
_SCREEN_BREAKPOINTS = {"large": 1280, "medium": 768, "small": 1}


def compute_activity_rollup(classifications: DataFrame) -> DataFrame:
    """Compute record counts and exact distinct counts per workflow, per project and overall.

    ``level`` distinguishes total rows from rows with null keys. A single scan pre-aggregates to the distinct values in
    each workflow, so only those rows are expanded across the grouping sets.
    """
    keys = ["project_id", "workflow_id"]
    distinct_cols = {
        "volunteers": volunteer_key(),
        "subjects": first_subject_id(),
        "user_groups": F.col("user_group_id").cast("string"),
    }
    additive_aggs = {
        "records": F.count("*"),
        "completed_records": F.count_if("completed"),
        "gold_records": F.count_if("gold_standard"),
        "anonymous_records": F.count_if(F.col("user_id").isNull()),
        "annotations": F.sum(F.size("answered_tasks")),
    }
    unpivoted = classifications.withColumns(distinct_cols).unpivot(
        classifications.columns, list(distinct_cols), "kind", "member"
    )
    pre_aggregated = unpivoted.groupBy(*keys, "kind", "member").agg(
        *(expr.alias(name) for name, expr in additive_aggs.items())
    )
    level = F.lit(["workflow", "project", "all"])[sum(map(F.grouping, keys))].alias(
        "level"
    )
    grouping_sets = [["kind", "member", *keys[:depth]] for depth in range(3)]
    per_level = pre_aggregated.groupingSets(grouping_sets, *grouping_sets[-1])
    rolled_up = per_level.agg(
        level, *(F.sum(name).alias(name) for name in additive_aggs)
    )
    # Spark's rollup omits the grand total for empty input, so add a placeholder row to report zero counts.
    total_placeholder = classifications.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("level")
    )

    sums = [
        F.zeroifnull(F.sum(F.when(F.col("kind") == "user_groups", F.col(name)))).alias(
            name
        )
        for name in additive_aggs
    ]
    distinct_counts = [
        F.count(F.when(F.col("kind") == name, F.col("member"))).alias(name)
        for name in distinct_cols
    ]
    grouped = rolled_up.unionByName(
        total_placeholder, allowMissingColumns=True
    ).groupBy("level", *keys)
    return grouped.agg(*sums[:-1], *distinct_counts, sums[-1])


def compute_daily_activity(classifications: DataFrame) -> DataFrame:
    """Build a gap-filled daily series of record counts and active, new and weekly active volunteers per project.

    A volunteer counts as weekly active from each active day until their next one or for seven days, whichever is
    shorter. Adding one at each interval's start and subtracting one at its end turns the rolling distinct count into
    a cumulative sum.
    """
    volunteer_window = Window.partitionBy("project_id", "volunteer").orderBy("day")
    has_volunteer = F.col("volunteer").isNotNull()
    volunteer_days = (
        classifications.dropna(subset=["project_id", "created_at"])
        .groupBy(
            "project_id",
            volunteer_key().alias("volunteer"),
            utc_day("created_at").alias("day"),
        )
        .count()
        .withColumn("is_first", F.lag("day").over(volunteer_window).isNull())
        .withColumn(
            "lapses",
            F.least(
                F.lead("day").over(volunteer_window), F.date_add("day", _DAYS_PER_WEEK)
            ),
        )
    )
    intervals = materialize(
        volunteer_days.groupBy("project_id", "day", "lapses").agg(
            F.sum("count").alias("records"),
            F.count_if(has_volunteer).alias("volunteers"),
            F.count_if(has_volunteer & F.col("is_first")).alias("new_volunteers"),
        )
    )
    date_spine = intervals.groupBy("project_id").agg(
        F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day")
    )
    metric_cols = ["records", "volunteers", "new_volunteers"]
    interval_starts = intervals.groupBy("project_id", "day").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    interval_ends = intervals.groupBy("project_id", F.col("lapses").alias("day")).agg(
        F.sum("volunteers").alias("lapsed")
    )

    cumulative_window = Window.partitionBy("project_id").orderBy("day")
    return (
        date_spine.join(interval_starts, ["project_id", "day"], "left")
        .join(interval_ends, ["project_id", "day"], "left")
        .fillna(0, [*metric_cols, "lapsed"])
        .withColumn("total_records", F.sum("records").over(cumulative_window))
        .withColumn(
            "weekly_volunteers",
            F.sum(F.col("volunteers") - F.col("lapsed")).over(cumulative_window),
        )
        .select(
            "project_id",
            "day",
            "records",
            "total_records",
            "volunteers",
            "new_volunteers",
            "weekly_volunteers",
        )
    )


def build_leaderboard(classifications: DataFrame, max_rank: int = 10) -> DataFrame:
    """Rank the most active users and groups per project and month. Tied members share a rank and are all included.

    Ranks are derived from a histogram of record counts, so no single task sorts all members of a leaderboard.
    """
    board_keys = ["project_id", "month", "board"]
    member_stats = materialize(
        classifications.filter("completed")
        .withColumns({"month": utc_month("created_at"), "day": utc_day("created_at")})
        .withColumnsRenamed({"user_id": "user", "user_group_id": "group"})
        .unpivot(
            ["project_id", "month", "day"], ["user", "group"], "board", "member_id"
        )
        .dropna()
        .groupBy(*board_keys, "member_id")
        .agg(
            F.count("*").alias("records"), F.count_distinct("day").alias("active_days")
        )
    )
    board_window = Window.partitionBy(*board_keys)
    rank = (
        F.sum("count").over(board_window.orderBy(F.desc("records")))
        - F.col("count")
        + 1
    )
    share = F.col("records") / F.sum(F.col("records") * F.col("count")).over(
        board_window
    )
    ranks = (
        member_stats.groupBy(*board_keys, "records")
        .count()
        .withColumns({"rank": rank, "share": share})
    )
    top_members = attach(
        member_stats, ranks.filter(F.col("rank") <= max_rank), [*board_keys, "records"]
    )
    return top_members.select(
        *board_keys,
        "member_id",
        F.col("rank").cast("int"),
        "records",
        "active_days",
        "share",
    )


def compute_effort_concentration(classifications: DataFrame) -> DataFrame:
    """Compute each project's top-contributor share and the Gini coefficient of its records per volunteer.

    Volunteers are bucketed by record count. N records yield fewer than sqrt(2N) buckets, so sorting them is cheap.
    """
    effort = F.col("effort")
    bucket_size = F.col("members")
    project_window = Window.partitionBy("project_id")
    effort_desc_window = project_window.orderBy(effort.desc())
    buckets = (
        classifications.select("project_id", volunteer_key().alias("volunteer"))
        .dropna()
        .groupBy("project_id", "volunteer")
        .agg(F.count("*").alias("effort"))
        .groupBy("project_id", "effort")
        .agg(F.count("*").alias("members"))
        .withColumns(
            {
                "volunteers": F.sum(bucket_size).over(project_window),
                "records": F.sum(bucket_size * effort).over(project_window),
                "above": F.sum(bucket_size).over(effort_desc_window) - bucket_size,
                "records_above": F.sum(bucket_size * effort).over(effort_desc_window)
                - bucket_size * effort,
            }
        )
    )

    def clamp_to_bucket_size(count: Column) -> Column:
        return F.greatest(F.least(count, bucket_size), F.lit(0))

    num_volunteers = F.col("volunteers")
    num_records = F.col("records")
    num_above = F.col("above")
    num_for_half = clamp_to_bucket_size(
        F.ceil((num_records / 2 - F.col("records_above")) / effort)
    )
    num_in_top_decile = clamp_to_bucket_size(F.ceil(num_volunteers / 10) - num_above)
    num_below = num_volunteers - num_above - bucket_size
    pairwise_diff_sum = F.sum(
        (bucket_size * effort).cast("decimal(19)") * (num_below - num_above)
    ).cast("double")
    return buckets.groupBy("project_id", "volunteers", "records").agg(
        F.sum(F.when(effort == 1, bucket_size).otherwise(0)).alias(
            "single_record_volunteers"
        ),
        F.sum(num_for_half).alias("volunteers_for_half"),
        (F.sum(num_in_top_decile * effort) / num_records).alias("top_tenth_share"),
        (pairwise_diff_sum / (num_volunteers.cast("double") * num_records)).alias(
            "gini"
        ),
    )


def compute_cohort_retention(classifications: DataFrame) -> DataFrame:
    """Compute weekly retention per project, assigning users to cohorts by their first active week."""
    cohort_keys = ["project_id", "cohort_week"]
    return (
        classifications.dropna(subset=["project_id", "user_id", "created_at"])
        .groupBy("project_id", "user_id")
        .agg(F.collect_set(utc_week("created_at")).alias("weeks"))
        .withColumn("cohort_week", F.array_min("weeks"))
        .withColumn("week", F.explode("weeks"))
        .groupBy(
            *cohort_keys,
            (F.datediff("week", "cohort_week") / _DAYS_PER_WEEK)
            .cast("int")
            .alias("weeks_later"),
        )
        .agg(F.count("*").alias("users"))
        .withColumn(
            "cohort_size", F.max("users").over(Window.partitionBy(*cohort_keys))
        )
        .withColumn("retention", F.col("users") / F.col("cohort_size"))
    )


def count_by_local_hour(tables: Tables) -> DataFrame:
    """Count each project's records by the volunteer's local weekday (1 is Monday) and hour, both null if unknown."""
    utc_offsets = tables.metadata.select("id", utc_offset_seconds().alias("offset"))
    local_seconds = F.unix_seconds("created_at") + F.col("offset")
    weekday = F.weekday(utc_day(F.timestamp_seconds(local_seconds))) + 1
    hour = (F.pmod(local_seconds, F.lit(24 * 3600)) / 3600).cast("int")
    return (
        tables.classifications.dropna(subset=["project_id", "created_at"])
        .join(utc_offsets, "id", "left")
        .groupBy("project_id", weekday.alias("weekday"), hour.alias("hour"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(volunteer_key()).alias("volunteers"),
        )
        .withColumn("share", share_within("records", "project_id"))
    )


def summarize_displays(metadata: DataFrame) -> DataFrame:
    """Compute the record count, mean image scale and median duration per project, browser and screen size."""
    group_keys = ["project_id", "browser", "screen"]
    browser = F.nullif(F.regexp_extract("user_agent", r"\A([A-Za-z]++)/", 1), F.lit(""))
    screen_cases = (
        F.when(viewport_size("width") >= width, name)
        for name, width in _SCREEN_BREAKPOINTS.items()
    )
    client_width = image_size("clientWidth")
    natural_width = image_size("naturalWidth")
    displays = materialize(
        metadata.select(
            "project_id",
            F.coalesce(browser, F.lit("unknown")).alias("browser"),
            F.coalesce(*screen_cases, F.lit("unknown")).alias("screen"),
            F.when(
                (client_width > 0) & (natural_width > 0), client_width / natural_width
            ).alias("scale"),
            duration_millis().alias("millis"),
        )
    )
    usage = displays.groupBy(*group_keys).agg(
        F.count("*").alias("records"), F.avg("scale").alias("mean_scale")
    )
    usage_with_median = attach(
        usage, exact_median(displays, group_keys, "millis"), group_keys, "left"
    )
    return usage_with_median.withColumn("median_seconds", F.col("median") / 1000).drop(
        "median"
    )


def sample_for_review(classifications: DataFrame, sample_size: int = 50) -> DataFrame:
    """Return a deterministic sample of up to ``sample_size`` completed records per workflow.

    Each sampled record represents ``weight`` records. The records with the lowest ID hashes are selected, so new
    records can displace sampled ones but never reorder them.
    """
    records = classifications.filter(
        F.col("completed") & F.col("workflow_id").isNotNull()
    )
    sampled = top_per_group(
        records,
        ["workflow_id"],
        [F.sha2(F.col("id").cast("string"), 256)],
        sample_size,
        rank="sample_no",
    )
    weights = records.groupBy("workflow_id").agg(
        (F.count("*") / F.least(F.count("*"), F.lit(sample_size))).alias("weight")
    )
    weighted = sampled.join(weights, "workflow_id")
    return weighted.select(
        "workflow_id", "sample_no", "id", "user_id", "subject_ids", "weight"
    )
