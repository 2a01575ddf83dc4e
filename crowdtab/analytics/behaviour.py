"""Reports on individual volunteer behaviour over time and on links between accounts and IP addresses.

A script or a school's proxy can account for a large share of all records. To handle this skew, no report sorts all
records of one volunteer or IP address in a single Spark task (see ``operators.ordered``).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtab.functions.clock import duration_millis, to_micros
from crowdtab.functions.records import volunteer_key
from crowdtab.operators.components import connected_components
from crowdtab.operators.groups import attach, exact_median
from crowdtab.operators.normalize import Tables
from crowdtab.operators.ordered import in_time_blocks, number_sessions, session_slot
from crowdtab.scratch import materialize

# Ratio of time block length to window length. About 1 in this many rows is replicated into an adjacent block.
_BLOCK_FACTOR = 4


def _get_timestamped_records(classifications: DataFrame) -> DataFrame:
    timestamped = classifications.withColumns(
        {"volunteer": volunteer_key(), "instant": F.unix_micros("created_at")}
    )
    return timestamped.dropna(subset=["volunteer", "instant"])


def sessionize(tables: Tables, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Return each volunteer's sessions and the time worked in them. Inactivity longer than ``gap`` ends a session."""
    slot_keys = ["volunteer", "slot"]
    session_keys = ["volunteer", "session_no"]
    timestamped = _get_timestamped_records(tables.classifications).withColumn(
        "slot", session_slot("instant", gap)
    )
    durations = tables.metadata.select("id", duration_millis().alias("millis"))
    records = timestamped.join(durations, "id", "left").select(
        *slot_keys, "instant", "project_id", "millis"
    )
    slot_bounds = timestamped.groupBy(*slot_keys).agg(
        F.min("instant").alias("start"), F.max("instant").alias("end")
    )
    session_numbers = number_sessions(slot_bounds, ["volunteer"], gap).select(
        *slot_keys, "session_no"
    )
    sessionized = materialize(attach(records, session_numbers, slot_keys).drop("slot"))
    totals = sessionized.groupBy(*session_keys).agg(
        F.timestamp_micros(F.min("instant")).alias("first_at"),
        F.timestamp_micros(F.max("instant")).alias("last_at"),
        F.count("*").alias("records"),
        F.count_distinct("project_id").alias("projects"),
        (F.sum(F.col("millis").cast("double")) / 1000).alias("work_seconds"),
    )
    return (
        totals.join(
            exact_median(sessionized, session_keys, "millis"), session_keys, "left"
        )
        .withColumns(
            {
                "session_no": F.col("session_no").cast("int"),
                "median_seconds": F.col("median") / 1000,
            }
        )
        .drop("median")
    )


def find_rapid_submitters(
    classifications: DataFrame,
    min_records: int = 15,
    window_duration: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Find volunteers who submitted at least ``min_records`` in under ``window_duration``, with their peak burst."""
    timestamp_counts = (
        _get_timestamped_records(classifications)
        .groupBy("volunteer", "instant")
        .count()
    )
    block_window = Window.partitionBy("volunteer", "block").orderBy("instant")
    # Subtract two cumulative sums (one pass each), because Spark recomputes a sliding frame's sum for every row.
    expired_count = F.sum("count").over(
        block_window.rangeBetween(
            Window.unboundedPreceding, -to_micros(window_duration)
        )
    )
    peak = F.max(F.struct("burst", -F.col("instant"), "instant"))
    return (
        in_time_blocks(
            timestamp_counts,
            length=_BLOCK_FACTOR * window_duration,
            reach=window_duration,
        )
        .withColumn(
            "burst", F.sum("count").over(block_window) - F.zeroifnull(expired_count)
        )
        .filter(~F.col("is_copy"))
        .groupBy("volunteer")
        .agg(
            F.sum("count").alias("records"),
            F.sum(F.when(F.col("burst") >= min_records, F.col("count"))).alias(
                "rapid_records"
            ),
            peak["burst"].alias("peak_burst"),
            F.timestamp_micros(peak["instant"]).alias("peak_at"),
        )
        .filter(F.col("rapid_records").isNotNull())
    )


def attribute_anonymous_records(
    classifications: DataFrame, tolerance: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """As-of join each anonymous record to the next signed-in record from the same IP address within ``tolerance``."""
    records = _get_timestamped_records(classifications).filter(
        F.col("user_ip").isNotNull()
    )
    signed_in_id = F.when(F.col("user_id").isNotNull(), F.col("id"))
    ip_events = records.groupBy("user_ip", "instant").agg(
        F.min(signed_in_id).alias("id"),
        F.min_by("user_id", signed_in_id).alias("user_id"),
        F.bool_or(F.col("user_id").isNull()).alias("any_signed_out"),
    )
    signed_in_record = F.when(
        F.col("id").isNotNull(), F.struct("instant", "id", "user_id")
    )
    wait_micros = F.col("next.instant") - F.col("instant")
    matches = (
        in_time_blocks(ip_events, length=_BLOCK_FACTOR * tolerance, reach=-tolerance)
        .withColumn(
            "next",
            F.min(signed_in_record).over(
                Window.partitionBy("user_ip", "block").orderBy(F.desc("instant"))
            ),
        )
        .filter(
            F.col("any_signed_out")
            & ~F.col("is_copy")
            & (wait_micros <= to_micros(tolerance))
        )
        .select("user_ip", "instant", "next")
    )
    return attach(
        records.filter(F.col("user_id").isNull()),
        matches,
        ["user_ip", "instant"],
        "left",
    ).select(
        "id",
        "user_ip",
        F.col("next.id").alias("matched_id"),
        "next.user_id",
        (wait_micros / 1e6).alias("wait_seconds"),
    )


def find_linked_accounts(classifications: DataFrame) -> DataFrame:
    """Assign users linked by shared IP addresses to connected components, each identified by its lowest user id.

    Users of an IP address are linked to its lowest user id rather than pairwise, which yields the same
    components with a linear number of edges.
    """
    user_ip_counts = materialize(
        classifications.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "user_ip")
        .count()
    )
    hubs = (
        user_ip_counts.filter(F.col("user_ip").isNotNull())
        .groupBy("user_ip")
        .agg(F.min("user_id").alias("hub"))
    )
    edges = attach(user_ip_counts, hubs, ["user_ip"], "left")
    components = connected_components(
        edges.select(F.col("user_id").alias("a"), F.col("hub").alias("b"))
    )
    users = materialize(
        edges.groupBy("user_id")
        .agg(
            F.sum("count").alias("records"),
            F.count_if(F.col("hub") == F.col("user_id")).alias("hub_of"),
        )
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("component", F.coalesce("component", "user_id"))
    )
    component_sizes = users.groupBy("component").agg(
        F.min("user_id").alias("component_id"),
        F.count("*").alias("accounts"),
        F.sum("hub_of").alias("addresses"),
    )
    return attach(users, component_sizes, ["component"]).select(
        "user_id", "component_id", "accounts", "addresses", "records"
    )
