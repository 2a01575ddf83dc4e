"""Streaming volunteer activity metrics: hourly counts, sessions and draft completion times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdtab.functions.clock import to_micros, period_start
from crowdtab.functions.records import volunteer_key
from crowdtab.operators.groups import attach
from crowdtab.operators.messages import decode_messages
from crowdtab.operators.ordered import in_time_blocks, number_sessions, session_slot
from crowdtab.schemas import LONG, STRING, TIMESTAMP, build_schema
from crowdtab.scratch import materialize
from crowdtab.sources.store import TableChange, Table, TableStore
from crowdtab.streaming.live_tables import LiveTable
from crowdtab.streaming.repeats import batch_time, is_new_group
from crowdtab.streaming.runs import StreamRun

SESSION_GAP = timedelta(minutes=30)

_HOUR_KEY_SCHEMA = build_schema(project_id=LONG, hour_start=TIMESTAMP)
_COUNTS_SCHEMA = build_schema(
    messages=LONG, records=LONG, completed_records=LONG, volunteers=LONG
)


def _sum_hourly_deltas(gains: DataFrame) -> DataFrame:
    return gains.groupBy(*_HOUR_KEY_SCHEMA.names).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNTS_SCHEMA.names)
    )


# Per-batch increments to the hourly counts.
HOURLY_GAINS = Table(
    "hourly_gains",
    build_schema(_HOUR_KEY_SCHEMA, _COUNTS_SCHEMA),
    fold=_sum_hourly_deltas,
)

_SLOT_KEY_SCHEMA = build_schema(volunteer=STRING, slot=LONG)


def _merge_slot_intervals(stretches: DataFrame) -> DataFrame:
    return stretches.groupBy(*_SLOT_KEY_SCHEMA.names).agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )


# A session's interval within each time slot, in epoch microseconds, and the records created in that interval.
STRETCHES = Table(
    "stretches",
    build_schema(_SLOT_KEY_SCHEMA, start=LONG, end=LONG),
    fold=_merge_slot_intervals,
)
VISITS = Table("visits", build_schema(_SLOT_KEY_SCHEMA, id=LONG, project_id=LONG))

DRAFTS = LiveTable(
    "drafts",
    build_schema(id=LONG, workflow_id=LONG, drafted_at=TIMESTAMP),
    build_schema(completed_at=TIMESTAMP, wait_seconds=LONG),
)


def count_hourly_activity(
    messages: DataFrame, run: StreamRun, store: TableStore
) -> StreamingQuery:
    """Maintain exact counts of messages, records and volunteers per project and hour; see :func:`current_hours`.

    State is keyed by metric and distinct value, which spreads a busy hour across all tasks and avoids skew.
    A value increments its count in the first batch that contains it. For the message count, the whole batch is
    treated as one value that adds its number of messages.
    """
    distinct_exprs = {
        "messages": batch_time().cast("string"),
        "records": F.col("id").cast("string"),
        "completed_records": F.when(F.col("completed"), F.col("id").cast("string")),
        "volunteers": volunteer_key(),
    }
    distinct_values_df = (
        decode_messages(messages)
        .records()
        .withColumns(
            {
                "hour_start": period_start("created_at", timedelta(hours=1)),
                "time": batch_time(),
                **distinct_exprs,
            }
        )
        .unpivot(
            [*_HOUR_KEY_SCHEMA.names, "time"], _COUNTS_SCHEMA.names, "counted", "member"
        )
        .filter(F.col("member").isNotNull())
        .groupBy(*_HOUR_KEY_SCHEMA.names, "counted", "member")
        .agg(F.count("*").alias("mentions"), is_new_group("time").alias("is_new"))
    )
    increment = F.when(F.col("counted") == "messages", F.col("mentions")).otherwise(1)

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        new_values_by_hour = batch_df.filter("is_new").groupBy(*_HOUR_KEY_SCHEMA.names)
        return [
            TableChange(
                HOURLY_GAINS,
                new_values_by_hour.pivot("counted", _COUNTS_SCHEMA.names).agg(
                    F.sum(increment)
                ),
            )
        ]

    return run.commit_batches(distinct_values_df, store, build_changes, "update")


def current_hours(store: TableStore) -> DataFrame:
    """Return the counts per project and hour as of the last batch."""
    return _sum_hourly_deltas(store.read(HOURLY_GAINS))


def track_sessions(
    messages: DataFrame, run: StreamRun, store: TableStore, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Sessionize each volunteer's records, splitting on inactivity longer than ``gap``; see :func:`current_sessions`.

    A session is stored as one interval per time slot. A batch extends or adds intervals without reading any table,
    so a late record can merge two sessions of any length by writing a single interval between them.
    """
    created_micros = F.unix_micros("created_at")
    records_df = (
        decode_messages(messages)
        .records()
        .withColumns({"volunteer": volunteer_key(), "instant": created_micros})
    )
    visits_df = (
        records_df.withColumns(
            {"slot": session_slot("instant", gap), "time": batch_time()}
        )
        .groupBy(*VISITS.schema.names)
        .agg(
            F.min("instant").alias("start"),
            F.max("instant").alias("end"),
            is_new_group("time").alias("is_new"),
        )
    )

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        updates_df = materialize(batch_df)
        return [
            TableChange(STRETCHES, _merge_slot_intervals(updates_df)),
            TableChange(VISITS, updates_df.filter("is_new")),
        ]

    return run.commit_batches(visits_df, store, build_changes, "update")


def current_sessions(store: TableStore, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return the sessions as of the last batch, including open ones. ``gap`` must match the value the stream used."""
    session_window = Window.partitionBy("volunteer", "session_no")
    first_at, last_at = (
        F.timestamp_micros(bound.over(session_window))
        for bound in (F.min("start"), F.max("end"))
    )
    intervals_df = number_sessions(
        _merge_slot_intervals(store.read(STRETCHES)), ["volunteer"], gap
    )
    bounds_df = intervals_df.select(
        *_SLOT_KEY_SCHEMA.names, first_at.alias("first_at"), last_at.alias("last_at")
    )
    return (
        attach(store.read(VISITS), bounds_df, _SLOT_KEY_SCHEMA.names)
        .groupBy("volunteer", "first_at", "last_at")
        .agg(
            F.count_distinct("id").alias("records"),
            F.count_distinct("project_id").alias("projects"),
        )
    )


def match_drafts(
    messages: DataFrame,
    run: StreamRun,
    store: TableStore,
    patience: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Upsert each draft into ``DRAFTS`` with its record's first completion at most ``patience`` later, if any.

    Drafts and completions may arrive in either order. State is keyed by record and time block and stores only distinct
    seconds, so entries stay bounded even if a record is resent indefinitely. Each block is matched in one sorted pass.
    """
    events_df = (
        decode_messages(messages)
        .records()
        .withColumn("instant", F.unix_micros("updated_at"))
    )
    event_struct = F.struct(
        "instant",
        "completed",
        F.when(~F.col("completed"), F.col("workflow_id")).alias("workflow_id"),
    )
    blocks_df = (
        in_time_blocks(events_df, length=patience, reach=-patience)
        .filter(F.col("completed") | ~F.col("is_copy"))
        .groupBy("id", "block")
        .agg(F.collect_set(event_struct).alias("events"))
    )

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        descending_window = Window.partitionBy("id", "block").orderBy(F.desc("instant"))
        next_completion = F.min(F.when(F.col("completed"), F.col("instant"))).over(
            descending_window
        )
        matched_completion = F.when(
            next_completion - F.col("instant") <= to_micros(patience), next_completion
        )
        drafts_df = (
            batch_df.filter(F.array_contains("events.completed", False))
            .select("id", "block", F.inline("events"))
            .withColumns(
                {
                    "drafted_at": F.timestamp_micros("instant"),
                    "completed_at": F.timestamp_micros(matched_completion),
                }
            )
            .filter(~F.col("completed"))
            .withColumn(
                "wait_seconds",
                F.unix_seconds("completed_at") - F.unix_seconds("drafted_at"),
            )
        )
        return [DRAFTS.revise(store, drafts_df)]

    return run.commit_batches(blocks_df, store, build_changes, "update")
