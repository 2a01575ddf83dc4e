"""Streaming subject metrics: vote counts and retirement status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from crowdtab.functions.records import first_subject_id, volunteer_key
from crowdtab.operators.groups import top_per_group
from crowdtab.operators.messages import decode_messages, version_sort_key
from crowdtab.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from crowdtab.scratch import materialize
from crowdtab.sources.store import TableChange, Table, TableStore
from crowdtab.streaming.repeats import deduplicate_stream, newer_versions
from crowdtab.streaming.runs import StreamRun

RETIREMENT_LIMIT = 5

_SUBJECT_KEY_SCHEMA = build_schema(workflow_id=LONG, subject=STRING)
_VOTE_SCHEMA = build_schema(task=STRING, value=INT)
_BALLOT_SCHEMA = build_schema(_SUBJECT_KEY_SCHEMA, cast=ArrayType(_VOTE_SCHEMA))


def _sum_net_votes(votes: DataFrame) -> DataFrame:
    return (
        votes.groupBy(*_SUBJECT_KEY_SCHEMA.names, *_VOTE_SCHEMA.names)
        .agg(F.sum("votes").alias("votes"))
        .filter(F.col("votes") != 0)
    )


# Per-batch vote deltas; negative values are retractions.
TALLY = Table(
    "tally",
    build_schema(_SUBJECT_KEY_SCHEMA, _VOTE_SCHEMA, votes=LONG),
    fold=_sum_net_votes,
)

SIGHTINGS = Table(
    "sightings", build_schema(_SUBJECT_KEY_SCHEMA, volunteer=STRING, seen_at=TIMESTAMP)
)
NOTICES = Table(
    "retirement_notices", build_schema(_SUBJECT_KEY_SCHEMA, volunteers=LONG)
)


def tally_votes(
    messages: DataFrame, run: StreamRun, store: TableStore
) -> StreamingQuery:
    """Count the votes in each record's latest version; see :func:`current_tally`.

    Each batch adds the votes of new versions and retracts those of superseded versions. Previous votes are kept in
    state, so no table is read. Drafts and records without a subject contribute no votes.
    """
    answers = F.filter(
        "annotations", lambda annotation: annotation["value"].isNotNull()
    )
    votes = F.transform(
        answers,
        lambda answer: F.struct(
            *(answer[name].alias(name) for name in _VOTE_SCHEMA.names)
        ),
    )
    is_eligible = F.col("completed") & first_subject_id().isNotNull()
    records_df = decode_messages(messages).records()
    ballots_df = records_df.withColumns(
        {
            "subject": first_subject_id(),
            "cast": F.when(is_eligible, F.array_distinct(votes)),
        }
    )
    ballot_json = F.to_json(F.struct(*_BALLOT_SCHEMA.names))
    key_cols = (F.col("id").alias(name) for name in ("key", "serial"))
    candidates_df = ballots_df.select(
        *key_cols, version_sort_key().alias("version"), ballot_json.alias("memo")
    )

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        deltas_df = batch_df.selectExpr(
            "stack(2, 1, memo, -1, replaced) AS (votes, ballot)"
        )
        parsed_df = deltas_df.select(
            "votes", F.inline(F.array(F.from_json("ballot", _BALLOT_SCHEMA)))
        )
        return [
            TableChange(
                TALLY,
                _sum_net_votes(
                    parsed_df.select(
                        *_SUBJECT_KEY_SCHEMA.names, "votes", F.inline("cast")
                    )
                ),
            )
        ]

    return run.commit_batches(newer_versions(candidates_df), store, build_changes)


def current_tally(store: TableStore) -> DataFrame:
    """Return votes per subject and answer as of the last batch. ``leading`` flags a task's top answer, including ties."""
    max_votes = F.max("votes").over(
        Window.partitionBy(*_SUBJECT_KEY_SCHEMA.names, "task")
    )
    return _sum_net_votes(store.read(TALLY)).withColumn(
        "leading", F.col("votes") == max_votes
    )


def announce_retirements(
    messages: DataFrame,
    run: StreamRun,
    store: TableStore,
    limit: int = RETIREMENT_LIMIT,
) -> StreamingQuery:
    """Append one row to ``NOTICES`` per subject, in the batch where it reaches ``limit`` distinct volunteers.

    All counts are kept in Spark's state store, so batch cost does not grow with the age of the stream. The aggregation
    emits three kinds of rows: 'sighting' (a volunteer's earliest timestamp for the subject), 'newcomer' (only in the
    first batch with that volunteer and subject) and 'total' (the subject's distinct volunteer count). Subtracting
    the 'newcomer' count from 'total' gives the count before the batch.
    """
    dedup_keys = [*_SUBJECT_KEY_SCHEMA.names, "volunteer", "created_at"]
    views_df = (
        decode_messages(messages)
        .records()
        .filter("completed")
        .withColumns(
            {"subject": F.explode("subject_ids"), "volunteer": volunteer_key()}
        )
        .select(*dedup_keys, "msg_offset")
    )
    # For each subject, deduplication keeps the null-timestamp copy once per volunteer and the original once per
    # volunteer and timestamp.
    expanded_df = views_df.withColumn(
        "created_at", F.explode(F.array("created_at", F.lit(None)))
    )
    row_kinds = F.when(
        F.col("created_at").isNull(), F.lit(["newcomer", "total"])
    ).otherwise(F.lit(["sighting"]))
    aggregates_df = (
        deduplicate_stream(expanded_df, dedup_keys)
        .withColumn("kind", F.explode(row_kinds))
        .withColumn("volunteer", F.when(F.col("kind") != "total", F.col("volunteer")))
        .groupBy(*_SUBJECT_KEY_SCHEMA.names, "kind", "volunteer")
        .agg(F.count("*").alias("count"), F.min("created_at").alias("seen_at"))
    )

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        updates_df = materialize(batch_df)
        counts_df = (
            updates_df.groupBy(*_SUBJECT_KEY_SCHEMA.names)
            .pivot("kind", ["total", "newcomer"])
            .sum("count")
        )
        newly_retired_df = counts_df.filter(
            (F.col("total") >= limit) & (F.col("total") - F.col("newcomer") < limit)
        )
        return [
            TableChange(SIGHTINGS, updates_df.filter(F.col("kind") == "sighting")),
            TableChange(
                NOTICES, newly_retired_df.withColumnRenamed("total", "volunteers")
            ),
        ]

    return run.commit_batches(aggregates_df, store, build_changes, "update")


def retirement_status(store: TableStore, limit: int = RETIREMENT_LIMIT) -> DataFrame:
    """Return each subject's volunteer count, the time it reached ``limit`` volunteers, and its notice count."""
    first_views_df = (
        store.read(SIGHTINGS)
        .groupBy(*_SUBJECT_KEY_SCHEMA.names, "volunteer")
        .agg(F.min("seen_at").alias("retired_at"))
    )
    retirements_df = top_per_group(
        first_views_df, _SUBJECT_KEY_SCHEMA.names, ["retired_at"], limit
    ).filter(F.col("rank") == limit)
    notice_counts_df = (
        store.read(NOTICES)
        .groupBy(*_SUBJECT_KEY_SCHEMA.names)
        .agg(F.count("*").alias("notices"))
    )
    return (
        first_views_df.groupBy(*_SUBJECT_KEY_SCHEMA.names)
        .agg(F.count("*").alias("volunteers"))
        .join(
            retirements_df.select(*_SUBJECT_KEY_SCHEMA.names, "retired_at"),
            _SUBJECT_KEY_SCHEMA.names,
            "left",
        )
        .join(notice_counts_df, _SUBJECT_KEY_SCHEMA.names, "left")
        .fillna(0, ["notices"])
    )
