"""Streaming ingestion into the warehouse. Malformed messages go to the dead-letter table without failing the job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdtab import schemas
from crowdtab.operators.hints import build_range_filter
from crowdtab.operators.messages import (
    decode_messages,
    filter_newer_versions,
    packed_payload,
    unpack_messages,
    version_sort_key,
)
from crowdtab.operators.normalize import split_records
from crowdtab.plans.loading import load_warehouse
from crowdtab.scratch import materialize
from crowdtab.sources.locations import RecordSource
from crowdtab.sources.store import TableChange
from crowdtab.sources.warehouse import (
    CLASSIFICATIONS,
    DEAD_LETTERS,
    MESSAGE_VERSIONS,
    PARTITIONS,
    Warehouse,
    build_append_changes,
)
from crowdtab.streaming.repeats import newer_versions
from crowdtab.streaming.runs import LAST_BATCH, StreamRun, query_mark


def append_to_warehouse(
    messages: DataFrame, run: StreamRun, warehouse: Warehouse
) -> StreamingQuery:
    """Append each message to the three record tables exactly once, including resends and later versions of a record."""

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        decoded = decode_messages(batch_df).staged(*PARTITIONS)
        record_changes = build_append_changes(
            split_records(decoded.records()), arranged=True
        )
        return [
            *record_changes,
            TableChange(DEAD_LETTERS, decoded.dead_letters(), arranged=True),
        ]

    return run.commit_batches(messages, warehouse, build_changes)


def upsert_into_warehouse(
    messages: DataFrame, run: StreamRun, warehouse: Warehouse
) -> StreamingQuery:
    """Upsert the latest version of each record into the three record tables, regardless of arrival order.

    State tracks each id's version and partition, so inserts and stale messages need no table read and an update scans
    one partition. Only ids that may predate the stream are looked up in the warehouse. A record backfilled from the
    database is replaced by a message with a later ``updated_at``.
    """
    position_cols = schemas.MESSAGE_POSITION.names
    partition_key = F.concat_ws("/", *PARTITIONS)
    candidates_df = decode_messages(messages).rows.select(
        F.coalesce(
            F.col("id").cast("string"), F.to_json(F.struct(*position_cols))
        ).alias("key"),
        F.coalesce("id", "msg_offset").alias("serial"),
        F.when(~F.col("refused"), version_sort_key()).alias("version"),
        partition_key.alias("memo"),
        F.unix_micros("received_at").alias("received_at"),
        *position_cols,
        packed_payload().alias("payload"),
    )

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        typed_cols = {
            field.name: F.col(field.name).cast(field.dataType)
            for field in schemas.MESSAGE_POSITION
        }
        typed_cols["received_at"] = F.timestamp_micros(
            F.col("received_at").cast("bigint")
        )
        typed_cols["refused"] = F.col("version").isNull()
        decoded = unpack_messages(batch_df.withColumns(typed_cols), "replaced").staged()
        upserts_df = decoded.records()
        initial_max_id = _get_initial_max_id(warehouse)
        if (
            initial_max_id is None
            or upserts_df.filter(F.col("id") <= initial_max_id).isEmpty()
        ):
            updates_df = upserts_df.filter(F.col("replaced").isNotNull())
            affected_partitions = [
                row.replaced
                for row in updates_df.select("replaced").distinct().collect()
            ]
            changes = warehouse.replace_ids(
                updates_df.select("id"),
                upserts_df,
                partition_key.isin(affected_partitions),
            )
        else:
            upserts_df = materialize(_filter_newer_than_stored(upserts_df, warehouse))
            changes = warehouse.replace_records(upserts_df)
        return [
            *changes,
            TableChange(MESSAGE_VERSIONS, upserts_df),
            TableChange(DEAD_LETTERS, decoded.dead_letters()),
        ]

    return run.commit_batches(newer_versions(candidates_df), warehouse, build_changes)


def backfill_and_stream(
    messages: DataFrame, run: StreamRun, warehouse: Warehouse, source: RecordSource
) -> StreamingQuery:
    """Backfill an empty warehouse from the database, then stream upserts. A restart does not repeat the backfill."""
    if not warehouse.version:
        load_warehouse(source, warehouse)
    return upsert_into_warehouse(messages, run, warehouse)


def _get_initial_max_id(warehouse: Warehouse) -> int | None:
    """Return the warehouse's maximum id from before the stream started. The first batch computes and checkpoints it."""
    checkpoint_key = query_mark(warehouse, "highest_inherited_id")
    if warehouse.version and warehouse.mark(query_mark(warehouse, LAST_BATCH)) is None:
        ids_df = reduce(DataFrame.union, (df.select("id") for df in warehouse.tables()))
        warehouse.commit(marks={checkpoint_key: ids_df.agg(F.max("id")).first()[0]})
    return warehouse.mark(checkpoint_key)


def _filter_newer_than_stored(records_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    id_range_filter = build_range_filter(records_df, "id")
    applied_df = warehouse.read(MESSAGE_VERSIONS).filter(id_range_filter)
    backfilled_df = (
        warehouse.read(CLASSIFICATIONS)
        .filter(id_range_filter)
        .join(applied_df, "id", "left_anti")
    )
    backfilled_df = backfilled_df.selectExpr(
        "id AS loaded_id", "updated_at AS loaded_at"
    )
    return filter_newer_versions(records_df, applied_df).join(
        backfilled_df, F.expr("id = loaded_id AND updated_at <= loaded_at"), "left_anti"
    )
