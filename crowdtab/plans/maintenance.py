"""Warehouse maintenance jobs. Each makes a single commit, so it is safe to interrupt and rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtab.operators.normalize import DecodedRecords, Tables, decode_records
from crowdtab.operators.positions import POSITION, filter_by_positions, position
from crowdtab.scratch import materialize_isolated, scratch_scope
from crowdtab.sources.locations import RecordSource
from crowdtab.sources.warehouse import (
    CLASSIFICATIONS,
    IMPORTED_CHECKPOINT,
    QUARANTINED_RECORDS,
    Warehouse,
    build_append_changes,
)


def import_tables(tables: Tables, warehouse: Warehouse) -> None:
    """Initialize an empty warehouse from three already decoded tables."""
    warehouse.require_empty()
    warehouse.commit(
        *build_append_changes(tables), marks={IMPORTED_CHECKPOINT: True}, label="import"
    )


def merge_source(source: RecordSource, warehouse: Warehouse) -> None:
    """Upsert source records into the warehouse, replacing a stored record only if the source version is newer.

    A null ``updated_at`` counts as earliest. A malformed update is quarantined and leaves the stored record unchanged.
    Only files that contain a replaced record are rewritten.
    """

    def select_newer_or_malformed() -> DataFrame:
        incoming_df = (
            decode_records(source.records()).staged().rows.select("*", position())
        )
        keys_df = incoming_df.select(
            "id",
            "updated_at",
            POSITION,
            F.col("refused").isNotNull().alias("malformed"),
        )
        actions_df = with_merge_action(keys_df, warehouse.read(CLASSIFICATIONS))
        return filter_by_positions(
            incoming_df,
            actions_df.filter(F.col("malformed") | (F.col("action") != "kept")),
        )

    with scratch_scope(source.spark):
        decoded = DecodedRecords(
            materialize_isolated(source.spark, select_newer_or_malformed)
        )
        changes = warehouse.replace_records(decoded.records())
        warehouse.commit(
            *changes, warehouse.quarantine(decoded.quarantined()), label="merge"
        )


def with_merge_action(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add each record's ``action`` for a merge into ``target_df`` on id: 'inserted', 'updated' or 'kept'."""
    stored_versions = target_df.select(
        "id", F.struct("updated_at").alias("stored_version")
    )
    action = (
        F.when(F.col("stored_version").isNull(), "inserted")
        .when(F.struct("updated_at") > F.col("stored_version"), "updated")
        .otherwise("kept")
    )
    return (
        source_df.join(stored_versions, "id", "left")
        .withColumn("action", action)
        .drop("stored_version")
    )


def reload_project(source: RecordSource, warehouse: Warehouse, project_id: int) -> None:
    """Overwrite all of a project's rows with the current source data. Other projects' files are not touched."""
    with scratch_scope(source.spark):
        decoded = decode_records(source.records(project_id)).staged()
        warehouse.commit(
            *(
                warehouse.replace_partition(change.table, project_id, change.rows)
                for change in build_append_changes(decoded.tables())
            ),
            warehouse.replace_where(
                QUARANTINED_RECORDS,
                F.col("project_id") == project_id,
                decoded.quarantined(),
            ),
            label="reload",
        )
