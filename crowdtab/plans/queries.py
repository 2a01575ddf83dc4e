"""Batch jobs exposed as functions that take a Spark session and a table directory (see ``sources.folder``).

Jobs that write output use a scratch directory and read their result back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtab import schemas
from crowdtab.operators import history, messages
from crowdtab.operators.normalize import DecodedRecords, decode_records
from crowdtab.operators.wording import extract_labels
from crowdtab.plans import deliveries, erasure, maintenance
from crowdtab.scratch import materialize, scratch_folder, scratch_scope
from crowdtab.sources.folder import TableFolder
from crowdtab.sources.store import TableStore
from crowdtab.sources.warehouse import (
    LOAD_VERDICTS,
    PARTITIONS,
    QUARANTINED_RECORDS,
    SALVAGE_ACCOUNTS,
    Warehouse,
)

DEFAULT_PROJECT = 3


def _decoded(
    spark: SparkSession, data_dir: str, project_id: int | None = None
) -> DecodedRecords:
    return decode_records(TableFolder(spark, data_dir).records(), project_id)


def _writable_copy(folder: TableFolder) -> Warehouse:
    warehouse = Warehouse(folder.spark, scratch_folder(folder.spark))
    maintenance.import_tables(folder.tables(), warehouse)
    return warehouse


def normalize_classifications(
    spark: SparkSession, data_dir: str, project_id: int | None = None
) -> DataFrame:
    """Return one row per valid record, with arrays of its subject ids and the task of each annotation."""
    return _decoded(spark, data_dir, project_id).tables().classifications


def normalize_metadata(
    spark: SparkSession, data_dir: str, project_id: int | None = None
) -> DataFrame:
    """Return one row per valid record, with its browser metadata in typed columns."""
    return _decoded(spark, data_dir, project_id).tables().metadata


def normalize_annotations(
    spark: SparkSession, data_dir: str, project_id: int | None = None
) -> DataFrame:
    """Return one row per answer, survey choice or drawing mark in the valid records."""
    return _decoded(spark, data_dir, project_id).tables().annotations


def workflow_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workflow's cleaned questions and labels in its primary language."""
    labels = extract_labels(TableFolder(spark, data_dir).wording().primary_texts())
    return labels.select("workflow_id", "content_id", "text_key", "label")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid message in the archived log into a complete typed record."""
    records = messages.decode_messages(
        TableFolder(spark, data_dir).messages()
    ).records()
    return records.select(*schemas.MESSAGE_POSITION.names, *schemas.RECORDS.names)


def messages_to_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message for each record, converted to the source table schema."""
    return messages.to_source_rows(TableFolder(spark, data_dir).messages())


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each record's version history, with the validity period and changed tasks of every version."""
    return materialize(history.version_history(TableFolder(spark, data_dir).messages()))
