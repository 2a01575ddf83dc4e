"""Tests for warehouse loading and maintenance, including recovery from interrupted writes."""

import json
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from crowdtab import schemas
from crowdtab.plans import erasure, maintenance
from crowdtab.sources.folder import TableFolder
from crowdtab.sources.store import TableChange, Table, TableStore
from crowdtab.sources.warehouse import (
    ANNOTATIONS,
    CLASSIFICATIONS,
    QUARANTINED_RECORDS,
    Warehouse,
)
from tests.support import plain
from tests.support.compare import assert_same_rows, assert_same_tables
from tests.support.failures import stopped_at

NUMBERS = Table(
    "numbers",
    schemas.build_schema(id=schemas.LONG, parity=schemas.LONG),
    partition_by=("parity",),
)


def collect_file_paths(store, table):
    return {
        row.file
        for row in store.read_with_files(table).select("file").distinct().collect()
    }


def add_annotation_totals(records):
    return [record | plain.totals(record["annotations"]) for record in records]


def expected_after_merge(dataset):
    """Return the three expected tables after upserting the source records, and the action for each changed ID."""
    min_timestamp = datetime.min.replace(tzinfo=UTC)
    updated_at_by_id = {
        row["id"]: row["updated_at"] or min_timestamp for row in dataset.stored[0]
    }
    upserts = [
        record
        for record in dataset.records
        if record["id"] not in updated_at_by_id
        or (record["updated_at"] or min_timestamp) > updated_at_by_id[record["id"]]
    ]
    actions = {
        record["id"]: "updated" if record["id"] in updated_at_by_id else "inserted"
        for record in upserts
    }
    table_pairs = zip(dataset.stored, plain.tables(upserts), strict=True)
    return [
        [row for row in old_rows if row["id"] not in actions] + new_rows
        for old_rows, new_rows in table_pairs
    ], actions


def test_merge_is_atomic_and_idempotent(spark, odd, tmp_path):
    folder = TableFolder(spark, odd.path)
    warehouse = Warehouse(spark, str(tmp_path))
    maintenance.import_tables(folder.tables(), warehouse)
    with stopped_at(TableStore, "publish"):
        maintenance.merge_source(folder, warehouse)
    assert_same_tables(Warehouse(spark, str(tmp_path)).tables(), odd.stored)

    maintenance.merge_source(folder, warehouse)
    files_after_merge = collect_file_paths(warehouse, CLASSIFICATIONS)
    maintenance.merge_source(folder, warehouse)
    assert collect_file_paths(warehouse, CLASSIFICATIONS) == files_after_merge
    assert_same_tables(warehouse.tables(), expected_after_merge(odd)[0])
    assert_same_rows(warehouse.read(QUARANTINED_RECORDS).select("id"), odd.malformed)


def expected_after_erasure(dataset):
    """Return the three expected tables after user data erasure, and the IDs of the affected records."""
    user_ids = {request["user_id"] for request in dataset.rows("erasure_requests")} - {
        None
    }
    erased_ids = {row["id"] for row in dataset.stored[0] if row["user_id"] in user_ids}
    pii_columns = (
        ["user_id", "user_group_id", "user_ip"],
        ["user_agent", "utc_offset", "user_language"],
        [],
    )
    rows_and_nulls = zip(dataset.stored, map(dict.fromkeys, pii_columns), strict=True)
    return [
        [row | nulls if row["id"] in erased_ids else row for row in rows]
        for rows, nulls in rows_and_nulls
    ], erased_ids


def test_retried_erasure_leaves_no_erased_user_ids_in_data_files(spark, odd, tmp_path):
    folder = TableFolder(spark, odd.path)
    warehouse = Warehouse(spark, f"{tmp_path}/old")
    maintenance.import_tables(folder.tables(), warehouse)
    requests_df = folder.read("erasure_requests")
    target_root = f"{tmp_path}/new"
    with stopped_at(TableStore, "publish"):
        erasure.erase_users(warehouse, requests_df, Warehouse(spark, target_root))
    for _ in range(2):
        erasure.erase_users(warehouse, requests_df, Warehouse(spark, target_root))
    assert_same_tables(
        Warehouse(spark, target_root).tables(), expected_after_erasure(odd)[0]
    )
    assert (
        spark.read.parquet(f"{target_root}/classifications")
        .join(requests_df, "user_id")
        .isEmpty()
    )


def expected_after_reload(dataset):
    reloaded_tables = plain.tables(
        [record for record in dataset.records if record["project_id"] == 3]
    )
    return [
        [row for row in old_rows if row["project_id"] != 3] + new_rows
        for old_rows, new_rows in zip(dataset.stored, reloaded_tables, strict=True)
    ]


def test_reload_is_idempotent_and_preserves_other_partitions(spark, odd, tmp_path):
    folder = TableFolder(spark, odd.path)
    warehouse = Warehouse(spark, str(tmp_path))
    maintenance.import_tables(folder.tables(), warehouse)
    files_before_reload = collect_file_paths(warehouse, ANNOTATIONS)
    for _ in range(2):
        maintenance.reload_project(folder, warehouse, 3)

    assert_same_tables(warehouse.tables(), expected_after_reload(odd))
    assert collect_file_paths(warehouse, ANNOTATIONS) & files_before_reload == {
        file for file in files_before_reload if "/project_id=3/" not in file
    }
    assert warehouse.read(QUARANTINED_RECORDS).count() == sum(
        record["project_id"] == 3 for record in odd.malformed
    )


def numbers(spark, start, end):
    return TableChange(
        NUMBERS, spark.range(start, end).withColumn("parity", F.col("id") % 2)
    )


def test_store_read_ignores_unused_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.unused_files(NUMBERS) == []
    store.commit(numbers(spark, 0, 10))
    store.commit(
        store.replace_where(NUMBERS, F.col("id") == 3, numbers(spark, 11, 12).rows)
    )

    (unused_file,) = store.unused_files(NUMBERS)
    Path(urlparse(unused_file).path).write_bytes(b"")
    current_rows = TableStore(spark, str(tmp_path)).read(NUMBERS).collect()
    assert sorted(row.id for row in current_rows) == [0, 1, 2, *range(4, 10), 11]
