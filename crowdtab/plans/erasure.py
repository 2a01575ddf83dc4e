"""Apply erasure requests to a warehouse, removing users' identifying data while keeping their answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtab.operators.groups import attach
from crowdtab.sources.store import TableChange
from crowdtab.sources.warehouse import ALL_TABLES, CLASSIFICATIONS, METADATA, Warehouse

_IDENTITY_COLUMNS = ("user_id", "user_group_id", "user_ip")
_FINGERPRINT_COLUMNS = ("user_agent", "utc_offset", "user_language")
_ORIGIN_MARK = "erased_from"


def erased_ids(classifications: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``id`` and ``erased`` (always true) for each record whose user requested erasure."""
    users = requests.select(F.col("user_id").cast("bigint")).dropna().distinct()
    return (
        attach(classifications, users, ["user_id"], "left_semi")
        .select("id", F.lit(True).alias("erased"))
        .distinct()
    )


def erase_users(source: Warehouse, requests: DataFrame, target: Warehouse) -> None:
    """Copy all tables and progress markers to ``target``, nulling the requesting users' identifying columns.

    Superseded files in ``source`` also contain this data, and jobs never delete their input. Erasure therefore writes
    a new warehouse that has never contained it; switch jobs over and delete the old one. The write is a single commit,
    after which a rerun is a no-op. Quarantined input is not linked to a user and is copied unchanged.
    """
    origin = f"version {source.version} of {source.root}"
    if (
        target.mark(_ORIGIN_MARK) == origin
        and erased_ids(target.read(CLASSIFICATIONS), requests).isEmpty()
    ):
        return
    target.require_empty()
    tables = {table.name: source.read(table) for table in ALL_TABLES}
    erased_df = erased_ids(tables[CLASSIFICATIONS.name], requests)
    for table, columns in (
        (CLASSIFICATIONS, _IDENTITY_COLUMNS),
        (METADATA, _FINGERPRINT_COLUMNS),
    ):
        tables[table.name] = _nullify_erased_columns(
            tables[table.name].join(erased_df, "id", "left"), columns
        )
    changes = (TableChange(table, tables[table.name]) for table in ALL_TABLES)
    target.commit(
        *changes, marks={**source.marks, _ORIGIN_MARK: origin}, label="erasure"
    )


def _nullify_erased_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: F.when(F.col("erased").isNull(), F.col(name)) for name in columns}
    )
