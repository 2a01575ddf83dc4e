"""The warehouse: three record tables partitioned by project and workflow, plus quarantine and bookkeeping tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab import schemas
from crowdtab.operators.groups import attach
from crowdtab.operators.hints import build_range_filter
from crowdtab.operators.normalize import Tables, of_project, split_records
from crowdtab.scratch import materialize
from crowdtab.session import run_concurrently
from crowdtab.sources.store import TableChange, Table, TableStore

PARTITIONS = ("project_id", "workflow_id")
IMPORTED_CHECKPOINT = "imported"

CLASSIFICATIONS = Table(
    "classifications", schemas.CLASSIFICATIONS, PARTITIONS, ("id",), "Classification"
)
METADATA = Table(
    "metadata", schemas.METADATA, PARTITIONS, ("id",), "ClassificationMetadata"
)
ANNOTATIONS = Table(
    "annotations", schemas.ANNOTATIONS, PARTITIONS, ("id",), "ClassificationAnnotation"
)
RECORD_TABLES = (CLASSIFICATIONS, METADATA, ANNOTATIONS)

QUARANTINED_RECORDS = Table(
    "quarantined_records", schemas.QUARANTINED_RECORDS, record_name="QuarantinedRecord"
)
QUARANTINED_TEXTS = Table(
    "quarantined_texts", schemas.QUARANTINED_TEXTS, record_name="QuarantinedText"
)
DEAD_LETTERS = Table("dead_letters", schemas.DEAD_LETTERS, record_name="DeadLetter")
LOAD_VERDICTS = Table("load_verdicts", schemas.LOAD_RESULTS, record_name="LoadVerdict")
MESSAGE_VERSIONS = Table(
    "message_versions",
    schemas.MESSAGE_VERSIONS,
    sort_by=("id",),
    record_name="MessageVersion",
)
SALVAGE_ACCOUNTS = Table(
    "salvage_accounts", schemas.SALVAGE_REPORTS, record_name="SalvageAccount"
)

_BOOKKEEPING_TABLES = (LOAD_VERDICTS, MESSAGE_VERSIONS, SALVAGE_ACCOUNTS)
ALL_TABLES = (
    *RECORD_TABLES,
    QUARANTINED_RECORDS,
    QUARANTINED_TEXTS,
    DEAD_LETTERS,
    *_BOOKKEEPING_TABLES,
)


class Warehouse(TableStore):
    """A table store for classification records."""

    def tables(self, project_id: int | None = None) -> Tables:
        """Read the three record tables, pruned to the partitions of ``project_id`` if it is given.

        A record's project may differ between imported tables, so in that case only classifications are filtered.
        """
        tables = Tables(*run_concurrently(self.spark, self.read, RECORD_TABLES))
        if self.mark(IMPORTED_CHECKPOINT):
            return tables.classified_in(project_id)
        return Tables(*(of_project(df, project_id) for df in tables))

    def require_empty(self) -> None:
        """Raise if the root directory already contains tables. Uncommitted files from a failed load are ignored."""
        entries = (
            name for table in self.root.names() for name in (self.root / table).names()
        )
        if self.version or not all(name.startswith("load=") for name in entries):
            raise FileExistsError(f"{self.root} already holds tables")

    def replace_records(self, records_df: DataFrame) -> list[TableChange]:
        """Build the changes that upsert ``records_df`` by id, replacing existing rows in any partition."""
        ids_df = records_df.select("id")
        if not self.version:
            return build_append_changes(split_records(records_df))
        if not self.mark(IMPORTED_CHECKPOINT):
            # Most ids are new. When the tables are consistent, only ids in classifications can have existing rows.
            candidate_ids_df = (
                self.read(CLASSIFICATIONS)
                .select("id")
                .filter(build_range_filter(ids_df, "id"))
            )
            ids_df = materialize(candidate_ids_df.join(ids_df, "id", "left_semi"))
        return self.replace_ids(ids_df, records_df, F.lit(True))

    def replace_ids(
        self, ids_df: DataFrame, records_df: DataFrame, pruning_filter: Column
    ) -> list[TableChange]:
        """Build the changes that replace rows matching ``ids_df`` with ``records_df``.

        ``pruning_filter`` must hold for every row being replaced.
        """
        append_changes = build_append_changes(split_records(records_df))
        if ids_df.isEmpty():
            return append_changes
        pruning_filter &= build_range_filter(ids_df, "id")
        return run_concurrently(
            self.spark,
            lambda change: self.replace_keys(
                change.table, ids_df, change.rows, pruning_filter
            ),
            append_changes,
        )

    def quarantine(self, malformed_df: DataFrame) -> TableChange:
        """Build a change that quarantines malformed records, skipping those already quarantined with the same text."""
        dedup_keys = ["id", "metadata", "annotations"]
        existing_df = self.read(QUARANTINED_RECORDS).select(*dedup_keys)
        return TableChange(
            QUARANTINED_RECORDS,
            attach(malformed_df, existing_df, dedup_keys, "left_anti"),
        )


def build_append_changes(tables: Tables, arranged: bool = False) -> list[TableChange]:
    """Build the changes that append ``tables`` to a warehouse."""
    return [
        TableChange(table, df, arranged=arranged)
        for table, df in zip(RECORD_TABLES, tables, strict=True)
    ]
