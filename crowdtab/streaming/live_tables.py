"""Merge-on-read tables for streaming upserts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdtab import schemas
from crowdtab.operators.groups import first_per_group
from crowdtab.sources.store import TableChange, Table, TableStore


@dataclass(frozen=True)
class LiveTable:
    """A table with one current row per key. Batches append only changed rows; reads return the latest revision."""

    name: str
    keys: StructType
    values: StructType

    @property
    def table(self) -> Table:
        return Table(
            self.name,
            schemas.build_schema(self.keys, self.values, revision=schemas.LONG),
            fold=self.newest,
        )

    def revise(self, store: TableStore, updates_df: DataFrame) -> TableChange:
        return TableChange(
            self.table,
            updates_df.withColumn("revision", F.lit(store.version).cast("long")),
        )

    def newest(self, revisions_df: DataFrame) -> DataFrame:
        return first_per_group(revisions_df, self.keys.names, [F.desc("revision")])

    def current(self, store: TableStore) -> DataFrame:
        return self.newest(store.read(self.table)).drop("revision")
