"""Source protocols and factory functions that select the reader for a location."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from crowdtab.operators.normalize import Tables
from crowdtab.operators.wording import WorkflowTexts
from crowdtab.sources.database import Database
from crowdtab.sources.folder import TableFolder
from crowdtab.sources.warehouse import Warehouse


class RecordSource(Protocol):
    """A source of raw records and workflow texts: a :class:`Database` or a :class:`TableFolder`."""

    spark: SparkSession

    def records(
        self, project_id: int | None = None, period: tuple[datetime | None, ...] = ()
    ) -> DataFrame: ...

    def wording(self) -> WorkflowTexts: ...

    def primary_wording(self) -> WorkflowTexts: ...


class TableSource(Protocol):
    """A source of the three decoded tables: a :class:`Warehouse`, a :class:`TableFolder` or ``ExternalTables``."""

    def tables(self, project_id: int | None = None) -> Tables: ...


def open_source(
    spark: SparkSession,
    location: str,
    properties: Mapping[str, str] | None = None,
    connections: int = 8,
    *tables: str,
) -> RecordSource:
    """Open a ``jdbc:`` URL as a database, with optional table names in ``tables``, or a path as a table directory."""
    if location.startswith("jdbc:"):
        return Database(spark, location, properties or {}, connections, *tables)
    return TableFolder(spark, location)


def open_tables(spark: SparkSession, location: str) -> TableSource:
    """Open the warehouse at ``location``, falling back to a table directory if there is none."""
    warehouse = Warehouse(spark, location)
    return warehouse if warehouse.version else TableFolder(spark, location)
