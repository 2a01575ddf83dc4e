"""A folder of Parquet tables that tests can query with DuckDB or read as Python rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from crowdtab.sources.folder import SCHEMAS
from tests.support import plain
from tests.support.compare import rows_of


class Dataset:
    def __init__(self, path: Path | str):
        self.path = str(path)
        self.rows = cache(self._rows)

    @classmethod
    def write(cls, folder: Path, **rows: list[dict]) -> Dataset:
        """Write the given rows as a new dataset. Omitted tables are empty and omitted columns are null."""
        folder.mkdir(parents=True, exist_ok=True)
        for name, schema in SCHEMAS.items():
            table = pa.Table.from_pylist(rows.get(name, []), to_arrow_schema(schema))
            pq.write_table(table, folder / f"{name}.parquet")
        return cls(folder)

    def edited(
        self,
        folder: Path,
        table_name: str,
        predicate: Callable[[dict], bool],
        **updates,
    ) -> Dataset:
        """Write a copy to ``folder``, applying ``updates`` to the rows of ``table_name`` that match ``predicate``."""
        updated_rows = [
            row | updates if predicate(row) else row for row in self.rows(table_name)
        ]
        return Dataset.write(
            folder,
            **{name: self.rows(name) for name in SCHEMAS} | {table_name: updated_rows},
        )

    def _rows(self, table_name: str) -> list[dict]:
        return rows_of(pq.read_table(f"{self.path}/{table_name}.parquet"))

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as connection:
            connection.sql("SET TimeZone = 'UTC'")
            for name in SCHEMAS:
                connection.read_parquet(f"{self.path}/{name}.parquet").create_view(name)
            return rows_of(connection.sql(query).to_arrow_table())

    @cached_property
    def records(self) -> list[dict]:
        """Parsed source records, excluding malformed ones."""
        return [
            record
            for raw in self.rows("classifications")
            if (record := plain.try_parse(plain.record, raw)[0])
        ]

    @cached_property
    def malformed(self) -> list[dict]:
        valid_ids = {record["id"] for record in self.records}
        return [
            raw for raw in self.rows("classifications") if raw["id"] not in valid_ids
        ]

    @cached_property
    def messages(self) -> list[dict]:
        """Parsed messages, excluding malformed ones."""
        log = self.rows("classification_messages")
        return [
            raw | record
            for raw in log
            if (record := plain.try_parse(plain.message, raw["payload"])[0])
        ]

    @cached_property
    def dead_letters(self) -> list[dict]:
        log = self.rows("classification_messages")
        return [
            raw | {"fault": fault}
            for raw in log
            if (fault := plain.try_parse(plain.message, raw["payload"])[1])
        ]

    @property
    def stored(self) -> tuple[list[dict], ...]:
        return tuple(
            self.rows(f"stored_{name}")
            for name in ("classifications", "metadata", "annotations")
        )

    def export(self, records: list[dict]) -> list[dict]:
        return plain.export(
            records, self.rows("workflows"), self.rows("workflow_contents")
        )
