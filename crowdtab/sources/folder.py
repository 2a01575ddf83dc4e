"""Read a directory of tables, each stored as ``<name>.parquet``. A job requires only the table groups that it reads.

* ``classifications``, ``workflows`` and ``workflow_contents``: a snapshot of the source database.
* ``classification_messages``: an archive of the message log.
* ``stored_classifications``, ``stored_metadata`` and ``stored_annotations``: decoded records. A warehouse in the
  ``warehouse`` subdirectory takes precedence over these three.
* ``erasure_requests``: requests from users to erase their identifying data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crowdtab import schemas
from crowdtab.files import Location
from crowdtab.operators.normalize import Tables, of_project
from crowdtab.operators.wording import WorkflowTexts
from crowdtab.sources.warehouse import Warehouse

SCHEMAS = {
    "classifications": schemas.SOURCE_RECORDS,
    "workflows": schemas.WORKFLOWS,
    "workflow_contents": schemas.WORKFLOW_CONTENTS,
    "classification_messages": schemas.MESSAGES,
    "stored_classifications": schemas.CLASSIFICATIONS,
    "stored_metadata": schemas.METADATA,
    "stored_annotations": schemas.ANNOTATIONS,
    "erasure_requests": schemas.ERASURE_REQUESTS,
}

_SMALL_FILE_BYTES = 256 * 2**20
_MIN_TASK_BYTES = 32 * 2**10


@dataclass(frozen=True)
class TableFolder:
    """Reads each table with its declared schema. A table may be a single file or a directory of files."""

    spark: SparkSession
    path: str

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path_of(name))

    def records(
        self, project_id: int | None = None, period: tuple[datetime | None, ...] = ()
    ) -> DataFrame:
        """Read raw rows for decoding, optionally for one project. ``period`` is ignored: files split without it."""
        return of_project(
            self._read_for_decoding("classifications", spread_by="id"), project_id
        )

    def messages(self) -> DataFrame:
        """Read the archived messages for decoding."""
        return self._read_for_decoding(
            "classification_messages", spread_by="msg_offset"
        )

    def wording(self) -> WorkflowTexts:
        return WorkflowTexts(self.read("workflows"), self.read("workflow_contents"))

    def primary_wording(self) -> WorkflowTexts:
        return self.wording()

    def tables(self, project_id: int | None = None) -> Tables:
        warehouse = Warehouse(self.spark, f"{self.path}/warehouse")
        if warehouse.version:
            return warehouse.tables(project_id)
        return Tables(
            *(self.read(f"stored_{name}") for name in Tables._fields)
        ).classified_in(project_id)

    def _read_for_decoding(self, name: str, spread_by: str) -> DataFrame:
        """Read a table, repartitioning a small file to parallelize JSON parsing as Spark cannot split a row group."""
        df = self.read(name)
        location = Location(self.spark, self.path_of(name))
        if not location.is_file() or location.size() >= _SMALL_FILE_BYTES:
            return df
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            location.size() // _MIN_TASK_BYTES,
        )
        return df.repartition(num_partitions, spread_by) if num_partitions > 1 else df
