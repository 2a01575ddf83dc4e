"""Supported table file formats and their compression codecs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from crowdtab.session import overridden

RECORD_NAMESPACE = "crowdtab"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source. ``settings`` holds configuration that must be set on the session rather than as options."""

    provider: str
    compression: str
    settings: dict[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.provider)

    @contextmanager
    def writer(self, df: DataFrame, record_name: str) -> Iterator[DataFrameWriter]:
        """Yield a writer for use inside the block, restoring the session configuration on exit."""
        options = {
            "compression": self.compression,
            "recordName": record_name,
            "recordNamespace": RECORD_NAMESPACE,
        }
        with overridden(df.sparkSession, self.settings):
            yield df.write.format(self.provider).options(**options)


FILE_FORMATS = {
    "parquet": FileFormat("parquet", "zstd"),
    "orc": FileFormat("orc", "zstd"),
    # Use the class name: Spark ships the format itself, but only an optional package registers the short name.
    "avro": FileFormat(
        "org.apache.spark.sql.avro.AvroFileFormat",
        "deflate",
        {"spark.sql.avro.deflate.level": "5"},
    ),
}


def get_file_format(name: str) -> FileFormat:
    if name not in FILE_FORMATS:
        raise ValueError(
            f"unknown file format {name!r}; choose one of {', '.join(FILE_FORMATS)}"
        )
    return FILE_FORMATS[name]
