"""Helpers for materializing intermediate tables in the shared checkpoint directory and joining against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtab.operators.groups import attach
from crowdtab.scratch import materialize
from crowdtab.session import overridden, get_unset_defaults

_BROADCAST_BYTES = 16 * 2**20
_ROW_OVERHEAD_BYTES = 64
# Slightly below the batch size a task processes at once, so neither the JVM nor Python buffers more text than that.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "7800k"}


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table that survives executor loss, and clean up its shuffle files."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    with overridden(rows.sparkSession, settings | _SMALL_BATCHES):
        return materialize(rows)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for lazily evaluated results unless already set. The cap persists for the session."""
    for key, value in get_unset_defaults(spark, _SMALL_BATCHES).items():
        spark.conf.set(key, value)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size is small. Otherwise joins shuffle it."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    return (
        F.broadcast(table)
        if (table.agg(F.sum(row_bytes)).first()[0] or 0) <= _BROADCAST_BYTES
        else table
    )


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join to a materialized lookup table with one row per ``key``. The join is null-safe and splits hot keys."""
    return attach(rows, broadcast_if_small(lookup), [key], "left")


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64("text").alias("text_hash")


def exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``doc_id`` and :func:`text_hash`, preserving all input columns."""
    rejected_keys = store(
        rejected.select(F.struct("doc_id", "text_hash").alias("key")).distinct()
    )
    join_key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash())
    keyed_docs = docs.select(F.struct("*").alias("row"), join_key.alias("key"))
    return keyed_docs.join(
        broadcast_if_small(rejected_keys), "key", "left_anti"
    ).select("row.*")


def fold_id(n_folds: int) -> Column:
    """Assign each document to a fold: the CRC-32 of its ID as a string, modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
