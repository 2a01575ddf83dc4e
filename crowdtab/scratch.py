"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Row, SparkSession

from crowdtab.files import Location
from crowdtab.session import SHUFFLE_CLEANUP, overridden

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``. It lasts as long as the enclosing scope, or else the application."""
    scope_dir = _scope.get()
    if scope_dir:
        return f"{scope_dir}/{uuid.uuid4().hex}"
    return str(Location(spark, _shared_root(spark)).folder_for_this_run("crowdtab"))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside this block on exit. They must not be read afterwards."""
    with Location(spark, _shared_root(spark)).staging("crowdtab") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage, snapshots a changing source and gives the optimizer accurate size statistics for
    planning downstream joins.
    """
    return _stored(df, f"{scratch_folder(df.sparkSession)}/rows")


def materialize_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Like :func:`materialize`, but also return one row of aggregate ``metrics`` over the result."""
    materialized_df = materialize(df)
    return (
        materialized_df,
        materialized_df.agg(
            *(column.alias(name) for name, column in metrics.items())
        ).first(),
    )


def materialize_isolated(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete its intermediate scratch tables and shuffle files."""
    scratch_dir = scratch_folder(spark)
    with scratch_scope(spark), overridden(spark, SHUFFLE_CLEANUP):
        return _stored(build_df(), f"{scratch_dir}/rows")


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], num_iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing each result so plans stay short and executor loss costs only one step.

    Each step depends only on the previous result, so writes alternate between two scratch tables.
    """
    scratch_dir = scratch_folder(state.sparkSession)
    for iteration in range(num_iterations):
        state = _stored(step(state), f"{scratch_dir}/{iteration % 2}")
    return state


def _stored(df: DataFrame, scratch_path: str) -> DataFrame:
    df.write.parquet(scratch_path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)
