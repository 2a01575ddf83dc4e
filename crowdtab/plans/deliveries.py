"""Incremental exports: deliver only the rows added or removed since each project's previous delivery."""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab import schemas
from crowdtab.files import Location
from crowdtab.operators.export import export_tables
from crowdtab.operators.normalize import Tables
from crowdtab.operators.positions import filter_by_positions, position
from crowdtab.operators.wording import WorkflowTexts
from crowdtab.scratch import materialize, materialize_isolated, scratch_scope
from crowdtab.session import SHUFFLE_CLEANUP, UNSORTED_WRITES, overridden
from crowdtab.sources import csv_files
from crowdtab.sources.locations import RecordSource, TableSource
from crowdtab.sources.store import TableChange, Table, TableStore

# The signed change in each row's count per delivery. Summing over all deliveries reconstructs the last export.
LEDGER = Table(
    "ledger",
    schemas.build_schema(schemas.EXPORT, times=schemas.LONG, delivery=schemas.LONG),
    ("delivery",),
)

_RECORDED = "recorded_deliveries"
_WRITTEN = "written_deliveries"
_ROWS_PER_FILE = 250_000
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Each id range rescans the tables, so the number of ranges is capped and a larger warehouse gets wider ranges.
_RECORDS_PER_RANGE, _MOST_RANGES = 250_000, 6


def deliver_changes(
    warehouse: TableSource,
    text_source: RecordSource,
    state: TableStore,
    output: str,
    compressed: bool = False,
) -> str:
    """Write the next ``delivery=<number>`` under ``output`` as CSV partitioned by project, and return its path.

    The first delivery is a full export. Each delivery is committed to ``state`` before its files are written and
    published atomically, so a rerun completes an interrupted delivery without losing or duplicating changes.

    Rows are denormalized with their record's fields and labels, so uncompressed files are many times the size of the
    warehouse. Set ``compressed`` to write the same content as ``.csv.gz``.
    """
    delivery_id = (state.mark(_WRITTEN) or 0) + 1
    if state.mark(_RECORDED) != delivery_id:
        with scratch_scope(state.spark), overridden(state.spark, SHUFFLE_CLEANUP):
            tables = warehouse.tables()
            wording = text_source.primary_wording()
            changes = (
                _build_export(tables, wording)
                if delivery_id == 1
                else _compute_changes(tables, wording, state)
            )
            ledger_change = TableChange(
                LEDGER,
                changes.withColumn("delivery", F.lit(delivery_id)),
                arranged=True,
            )
            state.commit(
                ledger_change, marks={_RECORDED: delivery_id}, label="delivery"
            )

    delivery_dir = Location(state.spark, output) / f"delivery={delivery_id}"
    if not delivery_dir.exists():
        ledger_df = state.read(LEDGER).filter(F.col("delivery") == delivery_id)
        exploded_df = ledger_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.abs("times")))
        )
        df = exploded_df.withColumn(
            "change", F.when(F.col("times") > 0, "added").otherwise("removed")
        )
        output_df = df.select(
            *schemas.EXPORT_CHANGES.names,
            F.col("project_id").alias(csv_files.PROJECT_FOLDER),
        )
        writer = output_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).options(
            **(_GZIP if compressed else {})
        )
        with delivery_dir.drafted() as staging_dir, overridden(
            state.spark, UNSORTED_WRITES
        ):
            writer.options(**csv_files.WRITE_OPTIONS).partitionBy(
                csv_files.PROJECT_FOLDER
            ).csv(str(staging_dir))
    state.commit(marks={_WRITTEN: delivery_id})
    return str(delivery_dir)


def _build_export(tables: Tables, wording: WorkflowTexts) -> DataFrame:
    """Return the current export rows with ``times`` set to 1. Maps are sorted by key to serialize deterministically."""

    def sort_map_by_key(name: str) -> Column:
        return F.map_from_entries(F.sort_array(F.map_entries(name)))

    annotations = tables.annotations.withColumns(
        {name: sort_map_by_key(name) for name in ("answers", "filters")}
    )
    export_df = export_tables(tables._replace(annotations=annotations), wording)
    return export_df.withColumn("times", F.lit(1).cast("bigint"))


def _compute_changes(
    tables: Tables, wording: WorkflowTexts, state: TableStore
) -> DataFrame:
    """Return the signed multiset difference between the current export and the ledger.

    An export and its shuffles take several times the disk space of the tables, so id ranges are processed one by one.
    """
    builders = (
        partial(_compute_changes_in_range, id_range, tables, wording, state)
        for id_range in _id_ranges(tables.classifications)
    )
    return reduce(
        DataFrame.union,
        [materialize_isolated(state.spark, builder) for builder in builders],
    )


def _id_ranges(records: DataFrame) -> list[Column]:
    """Return range predicates that split ``records`` about evenly. Any id, even a deleted one, matches exactly one."""
    num_ranges = min(math.ceil(records.count() / _RECORDS_PER_RANGE), _MOST_RANGES)
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    key = F.col("id")
    bounds = (
        records.agg(F.percentile_approx(key, quantiles)).first()[0]
        if quantiles
        else None
    )
    if not bounds:
        return [F.lit(True)]
    return [
        key <= bounds[0],
        *((key > low) & (key <= high) for low, high in pairwise(bounds)),
        key > bounds[-1],
    ]


def _compute_changes_in_range(
    within: Column, tables: Tables, wording: WorkflowTexts, state: TableStore
) -> DataFrame:
    """Return the changes for records whose ids match the ``within`` predicate.

    Changed records are detected by summing 64-bit row hashes. Only their rows are shuffled and compared, and records
    that were never delivered skip the comparison.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*schemas.EXPORT.names, *map(F.isnull, schemas.EXPORT.names))
    hash_halves = F.shiftright(row_hash, 32), row_hash.bitwiseAND(2**32 - 1)
    has_changed = (
        F.greatest(*(F.abs(F.sum(half * F.col("times"))) for half in hash_halves)) > 0
    )

    def union_negated_ledger(export_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
        return export_df.unionByName(
            ledger_df.withColumn("times", -F.col("times")), allowMissingColumns=True
        )

    def filter_export_by_ids(ids: DataFrame) -> DataFrame:
        indexed_df = current_df.select("*", position())
        return filter_by_positions(indexed_df, indexed_df.join(ids, "id", "left_semi"))

    current_df = materialize(
        _build_export(Tables(*(df.filter(within) for df in tables)), wording)
    )
    grouped_by_id = union_negated_ledger(
        current_df, state.read(LEDGER).filter(within)
    ).groupBy("id")
    status_df = grouped_by_id.agg(
        has_changed.alias("differs"), (F.count("delivery") > 0).alias("delivered")
    )
    changed_df = materialize(status_df.filter("differs"))
    delivered_ids = changed_df.filter("delivered").select("id")
    new_ids = changed_df.filter("NOT delivered")
    signed_df = union_negated_ledger(
        filter_export_by_ids(delivered_ids),
        state.read_matching(LEDGER, delivered_ids).filter(within),
    )
    net_df = (
        signed_df.groupBy(*schemas.EXPORT.names)
        .agg(F.sum("times").alias("times"))
        .filter(F.col("times") != 0)
    )
    return net_df.unionByName(filter_export_by_ids(new_ids))
