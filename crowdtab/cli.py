"""Command-line interface: ``python -m crowdtab JOB ...``, or the same arguments after ``spark-submit``."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from crowdtab.analytics import queries as reports
from crowdtab.models import queries as models
from crowdtab.operators.export import annotations_from_export
from crowdtab.plans import deliveries, erasure, exporting, loading, maintenance
from crowdtab.plans import queries as batch_jobs
from crowdtab.plans.publishing import PlainCopy
from crowdtab.session import build_session
from crowdtab.sources.compaction import compact
from crowdtab.sources.csv_files import read_export
from crowdtab.sources.external import ExternalTables
from crowdtab.sources.formats import FILE_FORMATS
from crowdtab.sources.locations import RecordSource, open_source, open_tables
from crowdtab.sources.message_log import read_message_stream
from crowdtab.sources.store import TableStore
from crowdtab.sources.warehouse import ALL_TABLES, Warehouse
from crowdtab.streaming import activity, feeds, lateness, subjects
from crowdtab.streaming.loading import (
    append_to_warehouse,
    backfill_and_stream,
    upsert_into_warehouse,
)
from crowdtab.streaming.runs import DEFAULT_INTERVAL, StreamRun

Job = Callable[[SparkSession, Namespace], None]

QUERIES = {
    name: query
    for module in (batch_jobs, reports, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_WAREHOUSE_STREAMS = {"append": append_to_warehouse, "upsert": upsert_into_warehouse}
_FOLDER_STREAMS = {
    "dead-letters": feeds.divert_dead_letters,
    "drop-resends": feeds.drop_resends,
}

# Metric name -> (streaming job that updates it, function that reads its current values).
_STREAMING_METRICS = {
    "hourly-activity": (activity.count_hourly_activity, activity.current_hours),
    "sessions": (activity.track_sessions, activity.current_sessions),
    "drafts": (activity.match_drafts, activity.DRAFTS.current),
    "vote-tally": (subjects.tally_votes, subjects.current_tally),
    "retirements": (subjects.announce_retirements, subjects.retirement_status),
    "lateness": (lateness.monitor_lateness, lateness.current_lateness),
}
_STREAMS = [
    *_WAREHOUSE_STREAMS,
    "follow",
    "exports",
    *_FOLDER_STREAMS,
    *_STREAMING_METRICS,
]


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "source": {"help": "a jdbc: URL, or a folder with a snapshot of the source tables"},
    "jdbc-properties": {
        "type": Path,
        "help": "a JSON file of connection properties, such as user and password",
    },
    "connections": {
        "type": int,
        "default": 8,
        "help": "parallel reads from the database (default: %(default)s)",
    },
    "source-tables": {
        "nargs": 3,
        "default": [],
        "metavar": ("RECORDS", "WORKFLOWS", "CONTENTS"),
        "help": "names",
    },
    "requests": {
        "help": "a Parquet table with the user_id of each user who asked to be erased"
    },
    "state": {"help": "the folder that remembers what has been delivered"},
    "warehouse": {"help": "the warehouse's folder"},
    "format": {
        "choices": FILE_FORMATS,
        "default": "parquet",
        "help": "of a new warehouse (default: %(default)s)",
    },
    "tables": {
        "nargs": 3,
        "metavar": ("CLASSIFICATIONS", "METADATA", "ANNOTATIONS"),
        "help": "their folders",
    },
    "tables-format": {
        "choices": FILE_FORMATS,
        "default": "parquet",
        "help": "of those (default: %(default)s)",
    },
    "output": {"help": "where to write"},
    "project": {"type": int, "help": "the id of the project"},
    "strict": {
        "action": "store_true",
        "help": "fail on a malformed record instead of quarantining it",
    },
    "single-file": {
        "action": "store_true",
        "help": "write one CSV file instead of a folder of parts",
    },
    "cutoff": {
        "type": _instant,
        "help": "take records updated before this time, by default UTC",
    },
    "file-mb": {
        "type": int,
        "default": 128,
        "help": "the target file size (default: %(default)s)",
    },
    "task": {"choices": _STREAMS, "default": "append"},
    "figures": {"choices": _STREAMING_METRICS},
    "store": {"help": "the folder that the streaming job writes to"},
    "exports": {"help": "a CSV export, or a folder of them"},
    "messages": {
        "help": "kafka://host:port,... or a folder into which Parquet files of messages arrive"
    },
    "topics": {"help": "comma-separated (default: all)"},
    "reader-options": {
        "type": Path,
        "help": "a JSON file of options for Spark's reader, such as a limit per batch",
    },
    "checkpoint": {"help": "the folder that keeps the stream's progress"},
    "interval": {
        "default": DEFAULT_INTERVAL,
        "help": "time between batches (default: %(default)s)",
    },
    "once": {
        "action": "store_true",
        "help": "stop when everything that has arrived is processed",
    },
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "data": {"help": "a folder of tables"},
}
_CONNECTION_OPTIONS = ["jdbc-properties", "connections", "source-tables"]


def _read_settings(path: Path | None) -> dict[str, str]:
    """Read settings from an optional JSON file, which keeps credentials out of the process list."""
    return json.loads(path.read_text()) if path else {}


def _open_record_source(spark: SparkSession, options: Namespace) -> RecordSource:
    if not options.source:
        raise SystemExit("this job needs --source")
    properties = _read_settings(options.jdbc_properties)
    return open_source(
        spark, options.source, properties, options.connections, *options.source_tables
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load one project, or all, into a new warehouse."""
    warehouse = Warehouse(spark, options.warehouse, options.format)
    loading.load_warehouse(
        _open_record_source(spark, options), warehouse, options.project, options.strict
    )


def _load_clean(spark: SparkSession, options: Namespace) -> None:
    """Load the projects that have no malformed record into a new warehouse."""
    loading.load_clean_projects(
        _open_record_source(spark, options),
        Warehouse(spark, options.warehouse, options.format),
    )


def _load_changes(spark: SparkSession, options: Namespace) -> None:
    """Load what changed since the last run."""
    loading.load_changes(
        _open_record_source(spark, options),
        Warehouse(spark, options.warehouse, options.format),
        options.cutoff,
    )


def _salvage(spark: SparkSession, options: Namespace) -> None:
    """Load the usable parts of the malformed records into a warehouse of their own."""
    loading.load_salvaged(
        _open_record_source(spark, options),
        Warehouse(spark, options.warehouse, options.format),
    )


def _snapshot(spark: SparkSession, options: Namespace) -> None:
    """Copy the source tables into a folder."""
    loading.snapshot_source(
        _open_record_source(spark, options), options.output, options.project
    )


def _import(spark: SparkSession, options: Namespace) -> None:
    """Start a warehouse from three tables that are already decoded."""
    tables = ExternalTables(spark, *options.tables, options.tables_format).tables()
    maintenance.import_tables(
        tables, Warehouse(spark, options.warehouse, options.format)
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Insert the source's new records into a warehouse and replace edited ones."""
    maintenance.merge_source(
        _open_record_source(spark, options), Warehouse(spark, options.warehouse)
    )


def _reload(spark: SparkSession, options: Namespace) -> None:
    """Rebuild one project of a warehouse."""
    maintenance.reload_project(
        _open_record_source(spark, options),
        Warehouse(spark, options.warehouse),
        options.project,
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Merge a warehouse's small files."""
    compact(Warehouse(spark, options.warehouse), ALL_TABLES, options.file_mb * 2**20)


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Write a warehouse's successor, without the identities of the users who asked for that."""
    target = Warehouse(spark, options.output, options.format)
    erasure.erase_users(
        Warehouse(spark, options.warehouse),
        spark.read.parquet(options.requests),
        target,
    )


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Write a warehouse's current rows as three plain partitioned folders."""
    PlainCopy(spark, options.output, options.format).publish(
        open_tables(spark, options.warehouse)
    )


def _unused_files(spark: SparkSession, options: Namespace) -> None:
    """Print a warehouse's replaced and unpublished files, which may be deleted while no job uses it."""
    warehouse = Warehouse(spark, options.warehouse)
    for table in ALL_TABLES:
        for file in warehouse.unused_files(table):
            print(file)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export one project as labelled CSV, from a warehouse or three folders if named, otherwise from the source."""
    source = _open_record_source(spark, options)
    if options.warehouse or options.tables:
        external_tables = options.tables and ExternalTables(
            spark, *options.tables, options.tables_format
        )
        tables = external_tables or open_tables(spark, options.warehouse)
        exporting.export_from_warehouse(
            tables, source, options.output, options.project, options.single_file
        )
    else:
        exporting.export_from_source(
            source, options.output, options.project, single_file=options.single_file
        )


def _export_all(spark: SparkSession, options: Namespace) -> None:
    """Export every project from a warehouse, loading the warehouse first if it is empty."""
    warehouse = Warehouse(spark, options.warehouse, options.format)
    exporting.load_and_export(
        _open_record_source(spark, options), warehouse, options.output
    )


def _export_changes(spark: SparkSession, options: Namespace) -> None:
    """Deliver the export rows that were added or withdrawn since the last run, and print the delivery's folder."""
    tables = open_tables(spark, options.warehouse)
    state = TableStore(spark, options.state)
    print(
        deliveries.deliver_changes(
            tables, _open_record_source(spark, options), state, options.output
        )
    )


def _reimport(spark: SparkSession, options: Namespace) -> None:
    """Read CSV exports back and save their typed annotations as Parquet."""
    annotations_from_export(read_export(spark, options.exports)).write.parquet(
        options.output
    )


def _release(spark: SparkSession, options: Namespace) -> None:
    """Write a public release without identities."""
    exporting.write_public_release(
        open_tables(spark, options.warehouse), options.output
    )


def _encode(spark: SparkSession, options: Namespace) -> None:
    """Write a warehouse's records as JSON messages."""
    exporting.write_messages(open_tables(spark, options.warehouse), options.output)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job; by default, append the messages to the warehouse at --output."""
    stream_df = read_message_stream(
        spark,
        options.messages,
        options.topics,
        **_read_settings(options.reader_options),
    )
    run = StreamRun(options.checkpoint, None if options.once else options.interval)
    if options.task in _WAREHOUSE_STREAMS:
        query = _WAREHOUSE_STREAMS[options.task](
            stream_df, run, Warehouse(spark, options.output, options.format)
        )
    elif options.task == "follow":
        warehouse = Warehouse(spark, options.output, options.format)
        query = backfill_and_stream(
            stream_df, run, warehouse, _open_record_source(spark, options)
        )
    elif options.task in _STREAMING_METRICS:
        start_metrics_query, _ = _STREAMING_METRICS[options.task]
        query = start_metrics_query(
            stream_df, run, TableStore(spark, options.output, options.format)
        )
    elif options.task in _FOLDER_STREAMS:
        query = _FOLDER_STREAMS[options.task](stream_df, run, options.output)
    else:
        query = feeds.feed_exports(
            stream_df,
            run,
            _open_record_source(spark, options).wording(),
            options.output,
        )
    query.awaitTermination()


def _live(spark: SparkSession, options: Namespace) -> None:
    """Save a streaming job's figures, as of its last batch, as Parquet."""
    _, read_metrics = _STREAMING_METRICS[options.figures]
    read_metrics(TableStore(spark, options.store)).write.parquet(options.output)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a report or model and save its result as Parquet."""
    QUERIES[options.name](spark, options.data).write.parquet(options.output)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="crowdtab",
        description="Load, export, stream and analyse crowdsourced image labels.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(name: str, job: Job, required: list[str], optional: list[str]) -> None:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for option in required + optional:
            command.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )

    add_job(
        "load",
        _load,
        ["source", "warehouse"],
        ["project", "format", "strict", *_CONNECTION_OPTIONS],
    )
    add_job(
        "load-clean",
        _load_clean,
        ["source", "warehouse"],
        ["format", *_CONNECTION_OPTIONS],
    )
    add_job(
        "load-changes",
        _load_changes,
        ["source", "warehouse"],
        ["cutoff", "format", *_CONNECTION_OPTIONS],
    )
    add_job(
        "salvage", _salvage, ["source", "warehouse"], ["format", *_CONNECTION_OPTIONS]
    )
    add_job(
        "snapshot", _snapshot, ["source", "output"], ["project", *_CONNECTION_OPTIONS]
    )
    add_job("import", _import, ["tables", "warehouse"], ["tables-format", "format"])
    add_job("merge", _merge, ["source", "warehouse"], _CONNECTION_OPTIONS)
    add_job("reload", _reload, ["source", "warehouse", "project"], _CONNECTION_OPTIONS)
    add_job("compact", _compact, ["warehouse"], ["file-mb"])
    add_job("erase", _erase, ["warehouse", "requests", "output"], ["format"])
    add_job("publish", _publish, ["warehouse", "output"], ["format"])
    add_job("unused-files", _unused_files, ["warehouse"], [])
    export_options = [
        "warehouse",
        "tables",
        "tables-format",
        "single-file",
        *_CONNECTION_OPTIONS,
    ]
    add_job("export", _export, ["source", "output", "project"], export_options)
    add_job(
        "export-changes",
        _export_changes,
        ["source", "warehouse", "state", "output"],
        _CONNECTION_OPTIONS,
    )
    add_job(
        "export-all",
        _export_all,
        ["source", "warehouse", "output"],
        ["format", *_CONNECTION_OPTIONS],
    )
    add_job("reimport", _reimport, ["exports", "output"], [])
    add_job("release", _release, ["warehouse", "output"], [])
    add_job("encode", _encode, ["warehouse", "output"], [])
    stream_options = [
        "task",
        "topics",
        "reader-options",
        "interval",
        "once",
        "format",
        "source",
        *_CONNECTION_OPTIONS,
    ]
    add_job("stream", _stream, ["messages", "output", "checkpoint"], stream_options)
    add_job("live", _live, ["figures", "store", "output"], [])
    add_job("query", _query, ["name", "data", "output"], [])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("crowdtab").setLevel(logging.INFO)
    options.job(build_session(), options)
