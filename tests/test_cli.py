"""Test the CLI commands as documented in the README."""

import shlex

import pytest
from pyspark.sql import functions as F

from crowdtab.cli import main
from crowdtab.sources.folder import TableFolder
from crowdtab.sources.formats import FILE_FORMATS
from crowdtab.sources.warehouse import Warehouse
from tests.support import plain
from tests.support.compare import assert_same_tables


@pytest.fixture
def run(spark):
    return lambda command: main(shlex.split(command))


def test_stream_loads_warehouse_and_aggregates_hourly_activity(
    spark, run, odd, tmp_path
):
    TableFolder(spark, odd.path).messages().write.parquet(f"{tmp_path}/inbox")
    stream_command = f"stream --messages {tmp_path}/inbox --topics web,mobile --once"
    run(
        f"{stream_command} --checkpoint {tmp_path}/loading --output {tmp_path}/warehouse"
    )
    assert_same_tables(
        Warehouse(spark, f"{tmp_path}/warehouse").tables(), plain.tables(odd.messages)
    )

    run(
        f"{stream_command} --checkpoint {tmp_path}/counting --output {tmp_path}/live --task hourly-activity"
    )
    run(
        f"live --figures hourly-activity --store {tmp_path}/live --output {tmp_path}/hours"
    )
    assert sum(
        hour.messages for hour in spark.read.parquet(f"{tmp_path}/hours").collect()
    ) == len(odd.messages)


def test_import_converts_avro_column_types(spark, run, odd, tmp_path):
    classifications, metadata, annotations = TableFolder(spark, odd.path).tables()
    timestamp_columns = ("created_at", "updated_at")
    source_tables = {
        f"{tmp_path}/c": classifications.withColumns(
            {name: F.unix_millis(name) for name in timestamp_columns}
        ),
        f"{tmp_path}/m": metadata,
        f"{tmp_path}/a": annotations.withColumn(
            "marking", F.col("marking").cast("array<struct<_1:double,_2:double>>")
        ),
    }
    for path, df in source_tables.items():
        df.write.format(FILE_FORMATS["avro"].provider).partitionBy(
            "project_id", "workflow_id"
        ).save(path)

    run(
        f"import --tables {' '.join(source_tables)} --tables-format avro --warehouse {tmp_path}/warehouse"
    )
    truncated_df = classifications.withColumns(
        {name: F.date_trunc("millisecond", name) for name in timestamp_columns}
    )
    assert_same_tables(
        Warehouse(spark, f"{tmp_path}/warehouse").tables(),
        [truncated_df, metadata, annotations],
    )


def test_export_requires_project(run, odd, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(f"export --source {odd.path} --output {tmp_path}/export")
    assert "--project" in capsys.readouterr().err
