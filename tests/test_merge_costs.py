"""Tests for merge shuffle costs: a merge locates rows using only their keys."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crowdtab import schemas
from crowdtab.operators import positions
from crowdtab.plans import maintenance
from crowdtab.scratch import materialize
from crowdtab.sources.folder import TableFolder
from crowdtab.sources.store import TableChange, Table, TableStore
from crowdtab.sources.warehouse import Warehouse
from tests.support.plans import shuffles_of_writes, stages_run


@pytest.mark.parametrize("broadcast_rows", [0, 5000])
def test_filters_rows_by_position(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(positions, "_BROADCAST_ROWS", broadcast_rows)
    df = materialize(spark.range(3000, numPartitions=2)).select(
        "*", positions.position()
    )
    for keep_matches in (True, False):
        actual = positions.filter_by_positions(
            df, df.filter("id % 7 = 0 AND id < 2200"), keep_matches
        ).collect()
        assert sorted(key for (key,) in actual) == [
            key for key in range(3000) if (key in range(0, 2200, 7)) == keep_matches
        ]


def test_merge_shuffles_full_rows_only_to_partition_output(spark, odd, tmp_path):
    folder = TableFolder(spark, odd.path)
    warehouse = Warehouse(spark, str(tmp_path))
    maintenance.import_tables(folder.tables(), warehouse)
    with shuffles_of_writes() as shuffles:
        maintenance.merge_source(folder, warehouse)
    decoded_columns = ("answered_tasks", "user_agent", "marking")
    assert [
        sum(name in columns for columns in shuffles) for name in decoded_columns
    ] == [1, 1, 1]


def test_unchanged_rows_in_large_files_are_copied_in_order_without_shuffle(
    spark, tmp_path
):
    def make_numbers_df(ids_df, version):
        return ids_df.select(
            "id", (F.col("id") % 2).alias("parity"), F.lit(version).alias("edition")
        )

    schema = schemas.build_schema(
        id=schemas.LONG, parity=schemas.LONG, edition=schemas.INT
    )
    store = TableStore(spark, str(tmp_path))
    table = Table("numbers", schema, ("parity",), ("id",))
    store.commit(TableChange(table, make_numbers_df(spark.range(300_000), 1)))
    upsert_keys_df = spark.range(300_500, 299_000, -3)
    with stages_run(spark) as stages:
        store.commit(
            store.replace_keys(
                table, upsert_keys_df, make_numbers_df(upsert_keys_df, 2), F.lit(True)
            ),
            label="merge",
        )

    expected = dict.fromkeys(range(300_000), 1) | dict.fromkeys(
        range(300_500, 299_000, -3), 2
    )
    actual = store.read(table).toArrow().to_pydict()
    assert sorted(zip(actual["id"], actual["edition"], strict=True)) == sorted(
        expected.items()
    )
    ids_per_file = [
        pq.read_table(file)["id"].to_pylist()
        for file in tmp_path.glob("numbers/load=merge-*/*/part-*")
    ]
    assert ids_per_file and all(ids == sorted(ids) for ids in ids_per_file)
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 3000
