"""Tests for behaviour not visible in query results: shuffles, pushdown, skew handling and intermediate storage."""

import re

import pytest
from pyspark.sql import functions as F
from crowdtab.operators.groups import attach, top_per_group
from crowdtab.operators.normalize import decode_records
from crowdtab.scratch import materialize, scratch_folder, scratch_scope
from crowdtab.session import overridden
from crowdtab.sources.folder import TableFolder
from crowdtab.sources.store import TableChange
from crowdtab.sources.warehouse import ANNOTATIONS, Warehouse
from tests.support.compare import executed_plan

# With these thresholds, Spark plans a few thousand rows as it would billions under the usual settings.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.shuffle.partitions": "64",
}


def test_decoding_pushes_down_filter_parses_once_and_never_shuffles(spark, odd):
    raw_df = TableFolder(spark, odd.path).read("classifications")
    plan = executed_plan(decode_records(raw_df, project_id=3).tables().annotations)
    assert "EqualTo(project_id,3)" in plan
    assert "Exchange" not in plan and "Python" not in plan
    assert sum("from_json" in operator for operator in plan.splitlines()) == 1


def test_skewed_partition_is_written_by_multiple_tasks(spark, odd, tmp_path):
    annotations_df = materialize(
        TableFolder(spark, odd.path).tables().annotations.repartition(8)
    )
    with overridden(spark, LOW_THRESHOLD_CONF):
        Warehouse(spark, str(tmp_path)).commit(TableChange(ANNOTATIONS, annotations_df))
    assert (
        len(list(tmp_path.glob("annotations/*/project_id=3/workflow_id=7/part-*"))) > 2
    )


def test_joining_group_totals_uses_skew_join_for_hot_key(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 1000)
    df = spark.range(60_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )
    with overridden(
        spark,
        LOW_THRESHOLD_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"},
    ):
        joined_df = attach(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(
            joined_df.groupBy("key").agg(F.max(F.col("value") % F.col("count")))
        )
    assert joined_df.count() == 60_000


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("key", F.col("id") % 2)
    assert re.search(
        r"WindowGroupLimit.*Partial",
        executed_plan(top_per_group(df, ["key"], ["id"], 3)),
    )


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "foreign").write_text("belongs to someone else")
    checkpoint_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with overridden(spark, checkpoint_conf), scratch_scope(spark):
        assert all(
            str(tmp_path) in file for file in materialize(spark.range(10)).inputFiles()
        )
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    no_checkpoint_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": "",
    }
    with overridden(spark, no_checkpoint_conf), pytest.raises(
        RuntimeError, match="spark.checkpoint.dir"
    ):
        scratch_folder(spark)
