"""Test JDBC source reads against an in-memory Derby database embedded in the test JVM."""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from crowdtab.sources.folder import TableFolder
from crowdtab.sources.locations import open_source
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def database(spark, odd):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for name in ("classifications", "workflows", "workflow_contents"):
        TableFolder(spark, odd.path).read(name).write.jdbc(
            f"{url};create=true", name, properties=properties
        )
    return open_source(spark, url, properties, connections=4)


def test_skewed_ids_are_read_into_balanced_partitions(database, odd):
    partition_sizes = [
        row["count"]
        for row in database.records().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 4 and max(partition_sizes) - min(partition_sizes) <= 4
    )
    assert sum(partition_sizes) == len(odd.rows("classifications"))


@pytest.mark.parametrize("project_id", [2, -1])
def test_project_filter(database, odd, project_id):
    expected = [
        raw for raw in odd.rows("classifications") if raw["project_id"] == project_id
    ]
    assert_same_rows(database.records(project_id), expected)


def test_time_range_is_read_into_balanced_partitions(database, odd):
    timestamps = sorted(
        raw["updated_at"] for raw in odd.rows("classifications") if raw["updated_at"]
    )
    since = timestamps[-60].replace(microsecond=0)
    recent_df = database.records(period=(since, None)).filter(
        F.col("updated_at") >= since
    )
    partition_sizes = [
        row["count"]
        for row in recent_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 4 and max(partition_sizes) - min(partition_sizes) <= 4
    )
