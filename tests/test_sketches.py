"""Test that estimates stay within their stated error bounds, even when cardinality far exceeds sketch capacity."""

import math
from collections import Counter
from datetime import UTC, datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from crowdtab.analytics import queries as reports
from crowdtab.analytics import sketches
from crowdtab.analytics.sketches_sql import DISTINCT_COUNTS, DURATIONS
from tests.support import plain
from tests.support.compare import run_query, rows_of


@pytest.fixture(scope="module")
def multitude(spark):
    """Build records for two projects of 200,000 users each, half of them shared. Two IPs send 1% and 0.1% of records."""
    record_id = F.col("id")
    user_ip = (
        F.when(record_id % 100 == 0, "proxy")
        .when(record_id % 1000 == 1, "school")
        .otherwise(record_id.cast("string"))
    )
    return spark.range(400_000).select(
        (record_id % 2).alias("project_id"),
        (F.shiftright(record_id, 1) + record_id % 2 * 100_000).alias("user_id"),
        user_ip.alias("user_ip"),
        F.array(record_id.cast("string")).alias("subject_ids"),
        F.lit(datetime(2023, 5, 5, tzinfo=UTC)).alias("created_at"),
    )


def test_distinct_counts(spark, data):
    rows = rows_of(run_query(reports.approx_volunteer_counts, spark, data.path))
    estimates = plain.group_by(rows, "project_id", "month")
    exact = plain.group_by(data.sql(DISTINCT_COUNTS), "project_id", "month")
    assert estimates.keys() == exact.keys()
    for key, (estimate,) in estimates.items():
        assert estimate["records"] == exact[key][0]["records"]
        for name in ("volunteers", "subjects"):
            assert estimate[name] == pytest.approx(exact[key][0][name], rel=0.05, abs=2)


def test_distinct_counts_at_high_cardinality(multitude):
    total = (
        sketches.estimate_distinct_counts(sketches.build_monthly_sketches(multitude))
        .filter("project_id IS NULL")
        .first()
    )
    assert (total.volunteers, total.subjects) == pytest.approx(
        (300_000, 400_000), rel=0.05
    )


def test_duration_quantiles(spark, data):
    durations_by_workflow = plain.group_by(data.sql(DURATIONS), "workflow_id")
    for row in rows_of(run_query(reports.approx_duration_quantiles, spark, data.path)):
        seconds = sorted(
            record["seconds"]
            for record in durations_by_workflow.pop((row["workflow_id"],))
        )
        count = len(seconds)
        assert (row["records"], row["min_seconds"], row["max_seconds"]) == (
            count,
            seconds[0],
            seconds[-1],
        )
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                seconds[max(min_rank, 1) - 1]
                <= row[name]
                <= seconds[min(max_rank, count) - 1]
            )
    assert not durations_by_workflow


def test_heavy_hitter_ips(spark, data):
    counts = Counter(
        row["user_ip"]
        for row in data.rows("classifications")
        if row["user_ip"] is not None
    )
    total = counts.total()
    heavy_hitters = rows_of(run_query(reports.approx_heavy_addresses, spark, data.path))
    assert {row["user_ip"] for row in heavy_hitters} >= {
        ip for ip in counts if counts[ip] >= 0.004 * total
    }
    for row in heavy_hitters:
        assert row["total_records"] == total and counts[row["user_ip"]] >= 0.002 * total
        assert row["records"] == pytest.approx(
            counts[row["user_ip"]], abs=0.001 * total
        )


def test_heavy_hitter_ips_at_high_cardinality(multitude):
    expected = {
        "user_ip": "proxy",
        "records": pytest.approx(4000, abs=400),
        "total_records": 400_000,
    }
    assert rows_of(sketches.find_heavy_hitter_ips(multitude)) == [expected]


def test_empty_input_has_no_heavy_hitter_ips(multitude):
    assert (
        rows_of(sketches.find_heavy_hitter_ips(multitude.filter("user_id < 0"))) == []
    )


def test_project_overlap(spark, data):
    valid_rows = [
        row
        for row in data.stored[0]
        if row["project_id"] is not None and plain.volunteer(row)
    ]
    volunteers_by_project = {
        project_id: set(map(plain.volunteer, rows))
        for (project_id,), rows in plain.group_by(valid_rows, "project_id").items()
    }
    pairs = rows_of(run_query(reports.approx_project_overlap, spark, data.path))
    assert sorted((row["project_a"], row["project_b"]) for row in pairs) == list(
        combinations(sorted(volunteers_by_project), 2)
    )
    for row in pairs:
        a = volunteers_by_project[row["project_a"]]
        b = volunteers_by_project[row["project_b"]]
        expected = pytest.approx(
            (len(a & b), len(a | b)), abs=max(2, 0.03 * len(a | b))
        )
        assert (row["shared"], row["combined"]) == expected
        assert row["similarity"] == row["shared"] / row["combined"]


def test_project_overlap_at_high_cardinality(multitude):
    (pair,) = sketches.estimate_project_overlap(multitude).collect()
    assert (pair.shared, pair.combined) == pytest.approx((100_000, 300_000), abs=9000)
