"""Helpers to collect results as Python rows and compare them as multisets."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame


@cache
def promised_columns() -> dict[str, str]:
    """The names and types of each query's columns, from ``result_columns.txt``."""
    entries = (
        entry.split(":\n")
        for entry in Path(__file__)
        .with_name("result_columns.txt")
        .read_text()
        .split("\n\n")
    )
    return {
        name.strip(): " ".join(columns.split())
        for names, columns in entries
        for name in names.split(",")
    }


def run_query(query: Callable[..., DataFrame], *args, **kwargs) -> DataFrame:
    """Run a query and assert that its result has exactly the expected schema."""
    result = query(*args, **kwargs)
    assert ", ".join(map(" ".join, result.dtypes)) == promised_columns()[query.__name__]
    return result


def rows_of(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Collect rows as dictionaries. Duplicate map keys raise an error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return (
        result
        if isinstance(result, list)
        else result.to_pylist(maps_as_pydicts="strict")
    )


def parse_export_rows(export: DataFrame | pa.Table) -> list[dict]:
    """Return export rows with both JSON columns parsed, so comparisons ignore JSON formatting."""
    json_columns = ("answers", "filters")
    return [
        row | {name: row[name] and json.loads(row[name]) for name in json_columns}
        for row in rows_of(export)
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a tolerance for floats. Expected rows may have extra columns."""
    actual, expected = rows_of(actual), rows_of(expected)
    assert len(actual) == len(expected)
    expected = [{name: row[name] for name in actual[0]} for row in expected]
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        if not _close(actual_row, expected_row):
            assert actual_row == expected_row


def assert_same_tables(actual, expected) -> None:
    for actual_table, expected_table in zip(actual, expected, strict=True):
        assert_same_rows(actual_table, expected_table)


def _sort_key(row: dict) -> tuple:
    floats = []

    def normalize(value):
        if isinstance(value, float):
            return floats.append(round(value, 5))
        if isinstance(value, dict):
            return [(key, normalize(value[key])) for key in sorted(value)]
        if isinstance(value, datetime):
            return value.astimezone(UTC).isoformat()
        return [normalize(item) for item in value] if isinstance(value, list) else value

    return repr(normalize(row)), floats


def _close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8)
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _close(found[key], wanted[key]) for key in found
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    return found == wanted


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
