"""Helpers for building column expressions over arrays and maps."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; Spark does no subexpression elimination inside lambdas.

    Aggregating an empty array passes the initial value directly to the finish function, without copying it.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda bound: func(bound))


def bind_text(text: Column, func: Callable[[Column], Column]) -> Column:
    """Bind a string like :func:`bind`, with faster planning when ``text`` and ``func`` are both deeply nested.

    Spark resolves one level of lambdas per analyzer pass. With the type known up front, it resolves both at once.
    """
    return F.aggregate(
        F.array(F.lit(0)), F.lit(""), lambda _, __: text, lambda bound: func(bound)
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def deduplicate_map_keys(map_col: Column) -> Column:
    """Keep only the last entry for each key in ``map_col``, since ``from_json`` preserves duplicate keys."""

    def deduplicate(bound_map: Column) -> Column:
        keys = F.map_keys(bound_map)
        count = F.size(bound_map)
        last_per_key = F.filter(
            F.map_entries(bound_map),
            lambda entry, i: ~F.array_contains(
                F.slice(keys, i + 2, count), entry["key"]
            ),
        )
        return F.when(
            F.size(F.array_distinct(keys)) < count, F.map_from_entries(last_per_key)
        ).otherwise(bound_map)

    return bind(map_col, deduplicate)
