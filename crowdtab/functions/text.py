"""Format labels, lists and points as text for export, and parse lists and points back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdtab.functions.expressions import bind

# A margin is a line's leading spaces and control characters followed by a pipe. Line feeds and form feeds end lines.
_MARGIN_PATTERN = r"(?:\A|(?<=[\n\f]))[\x00-\x09\x0b\x0d-\x20]*\|"


def clean_label(text: Column) -> Column:
    """Strip margins from ``text`` and replace newlines with spaces."""
    return F.replace(
        F.regexp_replace(text, _MARGIN_PATTERN, ""), F.lit("\n"), F.lit(" ")
    )


def question_key() -> Column:
    """Return the workflow string lookup key for the question of an annotation's task."""
    return F.concat("task", F.lit(".question"))


def answer_key() -> Column:
    """Return the workflow string lookup key for an annotation's answer label, or null if ``value`` is null."""
    return F.concat(
        "task", F.lit(".answers."), F.col("value").cast("string"), F.lit(".label")
    )


def tool_key() -> Column:
    """Return the workflow string lookup key for an annotation's tool label, or null if ``tool`` is null."""
    return F.concat(
        "task", F.lit(".tools."), F.col("tool").cast("string"), F.lit(".label")
    )


def format_list(items: Column) -> Column:
    """Join the elements with commas. An empty array gives an empty string."""
    return F.array_join(items.cast("array<string>"), ",", "null")


def format_decimal(number: Column) -> Column:
    """Format a double as the shortest decimal that round-trips, without scientific notation."""
    return bind(
        number.cast("string"),
        lambda text: F.when(
            text.contains("E"), _expand_scientific_notation(text)
        ).otherwise(text),
    )


def _expand_scientific_notation(text: Column) -> Column:
    sign = F.regexp_extract(text, "^-?", 0)
    digits = F.regexp_replace(text, r"[-.]|0*E.*", "")
    n_integer_digits = F.substring_index(text, "E", -1).cast("int") + 1
    fraction = F.coalesce(
        F.nullif(F.substr(digits, n_integer_digits + 1), F.lit("")), F.lit("0")
    )
    large = F.concat(sign, F.rpad(digits, n_integer_digits, "0"), F.lit("."), fraction)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -n_integer_digits), digits)
    return F.when(n_integer_digits > 0, large).otherwise(small)


def format_points(points: Column) -> Column:
    """Format points as ``[3.0,4.25],[5.5,6.0]``."""

    def format_point(point: Column) -> Column:
        return F.concat(
            F.lit("["),
            format_decimal(point["x"]),
            F.lit(","),
            format_decimal(point["y"]),
            F.lit("]"),
        )

    return F.array_join(F.transform(points, format_point), ",")


def _parse_list(text: Column, element_type: str) -> Column:
    return F.from_json(
        F.concat(F.lit("["), text, F.lit("]")),
        f"array<{element_type}>",
        {"mode": "FAILFAST"},
    )


def parse_ints(text: Column) -> Column:
    """Parse comma-separated integers; the inverse of :func:`format_list`."""
    return _parse_list(text, "int")


def parse_points(text: Column) -> Column:
    """Parse points into an array of ``x``, ``y`` structs; the inverse of :func:`format_points`."""
    pairs = _parse_list(text, "array<double>")
    return F.transform(
        pairs, lambda pair: F.struct(pair[0].alias("x"), pair[1].alias("y"))
    )
