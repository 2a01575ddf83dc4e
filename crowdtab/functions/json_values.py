"""Strict validation of JSON text.

``from_json`` is fast but permissive: it coerces ``5`` to a string and a single object to an array, and ignores
trailing content. Labelling data must not be coerced that way, so text is first validated against a :class:`JsonShape`.
Shapes nest only a few levels deep, which lets one regular expression validate a whole document in a single pass. That
is several times faster than inspecting a VARIANT value by value.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from crowdtab.functions.expressions import bind, bind_text
from crowdtab.functions.json_limits import (
    UNLIMITED_PARSER_OPTIONS,
    NUMBER_PATTERN,
    STRING_PATTERN,
    UNESCAPED_CHAR_PATTERN,
    restore_long_strings,
    fit_parser_limits,
)

_WHITESPACE_PATTERN = r"[ \t\n\r]*"


@dataclass(frozen=True)
class JsonShape:
    """The expected structure of a JSON value. ``pattern`` is the regular expression that matches its text.

    Each function in ``trims`` takes a VARIANT and drops the keys and fractional parts that the shape ignores, or
    returns null if it does not apply to that value.
    """

    pattern: str
    trims: tuple[Callable[[Column], Column], ...] = ()

    def matches(self, text: Column) -> Column:
        """Return whether ``text`` matches the pattern. Valid but non-canonical JSON may be a false negative."""
        return text.rlike(
            rf"\A{_WHITESPACE_PATTERN}{self.pattern}{_WHITESPACE_PATTERN}\z"
        )

    def check(self, text: Column) -> Column:
        """Return JSON equivalent to ``text`` if it conforms to this shape, otherwise null.

        The few inputs that do not match directly are normalized and checked again. The normalized form has no
        escaped, duplicate or ignored keys, and writes whole numbers as integers.
        """
        normalized = bind_text(
            _sanitize_json(text),
            lambda sanitized: F.to_json(bind(_parse_strict(sanitized), self.trimmed)),
        )
        fallback = bind_text(
            normalized,
            lambda candidate: F.when(
                self.matches(candidate), _restore_placeholders(candidate, text)
            ),
        )
        return F.when(self.matches(text), text).otherwise(fallback)

    def trimmed(self, value: Column) -> Column:
        return F.coalesce(*(trim(value) for trim in self.trims), value)


def _truncate_number(value: Column) -> Column:
    return F.when(
        F.to_json(value).rlike(r"\A[-\d]"),
        F.try_variant_get(value, "$", "bigint").cast("variant"),
    )


STRING = JsonShape(STRING_PATTERN)
NUMBER = JsonShape(NUMBER_PATTERN)
# Numbers truncated toward zero. They match directly only if truncation via a double, or a decimal(38,18), is exact.
INT = JsonShape(r"(?>-?(?:0|[1-9]\d{0,9})(?:\.\d{1,5})?)", (_truncate_number,))
ID = JsonShape(r"(?>-?(?:0|[1-9]\d{0,18})(?:\.\d{1,18})?)", (_truncate_number,))
BOOLEAN = JsonShape("(?>true|false)")
NULL = JsonShape("null")


def one_of(*shapes: JsonShape) -> JsonShape:
    trims = tuple(trim for shape in shapes for trim in shape.trims)
    return JsonShape(f"(?>{'|'.join(shape.pattern for shape in shapes)})", trims)


def nullable(shape: JsonShape) -> JsonShape:
    return one_of(shape, NULL)


def list_of(element: JsonShape) -> JsonShape:
    def trim(value: Column) -> Column:
        return F.transform(
            get_array_elements(value), lambda item: element.trimmed(item)
        ).cast("variant")

    return JsonShape(
        _build_sequence_pattern(r"\[", element.pattern, r"\]"),
        (trim,) if element.trims else (),
    )


def closed_object(members: dict[str, JsonShape]) -> JsonShape:
    """Build an object shape in which every key, including its quotes, must match a pattern in ``members``."""
    alternatives = (
        JsonShape(f"{key}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}{value.pattern}")
        for key, value in members.items()
    )
    return JsonShape(
        _build_sequence_pattern(r"\{", one_of(*alternatives).pattern, r"\}")
    )


def map_of(value: JsonShape) -> JsonShape:
    """Build an object shape that allows arbitrary keys."""

    def trim(members: Column) -> Column:
        return F.to_variant_object(
            F.transform_values(
                get_object_members(members), lambda _, member: value.trimmed(member)
            )
        )

    return JsonShape(
        closed_object({STRING.pattern: value}).pattern, (trim,) if value.trims else ()
    )


def object_of(
    fields: dict[str, JsonShape], pattern_fields: dict[str, JsonShape], lacking: str
) -> JsonShape:
    """Build an object shape from ``fields`` and ``pattern_fields``. The key ``lacking`` marks a different object type."""

    def trim(value: Column) -> Column:
        return F.when(
            get_object_member(value, lacking).isNull(),
            _trim_fields(get_object_members(value), fields),
        )

    return JsonShape(
        closed_object(
            pattern_fields | {f'"{name}"': shape for name, shape in fields.items()}
        ).pattern,
        (trim,),
    )


def object_with(
    fields: dict[str, JsonShape], recognised_by: str | None = None
) -> JsonShape:
    """Build an object shape that validates ``fields`` when present and ignores other keys.

    Where several object types may occur, ``recognised_by`` names the discriminator key that only this type has.
    """

    def trim(value: Column) -> Column:
        trimmed = _trim_fields(
            F.map_filter(get_object_members(value), lambda key, _: key.isin(*fields)),
            fields,
        )
        return (
            F.when(get_object_member(value, recognised_by).isNotNull(), trimmed)
            if recognised_by
            else trimmed
        )

    members = {f'"{name}"': shape for name, shape in fields.items()}
    ignored = {
        f'(?!{"|".join(members)})"{UNESCAPED_CHAR_PATTERN}{{0,999}}+"': one_of(
            STRING, NUMBER, BOOLEAN, NULL
        )
    }
    return JsonShape(closed_object(members | ignored).pattern, (trim,))


def _trim_fields(members: Column, fields: dict[str, JsonShape]) -> Column:
    def trim_member(key: Column, member: Column) -> Column:
        names_by_shape = {
            shape: [name for name in fields if fields[name] == shape]
            for shape in fields.values()
            if shape.trims
        }
        return F.coalesce(
            *(
                F.when(key.isin(names_by_shape[shape]), shape.trimmed(member))
                for shape in names_by_shape
            ),
            member,
        )

    return F.to_variant_object(F.transform_values(members, trim_member))


def _build_sequence_pattern(opening: str, item: str, closing: str) -> str:
    return f"{opening}{_WHITESPACE_PATTERN}(?:{item}{_WHITESPACE_PATTERN}(?>,(?>{_WHITESPACE_PATTERN})(?!{closing})|(?={closing})))*+{closing}"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key. For VARIANT, Spark exposes this only as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(text: Column) -> Column:
    """Parse ``text`` of any size as a VARIANT, returning null unless it is exactly one complete JSON value.

    Oversized strings are replaced with placeholders in the VARIANT, which :func:`variant_to_json` resolves.
    """
    return bind_text(_sanitize_json(text), _parse_strict)


def variant_to_json(value: Column, source: Column) -> Column:
    """Serialize a VARIANT derived from :func:`parse_json` of ``source`` to JSON."""
    return _restore_placeholders(F.to_json(value), source)


def variants_to_json(values: Column, source: Column) -> Column:
    """Like :func:`variant_to_json`, for each element of an array."""
    return restore_long_strings(
        F.transform(values, lambda value: F.to_json(value)), source
    )


def from_json(text: Column, schema: str, **options: str) -> Column:
    """Call Spark's ``from_json`` without length limits on strings and numbers."""
    return F.from_json(text, schema, UNLIMITED_PARSER_OPTIONS | options)


def _sanitize_json(text: Column) -> Column:
    return fit_parser_limits(text, lambda part: F.try_parse_json(part).isNotNull())


def _restore_placeholders(json_text: Column, source: Column) -> Column:
    return restore_long_strings(F.array(json_text), source)[0]


def _parse_strict(text: Column) -> Column:
    """Parse text that is within the parser limits as a VARIANT, returning null if it is invalid.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is wrapped in an
    array followed by its own hash as a sentinel: the hash is the second element only if there is no trailing content.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    return bind(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel,
            F.variant_get(pair, "$[0]", "variant"),
        ),
    )


def get_array_elements(value: Column) -> Column:
    """Return the elements of a VARIANT array, or null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def get_object_members(value: Column) -> Column:
    """Return the members of a VARIANT object, or null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def get_object_member(value: Column, key: str) -> Column:
    return F.try_variant_get(value, f"$.{key}", "variant")


def get_json_type(value: Column) -> Column:
    """Return the JSON type of a VARIANT: 'absent', 'null', 'boolean', 'string', 'object', 'list' or 'number'."""
    return bind(
        F.schema_of_variant(value),
        lambda type_name: (
            F.when(type_name.isNull(), "absent")
            .when(type_name == "VOID", "null")
            .when(type_name == "BOOLEAN", "boolean")
            .when(type_name == "STRING", "string")
            .when(type_name.startswith("OBJECT"), "object")
            .when(type_name.startswith("ARRAY"), "list")
            .otherwise("number")
        ),
    )


def get_rejection_reason(text: Column) -> Column:
    """Return the reason that ``text`` failed validation: 'missing', 'not_json' or 'wrong_shape'."""
    return (
        F.when(text.isNull(), "missing")
        .when(parse_json(text).isNull(), "not_json")
        .otherwise("wrong_shape")
    )
