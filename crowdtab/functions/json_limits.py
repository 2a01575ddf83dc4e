"""Rewrite edge-case JSON so that Spark's VARIANT parser neither rejects it nor loses precision.

That parser limits the length of keys, strings and numbers and the nesting depth, and parses scientific notation as a
double. JSON itself has no such limits. Typical input passes through unchanged after one cheap check.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdtab.functions.expressions import bind, bind_text

UNESCAPED_CHAR_PATTERN = r'[^"\\\x00-\x1f]'
# Atomic groups and possessive quantifiers avoid backtracking and stack growth on long input.
STRING_PATTERN = rf'(?>"{UNESCAPED_CHAR_PATTERN}*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){UNESCAPED_CHAR_PATTERN}*)*+")'
NUMBER_PATTERN = r"(?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"

# Unlike the VARIANT parser, from_json takes its limits as options.
UNLIMITED_PARSER_OPTIONS = dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1))

_LONGEST_KEY = 49_000
_LONGEST_STRING = 1_000_000
_DEEPEST = 500
_QUOTED_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = (
    rf'(?s){_QUOTED_PATTERN}(?:[ \t\n\r]*+:)?|".*|[-\d][-+.\deE]*+|[^-"\d]++'
)
_BRACKET_SEGMENT_PATTERN = (
    rf'(?s)(?:[\[\]{{}}]|\A)(?:{_QUOTED_PATTERN}|".*|[^"\[\]{{}}]++)*+'
)


def fit_parser_limits(text: Column, is_json: Callable[[Column], Column]) -> Column:
    """Normalize numbers, replace oversized strings with placeholders and replace overly nested values with null.

    The result is valid JSON if and only if ``text`` is. ``is_json`` validates text that is within the parser limits.
    """

    def sanitize_token(token: Column) -> Column:
        needs_normalization = token.rlike(rf"\A(?=.*[eE]|.{{39}}){NUMBER_PATTERN}\z")
        return (
            F.when(_is_too_long(token), _make_placeholder(token))
            .when(needs_normalization, _normalize_number(token))
            .otherwise(token)
        )

    def limit_depth_if_needed(sanitized: Column) -> Column:
        return F.when(
            F.regexp_count(sanitized, F.lit(r"[\[{]")) >= _DEEPEST,
            _limit_depth(sanitized, is_json),
        ).otherwise(sanitized)

    may_exceed_limits = (F.octet_length(text) > 2 * _DEEPEST) | text.rlike(
        r"\d[eE]|\d{19}"
    )
    return F.when(
        may_exceed_limits,
        bind_text(
            F.array_join(F.transform(_tokenize(text), sanitize_token), ""),
            limit_depth_if_needed,
        ),
    ).otherwise(text)


def restore_long_strings(json_texts: Column, source: Column) -> Column:
    """Resolve the placeholders in ``json_texts``, an array derived from :func:`fit_parser_limits` of ``source``."""

    def replace_placeholders(long_strings: Column, json_text: Column) -> Column:
        return F.aggregate(
            long_strings,
            json_text,
            lambda acc, token: F.replace(acc, _make_placeholder(token), token),
        )

    long_tokens = F.when(
        F.octet_length(source) > _LONGEST_KEY, F.filter(_tokenize(source), _is_too_long)
    ).otherwise(F.array())
    return bind(
        long_tokens,
        lambda long_strings: F.transform(
            json_texts, lambda json_text: replace_placeholders(long_strings, json_text)
        ),
    )


def _tokenize(text: Column) -> Column:
    """Split ``text`` into strings (keys include their colon), numbers, and the text between them."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _is_too_long(token: Column) -> Column:
    limit = F.when(token.endswith(":"), _LONGEST_KEY).otherwise(_LONGEST_STRING)
    return (F.octet_length(token) > limit) & token.rlike(rf"\A{STRING_PATTERN}")


def _make_placeholder(token: Column) -> Column:
    return F.concat(
        F.lit('"'), F.sha2(token, 256), F.when(token.endswith(":"), '":').otherwise('"')
    )


def _normalize_number(number: Column) -> Column:
    """Truncate to a 38-digit plain decimal if the integer part could matter; otherwise format for parsing as a double."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(number, r"(-?)(\d+)\.?(\d*)[eE]?(.*)", n) for n in range(1, 5)
    )

    def format_digits(digits: Column) -> Column:
        raw_point_pos = (
            F.length(digits)
            - F.length(fraction)
            + F.zeroifnull(exponent.try_cast("double"))
        )
        return bind(
            F.least(F.greatest(raw_point_pos, F.lit(-999)), F.lit(999)).cast("int"),
            lambda point_pos: (
                F.when(digits == "", "0")
                .when(
                    point_pos.between(1, 20),
                    F.overlay(
                        F.rpad(digits, 38, "0"), F.lit("."), point_pos + 1, F.lit(0)
                    ),
                )
                .when(point_pos == 0, F.concat(F.lit("0."), F.substring(digits, 1, 37)))
                .otherwise(F.format_string("0.%.800se%d", digits, point_pos))
            ),
        )

    return F.concat(
        sign,
        bind_text(F.ltrim(F.concat(integer_part, fraction), F.lit("0")), format_digits),
    )


def _limit_depth(text: Column, is_json: Callable[[Column], Column]) -> Column:
    """Split ``text`` into layers of bounded depth and return the top layer if all deeper layers are valid JSON.

    A bracket's depth is computed without a stack, from its index among all brackets and its rank among the opening
    or closing ones.
    """

    def make_fragment(
        depth: Column, segment: Column, offset: int, content: Column
    ) -> Column:
        position = 3 * segment["place"] + offset
        return F.struct(
            F.floor(depth / _DEEPEST).alias("layer"),
            position.alias("place"),
            content.alias("content"),
        )

    def build_opening_fragments(segment: Column, rank: Column) -> Column:
        depth = 2 * rank + 2 - segment["place"]
        starts_layer = depth % _DEEPEST == 0
        placeholder, comma = (
            F.when(starts_layer, literal).otherwise("") for literal in (" null ", ",")
        )
        return F.array(
            make_fragment(depth - 1, segment, 0, placeholder),
            make_fragment(depth, segment, 1, F.concat(comma, segment["text"])),
        )

    def build_closing_fragments(segment: Column, rank: Column) -> Column:
        depth = segment["place"] - 2 * rank
        bracket = F.left(segment["text"], F.lit(1))
        rest = F.substr(segment["text"], F.lit(2))
        return F.array(
            make_fragment(depth + 1, segment, 0, bracket),
            make_fragment(depth, segment, 1, rest),
        )

    def split_into_layers(segments: Column) -> Column:
        opening, closing = (
            F.filter(segments, lambda segment: segment["text"].rlike(pattern))
            for pattern in (r"\A[\[{]", r"\A[^\[{]")
        )
        return F.sort_array(
            F.flatten(
                F.concat(
                    F.transform(opening, build_opening_fragments),
                    F.transform(closing, build_closing_fragments),
                )
            )
        )

    def extract_top_layer(fragments: Column) -> Column:
        top_layer, deeper_layers = (
            F.filter(fragments, lambda fragment: (fragment["layer"] > 0) == is_deeper)[
                "content"
            ]
            for is_deeper in (False, True)
        )
        return F.when(
            is_json(F.concat(F.lit("[0"), F.array_join(deeper_layers, ""), F.lit("]"))),
            F.array_join(top_layer, ""),
        )

    # The leading space makes the text before the first bracket a segment too, treated as closing at depth 0.
    matches = F.regexp_extract_all(
        F.concat(F.lit(" "), text), F.lit(_BRACKET_SEGMENT_PATTERN), 0
    )
    segments = F.transform(
        matches,
        lambda segment, index: F.struct(index.alias("place"), segment.alias("text")),
    )
    return bind(bind(segments, split_into_layers), extract_top_layer)
