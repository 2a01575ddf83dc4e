"""Replace PII with format-preserving pseudonyms, using only built-in Spark functions in one pass without a shuffle.

Each value is validated, split into symbols, encrypted with a keyed Feistel permutation and rendered in its original
format with recomputed check digits. Equal values get the same pseudonym across documents, regardless of separators,
and no mapping table is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab.functions.expressions import bind
from crowdtab.llm.feistel import permute
from crowdtab.llm.pii_formats import FORMATS, PiiFormat, interleave


def pseudonymize_text(
    text: Column,
    key: str,
    kinds: Collection[str] = tuple(FORMATS),
    inverse: bool = False,
) -> Column:
    """Return a struct of the new ``text`` and its ``pseudonyms``: each replacement's ``kind`` and new ``value``."""
    if not key or not kinds or set(kinds) - FORMATS.keys():
        raise ValueError(
            f"pseudonyms need a key and some of the kinds {', '.join(FORMATS)}"
        )
    formats = {kind: fmt for kind, fmt in FORMATS.items() if kind in kinds}
    pii_pattern = (
        f"(?<![0-9A-Za-z])(?:{'|'.join(fmt.pattern for fmt in formats.values())})"
    )

    def detect_kind(value: Column) -> Column:
        return F.coalesce(
            *(
                F.when(
                    value.rlike(f"^(?:{f.pattern})$"), F.when(f.is_valid(value), kind)
                )
                for kind, f in formats.items()
            )
        )

    def build_replacement(value: Column, kind: Column) -> Column:
        def dispatch_by_kind(func: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *(F.when(kind == name, func(fmt)) for name, fmt in formats.items())
            )

        permuted = permute(
            dispatch_by_kind(lambda fmt: fmt.symbols(value)), key, kind, inverse
        )
        formatted = bind(
            permuted,
            lambda numbers: dispatch_by_kind(lambda fmt: fmt.write(value, numbers)),
        )
        return F.struct(
            kind.alias("kind"),
            F.when(kind.isNull(), value).otherwise(formatted).alias("value"),
        )

    def apply_replacements(matches: Column) -> Column:
        rewritten = F.when(
            F.size(matches) > 0,
            interleave(F.split(text, pii_pattern), matches["value"]),
        ).otherwise(text)
        return F.struct(
            rewritten.alias("text"),
            F.filter(matches, lambda x: x["kind"].isNotNull()).alias("pseudonyms"),
        )

    # Prefilter: every match contains a digit, "@" or an access key prefix, which is far cheaper than the full regex.
    values = F.when(
        text.rlike("[0-9@]|AKIA"), F.regexp_extract_all(text, F.lit(pii_pattern), 0)
    ).otherwise(F.array())
    replacements = F.transform(
        values,
        lambda value: bind(
            detect_kind(value), lambda kind: build_replacement(value, kind)
        ),
    )
    return bind(replacements, apply_replacements)


def pseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Collection[str] = tuple(FORMATS),
    inverse: bool = False,
) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text``, ``n_replaced`` and the ordered ``pseudonyms`` for each document.

    ``inverse`` restores the original values given the same key. Restored dates have two-digit days and months, and an
    ambiguous pseudonym such as 03/04/2001 is always parsed month first. Anyone who can read the query plan can also
    restore values, so protect event logs like the key. Matches that fail validation, such as 30 February, are unchanged.

    Null and empty texts are returned as is. Long texts are not truncated. Rows are processed independently, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    result = docs.select(
        "doc_id",
        F.inline(F.array(pseudonymize_text(F.col("text"), key, kinds, inverse))),
    )
    return result.select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("bigint").alias("n_replaced"),
        "pseudonyms",
    )
