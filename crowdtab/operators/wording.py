"""Parse human-readable workflow texts and join their labels to annotations."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab.functions.decode import parse_string_map
from crowdtab.functions.json_values import allow_duplicate_keys, get_rejection_reason
from crowdtab.functions.text import clean_label
from crowdtab.operators.groups import first_per_group
from crowdtab.operators.hints import compute_once

_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class WorkflowTexts:
    """Label lookups backed by the ``workflows`` and ``workflow_contents`` tables.

    A *text* is a contents row whose ``strings`` is a JSON object of strings. It is *primary* if its language exactly
    matches its workflow's primary language; a workflow may have zero or more primary texts.

    Texts use a broadcast join if their size is at most ``broadcast_limit`` bytes, and a shuffle join otherwise.
    """

    workflows: DataFrame
    contents: DataFrame
    broadcast_limit: int = 32 * 2**20

    def texts(self) -> DataFrame:
        """Return ``content_id``, ``workflow_id``, ``language`` and the ``strings`` map for every text."""
        texts = self._decoded.filter(F.col("decoded").isNotNull()).drop("strings")
        return texts.withColumnsRenamed({"id": "content_id", "decoded": "strings"})

    def quarantined(self) -> DataFrame:
        """Return the contents rows with invalid ``strings``, with the rejection reason in ``fault``."""
        rejected = self._decoded.filter(F.col("decoded").isNull()).drop("decoded")
        return rejected.withColumn("fault", get_rejection_reason(F.col("strings")))

    def primary_languages(self) -> DataFrame:
        return self.workflows.select(
            F.col("id").alias("workflow_id"),
            F.col("primary_language").alias("language"),
        )

    def primary_texts(self) -> DataFrame:
        return self.texts().join(
            self.primary_languages(), ["workflow_id", "language"], "left_semi"
        )

    def label_per_text(self, df: DataFrame, **label_keys: Column) -> DataFrame:
        """Join each row to every primary text of its workflow, adding a label column for each of ``label_keys``."""
        texts = self.primary_texts()
        per_text = df.join(
            self.lookup_side(texts.select("workflow_id", "content_id")), "workflow_id"
        )
        return self._with_labels(per_text, texts, "content_id", label_keys).drop(
            "content_id"
        )

    def label_once(self, df: DataFrame, **label_keys: Column) -> DataFrame:
        """Add labels from each workflow's lowest-id primary text, if any, without duplicating or dropping rows."""
        texts = first_per_group(self.primary_texts(), ["workflow_id"], ["content_id"])
        return self._with_labels(df, texts, "workflow_id", label_keys)

    def lookup_side(self, lookup: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame derived from the contents, if the contents are small enough."""
        return (
            F.broadcast(lookup)
            if self._content_bytes <= self.broadcast_limit
            else lookup
        )

    @cached_property
    def _decoded(self) -> DataFrame:
        allow_duplicate_keys(self.contents.sparkSession)
        return compute_once(self.contents, decoded=parse_string_map(F.col("strings")))

    @cached_property
    def _content_bytes(self) -> int:
        row_bytes = (
            F.octet_length(F.concat_ws("", "language", "strings")) + _ROW_OVERHEAD_BYTES
        )
        return self.contents.agg(F.sum(row_bytes)).first()[0] or 0

    def _with_labels(
        self,
        df: DataFrame,
        texts: DataFrame,
        join_key: str,
        label_keys: dict[str, Column],
    ) -> DataFrame:
        """Add label columns using one hash lookup each. Missing labels default to an empty string."""
        lookup = self.lookup_side(
            extract_labels(texts).select(join_key, "text_key", "label")
        )
        for output_col, text_key in label_keys.items():
            df = (
                df.withColumn("text_key", text_key)
                .join(lookup, [join_key, "text_key"], "left")
                .withColumn(output_col, F.coalesce("label", F.lit("")))
                .drop("text_key", "label")
            )
        return df


def extract_labels(texts: DataFrame) -> DataFrame:
    """Explode each text's ``strings`` map into rows of ``text_key`` and cleaned ``label``."""
    entries = texts.select("*", F.explode("strings").alias("text_key", "label")).drop(
        "strings"
    )
    return entries.withColumn("label", clean_label(F.col("label")))
