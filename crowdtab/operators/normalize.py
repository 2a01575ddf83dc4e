"""Decode raw source rows and normalize them into the three warehouse tables, without shuffling."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab import schemas
from crowdtab.functions.decode import is_refused_entry, read_annotations, read_metadata
from crowdtab.functions.expressions import all_of, bind
from crowdtab.functions.json_values import (
    allow_duplicate_keys,
    get_array_elements,
    parse_json,
    get_rejection_reason,
)
from crowdtab.operators.hints import compute_once
from crowdtab.scratch import materialize


class Tables(NamedTuple):
    """The warehouse tables, joinable on id. ``annotations`` has one row per annotation, the others one per record."""

    classifications: DataFrame
    metadata: DataFrame
    annotations: DataFrame

    def classified_in(self, project_id: int | None) -> Tables:
        """Filter only ``classifications`` by project, for use when the tables may disagree on a record's project."""
        return self._replace(
            classifications=of_project(self.classifications, project_id)
        )


@dataclass(frozen=True)
class DecodedRecords:
    """Decoded source rows. Each appears in exactly one of :meth:`records` and :meth:`quarantined`.

    ``rows`` has the ``schemas.RECORDS`` columns plus ``refused``, which is null for valid records.
    """

    rows: DataFrame

    def staged(self) -> DecodedRecords:
        """Materialize the decoded rows so that all downstream outputs use the same snapshot of the source."""
        return DecodedRecords(materialize(self.rows))

    def records(self) -> DataFrame:
        return self.rows.filter(F.col("refused").isNull()).select(
            *schemas.RECORDS.names
        )

    def tables(self) -> Tables:
        return split_records(self.records())

    def quarantined(self) -> DataFrame:
        """Return malformed records with their original text and validation errors."""
        rejected = self.rows.filter(F.col("refused").isNotNull()).select(
            *schemas.RECORD_KEYS.names, "refused.*"
        )
        with_errors = compute_once(rejected, **_diagnosis_columns())
        reason = F.concat_ws(
            "; ",
            F.concat(F.lit("metadata: "), F.translate("metadata_fault", "_", " ")),
            F.concat(
                F.lit("annotations: "), F.translate("annotations_fault", "_", " ")
            ),
            F.concat(
                F.lit("first bad entry: "), F.col("first_bad_entry").cast("string")
            ),
        )
        return with_errors.withColumn("reason", reason).select(
            *schemas.QUARANTINED_RECORDS.names
        )


def of_project(df: DataFrame, project_id: int | None) -> DataFrame:
    """Filter rows by project, or return all rows if ``project_id`` is None."""
    return df if project_id is None else df.filter(F.col("project_id") == project_id)


def decode_records(raw: DataFrame, project_id: int | None = None) -> DecodedRecords:
    """Validate and decode both JSON columns of the source rows, optionally filtering by project."""
    allow_duplicate_keys(raw.sparkSession)
    decoded = compute_once(of_project(raw, project_id), **_decoded_columns())
    metadata = F.col("decoded_metadata")
    annotations = F.col("decoded_annotations")
    rejection_details = F.struct(
        "metadata",
        "annotations",
        metadata.isNull().alias("bad_metadata"),
        annotations.isNull().alias("bad_annotations"),
    )
    records = decoded.withColumns(
        {
            "refused": F.when(
                metadata.isNull() | annotations.isNull(), rejection_details
            ),
            "subject_ids": F.split("subject_ids", ","),
            **record_body(metadata, annotations),
        }
    )
    return DecodedRecords(records.select(*schemas.RECORDS.names, "refused"))


def is_malformed() -> Column:
    """Return a predicate matching the source rows that :func:`decode_records` rejects."""
    return ~all_of(decoded.isNotNull() for decoded in _decoded_columns().values())


def record_body(metadata: Column, annotations: Column) -> dict[str, Column]:
    """Return the ``schemas.RECORDS`` columns derived from the decoded metadata and annotations."""
    fields = {name: metadata[name] for name in schemas.METADATA_FIELDS.names}
    return {**fields, "answered_tasks": annotations["task"], "annotations": annotations}


def split_records(records: DataFrame) -> Tables:
    """Split records into the three warehouse tables."""
    return Tables(
        records.select(*schemas.CLASSIFICATIONS.names),
        records.select(*schemas.METADATA.names),
        records.select(*schemas.RECORD_KEYS.names, F.inline("annotations")),
    )


@cache
def _decoded_columns() -> dict[str, Column]:
    """Build the JSON decoding expressions. Cached because building them takes thousands of JVM calls."""
    return {
        "decoded_metadata": read_metadata(F.col("metadata")),
        "decoded_annotations": read_annotations(F.col("annotations")),
    }


@cache
def _diagnosis_columns() -> dict[str, Column]:
    invalid_flags = F.transform(
        get_array_elements(parse_json(F.col("annotations"))), is_refused_entry
    )
    first_invalid_index = F.array_position(invalid_flags, True).cast("int") - 1
    return {
        "metadata_fault": F.when(
            F.col("bad_metadata"), get_rejection_reason(F.col("metadata"))
        ),
        "annotations_fault": F.when(
            F.col("bad_annotations"), get_rejection_reason(F.col("annotations"))
        ),
        "first_bad_entry": bind(
            first_invalid_index, lambda index: F.when(index >= 0, index)
        ),
    }
