"""Recover valid parts of malformed records, which a load rejects outright, by validating each entry and field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab import schemas
from crowdtab.functions.decode import read_annotations, read_metadata
from crowdtab.functions.expressions import bind
from crowdtab.functions.json_values import (
    allow_duplicate_keys,
    get_array_elements,
    get_object_members,
    parse_json,
    variants_to_json,
)
from crowdtab.operators.hints import compute_once
from crowdtab.operators.normalize import is_malformed, record_body

_FIELDS = sorted(schemas.METADATA_FIELDS.names)


def salvage_records(raw: DataFrame) -> DataFrame:
    """Rebuild each malformed source row as a record, listing invalid parts in ``dropped_entries`` and ``dropped_fields``.

    These columns are null if the annotations are not an array or the metadata is not an object, respectively.
    ``salvaged`` is true if at least one annotation remains.
    """
    allow_duplicate_keys(raw.sparkSession)
    malformed = compute_once(raw, malformed=is_malformed()).filter("malformed")
    decoded = compute_once(
        malformed,
        entries=_entries(F.col("annotations")),
        fields=_fields(F.col("metadata")),
    )

    annotations = F.coalesce(F.flatten(F.array_compact("entries")), F.array())
    metadata = F.struct(
        *(
            F.col("fields")[index][name].alias(name)
            for index, name in enumerate(_FIELDS)
        )
    )
    audit_cols = {
        "salvaged": F.size(annotations) > 0,
        "dropped_entries": _null_indices("entries"),
        "dropped_fields": F.transform(
            _null_indices("fields"), lambda index: F.lit(_FIELDS)[index]
        ),
    }
    columns = (
        audit_cols
        | record_body(metadata, annotations)
        | {"subject_ids": F.split("subject_ids", ",")}
    )
    return decoded.withColumns(columns).select(*schemas.RECORDS.names, *audit_cols)


def _entries(annotations_json: Column) -> Column:
    """Decode each entry separately into its annotations, or null if the entry is malformed."""
    singleton_arrays = F.transform(
        get_array_elements(parse_json(annotations_json)), lambda entry: F.array(entry)
    )
    return F.transform(
        variants_to_json(singleton_arrays, annotations_json), read_annotations
    )


def _fields(metadata_json: Column) -> Column:
    """Decode each known field into a metadata struct with only that field set, or null if the field is malformed."""

    def split_by_field(members: Column) -> Column:
        field_maps = F.transform(
            F.lit(_FIELDS),
            lambda name: F.map_filter(members, lambda key, _: key == name),
        )
        return F.when(members.isNotNull(), field_maps)

    return F.transform(
        variants_to_json(
            bind(get_object_members(parse_json(metadata_json)), split_by_field),
            metadata_json,
        ),
        read_metadata,
    )


def _null_indices(array_col: str) -> Column:
    return F.array_compact(
        F.transform(array_col, lambda item, index: F.when(item.isNull(), index))
    )
