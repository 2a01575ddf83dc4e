"""Convert between messages and records. Decoding supports both batch and streaming DataFrames."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab import schemas
from crowdtab.functions.decode import get_message_error, read_message
from crowdtab.functions.encode import (
    encode_annotation,
    is_encodable,
    build_message_payload,
)
from crowdtab.functions.json_values import (
    allow_duplicate_keys,
    from_json,
    get_object_member,
    parse_json,
    variant_to_json,
)
from crowdtab.functions.text import format_list
from crowdtab.operators.groups import first_per_group
from crowdtab.operators.hints import compute_once
from crowdtab.operators.normalize import Tables, record_body
from crowdtab.scratch import materialize

# Among messages with the same id, the one that sorts last by these columns is the record's latest version.
VERSION_ORDER = ("updated_at", "received_at", "topic", "msg_partition", "msg_offset")

# Use UTC: offsets are serialized in whole minutes, but other time zones have historical sub-minute offsets.
_TIMESTAMP_OPTIONS = {"timeZone": "UTC"}


@dataclass(frozen=True)
class DecodedMessages:
    """Decoded messages. Each appears in exactly one of :meth:`records` and :meth:`dead_letters`."""

    rows: DataFrame

    def staged(self, *rebalance_cols: str) -> DecodedMessages:
        """Materialize a batch so multiple outputs share one decode and shuffle. Only dead letters keep their payload."""
        df = self.rows.withColumn("payload", F.when(F.col("refused"), F.col("payload")))
        return DecodedMessages(
            materialize(df.hint("rebalance", *rebalance_cols) if rebalance_cols else df)
        )

    def records(self) -> DataFrame:
        """Return valid messages with their position, ``received_at``, ``payload`` and ``schemas.RECORDS`` columns."""
        return self.rows.filter(~F.col("refused")).drop("refused")

    def dead_letters(self) -> DataFrame:
        """Return malformed messages, each with its first validation error."""
        return (
            self.rows.filter("refused")
            .withColumn("fault", _payload_fault())
            .select(*schemas.DEAD_LETTERS.names)
        )


def decode_messages(messages: DataFrame, *passthrough_cols: str) -> DecodedMessages:
    """Validate each payload against the 15 record fields and decode it, preserving ``passthrough_cols``."""
    allow_duplicate_keys(messages.sparkSession)
    envelope_cols = [
        *schemas.MESSAGE_POSITION.names,
        "received_at",
        "payload",
        *passthrough_cols,
    ]
    decoded = (
        compute_once(messages, decoded=_decoded_payload())
        .select(*envelope_cols, "decoded.*", F.col("decoded").isNull().alias("refused"))
        .withColumns(record_body(F.col("metadata"), F.col("annotations")))
    )
    return DecodedMessages(
        decoded.select(*envelope_cols, *schemas.RECORDS.names, "refused")
    )


def packed_payload() -> Column:
    """Serialize a decoded message to JSON that needs no revalidation. Rejected messages keep their original payload."""
    record_json = F.to_json(F.struct(*schemas.RECORDS.names), _TIMESTAMP_OPTIONS)
    return F.when(F.col("refused"), F.col("payload")).otherwise(record_json)


def unpack_messages(packed: DataFrame, *passthrough_cols: str) -> DecodedMessages:
    """Deserialize rows with ``refused`` and a :func:`packed_payload`. This is much cheaper than decoding them again."""
    record = from_json(
        F.when(~F.col("refused"), F.col("payload")),
        schemas.RECORDS.toDDL(),
        **_TIMESTAMP_OPTIONS,
    )
    envelope_cols = [
        *schemas.MESSAGE_POSITION.names,
        "received_at",
        "payload",
        *passthrough_cols,
    ]
    return DecodedMessages(
        compute_once(packed, record=record).select(
            *envelope_cols, "record.*", "refused"
        )
    )


@cache
def _decoded_payload() -> Column:
    """Build the payload decoding expression. Cached because building it takes thousands of JVM calls."""
    return read_message(F.col("payload"))


@cache
def _payload_fault() -> Column:
    return get_message_error(F.col("payload"))


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest decoded message for each id."""
    return first_per_group(records, ["id"], [F.desc(name) for name in VERSION_ORDER])


def version_sort_key() -> Column:
    """Build a string key with the same sort order as ``VERSION_ORDER``."""

    def to_sortable_hex(number: Column) -> Column:
        return F.lpad(F.hex(number.cast("bigint").bitwiseXOR(-(2**63))), 16, "0")

    timestamp_keys = (
        to_sortable_hex(F.unix_micros(name)) for name in ("updated_at", "received_at")
    )
    return F.concat_ws(
        " ",
        *timestamp_keys,
        F.hex("topic"),
        to_sortable_hex(F.col("msg_partition")),
        to_sortable_hex(F.col("msg_offset")),
    )


def filter_newer_versions(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep decoded messages whose id has no equal or newer version in ``existing``."""
    version = F.struct(*VERSION_ORDER)
    existing = existing.select(
        F.col("id").alias("known_id"), version.alias("known_version")
    )
    return records.join(
        existing,
        (F.col("id") == F.col("known_id")) & (version <= F.col("known_version")),
        "left_anti",
    )


def to_source_rows(messages: DataFrame) -> DataFrame:
    """Convert the latest valid message for each id to the source table schema so that batch jobs can load it."""
    non_json_cols = [
        name
        for name in schemas.SOURCE_RECORDS.names
        if name not in ("metadata", "annotations")
    ]
    records = decode_messages(messages).records()
    latest = get_latest_versions(
        records.select(
            *non_json_cols, *schemas.MESSAGE_POSITION.names, "received_at", "payload"
        )
    )
    json_cols = {
        name: variant_to_json(
            get_object_member(F.col("parsed"), name), F.col("payload")
        )
        for name in ("metadata", "annotations")
    }
    return (
        compute_once(latest, parsed=parse_json(F.col("payload")))
        .withColumn("subject_ids", format_list(F.col("subject_ids")))
        .withColumns(json_cols)
        .select(*schemas.SOURCE_RECORDS.names)
    )


def encode_messages(tables: Tables) -> DataFrame:
    """Return one ``payload`` for each stored record that can be encoded as a valid message."""
    entries = tables.annotations.groupBy("id").agg(
        F.sort_array(F.collect_list(encode_annotation())).alias("entries")
    )
    return (
        tables.classifications.filter(is_encodable())
        .join(
            tables.metadata.select("id", *schemas.METADATA_FIELDS.names), "id", "left"
        )
        .join(entries, "id", "left")
        .select(build_message_payload(F.col("entries")).alias("payload"))
    )
