"""Format conversations for training, with round-trip validation so that no text can inject or corrupt a turn."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crowdtab.llm.chat_grammar import ChatTemplate, GrammarError, unescape
from crowdtab.llm.words import bounded_batches, text_or_empty

CHATML = ChatTemplate()

_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
        "escaped_turns": pa.int64(),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "escaped_turns": pa.int64(),
    }
)
_SECTION_BITS = 12
_BATCH_CHARS, _BATCH_ROWS = 4 * 2**20, 10_000


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    trained_roles: Collection[str] = ("assistant",),
    part_chars: int = 2**20,
) -> DataFrame:
    """Render ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``) as ``text`` with the ``loss_spans`` to train on.

    Each span gives the ``start`` and ``stop`` code point offsets of one message from a trained role. A typical
    conversation produces one row. A very long one is partitioned by ``section``, a range of 4,096 turn numbers, and
    each ``part`` of a section ends with the turn that reaches ``part_chars``. Concatenating the rows in ``section``
    and ``part`` order gives the full text.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows are kept as separate turns. A long message is never
    split or truncated. Other columns are ignored, and empty input produces no rows.
    """

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, section), rows in groupby(
            _rows(batches), itemgetter("conv_id", "section")
        ):
            for part_index, chunk in enumerate(_runs(rows, part_chars)):
                source_turns = [(row["role"], row["text"]) for row in chunk]
                rendered, escape_levels = zip(*starmap(template.render, source_turns))
                text = "".join(rendered)
                parsed = template.parse(text)
                if [turn[:2] for turn in parsed] != source_turns:
                    raise GrammarError(
                        f"the turns of conversation {conv_id} run into each other"
                    )
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "part": part_index,
                    "text": text,
                    "loss_spans": [
                        (turn.start, turn.stop)
                        for turn in parsed
                        if turn.role in trained_roles
                    ],
                    "escaped_turns": sum(level > 0 for level in escape_levels),
                }

    keys = [F.col(name).cast("bigint") for name in ("conv_id", "turn")]
    normalized_df = turns_df.select(*keys, text_or_empty("role"), text_or_empty())
    partitioned_df = normalized_df.withColumn(
        "section", F.shiftright("turn", _SECTION_BITS)
    ).repartition("conv_id", "section")
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("turn"), "role", "text"
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(render_parts(batches), _PARTS_SCHEMA),
        from_arrow_schema(_PARTS_SCHEMA),
    )


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse formatted conversations and compute digests for auditing them against their source.

    ``turns_sha256`` hashes the role and text of each of the ``n_turns``, each followed by a newline. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text in the loss spans. SHA-256 must be computed sequentially, so the parts
    of a conversation are streamed through a single task, one at a time.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, parts in groupby(_rows(batches), itemgetter("conv_id")):
            turns_hasher = hashlib.sha256()
            loss_hasher = hashlib.sha256()
            counts = dict.fromkeys(
                ("n_turns", "loss_chars", "formatted_chars", "escaped_turns"), 0
            )
            for part in parts:
                parsed = template.parse(part["text"])
                loss_text = "".join(
                    unescape(part["text"][span["start"] : span["stop"]])
                    for span in part["loss_spans"]
                )
                turns_hasher.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in parsed).encode()
                )
                loss_hasher.update(loss_text.encode())
                counts["n_turns"] += len(parsed)
                counts["loss_chars"] += len(loss_text)
                counts["formatted_chars"] += len(part["text"])
                counts["escaped_turns"] += part["escaped_turns"]
            hashes = {
                "turns_sha256": turns_hasher.hexdigest(),
                "loss_sha256": loss_hasher.hexdigest(),
            }
            yield {"conv_id": conv_id} | hashes | counts

    partitioned_df = formatted_df.select(*_PARTS_SCHEMA.names).repartition("conv_id")
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "part"
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(compute_digests(batches), _DIGESTS_SCHEMA),
        from_arrow_schema(_DIGESTS_SCHEMA),
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in bounded_batches(batches):
        yield from batch.to_pylist()


def _runs(
    rows: Iterable[dict], target_chars: int, max_rows: int | None = None
) -> Iterator[list[dict]]:
    """Yield chunks of consecutive rows, ending each once it reaches ``target_chars`` of text or ``max_rows``."""
    chunk, n_chars = [], 0
    for row in rows:
        chunk.append(row)
        n_chars += len(row.get("text", ""))
        if n_chars >= target_chars or len(chunk) == max_rows:
            yield chunk
            chunk, n_chars = [], 0
    if chunk:
        yield chunk


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in _runs(rows, _BATCH_CHARS, _BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(chunk, schema)
