"""Compute exact context counts over a corpus and join the resulting evidence back to the input rows.

Rows are assigned to blocks of bounded size. Each block pre-aggregates its counts by full context hash and partitions
them into as many shards as there are blocks. A shard therefore stays the size of a block regardless of corpus size,
and a frequent context costs one entry per block and byte. Each shard aggregates its contexts and emits evidence for
every block that contains them. A block's events are computed once and stored in packed form, so later passes do not
need to tokenize or sort its rows again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtab.llm.context_mixing import (
    ContextCounts,
    Events,
    CachedEvents,
    pool_evidence,
)
from crowdtab.llm.tables import store
from crowdtab.session import overridden

BlockIterator = Iterator[tuple[pa.RecordBatch, Events, np.ndarray]]
TrainingBatches = Iterator[tuple[Events, np.ndarray]]

_BLOCKS = "block bigint, counts array<binary>, lesson array<binary>, items array<binary>, rows binary"
_COUNTS = "block bigint, shard bigint, contexts binary, targets binary, amounts binary"
_EVIDENCE = "block bigint, shard bigint, evidence binary"
_COUNT_TYPES = {"contexts": np.uint64, "targets": np.uint8, "amounts": np.uint64}
# Shuffling blocks and evidence takes twice the corpus size on disk, so larger block counts run in several passes.
_BLOCKS_AT_ONCE = 16
# A block is a single row of several megabytes, and by default Parquet buffers 100 rows before checking their size.
# Keep row groups small so that each pass can skip those belonging to other passes.
_LARGE_ROWS = {
    "parquet.block.size": str(2**19),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


class EventReaderConfig(NamedTuple):
    """Settings for converting rows to events, about ``block_bytes`` of ``column`` at a time. Rows are never split.

    The ``dropped`` columns are not stored with the events.
    """

    column: str
    block_bytes: int
    predictors: int
    events_of: Callable[[pa.RecordBatch], Events]
    dropped: tuple[str, ...] = ()


class CountedRows(NamedTuple):
    """Materialized blocks: their ``packed`` rows and events (one row per block) and corpus-wide ``evidence``.

    ``place`` is a block's shuffle partition ID normalized to [0, 1). Each pass reads one range of ``place`` values.
    """

    packed: DataFrame
    evidence: DataFrame
    reading: EventReaderConfig
    blocks: int

    @classmethod
    def of(cls, rows: DataFrame, reading: EventReaderConfig) -> CountedRows:
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        position = F.pmod(F.hash("block"), F.lit(num_partitions)) / num_partitions
        with overridden(rows.sparkSession, _LARGE_ROWS):
            packed_df = store(_pack_blocks(rows, reading).withColumn("place", position))
            num_blocks = packed_df.count()
            evidence_df = store(
                _compute_evidence(packed_df, num_blocks)
                .withColumn("place", position)
                .sortWithinPartitions("place")
            )
        return cls(packed_df, evidence_df, reading, num_blocks)

    def map_blocks(
        self,
        func: Callable[[BlockIterator], Iterator[pa.RecordBatch]],
        schema: str,
        unseen: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to the rows, events and evidence of each task's blocks and materialize the result.

        ``unseen`` selects leave-one-out evidence, which excludes each bit's own count.
        """

        def unpack_block(
            block: pa.RecordBatch,
        ) -> tuple[pa.RecordBatch, Events, np.ndarray]:
            rows = pa.ipc.open_stream(block["rows"][0].as_py()).read_next_batch()
            events = CachedEvents(
                _unpack_arrays(block["lesson"][0]), _unpack_arrays(block["items"][0])
            )
            return rows, events, _unpack_evidence(block, unseen)

        columns = ["lesson", "items", "rows"]
        return self._in_turns(
            columns,
            lambda blocks: func(map(unpack_block, blocks)),
            schema,
            most_turns=6,
        )

    def map_lessons(
        self, func: Callable[[TrainingBatches], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the mixer's training data only: events without their items, and leave-one-out evidence."""

        def unpack_block(block: pa.RecordBatch) -> tuple[Events, np.ndarray]:
            return CachedEvents(_unpack_arrays(block["lesson"][0])), _unpack_evidence(
                block, unseen=True
            )

        return self._in_turns(
            ["lesson"],
            lambda blocks: func(map(unpack_block, blocks)),
            schema,
            most_turns=3,
        )

    def _in_turns(
        self, columns: list[str], func: Callable, schema: str, most_turns: int
    ) -> DataFrame:
        """Apply ``func`` to one batch per block, in at most ``most_turns`` passes.

        Each batch holds the block's row with the given ``columns``, followed by its evidence ordered by shard.
        """

        def apply_by_block(df: DataFrame) -> DataFrame:
            sorted_df = (
                df.drop("place")
                .repartition("block")
                .sortWithinPartitions("block", "shard")
            )
            return sorted_df.mapInArrow(
                lambda batches: func(_rebatch_by_block(batches)), schema
            )

        combined_df = self.packed.select("block", "place", *columns).unionByName(
            self.evidence, allowMissingColumns=True
        )
        if self.blocks <= _BLOCKS_AT_ONCE:
            return store(apply_by_block(combined_df))
        num_passes = min(-(-self.blocks // _BLOCKS_AT_ONCE), most_turns)
        predicates = (
            (F.col("place") >= i / num_passes) & (F.col("place") < (i + 1) / num_passes)
            for i in range(num_passes)
        )
        return reduce(
            lambda a, b: a.union(b),
            [
                store(apply_by_block(combined_df.filter(in_range)))
                for in_range in predicates
            ],
        )


def _pack_blocks(rows: DataFrame, reading: EventReaderConfig) -> DataFrame:
    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        byte_offset = 0
        for batch in filter(len, batches):
            ends = byte_offset + np.cumsum(
                pc.binary_length(batch[reading.column]).to_numpy() + 1, dtype=np.int64
            )
            byte_offset = ends[-1]
            yield batch.append_column(
                "block", pa.array(base_id + ends // reading.block_bytes)
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_block(assign_block_ids(batches)):
            events = reading.events_of(block)
            counts, entries = events.tally()
            bounds = _find_run_boundaries(counts.contexts)
            rle_counts = [
                counts.contexts.take(bounds[:-1]),
                np.diff(bounds),
                counts.targets,
                counts.amounts,
            ]
            columns = {
                "counts": rle_counts,
                "lesson": events.lesson(entries),
                "items": events.items(entries),
            }
            packed = {
                name: [list(map(_pack_byte_planes, arrays))]
                for name, arrays in columns.items()
            }
            serialized_rows = _serialize_batch(
                block.drop_columns(["block", *reading.dropped])
            )
            yield pa.record_batch(
                {"block": block["block"][:1]} | packed | {"rows": [serialized_rows]}
            )

    return rows.mapInArrow(pack_partition, _BLOCKS)


def _compute_evidence(packed_df: DataFrame, shards: int) -> DataFrame:
    """Compute the evidence for each block's counts, per shard. Shards are hash ranges, which preserves sort order."""

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for block_id, packed_counts in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            contexts, run_lengths, targets, amounts = _unpack_arrays(packed_counts)
            counts = ContextCounts(np.repeat(contexts, run_lengths), targets, amounts)
            shard_ids = ((counts.contexts >> 32) * np.uint64(shards) >> 32).view(
                np.int64
            )
            bounds = _find_run_boundaries(shard_ids)
            keys = {
                "block": pa.repeat(block_id, len(bounds) - 1),
                "shard": shard_ids[bounds[:-1]],
            }
            parts = {
                name: list(map(compress, np.split(arr, bounds[1:-1])))
                for name, arr in counts._asdict().items()
            }
            yield pa.record_batch(keys | parts)

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor().decompress
        fields = (
            [np.frombuffer(decompress(part), dtype) for part in shard[name].to_pylist()]
            for name, dtype in _COUNT_TYPES.items()
        )
        evidence = [
            _pack_evidence(*pair)
            for pair in pool_evidence(list(map(ContextCounts, *fields)))
        ]
        return pa.table(
            {"block": shard["block"], "shard": shard["shard"], "evidence": evidence}
        )

    return (
        packed_df.select("block", "counts")
        .mapInArrow(partition_counts, _COUNTS)
        .groupBy("shard")
        .applyInArrow(aggregate_shard, _EVIDENCE)
    )


def _pack_evidence(seen: np.ndarray, unseen: np.ndarray) -> bytes:
    """Pack in-sample and leave-one-out (LOO) evidence into the space of one array.

    This fits because excluding a count lowers the log odds by at most 13 steps and the confidence by at most one level.
    """
    (steps, levels), (loo_steps, loo_levels) = _split_halves(seen), _split_halves(
        unseen
    )
    return _compress_array(
        _interleave_halves(steps, (steps - loo_steps + 1) * 16 + levels + loo_levels),
        level=3,
    )


def _unpack_evidence(block: pa.RecordBatch, unseen: bool) -> np.ndarray:
    parts = [
        _decompress_array(payload, np.uint64)
        for payload in block["evidence"][1:].to_pylist()
    ]
    steps, nibbles = _split_halves(np.concatenate(parts))
    return (
        _interleave_halves(steps - (nibbles >> 4) + 1, (nibbles & 15) >> 1)
        if unseen
        else _interleave_halves(steps, ((nibbles & 15) + 1) >> 1)
    )


def _split_halves(evidence: np.ndarray) -> list[np.ndarray]:
    """Split the entries into two contiguous arrays: the first eight bytes of each entry, and the last eight."""
    return [
        column.copy().view(np.uint8)
        for column in evidence.view(np.uint64).reshape(-1, 2).T
    ]


def _interleave_halves(*halves: np.ndarray) -> np.ndarray:
    return (
        np.stack([half.view(np.uint64) for half in halves], axis=1)
        .view(np.int8)
        .reshape(-1, 2, 8)
    )


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per block. The input rows must be sorted by block."""
    runs = (
        batch[a:b]
        for batch in filter(len, batches)
        for a, b in pairwise(_find_run_boundaries(batch["block"].to_numpy()))
    )
    for _, parts in groupby(runs, lambda run: run["block"][0].as_py()):
        yield pa.concat_batches(list(parts))
        pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write(rows)
    return sink.getvalue().to_pybytes()


def _pack_byte_planes(values: np.ndarray) -> bytes:
    """Serialize the dtype and the byte planes (all first bytes, all second bytes, etc.), which compresses better.

    High-order planes that are all zero are omitted.
    """
    num_planes = max(
        int(values.view(f"u{values.itemsize}").max(initial=0)).bit_length() + 7 >> 3, 1
    )
    planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T[:num_planes]
    )
    return bytes([ord(values.dtype.char), num_planes]) + _compress_array(
        np.concatenate(list(planes))
    )


def _unpack_arrays(payloads: pa.ListScalar) -> list[np.ndarray]:
    """Deserialize a list of arrays packed by :func:`_pack_byte_planes`."""
    return [_unpack_byte_planes(payload.as_buffer()) for payload in payloads.values]


def _unpack_byte_planes(payload: pa.Buffer) -> np.ndarray:
    planes = _decompress_array(payload[2:], np.uint8).reshape(payload[1], -1)
    values = np.zeros(planes.shape[1], chr(payload[0]))
    for byte_idx, plane in enumerate(planes):
        values.view(np.uint8)[byte_idx :: values.itemsize] = plane
    return values


def _compress_array(values: np.ndarray, level: int = 1) -> bytes:
    return zstandard.compress(values.tobytes(), level)


def _decompress_array(payload: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(payload), kind)
