"""Bounded-size, integer-encoded blocks of rows, partitioned once for reuse by iterative algorithms.

Each iteration sends a block the values it needs and gets partial sums back, instead of joining and shuffling every row.
UDFs are nested so that they are pickled by value and executors do not need this package installed.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crowdtab.scratch import materialize

_ROWS_PER_LIST = 2**14

Codes = dict[str, np.ndarray]


class Blocks(NamedTuple):
    """A materialized table of integer column chunks (``lists``). Chunks with the same ``keys`` form one block.

    Chunks are shuffled on every iteration, so they are delta-encoded, byte-transposed and compressed.
    """

    lists: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        *raw_cols: str,
        **codes: Sequence[str],
    ) -> Blocks:
        """Build blocks of ``raw_cols`` plus a zero-based, per-block dense rank for each column list in ``codes``."""

        def encode_block(block: pa.Table) -> pa.Table:
            def dense_rank(first: str, *rest: str) -> np.ndarray:
                ranks = np.unique(block[first].to_numpy(), return_inverse=True)[1]
                return (
                    np.unique(ranks << 32 | dense_rank(*rest), return_inverse=True)[1]
                    if rest
                    else ranks
                )

            def compress(values: np.ndarray) -> bytes:
                deltas = np.diff(values, prepend=0).astype(np.int32)
                # Zigzag-encode so that small negative deltas also have zero high bytes.
                return zlib.compress(
                    (deltas << 1 ^ deltas >> 31)
                    .view(np.uint8)
                    .reshape(-1, 4)
                    .T.tobytes(),
                    1,
                )

            arrays = {c: dense_rank(*cols) for c, cols in codes.items()} | {
                c: block[c].to_numpy() for c in raw_cols
            }
            chunks = np.split(
                np.lexsort(list(arrays.values())[::-1]),
                range(0, len(block), _ROWS_PER_LIST)[1:],
            )
            compressed = [
                [compress(array[chunk]) for chunk in chunks]
                for array in arrays.values()
            ]
            return pa.table(
                [*(block[key][: len(chunks)] for key in keys), *compressed],
                [*keys, *arrays],
            )

        schema = ", ".join(
            [
                rows.select(*keys).schema.toDDL(),
                *(f"{name} binary" for name in (*codes, *raw_cols)),
            ]
        )
        return cls(
            materialize(rows.groupBy(*keys).applyInArrow(encode_block, schema)), keys
        )

    def meet(
        self, df: DataFrame, func: Callable[[Codes, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup with ``df`` by key and apply ``func`` to each block's decompressed columns and matching rows."""
        names = [name for name in self.lists.columns if name not in self.keys]

        def decompress(payload: pa.Scalar) -> np.ndarray:
            byte_planes = np.frombuffer(
                zlib.decompress(payload.as_py()), np.uint8
            ).reshape(4, -1)
            zigzag = np.stack(list(byte_planes), axis=1).ravel().view(np.uint32)
            return np.cumsum(
                (zigzag >> 1 ^ -(zigzag & 1)).view(np.int32), dtype=np.int32
            )

        def process_block(chunks: pa.Table, matching_rows: pa.Table) -> pa.Table:
            arrays = {
                name: np.concatenate(
                    [np.empty(0, np.intp), *map(decompress, chunks[name])]
                )
                for name in names
            }
            return func(arrays, matching_rows)

        return (
            self.lists.groupBy(*self.keys)
            .cogroup(df.groupBy(*self.keys))
            .applyInArrow(process_block, schema)
        )
