"""Filter a wide Parquet table using a join that shuffles only the keys.

The join result is applied to the scan as a bitmap with one bit per row, which avoids shuffling the other columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION = "_position"

# Each block of 512 rows has an eight-word bitmap. At the broadcast row limit, the bitmaps take about 60 MB.
_STRETCH_BITS = 9
_WORD_BITS = 6
_BROADCAST_ROWS = 2**28


def position() -> Column:
    """Return a row's position in a Parquet scan as a struct of file path hash and row index."""
    file_hash = F.xxhash64("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_hash.alias("file"), row_index.alias("row")).alias(POSITION)


def preserves_partitioning(row_count: int) -> bool:
    """Return whether :func:`filter_by_positions` preserves the scan's partitioning and order at this row count."""
    return row_count <= _BROADCAST_ROWS


def filter_by_positions(
    rows: DataFrame, positions: DataFrame, wanted: bool = True
) -> DataFrame:
    """Keep the ``rows`` whose :func:`position` is in ``positions``, or exclude them if ``wanted`` is False."""
    row_index = F.col(POSITION)["row"]
    words_per_block = 2 ** (_STRETCH_BITS - _WORD_BITS)
    block_keys = {
        "_file": F.col(POSITION)["file"],
        "_stretch": F.shiftright(row_index, _STRETCH_BITS),
    }
    word_index = (F.shiftright(row_index, _WORD_BITS) % words_per_block).cast("int")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (row_index % 2**_WORD_BITS).cast("int")
    )

    bitmap = F.array(
        *(
            F.bit_or(F.when(word_index == index, bit_mask))
            for index in range(words_per_block)
        )
    )
    block_bitmaps = (
        positions.withColumns(block_keys)
        .groupBy(*block_keys)
        .agg(bitmap.alias("_bits"))
    )
    lookup = (
        F.broadcast(block_bitmaps)
        if preserves_partitioning(rows.count())
        else block_bitmaps
    )
    joined = rows.withColumns(block_keys).join(lookup, list(block_keys), "left")
    is_match = F.zeroifnull(F.get("_bits", word_index)).bitwiseAND(bit_mask) != 0
    return joined.filter(is_match == wanted).drop(POSITION, *block_keys, "_bits")
