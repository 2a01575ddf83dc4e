"""Top-k inner product search between blocks of queries and vectors, and merging of the per-block results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crowdtab.llm.words import to_list_array

HITS_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"

_MAX_BATCH_CELLS = 2**20


def to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``vector`` column of a non-empty table or batch to a 2D array."""
    return pc.list_flatten(batch["vector"]).to_numpy().reshape(len(batch), -1)


def search_block(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's top ``k`` hits in ``vectors`` as ``HITS_SCHEMA`` rows, excluding its own ``vec_id``.

    A matrix product selects the candidates. Its rounding depends on the block, so they are rescored pair by pair.
    """
    query_ids = queries["vec_id"].to_numpy()
    block_ids = vectors["vec_id"].to_numpy()
    query_matrix = to_matrix(queries)
    block_matrix = to_matrix(vectors)
    tolerance = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(block_matrix).max()
    hits = []
    batch_size = max(_MAX_BATCH_CELLS // len(block_ids), 1)
    for start in range(0, len(query_matrix), batch_size):
        is_self = query_ids[start : start + batch_size, None] == block_ids
        products = np.where(
            is_self, -np.inf, query_matrix[start : start + batch_size] @ block_matrix.T
        )
        kth_score = np.partition(products, -min(k, len(block_ids)))[
            :, -min(k, len(block_ids))
        ]
        rows, columns = np.nonzero(
            (products >= (kth_score - tolerance[start : start + batch_size])[:, None])
            & ~is_self
        )
        pair_chunks = np.array_split(
            np.stack([rows + start, columns]),
            len(rows) * query_matrix.shape[1] // _MAX_BATCH_CELLS + 1,
            axis=1,
        )
        scores = np.concatenate(
            [(query_matrix[i] * block_matrix[j]).sum(axis=1) for i, j in pair_chunks]
        )
        hits.append(_top_k_hits(rows + start, block_ids[columns], scores, k)[:3])
    rows, vec_ids, scores = map(np.concatenate, zip(*hits))
    offsets = np.searchsorted(rows, np.arange(len(query_matrix) + 1))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_ids": to_list_array(vec_ids, offsets),
            "scores": to_list_array(scores, offsets),
        }
    )


def merge_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k``, using a streaming merge."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = ["query_id", "vec_id", "score", "rank"]
        pending = _top_k_hits(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), k
        )
        for batch in batches:
            query_ids = batch["query_id"].take(batch["vec_ids"].value_parent_indices())
            incoming = query_ids, batch["vec_ids"].flatten(), batch["scores"].flatten()
            top_hits = _top_k_hits(
                *(
                    np.append(old, new.to_numpy())
                    for old, new in zip(pending, incoming)
                ),
                k,
            )
            last_query_start = (
                np.searchsorted(top_hits[0], top_hits[0][-1]) if len(top_hits[0]) else 0
            )
            yield pa.record_batch(
                [column[:last_query_start] for column in top_hits], column_names
            )
            pending = [column[last_query_start:] for column in top_hits]
        yield pa.record_batch(list(pending), column_names)

    sorted_hits = hits.repartition("query_id").sortWithinPartitions("query_id")
    merged = sorted_hits.mapInArrow(
        merge_partition, "query_id bigint, vec_id bigint, score double, rank int"
    )
    return merged.select("query_id", "rank", "vec_id", "score")


def _top_k_hits(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's top ``k`` distinct hits in order, with their ranks. Ties are broken by the smaller ID."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    is_distinct = np.ones(len(order), bool)
    is_distinct[1:] = (np.diff(query_ids[order]) != 0) | (np.diff(vec_ids[order]) != 0)
    order = order[is_distinct]
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(
        query_ids[order], query_ids[order]
    )
    order = order[ranks <= k]
    return (
        query_ids[order],
        vec_ids[order],
        scores[order],
        ranks[ranks <= k].astype(np.int32),
    )
