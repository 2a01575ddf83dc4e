"""Approximate maximum inner product search with balanced posting lists (based on Chen et al., SPANN, NeurIPS 2021).

Each vector is assigned to its nearest centroid's posting list, and boundary vectors are replicated to a few more.
Centroids are looked up in a broadcast graph. A query probes the lists whose centroid distance is within a ratio of the
nearest one, tuned by measuring recall against brute force. Postings and queries are cogrouped into bounded-size tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab.llm.centroid_graph import CentroidGraph
from crowdtab.llm.tables import store
from crowdtab.llm.top_products import HITS_SCHEMA, search_block, to_matrix, merge_hits
from crowdtab.llm.words import to_list_array, lengths_to_offsets

_POSTING_BEAM = 16


@dataclass(frozen=True)
class SearchSettings:
    """Centroids are fitted on about ``sample_cells`` sampled values, and pruning is tuned on ``trial_queries`` queries.

    A vector is assigned to at most ``max_replicas`` lists within ``replica_ratio`` of its minimum squared distance.
    """

    k: int = 20
    recall: float = 0.96
    list_size: int = 256
    max_lists: int = 32_768
    max_replicas: int = 4
    replica_ratio: float = 1.05
    sample_cells: int = 2**23
    trial_queries: int = 500
    tile_rows: int = 4096


class Pruning(NamedTuple):
    """A query probes those of its ``beam`` nearest lists that are within ``ratio`` of the minimum squared distance."""

    beam: int
    ratio: float


class _Index(NamedTuple):
    """``postings`` has each vector's ``lists``, primary first. ``sizes`` counts all postings, ``owned`` primaries."""

    graph: Broadcast[tuple[np.ndarray, np.ndarray]]
    postings: DataFrame
    sizes: np.ndarray
    owned: np.ndarray


def find_nearest_neighbours(
    embeddings: DataFrame, is_query: Column, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the neighbours (``query_id``, ``rank``, ``vec_id``, ``score``) of the rows where ``is_query`` is true.

    ``embeddings`` has ``vec_id`` and ``embedding``. Each query gets its approximate top ``k`` other rows by inner
    product, or all if there are fewer. Ties go to the smaller id. Scores are exact, in double precision.

    Rows are dropped if the id is null, or the vector is null, empty, zero, non-finite, contains a null or differs from
    the most common dimension. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns
    are ignored, and empty input returns no rows.
    """
    vectors = store(_get_valid_vectors(embeddings, is_query))
    stats_by_dim = vectors.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("rows"),
        F.count_if("is_query").alias("queries"),
        F.max("norm").alias("norm"),
    )
    stats = stats_by_dim.orderBy(F.desc("rows"), "length").first()
    if not stats or not stats.queries or stats.rows == 1:
        return merge_hits(
            vectors.sparkSession.createDataFrame([], HITS_SCHEMA), settings.k
        )
    vectors = vectors.filter(F.size("vector") == stats.length).drop("norm")

    fraction = settings.sample_cells / (stats.rows * stats.length)
    sample = (
        vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(2**48)) < fraction * 2**48)
        .toArrow()
        .sort_by("vec_id")
    )
    n_lists = min(-(-stats.rows // settings.list_size), settings.max_lists)
    index = _build_index(
        vectors,
        CentroidGraph.fit(_project_to_sphere(to_matrix(sample), stats.norm), n_lists),
        stats.norm,
        settings,
    )

    queries = vectors.filter("is_query")
    probes = store(
        _select_probes(
            queries, index, _tune_pruning(queries, index, settings), settings.k
        )
    )
    return merge_hits(_search_tiles(probes, index, settings), settings.k)


def _get_valid_vectors(embeddings: DataFrame, is_query: Column) -> DataFrame:
    vector = F.col("embedding").cast("array<double>").alias("vector")
    input_df = embeddings.select(
        F.col("vec_id").cast("bigint"),
        vector,
        is_query.eqNullSafe(True).alias("is_query"),
    )
    with_norm_df = input_df.withColumn(
        "norm", F.aggregate("vector", F.lit(0.0), lambda norm, x: F.hypot(norm, x))
    )
    valid_df = with_norm_df.filter(
        F.col("vec_id").isNotNull() & (F.nullif("norm", F.lit(0.0)) < float("inf"))
    )
    return valid_df.groupBy("vec_id").agg(
        F.min("vector").alias("vector"),
        F.max("is_query").alias("is_query"),
        F.max("norm").alias("norm"),
    )


def _project_to_sphere(
    vectors: np.ndarray, max_norm: float | None = None
) -> np.ndarray:
    """Map to a unit sphere one dimension up, where nearer means a larger inner product. Queries omit ``max_norm``."""
    scaled = vectors / (
        max_norm or np.hypot.reduce(np.abs(vectors), axis=1, keepdims=True)
    )
    extra_dim = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
    return np.hstack([scaled, extra_dim], dtype=np.float32)


def _distance_ratios(distances: np.ndarray) -> np.ndarray:
    return (distances + 1e-6) / (distances[:, :1] + 1e-6)


def _assign_lists(
    vectors: DataFrame,
    select_lists: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Add a ``lists`` column. ``select_lists`` maps a matrix of vectors to candidate list ids and a selection mask."""

    def append_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (
                batch.slice(offset, 1024) for offset in range(0, len(batch), 1024)
            ):
                list_ids, mask = select_lists(to_matrix(block))
                yield block.append_column(
                    "lists",
                    to_list_array(list_ids[mask], lengths_to_offsets(mask.sum(axis=1))),
                )

    return vectors.select("vec_id", "vector").mapInArrow(
        append_lists, "vec_id bigint, vector array<double>, lists array<int>"
    )


def _list_sizes(df: DataFrame, n_lists: int) -> np.ndarray:
    """Count the total and primary assignments of each posting list."""
    sizes = np.zeros((2, n_lists), np.int64)
    by_list = df.select(F.posexplode("lists").alias("place", "list")).groupBy("list")
    for list_id, *counts in by_list.agg(
        F.count("*"), F.count_if(F.col("place") == 0)
    ).collect():
        sizes[:, list_id] = counts
    return sizes


def _build_index(
    vectors: DataFrame, graph: CentroidGraph, max_norm: float, settings: SearchSettings
) -> _Index:
    graph_bc = vectors.sparkSession.sparkContext.broadcast(tuple(graph))
    replicas = settings.max_replicas
    ratio = settings.replica_ratio

    def select_lists(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        list_ids, distances = CentroidGraph(*graph_bc.value).search(
            _project_to_sphere(block, max_norm), max(_POSTING_BEAM, replicas)
        )
        return (
            list_ids[:, :replicas],
            _distance_ratios(distances[:, :replicas]) <= ratio,
        )

    postings = store(_assign_lists(vectors, select_lists))
    return _Index(graph_bc, postings, *_list_sizes(postings, len(graph.centroids)))


def _tune_pruning(
    queries: DataFrame, index: _Index, settings: SearchSettings
) -> Pruning:
    """Find the smallest beam width and distance ratio that reach the target recall on a sample of queries."""
    sample = (
        queries.orderBy(F.xxhash64("vec_id")).limit(settings.trial_queries).toArrow()
    )
    sample_bc = queries.sparkSession.sparkContext.broadcast(sample)
    k = settings.k

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from search_block(sample_bc.value, batch, k).to_batches()

    exact_hits = merge_hits(
        index.postings.drop("lists").mapInArrow(brute_force_search, HITS_SCHEMA), k
    )
    ground_truth = (
        index.postings.join(F.broadcast(exact_hits), "vec_id")
        .select("query_id", "lists")
        .collect()
    )
    row_by_id = {
        query_id: row for row, query_id in enumerate(sample["vec_id"].to_pylist())
    }
    graph = CentroidGraph(*index.graph.value)
    points = _project_to_sphere(to_matrix(sample))
    beam = _POSTING_BEAM
    while True:
        list_ids, distances = graph.search(points, beam)
        ratios = np.full((len(points), len(graph.centroids)), np.inf, np.float32)
        np.put_along_axis(ratios, list_ids, _distance_ratios(distances), axis=1)
        min_ratios = np.sort(
            [
                ratios[row_by_id[query_id], hit_lists].min()
                for query_id, hit_lists in ground_truth
            ]
        )
        # The beam may use up to half of the allowed recall loss; the ratio cutoff gets the rest.
        if np.isfinite(min_ratios).mean() >= (1 + settings.recall) / 2:
            return Pruning(
                beam,
                float(min_ratios[int(np.ceil(settings.recall * len(min_ratios))) - 1]),
            )
        beam *= 2


def _select_probes(
    queries: DataFrame, index: _Index, pruning: Pruning, k: int
) -> DataFrame:
    """Select the lists to probe for each query, relaxing the pruning as needed to cover more than ``k`` vectors."""
    graph_bc, primary_sizes = index.graph, index.owned

    def select_lists(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        graph = CentroidGraph(*graph_bc.value)
        beam = pruning.beam
        while True:
            list_ids, distances = graph.search(_project_to_sphere(block), beam)
            cum_sizes = primary_sizes[list_ids].cumsum(axis=1)
            if beam >= len(primary_sizes) or (cum_sizes[:, -1] > k).all():
                return list_ids, (_distance_ratios(distances) <= pruning.ratio) | (
                    cum_sizes - primary_sizes[list_ids] <= k
                )
            beam *= 2

    return _assign_lists(queries, select_lists)


def _search_tiles(
    probes: DataFrame, index: _Index, settings: SearchSettings
) -> DataFrame:
    """Search the probed lists. To limit skew, large lists are sharded and hot lists' queries are split into blocks."""
    k = settings.k
    probe_counts = _list_sizes(probes, len(index.sizes))[0]
    splits = {
        "shards": -(-index.sizes // settings.tile_rows),
        "blocks": -(-probe_counts // settings.tile_rows),
    }
    active_lists = pa.table(
        {"list": np.arange(len(probe_counts), dtype=np.int32)} | splits
    ).filter((index.sizes > 0) & (probe_counts > 0))
    layout = F.broadcast(probes.sparkSession.createDataFrame(active_lists))

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        exploded_df = df.select(
            "vec_id", "vector", F.explode("lists").alias("list")
        ).join(layout, "list")
        replica_id = F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1)).alias(
            replica_col
        )
        return exploded_df.select(
            "vec_id",
            "vector",
            "list",
            F.pmod(F.xxhash64("vec_id"), salt_col).alias(salt_col),
            replica_id,
        )

    def search_tile(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        return (
            search_block(queries, vectors, k)
            if len(queries) and len(vectors)
            else pa.table({})
        )

    tile_keys = ["list", "shards", "blocks"]
    query_tiles = assign_tiles(probes, "blocks", "shards")
    posting_tiles = assign_tiles(index.postings, "shards", "blocks")
    return (
        query_tiles.groupBy(tile_keys)
        .cogroup(posting_tiles.groupBy(tile_keys))
        .applyInArrow(search_tile, HITS_SCHEMA)
    )
