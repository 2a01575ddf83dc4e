"""Cluster near-duplicate documents with a Jaccard similarity join on word shingles.

Exact duplicates are first collapsed into one shingle set. Chosen Path hashing then generates candidates, and every link
is verified on the full sets. Overlapping dense buckets form a *dense group*. Jaccard distance is a metric, so the sets
within half the distance threshold of a group's center, its *core*, are all linked without pairwise comparison. The
other sets are compared with the group in tiles of bounded size. Each tile emits only a link count and one connected
node per set, so a group's pairs are never materialized as a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab.llm.chosen_path import (
    find_candidates,
    min_shared_tokens,
    to_sketch_matrix,
)
from crowdtab.llm.shingles import (
    shingle_sets,
    pairwise_jaccard,
    jaccard_similarity,
    minhash_sketch,
)
from crowdtab.llm.tables import broadcast_if_small, store
from crowdtab.llm.words import bounded_batches, text_or_empty
from crowdtab.operators.components import connected_components
from crowdtab.operators.groups import attach

# Fixed overhead, in shingles, added to each set's size. It also bounds the number of sets per block.
_SET_OVERHEAD = 500


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings.

    ``recall`` is the minimum probability of finding a pair at the threshold; more similar pairs are almost always found.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.99
    small_bucket: int = 16
    block_shingles: int = 500_000


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a near-duplicate cluster.

    Returns ``doc_id``, ``class_id``, ``n_links`` and ``class_size``. Two rows are linked if the Jaccard similarity of
    their lowercased shingles meets the threshold. ``n_links`` counts a row's matches, including exact duplicates. A
    cluster is a connected component of the links, identified by its minimum ID.

    Null or blank texts have no links, and a text shorter than one shingle matches only its exact duplicates. Long texts
    are compared in full. Repeated rows count as exact duplicates. ``class_id`` is null only if every ID in the cluster
    is null. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_clusters(docs, settings).select(
        "doc_id", "class_id", "n_links", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the full row with the minimum ``doc_id`` in each cluster found by :func:`cluster_near_duplicates`."""
    duplicates = _assign_clusters(docs, settings).filter(F.col("class_size") > 1)
    duplicate_nodes = store(
        duplicates.groupBy("node", "leader")
        .count()
        .filter("node != leader OR count > 1")
    )
    keyed_rows = docs.select(F.struct("*").alias("row"), _surrogate_key())
    deduplicated = keyed_rows.join(
        broadcast_if_small(duplicate_nodes.select("node")), "node", "left_anti"
    )
    repeated_leaders = duplicate_nodes.filter("node = leader").select("node")
    if not repeated_leaders.isEmpty():
        leader_rows = keyed_rows.join(
            broadcast_if_small(repeated_leaders), "node", "left_semi"
        )
        deduplicated = deduplicated.unionByName(leader_rows.dropDuplicates(["node"]))
    return deduplicated.select("row.*")


def _surrogate_key() -> Column:
    """Return a hash key for each row that is usable even when IDs are null or duplicated."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text").alias("node")


def _assign_clusters(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("bigint"), _surrogate_key(), text_or_empty()
    )
    sketches = store(_compute_sketches(texts, settings.width))
    set_aggs = (F.min(name).alias(name) for name in ("node", "size", "sketch"))
    distinct_sets = store(
        sketches.filter("size > 0")
        .groupBy("high", "low")
        .agg(*set_aggs, F.count("*").alias("copies"))
    )

    links = store(_find_links(texts, distinct_sets, settings))
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    link_counts = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    duplicate_sets = distinct_sets.join(link_counts, "node", "left").filter(
        "copies > 1 OR links > 0"
    )
    n_links = (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
    set_clusters = duplicate_sets.select(
        "high", "low", F.coalesce("component", "node").alias("class"), n_links
    )
    members = store(
        attach(sketches, set_clusters, ["high", "low"], "left").select(
            "doc_id", "node", "class", "n_links"
        )
    )

    leader = F.min(F.struct(F.isnull("doc_id"), "doc_id", "node"))
    clustered = members.filter(F.col("class").isNotNull())
    clusters = clustered.groupBy("class").agg(
        leader["doc_id"].alias("class_id"),
        leader["node"].alias("leader"),
        F.count("*").alias("class_size"),
    )
    singletons = members.filter(F.col("class").isNull()).withColumns(
        {
            "n_links": F.lit(0),
            "class_id": F.col("doc_id"),
            "leader": F.col("node"),
            "class_size": F.lit(1),
        }
    )
    return attach(clustered, clusters, ["class"]).unionByName(singletons)


def _compute_sketches(texts: DataFrame, width: int) -> DataFrame:
    """Compute each row's shingle count, MinHash sketch and 128-bit set fingerprint (``high`` and ``low``)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            sets = list(shingle_sets(batch["text"], width))
            high, low = (
                np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
                .reshape(-1, 2)
                .T
            )
            keys = {
                "doc_id": batch["doc_id"],
                "node": batch["node"],
                "high": high,
                "low": low,
            }
            sketches = [minhash_sketch(shingles).tobytes() for shingles in sets]
            yield pa.record_batch(
                keys | {"size": list(map(len, sets)), "sketch": sketches}
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, node bigint, high bigint, low bigint, size bigint, sketch binary",
    )


def _find_links(texts: DataFrame, sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return rows of a ``node``, a partial count of its linked documents (``links``) and a connected ``root``.

    Each candidate pair is counted exactly once: in a core, in a dense group's tile, or in the tile of its first set.
    """
    candidates = find_candidates(
        sets, settings.threshold, settings.recall, settings.small_bucket
    )
    labeled_sets = store(
        sets.drop("high", "low").join(
            connected_components(candidates.dense), "node", "left"
        )
    )
    dense_sets = labeled_sets.dropna()
    pair_tiles = store(
        _build_pair_tiles(candidates.pairs, labeled_sets, settings.threshold)
    )
    shingles = store(
        _compute_shingles(
            texts,
            dense_sets.select("node").union(pair_tiles.select("node")),
            settings.width,
        )
    )

    bucket_counts = candidates.dense.groupBy(F.col("a").alias("node")).agg(
        F.count("*").alias("visits")
    )
    members = store(
        _flag_core_members(
            dense_sets.join(bucket_counts, "node"), shingles, settings.threshold
        )
    )
    core_links, dense_tiles = _plan_dense_groups(members, settings.block_shingles)
    return core_links.union(
        _verify_tiles(
            dense_tiles.unionByName(pair_tiles).join(shingles, "node"),
            settings.threshold,
        )
    )


def _build_pair_tiles(
    pairs: DataFrame, labeled_sets: DataFrame, threshold: float
) -> DataFrame:
    """Build one tile per set with its higher-keyed candidates, excluding pairs within the same dense group."""
    for side in "ab":
        pairs = pairs.join(
            labeled_sets.toDF(
                *(
                    side if name == "node" else f"{side}_{name}"
                    for name in labeled_sets.columns
                )
            ),
            side,
        )
    sparse_pairs = pairs.filter(
        ~F.coalesce(F.col("a_component") == F.col("b_component"), F.lit(False))
    )
    unpivot_expr = (
        "stack(2, true, a, a_copies, false, b, b_copies) AS (on_left, node, copies)"
    )
    return (
        _prune_candidates(sparse_pairs, threshold)
        .selectExpr("array(a) AS tile", unpivot_expr)
        .distinct()
    )


def _prune_candidates(pairs: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs whose size ratio and sketch overlap indicate that they could meet the threshold."""
    min_matches = min_shared_tokens(threshold)

    def filter_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            n_matches = (
                to_sketch_matrix(batch["a_sketch"])
                == to_sketch_matrix(batch["b_sketch"])
            ).sum(axis=1)
            yield batch.select(["a", "b", "a_copies", "b_copies"]).filter(
                n_matches >= min_matches
            )

    size_filtered = pairs.filter(
        F.least("a_size", "b_size") / F.greatest("a_size", "b_size") >= threshold
    )
    return size_filtered.mapInArrow(
        filter_by_sketch, "a bigint, b bigint, a_copies bigint, b_copies bigint"
    )


def _compute_shingles(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Compute the full shingle sets for the given nodes, skipping all other texts."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            sets = [
                shingles.tobytes() for shingles in shingle_sets(batch["text"], width)
            ]
            yield pa.record_batch({"node": batch["node"], "shingles": sets})

    selected = texts.join(broadcast_if_small(nodes), "node", "left_semi")
    return (
        selected.select("node", "text")
        .mapInArrow(shingle_batches, "node bigint, shingles binary")
        .dropDuplicates(["node"])
    )


def _flag_core_members(
    dense_sets: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Add an ``in_core`` flag to each dense group member. ``centre`` is the member found in the most dense buckets."""

    def flag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "shingles"):
            pairs = zip(_decode_sets(batch["shingles"]), _decode_sets(batch["central"]))
            in_core = pa.array(
                [jaccard_similarity(*pair) >= (1 + threshold) / 2 for pair in pairs]
            )
            yield batch.drop_columns(["shingles", "central"]).append_column(
                "in_core", in_core
            )

    centers = dense_sets.groupBy("component").agg(
        F.max(F.struct("visits", "node"))["node"].alias("centre")
    )
    members = dense_sets.select("node", "component", "copies", "size").join(
        shingles, "node"
    )
    with_centers = attach(
        members,
        centers.join(shingles.toDF("centre", "central"), "centre"),
        ["component"],
    )
    return with_centers.mapInArrow(
        flag_batches,
        f"{with_centers.drop('shingles', 'central').schema.toDDL()}, in_core boolean",
    )


def _plan_dense_groups(
    members: DataFrame, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the links within cores, and tiles pairing each non-core block with every block in its dense group."""
    in_core = F.col("in_core")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("size") + _SET_OVERHEAD).otherwise(0))
            / block_shingles
        )

    group_totals = members.groupBy("component").agg(
        count_blocks(~in_core).alias("rim"),
        count_blocks(in_core).alias("core"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
    )
    with_totals = attach(members, group_totals, ["component"])
    block_id = F.when(in_core, F.col("rim") + F.pmod("node", "core")).otherwise(
        F.pmod("node", "rim")
    )
    paired_blocks = F.sequence(
        F.lit(0), F.col("rim") + F.when(in_core, 0).otherwise(F.col("core")) - 1
    )
    replicated = with_totals.filter(F.col("rim") > 0).select(
        "*", block_id.alias("own"), F.explode(paired_blocks).alias("other")
    )
    tile_key = F.array("component", F.least("own", "other"), F.greatest("own", "other"))
    return (
        with_totals.filter(in_core).selectExpr(
            "node", "centre AS root", "core_copies - copies AS links"
        ),
        replicated.select(
            tile_key.alias("tile"),
            (F.col("own") <= F.col("other")).alias("on_left"),
            "node",
            "copies",
        ),
    )


def _decode_sets(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(buffer, np.uint64) for buffer in column.to_pylist()]


def _verify_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Compare each tile's left sets with its right sets, or with each other if the right side is empty."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes, copies, on_left = (
            tile[name].to_numpy() for name in ("node", "copies", "on_left")
        )
        sets = _decode_sets(tile["shingles"])
        left = np.flatnonzero(on_left)
        right = left if on_left.all() else np.flatnonzero(~on_left)
        is_linked = (
            pairwise_jaccard([sets[i] for i in left], [sets[i] for i in right])
            >= threshold
        )
        rows, columns = np.nonzero(
            np.triu(is_linked, 1) if right is left else is_linked
        )
        edges = np.stack([left[rows], right[columns]])
        link_counts = np.bincount(
            edges.ravel(), copies[edges[::-1]].ravel(), len(nodes)
        ).astype(np.int64)
        return pa.table(
            {
                "node": nodes,
                "root": nodes[_find_component_roots(edges, len(nodes))],
                "links": link_counts,
            }
        ).filter(link_counts > 0)

    return tiles.groupBy("tile").applyInArrow(
        verify_tile, "node bigint, root bigint, links bigint"
    )


def _find_component_roots(edges: np.ndarray, n_vertices: int) -> np.ndarray:
    """Return the minimum vertex in each vertex's connected component. ``edges`` has shape ``(2, n_edges)``."""
    roots = np.arange(n_vertices)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots
