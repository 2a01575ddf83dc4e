"""Candidate generation for a Chosen Path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each bucket samples ``1 / threshold`` sketch positions on average and splits its sets by their token at each, so a
pair at the threshold is expected to share one child bucket while less similar pairs are quickly separated. Small
buckets are compared pairwise. Buckets that splitting does not shrink enough are dense, and are passed on unsplit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtab.llm.shingles import SKETCH_TOKENS
from crowdtab.llm.tables import store
from crowdtab.llm.words import scrambled, utf8_bytes
from crowdtab.operators.groups import attach

# Computing bucket sizes requires a shuffle, so it is done only once every few splits.
_SPLITS_PER_LEVEL, _LEVELS = 4, 3
_MAX_RUNS = 1000


class Candidates(NamedTuple):
    """``pairs`` (``a`` < ``b``) share a small bucket. ``dense`` links each ``a`` in a dense bucket to its min node ``b``."""

    pairs: DataFrame
    dense: DataFrame


def min_shared_tokens(threshold: float) -> int:
    """Return the expected number of sketch tokens shared by a pair at the threshold, minus five standard deviations."""
    return math.floor(
        SKETCH_TOKENS * threshold
        - 5 * math.sqrt(SKETCH_TOKENS * threshold * (1 - threshold))
    )


def compute_required_runs(threshold: float, recall: float) -> int:
    """Return the number of runs needed to find a pair at the threshold with probability ``recall``, even at full depth.

    A pair's shared paths form a branching process, whose extinction probability is computed per shared token count.
    """
    shared_counts = np.arange(SKETCH_TOKENS + 1)
    binomial_coeffs = np.array(
        [math.comb(SKETCH_TOKENS, count) for count in range(SKETCH_TOKENS + 1)],
        np.float64,
    )
    probabilities = (
        binomial_coeffs
        * threshold**shared_counts
        * (1 - threshold) ** (SKETCH_TOKENS - shared_counts)
    )
    probabilities *= shared_counts >= min_shared_tokens(threshold)
    extra_child_prob, n_children = math.modf(1 / threshold)
    extinction_prob = np.zeros(len(shared_counts))
    for _ in range(_SPLITS_PER_LEVEL * _LEVELS):
        miss_prob = 1 - shared_counts / SKETCH_TOKENS * (1 - extinction_prob)
        extinction_prob = miss_prob**n_children * (
            1 - extra_child_prob + extra_child_prob * miss_prob
        )
    for n_runs in range(1, _MAX_RUNS):
        if probabilities @ (1 - extinction_prob**n_runs) >= recall:
            return n_runs
    raise ValueError(f"a recall of {recall} is out of reach")


def to_sketch_matrix(sketches: pa.BinaryArray) -> np.ndarray:
    return utf8_bytes(sketches)[0].view(np.uint16).reshape(-1, SKETCH_TOKENS)


def find_candidates(
    sets_df: DataFrame, threshold: float, recall: float, small_bucket_size: int
) -> Candidates:
    """Find candidates in ``sets_df`` (``node``, ``sketch``). All runs needed for ``recall`` share the same shuffles."""
    root_paths = F.sequence(
        F.lit(1).cast("bigint"), F.lit(compute_required_runs(threshold, recall))
    )
    unbounded_sizes = F.transform(root_paths, lambda _: F.lit(2**62))
    frontier_df = sets_df.select(
        "node", "sketch", root_paths.alias("paths"), unbounded_sizes.alias("sizes")
    )
    paths_per_level = threshold**-_SPLITS_PER_LEVEL
    level_dfs = []
    for level in range(1, _LEVELS + 1):
        members_df = _extend_paths(frontier_df, threshold)
        buckets_df = members_df.groupBy("path").agg(
            F.count("*").alias("size"), F.min("node").alias("least")
        )
        has_shrunk = F.col("size") * paths_per_level < F.col("parent_size")
        should_split = (
            (F.col("size") > small_bucket_size) & has_shrunk & F.lit(level < _LEVELS)
        )
        non_singleton_df = attach(
            members_df, buckets_df.filter(F.col("size") > 1), ["path"]
        )
        level_dfs.append(store(non_singleton_df.withColumn("going_on", should_split)))
        pending_df = level_dfs[-1].filter("going_on")
        if pending_df.isEmpty():
            break
        node_paths_df = pending_df.groupBy("node").agg(
            F.collect_list(F.struct("path", "size")).alias("places")
        )
        frontier_df = node_paths_df.join(sets_df, "node").selectExpr(
            "node", "sketch", "places.path paths", "places.size sizes"
        )

    finished_df = reduce(DataFrame.unionByName, level_dfs).filter(~F.col("going_on"))
    small_buckets = finished_df.filter(F.col("size") <= small_bucket_size).groupBy(
        "path"
    )
    groups_df = (
        small_buckets.agg(F.array_sort(F.collect_set("node")).alias("nodes"))
        .select("nodes")
        .distinct()
    )
    exploded_df = groups_df.select("nodes", F.posexplode("nodes").alias("place", "a"))
    pairs_df = exploded_df.select(
        "a",
        F.explode(F.slice("nodes", F.col("place") + 2, small_bucket_size)).alias("b"),
    ).distinct()
    return Candidates(
        pairs_df,
        finished_df.filter(F.col("size") > small_bucket_size).selectExpr(
            "node AS a", "least AS b"
        ),
    )


def _extend_paths(frontier_df: DataFrame, threshold: float) -> DataFrame:
    """Extend each set's paths. A bucket's sampled positions depend only on its path, so no shuffle is needed."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            tokens = to_sketch_matrix(batch["sketch"])
            row_indices = batch["paths"].value_parent_indices().to_numpy()
            paths = scrambled(batch["paths"].flatten().to_numpy().view(np.uint64))
            source_indices = np.arange(len(paths))
            for _ in range(_SPLITS_PER_LEVEL):
                n_children = (1 / threshold + (paths >> 40) / 2**24).astype(np.int64)
                parent_indices, child_indices = np.nonzero(
                    n_children[:, None] > np.arange(n_children.max())
                )
                child_hashes = scrambled(
                    paths[parent_indices] + child_indices.astype(np.uint64)
                )
                source_indices = source_indices[parent_indices]
                paths = scrambled(
                    child_hashes
                    + tokens[row_indices[source_indices], child_hashes % SKETCH_TOKENS]
                )
            yield pa.record_batch(
                {
                    "path": paths.view(np.int64),
                    "node": batch["node"].take(row_indices[source_indices]),
                    "parent_size": batch["sizes"].flatten().take(source_indices),
                }
            )

    return frontier_df.mapInArrow(
        extend, "path bigint, node bigint, parent_size bigint"
    )
