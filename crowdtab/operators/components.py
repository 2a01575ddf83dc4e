"""Connected components of a graph, by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtab.scratch import materialize, materialize_with_metrics

# Number of Arrow batches a task contracts at once: a million edges with Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(
    edges: DataFrame, max_single_task_edges: int = 200_000
) -> DataFrame:
    """Return the ``component`` of each ``node`` that ``edges`` (bigint columns ``a`` and ``b``) links to another.

    A component's ID is one of its node IDs. In each pass, every task finds the components of its local edges, and
    each node is merged into the lowest-hash node that any task connected it to. This shrinks the graph by at least a
    constant factor regardless of topology, so even a long chain takes few passes, each cheaper than the last. Once
    at most ``max_single_task_edges`` edges remain, a single task processes them to avoid many small final passes.
    """
    mappings = []
    edges, metrics = materialize_with_metrics(
        _canonicalize_edges(edges), edges=F.count("*")
    )
    while metrics.edges > max_single_task_edges:
        seed = len(mappings)
        root = F.min_by("target", F.xxhash64("target", F.lit(seed))).alias("component")
        mappings.append(
            materialize(
                _find_contraction_targets(edges, seed, _BATCHES_PER_CHUNK)
                .groupBy("node")
                .agg(root)
            )
        )
        for col in ("a", "b"):
            edges = (
                edges.join(mappings[-1].toDF(col, "target"), col)
                .drop(col)
                .withColumnRenamed("target", col)
            )
        edges, metrics = materialize_with_metrics(
            _canonicalize_edges(edges), edges=F.count("*")
        )

    labels = (
        materialize(_find_contraction_targets(edges.coalesce(1), len(mappings), None))
        if metrics.edges
        else edges
    )
    labels = labels.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_contraction_targets(
    edges: DataFrame, seed: int, batches_per_chunk: int | None
) -> DataFrame:
    """Map each ``node`` to the lowest-hash node (``target``) of its component within each chunk of edges."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            a, b, hash_a, hash_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            nodes, first_index, endpoints = np.unique(
                np.concatenate([a, b]), return_index=True, return_inverse=True
            )
            hash_order = np.argsort(np.concatenate([hash_a, hash_b])[first_index])
            nodes = nodes[hash_order]
            endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)

            roots = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                endpoints = roots[endpoints]
            yield pa.record_batch({"node": nodes, "target": nodes[roots]})

    hashed = edges.select(
        "a", "b", *(F.xxhash64(col, F.lit(seed)).alias(f"hash_{col}") for col in "ab")
    )
    return hashed.mapInArrow(contract, "node bigint, target bigint")
