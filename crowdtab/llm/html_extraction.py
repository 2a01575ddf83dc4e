"""Extract the main text of web pages using per-host consensus DOM paths.

Scoring a page in isolation is unreliable: its article may be shorter than a sidebar. Pages on a host share templates,
so each votes for the tag-and-class path of its best container, and all are then extracted using the top-voted paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtab.llm.html_page import Page
from crowdtab.llm.tables import limit_arrow_batch_size, join_lookup, store
from crowdtab.llm.words import bounded_batches, text_or_empty

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
)


def find_host_consensus_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Return up to ``1 / min_share`` consensus ``paths`` per ``host``, ordered by votes descending, then by path."""

    def find_best_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "html"):
            paths = [Page(html).best_path() for html in batch["html"].to_pylist()]
            yield pa.record_batch(
                {"host": batch["host"], "path": pa.array(paths, pa.string())}
            )

    pages_with_host = (
        _with_host(pages).filter(F.col("host") != "").select("host", "html")
    )
    best_paths = pages_with_host.mapInArrow(
        find_best_paths, "host string, path string"
    ).filter(F.col("path").isNotNull())
    vote_counts = store(
        best_paths.groupBy("host", "path").agg(F.count("*").alias("votes"))
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    candidates = vote_counts.filter(F.col("votes") >= min_votes).join(
        host_totals, "host"
    )
    consensus_paths = candidates.filter(F.col("votes") >= min_share * F.col("turnout"))
    ranked_paths = F.array_sort(
        F.collect_list(F.struct((-F.col("votes")).alias("rank"), "path"))
    )
    return consensus_paths.groupBy("host").agg(ranked_paths["path"].alias("paths"))


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Extract the main text from each row's ``html``.

    Returns ``page_id``, ``url``, ``text``, ``n_chars``, ``path`` and ``by_consensus``. The text is the article and its
    headline, one block per line, excluding menus, sidebars, notices, ads, forms and comments. A page with no host, or
    matching none of its host's paths, falls back to its own highest-scoring container (the first one on ties).

    Null or empty HTML yields empty text and a null path. Pages are parsed in full regardless of length or depth.
    Duplicate rows each vote and are all returned. Other columns are ignored, and empty input returns no rows.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "html"):
            rows = zip(batch["html"].to_pylist(), batch["paths"].to_pylist())
            texts, paths = zip(
                *(Page(html).extract(host_paths or ()) for html, host_paths in rows)
            )
            batch = batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )
            yield batch.append_column("path", pa.array(paths, pa.string()))

    limit_arrow_batch_size(pages.sparkSession)
    consensus_paths = store(find_host_consensus_paths(pages, min_votes, min_share))
    pages_with_paths = join_lookup(_with_host(pages), consensus_paths, "host").drop(
        "host"
    )
    schema = pages_with_paths.drop("html").schema.toDDL() + ", text string, path string"
    return pages_with_paths.mapInArrow(extract_batches, schema).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "path",
        F.coalesce(F.array_contains("paths", F.col("path")), F.lit(False)).alias(
            "by_consensus"
        ),
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1)
    return pages.select("page_id", "url", host.alias("host"), text_or_empty("html"))
