"""Compute per-word values for a corpus and look them up for each text.

Joining every occurrence would shuffle the corpus several times over, with the most common words as hot keys. Instead,
the frequent words (the head) are broadcast up to a fixed byte limit, and only occurrences of the others are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab.llm.words import Words, bounded_batches

HEAD_BYTES = 24 * 2**20

# Below this count, joining a word's occurrences is cheaper than broadcasting the word to every executor.
_MIN_HEAD_COUNT = 3


def compute_word_counts(
    texts: DataFrame,
    tokenize: Callable[[pa.Array], Words],
    *subset_cols: str,
    word_type: str = "string",
) -> DataFrame:
    """Return each ``word`` in the ``text`` column with its ``count``, pre-aggregating per batch before the shuffle.

    Each boolean column in ``subset_cols`` adds a count column of the same name over the rows where it is true.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            words = tokenize(batch["text"])
            subset_codes = (
                words.codes[np.repeat(batch[name].to_numpy(False), words.lengths)]
                for name in subset_cols
            )
            counts = (
                np.bincount(codes, minlength=len(words.vocabulary))
                for codes in (words.codes, *subset_codes)
            )
            yield pa.record_batch([words.vocabulary, *counts], ["word", *count_cols])

    count_cols = ["count", *subset_cols]
    schema = ", ".join(
        [f"word {word_type}", *(f"{name} bigint" for name in count_cols)]
    )
    partial_counts = texts.select("text", *subset_cols).mapInArrow(count_words, schema)
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def broadcast_head(
    lexicon: DataFrame, value_bytes: Column, max_bytes: int
) -> Broadcast[pa.Table]:
    """Broadcast a materialized lexicon's most frequent words and their values, up to ``max_bytes`` of measured size."""
    frequent_words = lexicon.filter(F.col("count") >= _MIN_HEAD_COUNT)
    freq_bucket = F.floor(4 * F.log2("count"))
    bucket_sizes = frequent_words.groupBy(freq_bucket).agg(
        F.sum(F.octet_length("word") + value_bytes + 4)
    )
    buckets = sorted(bucket_sizes.collect(), reverse=True)
    head_buckets = [
        row[0]
        for row, total in zip(buckets, accumulate(row[1] for row in buckets))
        if total <= max_bytes
    ]
    head = (
        frequent_words.filter(freq_bucket.isin(head_buckets))
        .drop("count")
        .toArrow()
        .combine_chunks()
    )
    return lexicon.sparkSession.sparkContext.broadcast(head)


def lookup_head_rows(head: pa.Table, vocabulary: pa.Array) -> np.ndarray:
    """Return each vocabulary word's row index in ``head``, or -1. Hashes ``vocabulary``, as it is the smaller side."""
    vocab_indices = (
        pc.index_in(head["word"], value_set=vocabulary).fill_null(-1).to_numpy()
    )
    matched_rows = np.flatnonzero(vocab_indices >= 0)
    head_indices = np.full(len(vocabulary), -1)
    head_indices[vocab_indices[matched_rows]] = matched_rows
    return head_indices
