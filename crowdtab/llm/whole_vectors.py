"""The nearest labelled examples of each text under exact TF-IDF cosine over all terms.

A text shares common terms with most examples of its language, so all its products with those are worked out. Tasks
pack the examples into the shards of a compressed index, which is broadcast, and each text is split and searched where
it lies. Examples that are too many for one index take several passes, and the best of all passes are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab.llm.example_index import ExampleIndex, packed, pack_shard, unpacked
from crowdtab.llm.lexicon import HEAD_BYTES, broadcast_head, lookup_head_rows
from crowdtab.llm.tables import store
from crowdtab.llm.words import (
    SMALL_BATCH_BYTES,
    Words,
    bounded_batches,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
)

TermSplitter = Callable[[pa.Array], tuple[Words, np.ndarray]]

FREQUENCIES = "word array<bigint>, holders array<int>"

_SHARD_BITS = 4
_ABOUT = ["doc_id", "examples", "toxic"]
_FOUND = "array<struct<product float, own boolean, doc_id bigint, examples bigint, toxic bigint>>"


@dataclass
class _BroadcastExamples:
    """What is broadcast for one pass. A worker unpacks the index once, for all its tasks."""

    known: pa.Table
    shards: list[bytes]

    @cached_property
    def index(self) -> ExampleIndex:
        return ExampleIndex(self.shards)


def batch_document_frequencies(terms: Words) -> dict[str, pa.ListArray]:
    """``FREQUENCIES`` for a batch, given each text's distinct terms. The first row holds those of the whole batch."""
    offsets = np.minimum(np.arange(len(terms.offsets)), 1) * len(terms.vocabulary)
    holders = np.bincount(terms.codes, minlength=len(terms.vocabulary)).astype(np.int32)
    return {
        "word": to_list_array(_hash_terms(terms).vocabulary, offsets),
        "holders": to_list_array(holders, offsets),
    }


def find_nearest_examples(
    corpus: DataFrame,
    texts: DataFrame,
    examples: DataFrame,
    split: TermSplitter,
    k: int,
    shard_postings: int,
) -> DataFrame:
    """Per distinct text of ``texts`` (``text_hash``, ``text``): the ``k`` examples ``found``, nearest first.

    ``examples`` (``text_hash``, ``doc_id``, ``examples``, ``toxic``) are a bounded number of those texts. Each comes
    with its ``cosine`` and whether it is the text's ``own``. ``corpus`` has a row for each of all texts, with the
    columns of :func:`frequencies_in`.
    """

    def hashed(batch: pa.Array) -> tuple[Words, np.ndarray]:
        terms, counts = split(batch)
        return _hash_terms(terms), counts

    idf = 1 + F.log((1 + corpus.count()) / (1 + F.col("count")))
    partial = corpus.select(F.inline(F.arrays_zip("word", "holders")))
    lexicon = store(
        partial.groupBy("word")
        .agg(F.sum("holders").alias("count"))
        .withColumn("idf", idf)
    )
    known = examples.toArrow().sort_by(
        [("doc_id", "ascending"), ("text_hash", "ascending")]
    )
    labelled = texts.join(
        F.broadcast(examples.select("text_hash")), "text_hash", "left_semi"
    )
    postings = store(_build_postings(labelled, known["text_hash"].to_numpy(), hashed))
    passes = 1 + (postings.agg(F.sum("size")).first()[0] or 0) // (
        shard_postings << _SHARD_BITS
    )

    context = texts.sparkSession.sparkContext
    head = broadcast_head(lexicon, F.lit(8), HEAD_BYTES)
    searches = []
    for turn in range(passes):
        chosen = known.take(np.arange(turn, len(known), passes))
        shared = context.broadcast(
            _BroadcastExamples(
                chosen, _build_index_shards(postings, lexicon, turn, passes, chosen)
            )
        )
        searches.append(
            _with_cosines(store(_search(texts, shared, head, hashed, k)), lexicon)
        )
        shared.destroy()
    head.destroy()
    nearest = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k)
    return (
        reduce(lambda a, b: a.union(b), searches)
        .groupBy("text_hash")
        .agg(nearest.alias("found"))
    )


def _hash_terms(terms: Words) -> Words:
    return terms._replace(
        vocabulary=pa.array(hash_strings(terms.vocabulary).view(np.int64))
    )


def _build_postings(
    labelled: DataFrame, text_hashes: np.ndarray, split: TermSplitter
) -> DataFrame:
    """Per batch and ``shard``, a range of hashes: its ``words``, and their packed ``postings``, ``size`` many."""

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_hash = np.argsort(text_hashes).astype(np.int32)
        for batch in bounded_batches(batches):
            terms, counts = split(batch["text"])
            words, ranks = np.unique(terms.vocabulary.to_numpy(), return_inverse=True)
            order = np.argsort(ranks[terms.codes])
            holders = np.bincount(ranks[terms.codes], minlength=len(words))
            entries = by_hash[
                np.searchsorted(
                    text_hashes, batch["text_hash"].to_numpy(), sorter=by_hash
                )
            ]
            entries = entries[terms.owners[order]]
            counts = counts[order]
            offsets = lengths_to_offsets(holders)
            shards, firsts = np.unique(words >> 64 - _SHARD_BITS, return_index=True)
            for shard, (first, stop) in zip(shards, pairwise([*firsts, len(words)])):
                at = slice(offsets[first], offsets[stop])
                content = packed(
                    holders[first:stop].astype(np.int32), entries[at], counts[at]
                )
                row = {
                    "shard": shard,
                    "words": words[first:stop],
                    "postings": content,
                    "size": len(entries[at]),
                }
                yield pa.record_batch({name: [value] for name, value in row.items()})

    return labelled.mapInArrow(
        invert, "shard bigint, words array<bigint>, postings binary, size bigint"
    )


def _build_index_shards(
    postings: DataFrame, lexicon: DataFrame, turn: int, passes: int, chosen: pa.Table
) -> list[bytes]:
    """The index of the ``chosen`` examples: every ``passes``-th one, from number ``turn`` on."""
    n_entries = len(chosen)

    def build(batches: pa.Table, weighed: pa.Table) -> pa.Table:
        weighed, parts = weighed.sort_by("word"), []
        words = weighed["word"].to_numpy()
        for of_batch, content in zip(batches["words"], batches["postings"]):
            holders, entries, counts = unpacked(content.as_py())
            codes = np.searchsorted(words, of_batch.values.to_numpy()).repeat(holders)
            wanted = entries % passes == turn
            parts.append((codes[wanted], entries[wanted] // passes, counts[wanted]))
        codes, entries, counts = map(np.concatenate, zip(*parts))
        index = pack_shard(
            words, weighed["idf"].to_numpy(), codes, entries, counts, n_entries
        )
        return pa.table({"shard": batches["shard"][:1], "index": [index]})[
            : min(len(codes), 1)
        ]

    held = postings.select(F.explode("words").alias("word"))
    weighed = lexicon.join(held, "word", "left_semi").select(
        F.shiftright("word", 64 - _SHARD_BITS).alias("shard"), "word", "idf"
    )
    # The rows are few and small for the work that they take, so their partitions must not be merged.
    batches, weighed = (
        rows.repartition(4 << _SHARD_BITS, "shard").groupBy("shard")
        for rows in (postings, weighed)
    )
    built = store(
        batches.cogroup(weighed).applyInArrow(build, "shard bigint, index binary")
    )
    return [bytes(row["index"]) for row in sorted(built.toLocalIterator())]


def _search(
    texts: DataFrame, shared: Broadcast, head: Broadcast, split: TermSplitter, k: int
) -> DataFrame:
    """Per ``row``: the examples ``found``, the ``square`` of its norm over frequent terms, and its other terms."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = shared.value
        for batch in bounded_batches(batches, max_bytes=SMALL_BATCH_BYTES):
            terms, counts = split(batch["text"])
            weights = 1 + np.log(counts)
            rows = lookup_head_rows(head.value, terms.vocabulary)
            idf = np.append(head.value["idf"].to_numpy(), 0)[rows][terms.codes]
            rare = terms.keeping(rows < 0)
            measured = {
                "text_hash": batch["text_hash"],
                "square": segment_sums((weights * idf) ** 2, terms.offsets),
            }
            rest = {
                "word": rare.as_lists(),
                "weight": to_list_array(weights[idf == 0], rare.offsets),
            }

            nearest = [(np.zeros(0, np.int64), np.zeros(0, np.float32))] * len(batch)
            if examples.shards:
                nearest = examples.index.nearest(terms, weights, k)
            sizes, (entries, products) = [len(of) for of, _ in nearest], map(
                np.concatenate, zip(*nearest)
            )
            hashes, *about = (
                examples.known[name].to_numpy()[entries]
                for name in ("text_hash", *_ABOUT)
            )
            own = hashes == batch["text_hash"].to_numpy().repeat(sizes)
            found = pa.StructArray.from_arrays(
                [products, own, *about], ["product", "own", *_ABOUT]
            )
            yield pa.record_batch(
                measured
                | rest
                | {"found": to_list_array(found, lengths_to_offsets(sizes))}
            )

    schema = f"text_hash bigint, square double, word array<bigint>, weight array<double>, found {_FOUND}"
    searched = texts.select("text_hash", "text").mapInArrow(search, schema)
    return searched.withColumn("row", F.monotonically_increasing_id())


def _with_cosines(searched: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per text. Its rare terms are joined to complete its norm, which turns products into cosines."""
    joined = searched.select("row", F.inline(F.arrays_zip("word", "weight"))).join(
        lexicon, "word"
    )
    others = joined.groupBy("row").agg(
        F.sum((F.col("weight") * F.col("idf")) ** 2).alias("rest")
    )

    def neighbour(found: Column) -> Column:
        cosine = F.least(
            found["product"] / F.sqrt(F.col("square") + F.zeroifnull("rest")),
            F.lit(1.0),
        )
        about = (found[name].alias(name) for name in _ABOUT)
        return F.struct(
            (-cosine).alias("order"),
            *about,
            cosine.alias("cosine"),
            found["own"].alias("own"),
        )

    rows = searched.join(others, "row", "left").select(
        "text_hash", F.transform("found", neighbour).alias("found")
    )
    return rows.dropDuplicates(["text_hash"])
