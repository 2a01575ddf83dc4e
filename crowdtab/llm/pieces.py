"""SentencePiece encoding and decoding of documents.

Each distinct word in the corpus is encoded once, using the lattice. Frequent words are looked up in a broadcast table.
Rare words are resolved with a join, which shuffles the texts once in compressed form.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtab.llm.lexicon import (
    HEAD_BYTES,
    broadcast_head,
    lookup_head_rows,
    compute_word_counts,
)
from crowdtab.llm.piece_lattice import encode_words
from crowdtab.llm.piece_model import PieceModel
from crowdtab.llm.tables import limit_arrow_batch_size, store
from crowdtab.llm.words import SMALL_BATCH_BYTES, Words, bounded_batches, text_or_empty

_IDS = pa.list_(pa.int32())


def encode(
    docs: DataFrame,
    model_path: str | Path,
    max_word_length: int = 128,
    head_bytes: int = HEAD_BYTES,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip`` per row.

    ``round_trip`` is true if the ids decode to the original text, which holds unless it contains the space marker
    U+2581. The Viterbi pass is quadratic in word length, so words longer than ``max_word_length`` characters fall back
    to the SentencePiece library.

    Null or empty text yields no ids. Long texts are not truncated. Duplicate rows and null ids are preserved. Ties
    between paths go to the longer last piece. Other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    model = PieceModel(Path(model_path).read_bytes())
    sc = docs.sparkSession.sparkContext
    surface_tables = model.spelling
    model_proto_bc = sc.broadcast(model.content_without_prefix)
    hash_cols = F.xxhash64("doc_id").alias("of_id"), F.xxhash64("text").alias("of_text")
    texts = docs.select(*hash_cols, F.col("doc_id").cast("bigint"), text_or_empty())
    vocabulary = store(
        compute_word_counts(texts, surface_tables.words).filter(
            F.length("word") <= max_word_length
        )
    )
    lexicon = store(encode_words(vocabulary, model))
    head_bc = broadcast_head(lexicon, 4 * F.size("ids") + 4, head_bytes)

    def lookup_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's row index in the broadcast table and a mask of the rare words that need the join."""
        head_rows = lookup_head_rows(head_bc.value, words.vocabulary)
        return head_rows, (head_rows < 0) & (
            pc.utf8_length(words.vocabulary).to_numpy() <= max_word_length
        )

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            words = surface_tables.words(batch["text"])
            yield batch.select(["of_id", "of_text"]).append_column(
                "rare", words.keeping(lookup_words(words)[1]).as_lists()
            )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in bounded_batches(batches):
            compressed = map(
                compressor.compress, batch["text"].cast(pa.binary()).to_numpy(False)
            )
            yield batch.drop_columns("text").append_column(
                "packed", pa.array(compressed, pa.binary())
            )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in bounded_batches(batches, "packed", SMALL_BATCH_BYTES):
            decompressed = pa.array(
                map(decompressor.decompress, batch["packed"].to_numpy(False)),
                pa.binary(),
            )
            yield batch.append_column("text", decompressed.view(pa.string()))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto_bc.value
        )
        for batch in bounded_batches(decompress(batches), max_bytes=SMALL_BATCH_BYTES):
            words = surface_tables.words(batch["text"])
            head_rows, is_rare = lookup_words(words)
            frequent = np.flatnonzero(head_rows >= 0)
            oversized = np.flatnonzero((head_rows < 0) & ~is_rare)
            frequent_ids = (
                head_bc.value["ids"].take(head_rows[frequent]).combine_chunks()
            )
            oversized_ids = pa.array(
                map(processor.encode, words.vocabulary.take(oversized).to_pylist()),
                _IDS,
            )
            encodings = pa.concat_arrays(
                [
                    part.cast(_IDS)
                    for part in (frequent_ids, oversized_ids, batch["rare"].flatten())
                ]
            )

            # ``encodings`` has one entry per distinct frequent or oversized word, then one per rare word occurrence.
            entries = np.full(len(head_rows), -1)
            non_rare = np.append(frequent, oversized)
            entries[non_rare] = np.arange(len(non_rare))
            codes = entries[words.codes]
            codes[codes < 0] = np.arange(len(non_rare), len(encodings))
            ids = words._replace(codes=codes).expanded(encodings)
            n_tokens = ids.value_lengths().cast(pa.int64())
            round_trip = pc.equal(surface_tables.decode(ids), batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_tokens": n_tokens,
                "round_trip": round_trip,
            }
            yield pa.record_batch(columns)

    join_keys = ["of_id", "of_text"]
    rare_words_df = texts.mapInArrow(
        extract_rare_words, "of_id bigint, of_text bigint, rare array<string>"
    ).dropDuplicates(join_keys)
    joined_df = rare_words_df.select(
        *join_keys, F.posexplode("rare").alias("place", "word")
    ).join(lexicon, "word")
    rare_ids_df = store(
        joined_df.groupBy(join_keys).agg(
            F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"].alias("rare")
        )
    )
    compressed_df = texts.mapInArrow(
        compress, "of_id bigint, of_text bigint, doc_id bigint, packed binary"
    )
    output_schema = "doc_id bigint, ids array<int>, n_tokens bigint, round_trip boolean"
    return (
        compressed_df.join(rare_ids_df, join_keys, "left")
        .drop(*join_keys)
        .mapInArrow(encode_batches, output_schema)
    )


def decode(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row of ``encoded`` (``doc_id``, ``ids``) to ``doc_id`` and ``text``, without a shuffle.

    Control ids and empty lists decode to the empty string. A list that is null, or contains a null or out-of-range id,
    decodes to null. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    surface_tables = PieceModel(Path(model_path).read_bytes()).spelling

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": surface_tables.decode(batch["ids"])}
            )

    is_valid = F.forall(
        "ids", lambda token_id: token_id.between(0, len(surface_tables.surfaces) - 1)
    )
    input_df = encoded.select(
        F.col("doc_id").cast("bigint"), F.when(is_valid, F.col("ids")).alias("ids")
    )
    return input_df.mapInArrow(decode_batches, "doc_id bigint, text string")
