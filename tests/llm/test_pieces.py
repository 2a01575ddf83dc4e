"""Tests for encoding and decoding against the SentencePiece reference implementation."""

import random
from collections import Counter

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from crowdtab.llm import pieces
from crowdtab.llm.piece_model import PieceModel
from crowdtab.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    prose,
    table,
)
from tests.support.compare import rows_of


@pytest.fixture
def proto():
    return sentencepiece_model_pb2.ModelProto.FromString(
        vocabulary_path("piece_bpe_32k.model").read_bytes()
    )


@pytest.mark.parametrize("kind", ["BPE", "UNIGRAM"])
def test_token_ids_match_sentencepiece(spark, tmp_path, proto, kind):
    proto.trainer_spec.model_type = kind
    if kind == "UNIGRAM":
        # Use synthetic scores that sum exactly in single precision.
        for piece_id, piece in enumerate(proto.pieces):
            piece.score = -1 - piece_id % 7
    (tmp_path / "model").write_bytes(proto.SerializeToString())
    processor = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "model"))

    rng = random.Random(0)
    piece_texts = [piece.piece.replace("▁", " ") for piece in proto.pieces[259:]]
    texts = [
        "".join(rng.choices(piece_texts[: 100 * i], k=60)) for i in range(1, 320, 4)
    ]
    texts += [
        "".join(rng.choices(alphabet, k=400))
        for alphabet in ("ab", "  x", "-=*", "ens t", ".\n ")
    ]
    texts += [
        f"x{character * count}y"
        for character in " -a."
        for count in (2, 3, 15, 16, 17, 33, 50, 300)
    ]
    rows = make_document_rows(
        [
            prose(0),
            prose(1, 50_000),
            "<s> </s><unk><0x41>",
            "a▁b",
            *EDGE_CASE_TEXTS,
            *texts,
        ]
    )
    result = rows_of(
        pieces.encode(
            table(spark, rows, DOCUMENTS_SCHEMA), tmp_path / "model", head_bytes=3000
        )
    )

    expected = [
        (doc_id, tuple(processor.encode(text or "")), text != "a▁b")
        for doc_id, text, *_ in rows
    ]
    assert Counter(
        (row["doc_id"], tuple(row["ids"]), row["round_trip"]) for row in result
    ) == Counter(expected)
    assert all(row["n_tokens"] == len(row["ids"]) for row in result)


def test_decode_matches_sentencepiece_and_returns_null_for_invalid_ids(spark):
    model_path = vocabulary_path("piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    valid_sequences = [
        *processor.encode(EDGE_CASE_TEXTS[1:]),
        [1, *processor.encode("framed"), 2],
        [258],
    ]
    sequences = [*valid_sequences, None, [5, None], [32_000], [-1]]
    decoded = rows_of(
        pieces.decode(
            table(spark, list(enumerate(sequences)), "doc_id bigint, ids array<int>"),
            model_path,
        )
    )
    assert [row["text"] for row in decoded] == [
        *map(processor.decode, valid_sequences),
        None,
        None,
        None,
        None,
    ]


def test_rejects_lossy_model(proto):
    proto.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="lossless"):
        PieceModel(proto.SerializeToString())


@pytest.mark.parametrize("rows", [[], [(0, None, None, None)]])
def test_empty_table_or_null_text_yields_no_tokens(spark, rows):
    result = rows_of(
        pieces.encode(
            table(spark, rows, DOCUMENTS_SCHEMA), vocabulary_path("piece_bpe_32k.model")
        )
    )
    assert [row["ids"] for row in result] == [[]] * len(rows)
