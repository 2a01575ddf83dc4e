"""Tests for quality metrics against plain Python and the reference tokenizers. All junk text is synthetic."""

import math
import random
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from crowdtab.llm.quality import evaluate_quality
from crowdtab.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    prose,
    table,
    split_words,
)
from tests.support.compare import assert_same_rows, rows_of


def make_random_text(alphabet, seed, num_words=100):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def get_vocabulary_paths():
    return {
        "piece": vocabulary_path("piece_bpe_32k.model"),
        "byte": vocabulary_path("byte_bpe_50k.tiktoken"),
    }


JUNK_TEXTS = [
    make_random_text("qzxjkv0123456789", 0),
    prose(0, 100) + " ꙮꙮꙮ" * 10,
    prose(1).replace(" ", "%$# "),
]
REPETITIVE_TEXTS = [
    "a a a a",
    "x y z\nx y z\n\n\n \n \nx y z\r\n<#>",
    f"{prose(2, 40)}\n" * 3,
    "a b",
    "c a b c",
    "a b c",
]
ROWS = make_document_rows(
    [
        *map(prose, range(40)),
        prose(40, 20_000),
        *JUNK_TEXTS,
        *REPETITIVE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
)
ROWS += [
    (100 + seed, make_random_text("qzxjkv0123456789", seed), "code", None)
    for seed in range(25)
]
ROWS += [
    (200 + seed, make_random_text("абвгдеклмнопрст", seed), None, None)
    for seed in range(25)
]


@pytest.fixture(scope="module")
def result(spark):
    return rows_of(
        evaluate_quality(table(spark, ROWS, DOCUMENTS_SCHEMA), get_vocabulary_paths())
    )


def test_counts_match_python_reference(result):
    def compute_expected_counts(doc_id, text):
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        num_repeated = len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        )
        return (
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "word_chars": sum(map(len, words)),
            }
            | {
                "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
                "n_dup_lines": len(lines) - len(set(lines)),
            }
            | {
                "n_repeat_words": num_repeated,
                "base_failed": len(words) < 50 or 2 * num_repeated > len(words),
            }
        )

    assert_same_rows(
        [compute_expected_counts(doc_id, text) for doc_id, text, *_ in ROWS], result
    )


def test_fertility_metrics_match_full_text_tokenization(result):
    piece_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(get_vocabulary_paths()["piece"])
    )
    byte_tokenizer = Tokenizer.from_file(str(vocabulary_path("byte_bpe_50k.json")))
    texts = {doc_id: " ".join(split_words(text)) for doc_id, text, *_ in ROWS}
    for row in (row for row in result if row["n_words"]):
        ids = piece_tokenizer.encode(texts[row["doc_id"]])
        entropy = -sum(
            count / len(ids) * math.log2(count / len(ids))
            for count in Counter(ids).values()
        )
        assert row["piece_chars_per_token"] == row["word_chars"] / len(ids)
        assert row["piece_fallback_share"] == sum(piece_tokenizer.is_byte(ids)) / len(
            ids
        )
        assert row["piece_token_entropy"] == pytest.approx(entropy)
        assert row["byte_chars_per_token"] == row["word_chars"] / len(
            byte_tokenizer.encode(" " + texts[row["doc_id"]])
        )


def test_outlier_thresholds_are_per_language_or_script(result):
    assert {row["doc_id"] for row in result if row["kept"]} == {
        *range(41),
        *range(100, 125),
        *range(200, 225),
    }
    outlier_metrics = {row["doc_id"]: row["outside"] for row in result}
    assert (
        "piece_chars_per_token" in outlier_metrics[41]
        and "piece_fallback_share" in outlier_metrics[42]
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, None, None, None)], [(0, "ab" * 200_000, "en", None)]], ids=len
)
def test_rejects_documents_without_prose(spark, rows):
    evaluated_rows = rows_of(
        evaluate_quality(table(spark, rows, DOCUMENTS_SCHEMA), get_vocabulary_paths())
    )
    assert [row["kept"] for row in evaluated_rows] == [False] * len(rows)
