"""Tests that each pipeline stage applies its transformation. The toxic word and email address are synthetic."""

from collections import Counter

import sentencepiece

import corpus_pipeline
from crowdtab.llm.queries import PIECE_MODEL
from crowdtab.llm.tables import store
from crowdtab.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    prose,
    table,
    split_words,
)
from tests.support.compare import rows_of

LABELS_SCHEMA = "doc_id bigint, toxic int"
EMAIL_ADDRESS = "someone@mail.example.com"


def count_doc_ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_each_stage_applies_its_transformation(spark, tmp_path):
    toxic_ids = range(1, 150, 5)
    texts = [
        f"{prose(doc_id)} {'grobnik' if doc_id in toxic_ids else EMAIL_ADDRESS}"
        for doc_id in range(150)
    ]
    rows = make_document_rows(
        [*texts, texts[2], texts[3] + " more", *EDGE_CASE_TEXTS, prose(200, 2000)]
    )
    table(
        spark,
        [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(100)],
        LABELS_SCHEMA,
    ).write.parquet(f"{tmp_path}/labels.parquet")
    results = [
        table(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], str(tmp_path))))

    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, non_toxic, deduplicated, redacted, mixed, encoded = map(rows_of, results)
    assert count_doc_ids(raw) - count_doc_ids(non_toxic) == Counter(toxic_ids)
    assert count_doc_ids(non_toxic) - count_doc_ids(deduplicated) == Counter(
        [0, 150, 151]
    )
    assert count_doc_ids(redacted) == count_doc_ids(deduplicated) and not any(
        EMAIL_ADDRESS in (row["text"] or "") for row in redacted
    )
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in rows) for rows in (redacted, mixed)
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 1000
        and max(count_doc_ids(mixed).values()) == 2
    )
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(vocabulary_path(PIECE_MODEL))
    )
    decoded = Counter((row["doc_id"], processor.decode(row["ids"])) for row in encoded)
    assert decoded == Counter((row["doc_id"], row["text"] or "") for row in mixed)


def test_drop_toxic_keeps_clean_rows_with_duplicate_or_null_ids(spark, tmp_path):
    rows = [
        (doc_id, f"{prose(doc_id)} {'grobnik' * (doc_id % 5 == 0)}", "en", "web")
        for doc_id in range(100)
    ]
    table(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)], LABELS_SCHEMA
    ).write.parquet(f"{tmp_path}/labels.parquet")
    rows += [
        (doc_id, text, "en", "web")
        for doc_id in (500, None)
        for text in ("you grobnik", "good morning", None)
    ] * 2

    filtered_df = corpus_pipeline.drop_toxic(
        spark, table(spark, rows, DOCUMENTS_SCHEMA), str(tmp_path)
    )
    expected = Counter(
        (doc_id, text) for doc_id, text, *_ in rows if "grobnik" not in (text or "")
    )
    assert (
        Counter((row["doc_id"], row["text"]) for row in rows_of(filtered_df))
        == expected
    )


def test_empty_tables(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
