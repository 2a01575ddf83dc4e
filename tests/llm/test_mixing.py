"""Tests for data mixing against reference targets computed by redistributing excess budget one source at a time."""

from collections import Counter

import pytest

from crowdtab.llm import mixing
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    uses_python_udf,
    table,
    split_words,
)
from tests.support.compare import rows_of
from tests.support.plain import group_by

SOURCES = ["hot"] * 5 + ["Z", "a", "é", "🦎", None]
ROWS = [(i, prose(i, 1 + i % 40), "en", SOURCES[i % 10]) for i in range(12_000)]
ROWS += [
    (-1 - i, text, None, "a")
    for i, text in enumerate([*EDGE_CASE_TEXTS, prose(0, 50_000)])
]
ROWS += [
    ROWS[0],
    ROWS[0],
    (None, "no id", None, "Z"),
    (20_000, "", None, "blank"),
    (20_001, None, None, "blank"),
]


@pytest.fixture(scope="module")
def mix(spark):
    return mixing.plan_mix(
        table(spark, ROWS, DOCUMENTS_SCHEMA),
        mixing.cyclic_weights([3, 1, 2]),
        [0.3, 1.5],
        max_repeats=2,
    )


def redistribute_shares(source_sizes, share):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: [3, 1, 2][i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        budget_per_weight = (
            share * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        targets[capped_sources[0]] = 2 * source_sizes[capped_sources[0]]
        del weights[capped_sources[0]]


@pytest.mark.parametrize("share", [0.3, 1.5])
def test_each_source_is_within_half_a_document_of_target(mix, share):
    source_sizes = Counter()
    for _, text, _, source in ROWS:
        source_sizes[source] += len(split_words(text))
    report = rows_of(mix.report(share))
    targets = redistribute_shares(source_sizes, share)
    assert Counter((row["doc_id"], row["size"]) for row in report) == Counter(
        (x[0], len(split_words(x[1]))) for x in ROWS
    )
    for (source,), rows in group_by(report, "source").items():
        assert (rows[0]["source_size"], rows[0]["target"]) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(row["size"] for row in rows) / 2 + 0.5
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 2
            for row in rows
        )


def test_smaller_budget_selects_subset_and_columns_are_preserved(mix):
    small_counts, large_counts = (
        Counter(row["doc_id"] for row in rows_of(mix.documents(share)))
        for share in (0.3, 1.5)
    )
    assert small_counts < large_counts
    assert large_counts == Counter(
        row["doc_id"] for row in rows_of(mix.report(1.5)) for _ in range(row["copies"])
    )
    assert mix.documents(1.5).columns == mix.docs.columns
    assert not uses_python_udf(mix.documents(1.5))


def test_budget_above_caps_selects_all_rows_from_named_sources_only(spark):
    docs_df = table(spark, ROWS[:100], DOCUMENTS_SCHEMA)
    sampled_df = mixing.plan_mix(
        docs_df, mixing.named_weights({"a": 1, None: 5}), [4]
    ).documents(4)
    assert sorted(row["doc_id"] for row in rows_of(sampled_df)) == [
        row[0] for row in ROWS[:100] if row[3] in ("a", None)
    ]


def test_empty_table(spark):
    assert (
        mixing.plan_mix(
            table(spark, [], DOCUMENTS_SCHEMA), mixing.cyclic_weights([1]), [1]
        )
        .report(1)
        .isEmpty()
    )
