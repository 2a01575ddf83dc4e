"""Document quality filtering based on tokeniser fertility.

Public vocabularies are trained on ordinary prose, so junk splits into short tokens, mojibake falls back to bytes, and
repetitive text yields few distinct tokens. Typical values vary by language, so each metric is checked against
interquartile range (IQR) bounds for the document's language, or for its script if the language is rare or unknown.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtab.llm.tables import join_lookup, store
from crowdtab.llm.text_measures import (
    COUNT_METRICS,
    FERTILITY_METRICS,
    compute_fertility,
    detect_dominant_scripts,
    compute_counts,
)
from crowdtab.llm.vocabularies import READERS
from crowdtab.llm.words import Words, bounded_batches, text_or_empty

_BINS_PER_UNIT = 200
_UNBOUNDED = float("inf")
# Minimum margins below the lower and above the upper quartile. Metrics vary less for long texts, so beyond
# _SHORT_WORDS words the margins shrink with the square root of the length, down to a factor of _NARROWEST.
_SHORT_WORDS, _NARROWEST = 100, 0.35
_MIN_MARGINS = {
    "chars_per_token": (0.4, 0.8),
    "fallback_share": (_UNBOUNDED, 0.05),
    "token_entropy": (2.0, _UNBOUNDED),
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Bounds extend ``fence`` IQRs beyond the quartiles and require ``min_documents`` per group."""

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_documents: int = 20


def compute_text_metrics(
    docs: DataFrame, vocabularies: Mapping[str, Path]
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``script``, count metrics, and ``<name>_<metric>`` per vocabulary."""
    broadcast_files = docs.sparkSession.sparkContext.broadcast(
        {
            name: (Path(path).suffix, Path(path).read_bytes())
            for name, path in vocabularies.items()
        }
    )

    def compute_batch_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenisers = {}
        for batch in bounded_batches(batches):
            tokenisers = tokenisers or {
                name: READERS[suffix](content)
                for name, (suffix, content) in broadcast_files.value.items()
            }
            words = Words.of(batch["text"])
            columns = compute_counts(batch["text"], words)
            for name, tokeniser in tokenisers.items():
                fertility = compute_fertility(words, columns["word_chars"], tokeniser)
                columns |= {
                    f"{name}_{kind}": values
                    for kind, values in zip(FERTILITY_METRICS, fertility)
                }
            keys = {
                "doc_id": batch["doc_id"],
                "lang": batch["lang"],
                "script": detect_dominant_scripts(words),
            }
            yield pa.record_batch(keys | columns)

    fields = [f"{name} bigint" for name in COUNT_METRICS] + [
        f"{name} double" for name in _metric_kinds(vocabularies)
    ]
    inputs = docs.select(
        F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), text_or_empty()
    )
    return inputs.mapInArrow(
        compute_batch_metrics,
        ", ".join(["doc_id bigint, lang string, script string", *fields]),
    )


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Mapping[str, Path],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return metrics, ``base_failed``, ``kept`` and ``outside`` per row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``vocabularies`` maps names to ``.model`` or ``.tiktoken`` files. A document fails the base rules if it is too short
    or too many of its words are in repeated trigrams. The remaining documents determine the IQR bounds, and are kept
    unless ``outside`` lists an out-of-bounds metric. They are also kept if even their script is too rare for bounds.

    Null or blank text has no words and fails. A null language falls back to the script's bounds. Long texts are not
    truncated. Duplicate rows are each counted and returned, and bounds are inclusive. Other columns are ignored, and
    empty input returns no rows.
    """
    metrics = _metric_kinds(vocabularies)
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    doc_metrics = store(compute_text_metrics(docs, vocabularies)).withColumn(
        "base_failed", base_failed
    )
    quartiles = store(
        _compute_quartiles(doc_metrics.filter(~F.col("base_failed")), metrics, rules)
    )

    result = doc_metrics
    for name, group_key in _groups().items():
        result = join_lookup(
            result.withColumn("group", group_key),
            quartiles.toDF("group", f"{name}_bands"),
            "group",
        )
    baseline = F.coalesce("language_bands", "script_bands")
    outliers = (
        F.when(
            ~_within_iqr_bounds(F.col(name), baseline[name], kind, rules.fence), name
        )
        for name, kind in metrics.items()
    )
    result = result.withColumn("outside", F.array_compact(F.array(*outliers)))
    passed = ~F.col("base_failed") & (F.size("outside") == 0)
    return result.select(
        "doc_id",
        *COUNT_METRICS,
        "base_failed",
        passed.alias("kept"),
        "outside",
        "script",
        *metrics,
    )


def _metric_kinds(vocabularies: Mapping[str, Path]) -> dict[str, str]:
    """Map each fertility column name to its metric kind."""
    return {
        f"{name}_{kind}": kind for name in vocabularies for kind in FERTILITY_METRICS
    }


def _groups() -> dict[str, Column]:
    return {
        "language": F.concat("script", F.lit(":"), "lang"),
        "script": F.col("script"),
    }


def _within_iqr_bounds(
    value: Column, quartiles: Column, kind: str, fence: float
) -> Column:
    q1, q3 = quartiles["lower"], quartiles["upper"]
    scale = F.greatest(
        F.sqrt(_SHORT_WORDS / F.greatest("n_words", F.lit(_SHORT_WORDS))),
        F.lit(_NARROWEST),
    )
    lower_margin, upper_margin = (
        F.greatest(fence * (q3 - q1), min_margin * scale)
        for min_margin in _MIN_MARGINS[kind]
    )
    return value.between(q1 - lower_margin, q3 + upper_margin)


def _compute_quartiles(
    doc_metrics: DataFrame, metrics: Mapping[str, str], rules: QualityRules
) -> DataFrame:
    """Return a metric-to-quartiles map per ``group``, estimated from fine-grained histograms over all documents."""
    bins = F.create_map(
        *(
            x
            for name in metrics
            for x in (F.lit(name), F.round(F.col(name) * _BINS_PER_UNIT))
        )
    )
    values = doc_metrics.select(
        F.explode(F.array_compact(F.array(*_groups().values()))).alias("group"),
        *metrics,
    )
    binned = values.select("group", F.explode(bins).alias("measure", "bin"))
    histogram = binned.groupBy("group", "measure", "bin").count()

    metric_window = Window.partitionBy("group", "measure")
    total, running_total = (
        F.sum("count").over(window)
        for window in (metric_window, metric_window.orderBy("bin"))
    )
    cdf = histogram.withColumns({"all": total, "reached": running_total / total})
    q1, q3 = (
        F.min(F.when(F.col("reached") >= quantile, F.col("bin"))) / _BINS_PER_UNIT
        for quantile in (0.25, 0.75)
    )
    quartile_pair = F.struct(q1.alias("lower"), q3.alias("upper"))
    quartiles = (
        cdf.filter(F.col("all") >= rules.min_documents)
        .groupBy("group", "measure")
        .agg(quartile_pair.alias("band"))
    )
    return quartiles.groupBy("group").agg(
        F.map_from_entries(F.collect_list(F.struct("measure", "band"))).alias("bands")
    )
