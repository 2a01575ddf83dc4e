"""Tokenize words with a DataFrame lattice: explode substrings, join them to pieces, group the edges and run Viterbi.

For a unigram model the best path has the highest total score. BPE scores are merge priorities, so their sum is
meaningless. However, a path is the BPE encoding if and only if no merge would have crossed the boundary between two
adjacent pieces (Berglund and van der Merwe, 2023). With that transition rule, the same Viterbi pass is exact for BPE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab.functions.expressions import bind
from crowdtab.llm.piece_model import PieceModel

_CHARS_PER_TASK = 250_000


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add token ``ids`` to a materialized DataFrame of distinct, non-empty words of bounded length."""
    total_chars = words.agg(F.sum(F.length("word"))).first()[0] or 1
    # Repartition before exploding so that grouping the edges needs no further shuffle.
    partitioned_df = words.withColumn("key", F.xxhash64("word")).repartition(
        -(-total_chars // _CHARS_PER_TASK), "key"
    )
    lattices = (
        _build_lattice_edges(partitioned_df, model)
        .groupBy("key", *words.columns)
        .agg(F.collect_list("edge").alias("edges"))
    )
    path = bind(F.sort_array("edges"), lambda edges: _viterbi(edges, model))
    return lattices.select(
        *words.columns,
        bind(path, lambda ids: _apply_byte_fallback(ids, model)).alias("ids"),
    )


def _build_lattice_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Build one edge per piece occurrence. An unknown character gets an edge whose id is its negated position."""
    pieces = words.sparkSession.createDataFrame(model.pieces())
    if model.is_bpe:
        pieces = pieces.selectExpr(
            "piece", "id", "making.*", "making.merges[making.last_gap] AS time"
        )
        model_fields = [
            (F.col("start") + F.col("last_gap")).alias("joint"),
            "time",
            "merges",
        ]
    else:
        model_fields = [
            F.coalesce("score", F.lit(model.unknown_score).cast("float")).alias("score")
        ]

    start, stop = F.col("start"), F.col("stop")
    spans = words.withColumn("stop", F.explode(F.sequence(F.lit(1), F.length("word"))))
    spans = spans.withColumn(
        "start",
        F.explode(
            F.sequence(F.greatest(stop - model.longest_piece, F.lit(0)), stop - 1)
        ),
    )
    joined_df = spans.join(
        F.broadcast(pieces),
        F.substring("word", start + 1, stop - start) == F.col("piece"),
        "left",
    )
    edge = F.struct(stop, start, F.coalesce("id", -stop).alias("id"), *model_fields)
    return joined_df.filter(F.col("id").isNotNull() | (stop - start == 1)).select(
        *words.columns, edge.alias("edge")
    )


def _viterbi(edges: Column, model: PieceModel) -> Column:
    """Run Viterbi over edges sorted by end offset. ``best[i]`` is the last edge of the best path to offset ``i``."""

    def advance_unigram(best: Column, edge: Column) -> Column:
        score = best[edge["start"]]["score"] + edge["score"]
        extended = F.concat(
            F.slice(best, 1, edge["stop"]), F.array(edge.withField("score", score))
        )
        return F.when(score <= F.get(best, edge["stop"])["score"], best).otherwise(
            extended
        )

    def advance_bpe(best: Column, edge: Column, merge_edges: Column) -> Column:
        def merges_across_boundary(candidate: Column) -> Column:
            prev_edge = best[edge["start"]]
            rank = candidate["time"]
            left_unmerged = (
                F.get(prev_edge["merges"], candidate["start"] - prev_edge["start"])
                > rank
            )
            right_unmerged = (
                F.get(edge["merges"], candidate["stop"] - edge["start"]) >= rank
            )
            return (
                (candidate["joint"] == edge["start"]) & left_unmerged & right_unmerged
            )

        has_path = F.size(best) > edge["stop"]
        has_conflict = (edge["start"] > 0) & F.exists(
            merge_edges, merges_across_boundary
        )
        return F.when(has_path | has_conflict, best).otherwise(
            F.concat(best, F.array(edge))
        )

    initial = F.array(edges[0].withField("stop", F.lit(-1)))
    if not model.is_bpe:
        return F.aggregate(
            edges,
            F.array(initial[0].withField("score", F.lit(0).cast("float"))),
            advance_unigram,
            _backtrack_ids,
        )
    return bind(
        F.filter(edges, lambda edge: edge["joint"].isNotNull()),
        lambda merge_edges: F.aggregate(
            edges,
            initial,
            lambda best, edge: advance_bpe(best, edge, merge_edges),
            _backtrack_ids,
        ),
    )


def _backtrack_ids(best: Column) -> Column:
    """Return the token ids on the best path. The accumulator holds the current offset followed by the ids so far."""

    def step(acc: Column, edge: Column) -> Column:
        extended = F.concat(
            F.array(edge["start"], edge["id"]), F.slice(acc, 2, F.size(acc))
        )
        return F.when(edge["stop"] == acc[0], extended).otherwise(acc)

    return F.aggregate(
        F.reverse(best),
        F.array(F.size(best) - 1),
        step,
        lambda acc: F.slice(acc, 2, F.size(acc)),
    )


def _apply_byte_fallback(ids: Column, model: PieceModel) -> Column:
    def expand_unknown(token_id: Column) -> Column:
        hex_bytes = F.regexp_extract_all(
            F.hex(F.substring("word", -token_id, 1)), F.lit(".."), 0
        )
        byte_ids = F.transform(
            hex_bytes,
            lambda hex_byte: F.lit(model.byte_ids)[
                F.conv(hex_byte, 16, 10).cast("int")
            ],
        )
        return F.when(token_id < 0, byte_ids).otherwise(F.array(token_id))

    return F.when(
        F.array_min(ids) < 0, F.flatten(F.transform(ids, expand_unknown))
    ).otherwise(ids)
