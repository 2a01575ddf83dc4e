"""Test the shuffle cost of joining to blocks in each step of an iterative algorithm."""

import pyarrow as pa

from crowdtab.operators.blocks import Blocks
from tests.support.plans import stages_run


def test_blocks_are_losslessly_compressed_for_shuffle(spark):
    num_rows = 100_000
    int_bounds_expr = (
        "CASE id WHEN 0 THEN 2147483647 WHEN 1 THEN -2147483648 ELSE 3 END AS plain"
    )
    key_exprs = "id % 2 AS block", "id div 4 AS voter", "pmod(hash(id), 1000) AS item"
    df = spark.range(num_rows).selectExpr(*key_exprs, int_bounds_expr)
    blocks = Blocks.of(df, ["block"], "plain", voter=["voter"], item=["item"])
    block_keys_df = spark.range(2).toDF("block")
    schema = "voter bigint, item bigint, plain bigint"
    with stages_run(spark) as stages:
        result = blocks.meet(
            block_keys_df, lambda columns, _: pa.table(columns), schema
        ).collect()
    assert sorted(result) == sorted(df.drop("block").collect())
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 2.5 * num_rows
