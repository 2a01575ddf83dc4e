"""Version history of each record in a message log, with validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab.functions.records import comparable_annotations
from crowdtab.operators.messages import VERSION_ORDER, decode_messages
from crowdtab.operators.ordered import sum_before
from crowdtab.scratch import materialize

_CONTENT_COLUMNS = ["project_id", "workflow_id", "user_id", "completed", "annotations"]
# Timestamps are 32-bit seconds, so there are at most 65,536 rows per block and 65,536 blocks per record.
_TIME_BLOCK_BITS = (16,)


def version_history(messages: DataFrame) -> DataFrame:
    """Return the latest content per id and ``updated_at``, with the tasks that changed since the previous version.

    Version numbers are computed in blocks and adjacent versions are self-joined on that number, so a frequently
    updated record does not become a hot key.
    """
    records = decode_messages(messages).records()
    latest = F.max_by(F.struct(*_CONTENT_COLUMNS), F.struct(*VERSION_ORDER)).alias(
        "last"
    )
    deduped = records.groupBy("id", F.col("updated_at").alias("valid_from")).agg(
        F.count("*").alias("messages"), latest
    )
    versions = materialize(
        deduped.select(
            "*", "last.*", F.unix_seconds("valid_from").alias("second")
        ).drop("last")
    )
    running_counts = sum_before(
        versions, ["id"], "second", F.lit(1), "earlier", _TIME_BLOCK_BITS
    )
    numbered = materialize(
        running_counts.withColumn(
            "version_no", (F.zeroifnull("earlier") + 1).cast("int")
        )
    )

    version_no = F.col("version_no")
    previous = numbered.select(
        "id",
        (version_no + 1).alias("version_no"),
        comparable_annotations().alias("before"),
    )
    following = numbered.select(
        "id",
        (version_no - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    joined = numbered.join(previous, ["id", "version_no"], "left").join(
        following, ["id", "version_no"], "left"
    )
    history = joined.withColumns(
        {"before": F.coalesce("before", F.array()), "after": comparable_annotations()}
    )
    return history.select(
        "id",
        "version_no",
        "valid_from",
        "valid_to",
        "messages",
        *_CONTENT_COLUMNS,
        _changed_tasks(),
    )


def _changed_tasks() -> Column:
    def has_changed(task: Column) -> Column:
        before, after = (
            F.filter(col, lambda annotation: annotation["task"] == task)
            for col in ("before", "after")
        )
        return before != after

    return F.sort_array(
        F.filter(F.array_union("before.task", "after.task"), has_changed)
    ).alias("changed_tasks")
