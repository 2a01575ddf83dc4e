"""Streaming metrics for message delay and out-of-order arrival."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from crowdtab.functions.clock import to_micros, utc_day
from crowdtab.operators.groups import attach
from crowdtab.operators.messages import decode_messages
from crowdtab.operators.ordered import max_before
from crowdtab.schemas import DATE, INT, LONG, STRING, build_schema
from crowdtab.scratch import materialize
from crowdtab.sources.store import TableChange, Table, TableStore
from crowdtab.streaming.runs import StreamRun

_PARTITION_KEYS = ["topic", "msg_partition"]
_SUM_DECIMAL_TYPE = DecimalType(38)

# ``newest`` is the maximum ``updated_at`` seen, in epoch microseconds.
DELAYS = Table(
    "delays",
    build_schema(
        topic=STRING,
        msg_partition=INT,
        day=DATE,
        messages=LONG,
        late_messages=LONG,
        max_delay_seconds=LONG,
        delay_seconds=_SUM_DECIMAL_TYPE,
        newest=LONG,
    ),
)


def monitor_lateness(
    messages: DataFrame,
    run: StreamRun,
    store: TableStore,
    tolerance: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Maintain delay metrics per topic partition and arrival date; see :func:`current_lateness`.

    Delay is the time from a message's ``updated_at`` to its arrival. A message is late if its ``updated_at`` is more
    than ``tolerance`` behind that of a message at a lower offset in the same partition. Batches must arrive in offset
    order, as they do from Kafka.
    """
    delay = F.unix_seconds("received_at") - F.unix_seconds("updated_at")
    arrivals_df = (
        decode_messages(messages)
        .records()
        .select(
            *_PARTITION_KEYS,
            "msg_offset",
            utc_day("received_at").alias("day"),
            delay.alias("max_delay_seconds"),
            F.unix_micros("updated_at").alias("newest"),
        )
    )

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        existing_df = store.read(DELAYS)
        previous_max_df = existing_df.groupBy(*_PARTITION_KEYS).agg(
            F.max("newest").alias("carried")
        )
        running_max_df = max_before(
            materialize(batch_df),
            _PARTITION_KEYS,
            "msg_offset",
            F.col("newest"),
            "ahead",
            block_bits=[14],
        )
        is_late = F.greatest("ahead", "carried") - F.col("newest") > to_micros(
            tolerance
        )
        deltas_df = attach(
            running_max_df, previous_max_df, _PARTITION_KEYS, "left"
        ).withColumns(
            {
                "messages": F.lit(1),
                "late_messages": F.when(is_late, 1).otherwise(0),
                "delay_seconds": F.col("max_delay_seconds").cast(_SUM_DECIMAL_TYPE),
            }
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("messages", "late_messages", "delay_seconds")
        )
        max_exprs = (
            F.max(name).alias(name) for name in ("max_delay_seconds", "newest")
        )
        metrics_df = (
            existing_df.union(deltas_df.select(*existing_df.columns))
            .groupBy(*_PARTITION_KEYS, "day")
            .agg(*sum_exprs, *max_exprs)
        )
        return [store.replace_all(DELAYS, metrics_df)]

    return run.commit_batches(arrivals_df, store, build_changes)


def current_lateness(store: TableStore) -> DataFrame:
    mean_delay = F.col("delay_seconds").cast("double") / F.col("messages")
    return (
        store.read(DELAYS)
        .withColumn("mean_delay_seconds", mean_delay)
        .drop("delay_seconds", "newest")
    )
