"""Stateful deduplication and stale-version filtering that tolerate heavily skewed keys.

Each state entry holds one key or a bounded number of keys, and a batch accesses only the entries for its own keys.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crowdtab import schemas

# A Python UDF call costs as much as processing hundreds of rows, so this many consecutive serial numbers share a call.
_SERIALS_PER_ENTRY = 128


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key from the first batch that contains it, dropping duplicates however late they arrive."""
    return _pre_aggregate(df, keys).dropDuplicates(list(keys))


def newer_versions(df: DataFrame) -> DataFrame:
    """Emit the row with the highest ``version`` per batch and ``key``, if it is newer than those of earlier batches.

    State stores only each key's ``version`` and ``memo``. The ``replaced`` output column is the ``memo`` of the
    superseded row. Keys are bucketed into state entries by their ``serial`` number. A row with a null version needs
    its own key and passes through without updating state. All columns are returned as strings to prevent pandas from
    rounding values or converting time zones.
    """

    def update_state(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_by_key = json.loads(state.get[0]) if state.exists else {}
        latest_rows = {}
        for pdf in pdf_iter:
            passthrough_rows = []
            for row in pdf.to_numpy().tolist():
                key, version = row[key_idx], row[version_idx]
                max_version, previous_memo = state_by_key.get(key, ("", None))
                if version is None:
                    passthrough_rows.append([*row, None])
                elif version > max_version:
                    latest_rows[key] = [
                        *row,
                        latest_rows[key][-1] if key in latest_rows else previous_memo,
                    ]
                    state_by_key[key] = version, row[memo_idx]
            if passthrough_rows:
                yield pd.DataFrame(
                    np.array(passthrough_rows, object), columns=output_schema.names
                )
        if latest_rows:
            state.update((json.dumps(state_by_key),))
            yield pd.DataFrame(
                np.array(list(latest_rows.values()), object),
                columns=output_schema.names,
            )

    df = df.withColumn("entry", F.expr(f"serial div {_SERIALS_PER_ENTRY}")).drop(
        "serial"
    )
    df = df.select(*(F.col(name).cast("string") for name in df.columns))
    key_idx, version_idx, memo_idx = map(df.columns.index, ("key", "version", "memo"))
    output_schema = schemas.build_schema(df.schema, replaced=schemas.STRING)
    state_groups = _pre_aggregate(df, ["key"], greatest="version").groupBy("entry")
    newer_df = state_groups.applyInPandasWithState(
        update_state,
        output_schema,
        "known string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return newer_df.drop("entry")


def _pre_aggregate(
    df: DataFrame, keys: Sequence[str], greatest: str | None = None
) -> DataFrame:
    """Deduplicate by key within each Arrow batch, since stateful operators do no map-side combine before shuffling."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([(greatest, "descending")]) if greatest else batch
            indexed_keys = pa.table(batch.select(list(keys))).append_column(
                "_row", [np.arange(len(batch))]
            )
            yield batch.take(
                indexed_keys.group_by(list(keys))
                .aggregate([("_row", "min")])["_row_min"]
                .to_numpy()
            )

    return df.mapInArrow(deduplicate_batches, schemas.build_schema(df.schema))


def batch_time() -> Column:
    """Return the batch timestamp in epoch microseconds. It is the same for all rows and is restored on replay."""
    return F.unix_micros(F.current_timestamp())


def is_new_group(batch_time_col: str) -> Column:
    """Return an aggregate over a :func:`batch_time` column that, in update mode, is true only in a group's first batch."""
    return F.min(batch_time_col) == F.max(batch_time_col)
