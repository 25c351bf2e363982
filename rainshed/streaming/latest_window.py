"""The latest values of each series, buffered in Spark's state store."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rainshed.functions.clock import from_micros, to_micros
from rainshed.functions.values import is_finite
from rainshed.operators.series import PER_VARIABLE
from rainshed.sources.storage import JobFolder
from rainshed.sources.tables import stream_table
from rainshed.sources.versioned import KeyedTable
from rainshed.streaming.runner import consume_stream
from rainshed.weather import HOURLY_MEAN_COL, LOOKBACK

_KEYS = list(PER_VARIABLE.keys)
_KEY_SCHEMA = "network_id bigint, reading_type string"
_STATE_SCHEMA = "micros array<bigint>, totals array<double>, counts array<double>"


def stream_latest_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = LOOKBACK,
    every_seconds: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest `size` hourly values of each series from an out-of-order stream.

    The state holds only a sum and count per buffered timestamp, which suffices because a timestamp
    evicted from a full buffer can never re-enter it. Changed buffers are upserted into `buffers`.
    """
    folder = JobFolder.open(spark, output_dir, "stream_latest_window")
    folder.pin_settings(size=size)
    buffers = KeyedTable(
        spark,
        folder.path("buffers"),
        f"{_KEY_SCHEMA}, n_values int, status string, "
        "buffer_times array<timestamp_ntz>, buffer_values array<double>",
        keys=_KEYS,
    )
    values_df = (
        stream_table(spark, data_dir, "hourly_series", files_per_batch)
        .where(is_finite(HOURLY_MEAN_COL))
        .select(
            *_KEYS,
            to_micros("ts").alias("micros"),
            F.col(HOURLY_MEAN_COL).alias("total"),
            F.lit(1.0).alias("count"),
        )
    )

    def pre_aggregate(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Aggregate each chunk before the shuffle, keeping only the latest `size` timestamps per series."""
        for chunk in chunks:
            yield chunk.groupby([*_KEYS, "micros"], as_index=False).sum().groupby(
                _KEYS
            ).tail(size)

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old_buffer = new_buffer = tuple(state.get) if state.exists else ([], [], [])
        for chunk in chunks:
            new_buffer = _merge_into_buffer(new_buffer, chunk, size)
        if new_buffer != old_buffer:
            state.update(new_buffer)
            yield pd.DataFrame(
                [(*key, *new_buffer)], columns=[*_KEYS, "micros", "totals", "counts"]
            )

    updates_df = (
        values_df.mapInPandas(pre_aggregate, values_df.schema)
        .groupBy(*_KEYS)
        .applyInPandasWithState(
            update_state,
            f"{_KEY_SCHEMA}, {_STATE_SCHEMA}",
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    output_df = updates_df.withColumns(
        {
            "n_values": F.size("micros"),
            "status": F.when(F.size("micros") == size, "ready").otherwise(
                "insufficient"
            ),
            "buffer_times": F.transform("micros", from_micros),
            "buffer_values": F.zip_with(
                "totals", "counts", lambda total, count: total / count
            ),
        }
    )
    consume_stream(
        output_df, folder, buffers.write, every_seconds, output_mode="update"
    )
    return buffers.read()


def _merge_into_buffer(
    buffer: tuple[list, list, list], chunk: pd.DataFrame, size: int
) -> tuple[list, list, list]:
    micros, totals, counts = buffer
    timestamps, bin_indices = np.unique(
        np.append(np.array(micros, np.int64), chunk["micros"]), return_inverse=True
    )
    totals = np.bincount(bin_indices, np.append(totals, chunk["total"]))
    counts = np.bincount(bin_indices, np.append(counts, chunk["count"]))
    return timestamps[-size:].tolist(), totals[-size:].tolist(), counts[-size:].tolist()
