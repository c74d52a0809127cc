"""Structured Streaming jobs over the dashboard's selection log.

An entry may be repeated at any time, so the stream keeps the ids that it has seen as keyed state, without
a time limit: an entry counts once, however late it or its repetition lands. The state lies on disk (RocksDB)
and in the stream's checkpoint, so a batch costs what it brings, not what came before. Each batch writes a
folder of its own (``batch=<id>``), which a replay overwrites.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripcube.operators.selection import selection_totals
from tripcube.session import new_work_dir, stage

SELECTION_COLUMNS = (
    "selection_id", "session_id", "panel", "requested_at", "endpoint",
    "months", "weekdays", "hour_bands", "weathers", "temp_bands",
)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _write_batches(
    stream: DataFrame, make: Callable[[DataFrame, int], DataFrame], output_dir: str, checkpoint_dir: str, available_now: bool
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        make(batch, batch_id).write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    writer = stream.dropDuplicates(["selection_id"]).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    # A query keeps the settings that it starts with, so the session gets its own back.
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, STATE_ON_DISK)
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)


def dedupe_selection_stream(
    stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Appends each request once to a clean log table."""
    return _write_batches(stream, lambda rows, _: rows.select(*SELECTION_COLUMNS), output_dir, checkpoint_dir, available_now)


def selection_total_stream(
    stream: DataFrame, slices: DataFrame, domains: dict[str, list],
    results_dir: str, checkpoint_dir: str, available_now: bool = True,
) -> StreamingQuery:
    """Answers each new request with its selected total against a fixed cube."""
    work = new_work_dir(stream.sparkSession, "selection-batches")

    def answer(rows: DataFrame, batch_id: int) -> DataFrame:
        # The answer reads the batch several times; the state behind it is to be read once.
        return selection_totals(stage(rows, f"{work}/{batch_id}"), slices, domains)

    return _write_batches(stream, answer, results_dir, checkpoint_dir, available_now)
