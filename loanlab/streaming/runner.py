"""Run streaming queries with their checkpoint, trigger and state store configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loanlab.settings import Settings
from loanlab.sources.results import Results

# State grows with the number of messages, so use RocksDB to keep it off the heap and changelog checkpointing to
# upload only each batch's changes. Values already set on the session take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    results: Results,
    name: str,
    settings: Settings,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID until the stream catches up or is stopped.

    After a crash Spark replays the last batch with the same ID, so ``process_batch`` must use the batch ID as
    the version of everything it writes.
    """
    _run(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        results,
        name,
        settings,
    )


def append_rows(
    stream_df: DataFrame, results: Results, name: str, settings: Settings
) -> DataFrame:
    """Append a stream to the table ``name`` using Spark's built-in Parquet sink and return the full table."""
    _run(
        stream_df.writeStream.format("parquet").option("path", results.path(name)),
        results,
        name,
        settings,
    )
    return results.spark.read.schema(stream_df.schema).parquet(results.path(name))


def _run(
    writer: DataStreamWriter, results: Results, name: str, settings: Settings
) -> None:
    trigger = (
        {"processingTime": settings.trigger_interval}
        if settings.trigger_interval
        else {"availableNow": True}
    )
    with _temporary_session_defaults(results.spark, _STATE_STORE_DEFAULTS):
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", results.path(f"checkpoints/{name}"))
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset keys. A query copies the session config at startup, so it keeps them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
