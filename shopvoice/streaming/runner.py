"""Helpers for starting streaming queries.

Spark replays the last micro-batch after a restart, so every job's writes are idempotent: they either
set absolute values, overwrite the batch's own partition, or are skipped when the table's label shows
the batch was already committed. No job uses a watermark, because late data must never be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopvoice.sources.namespace import Namespace
from shopvoice.sources.scratch import short_lived_intermediates

# State grows with the number of customers and reviews, so keep it on disk rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    namespace: Namespace,
    job: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the job's checkpoint in the namespace.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is None, the query processes all
    available data and stops. Intermediate results are cleaned up after each batch, since the query
    may run indefinitely.
    """
    writer = stream_df.writeStream.foreachBatch(
        short_lived_intermediates()(process_batch)
    ).outputMode(output_mode)
    writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )
    with _temporary_conf_defaults(stream_df.sparkSession, _STATE_STORE_SETTINGS):
        return writer.option("checkpointLocation", namespace.checkpoint(job)).start()


def batch_label(batch_id: int) -> str:
    return f"batch {batch_id}"


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to the session config keys that are not already set.

    A query copies the session config when it starts, so the defaults are only needed until then.
    """
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
