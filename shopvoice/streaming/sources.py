"""Streaming sources for landing directories and for replaying stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shopvoice.sources.feeds import read_lines_with_blocks
from shopvoice.sources.parquet import Files
from shopvoice.sources.scratch import write_intermediate

REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in a directory."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from the CSV or JSON files that arrive in a directory. Jobs assign IDs per micro-batch."""
    return read_lines_with_blocks(_create_stream_reader(spark, files_per_batch), path)


def replay_table(
    spark: SparkSession,
    table: Files,
    num_batches: int = REPLAY_BATCHES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Replay a stored table as a stream of ``num_batches`` micro-batches to backfill a streaming job.

    The table is first repartitioned into equally sized files, by default one per core for each batch.
    """
    files_per_batch = files_per_batch or spark.sparkContext.defaultParallelism
    staged_files = write_intermediate(
        table.read(spark).repartition(num_batches * files_per_batch)
    )
    return read_parquet_stream(spark, staged_files.path, table.schema, files_per_batch)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores new files that are more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
