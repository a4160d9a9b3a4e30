"""Read and parse the order and review files delivered by partner shops.

Files are read line by line and parsed strictly. Spark's CSV and JSON readers repair or skip malformed
input; here each line is either parsed into typed fields or kept unchanged with a rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from shopvoice.functions.dates import days_interval, parse_timestamp
from shopvoice.functions.expressions import with_pushdown_barrier
from shopvoice.schemas import FEED_LINES, ORDERS, REVIEWS
from shopvoice.sources.parquet import for_text_work, read_parquet

LATE_AFTER_DAYS = 7

_BLOCK_COLUMN = "file_block"
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_RECORD = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{len(ORDERS) - 1}}}\z"
_AMOUNT = r"\A-?[0-9]{1,9}(\.[0-9]{1,2})?\z"
_REVIEW_FIELDS_DDL = ", ".join(f"{name}: variant" for name in [*REVIEWS.names, "_seal"])
_WRAPPED_REVIEW_SCHEMA = (
    f"struct<list: array<struct<{_REVIEW_FIELDS_DDL}>>, _damaged: string>"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damaged",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read feed lines from a folder of text files or from a ``.parquet`` archive."""
    if is_archive(path):
        return for_text_work(read_parquet(spark, path, FEED_LINES))
    return spark.read.text(path).select(_feed_columns())


def is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_lines_with_blocks(
    reader: DataStreamReader | DataFrameReader, folder: str
) -> DataFrame:
    """Read feed lines with the block metadata :func:`with_line_ids` needs. Large files are read in parallel by block."""
    # This separator preserves carriage returns, so a line's size in the file is its byte length plus one.
    lines = reader.text(folder, lineSep="\n")
    block = struct("_metadata.file_path", "_metadata.file_block_start").alias(
        _BLOCK_COLUMN
    )
    return lines.select(*_feed_columns(), block)


def with_line_ids(batch_df: DataFrame) -> DataFrame:
    """Assign each line from :func:`read_lines_with_blocks` an ID based on its file path and byte offset.

    Lines from other sources already have IDs and are returned unchanged.

    A line's offset is the total size of the preceding blocks plus that of the preceding lines in its block.
    It is independent of block boundaries, so a restart on another cluster produces the same IDs. The batch must
    be unmodified since it was read. A task holds at most one block, or a few numbers for each block of a file.
    Blocks begin at line feeds, and a gzip file is a single block.
    """
    if _BLOCK_COLUMN not in batch_df.columns:
        return batch_df
    line_bytes = octet_length("raw_line").cast("long") + 1
    file_window = Window.partitionBy(f"{_BLOCK_COLUMN}.file_path").orderBy(
        f"{_BLOCK_COLUMN}.file_block_start"
    )
    block_sizes_df = batch_df.groupBy(_BLOCK_COLUMN).agg(
        F.sum(line_bytes).alias("bytes")
    )
    block_offsets_df = block_sizes_df.select(
        _BLOCK_COLUMN, (F.sum("bytes").over(file_window) - col("bytes")).alias("start")
    )
    block_window = (
        Window.partitionBy(_BLOCK_COLUMN)
        .orderBy("arrival")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ordered_df = batch_df.withColumn("arrival", monotonically_increasing_id())
    offsets_df = ordered_df.withColumn(
        "inside", F.sum(line_bytes).over(block_window) - line_bytes
    ).join(block_offsets_df, _BLOCK_COLUMN)
    # A carriage return also terminates a line, whether alone or followed by a line feed.
    parts = posexplode(split(regexp_replace("raw_line", r"\r\z", ""), "\r")).alias(
        "part", "line"
    )
    line_id = xxhash64(
        f"{_BLOCK_COLUMN}.file_path", col("start") + col("inside"), "part"
    )
    with_ids_df = offsets_df.select("*", parts).withColumns(
        {"line_id": line_id, "raw_line": col("line")}
    )
    return with_ids_df.select(FEED_LINES.names)


def _feed_columns() -> list[Column]:
    """Return the feed line columns, using the file's modification time as ``received_at``."""
    return [
        lit(None).cast("long").alias("line_id"),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        col("value").alias("raw_line"),
    ]


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Add the five order fields and a rejection ``reason``, which is null for accepted lines.

    Each line is one CSV record. Fields may be double-quoted, with embedded quotes escaped by doubling.
    Empty fields become null and whitespace is not trimmed.
    """
    line = col("raw_line")
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"), 1)
    split_df = lines.withColumn(
        "_fields", with_pushdown_barrier(when(line.rlike(_CSV_RECORD), fields))
    )
    raw_fields = {
        name: _unquote_csv_field(col("_fields")[position])
        for position, name in enumerate(ORDERS.names)
    }
    typed_fields = {
        **raw_fields,
        "order_date": parse_timestamp(raw_fields["order_date"]),
        "amount": when(
            raw_fields["amount"].rlike(_AMOUNT), raw_fields["amount"].cast("double")
        ),
    }
    reason = (
        when(line.isNull() | (line == ""), "empty line")
        .when(col("_fields").isNull(), "not five well-formed fields")
        .when(
            raw_fields["order_date"].isNotNull() & col("order_date").isNull(),
            "bad order_date",
        )
        .when(raw_fields["amount"].isNotNull() & col("amount").isNull(), "bad amount")
    )
    return (
        split_df.withColumns(typed_fields).withColumn("reason", reason).drop("_fields")
    )


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Add the five review fields and a rejection ``reason``, which is null for accepted lines.

    Each line must be exactly one JSON object in which every review field is absent, null or a string. Other
    fields are ignored. Duplicate keys are allowed; the last value of a review field is used.
    """
    line = col("raw_line")
    # Spark's parser ignores anything after the first JSON value. To detect trailing content, parse the line
    # as the first element of an array and check that the second is a sentinel holding the line's hash.
    line_hash = xxhash64(line)
    wrapped_json = concat(
        lit('{"list":['), line, lit(',{"_seal":'), line_hash.cast("string"), lit("}]}")
    )
    parsed_df = lines.withColumn(
        "_json",
        with_pushdown_barrier(
            from_json(wrapped_json, _WRAPPED_REVIEW_SCHEMA, _STRICT_JSON_OPTIONS)
        ),
    )
    review, sentinel = (get("_json.list", position) for position in (0, 1))
    is_single_value = col("_json._damaged").isNull() & sentinel["_seal"].try_cast(
        "long"
    ).eqNullSafe(line_hash)
    is_object = line.rlike(r"\A[ \t\r\n]*+\{") & is_single_value

    def get_field(name: str, data_type: str) -> Column:
        return review[name].try_cast(data_type)

    raw_fields = {name: get_field(name, "string") for name in REVIEWS.names}
    reason = when(line.isNull() | (line == ""), "empty line").when(
        ~is_object, "not one JSON object"
    )
    for name in REVIEWS.names:
        has_invalid_type = ~schema_of_variant(get_field(name, "variant")).isin(
            "STRING", "VOID"
        )
        reason = reason.when(has_invalid_type, f"{name} is not a string")
    reason = reason.when(
        raw_fields["review_date"].isNotNull() & col("review_date").isNull(),
        "bad review_date",
    )
    typed_fields = {
        **raw_fields,
        "review_date": parse_timestamp(raw_fields["review_date"]),
    }
    return (
        parsed_df.withColumns(typed_fields).withColumn("reason", reason).drop("_json")
    )


def is_accepted() -> Column:
    return col("reason").isNull()


def is_late(date_column: str, after_days: int = LATE_AFTER_DAYS) -> Column:
    """Return whether a line arrived more than ``after_days`` days after its event date. False for null dates."""
    return (
        col("received_at") > col(date_column) + days_interval(after_days)
    ).eqNullSafe(True)


def _unquote_csv_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
