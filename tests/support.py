"""Test helpers for building small DataFrames, comparing results and stubbing models."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    input_file_name,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from shopvoice.operators.enrichment import WordListEnricher
from shopvoice.sources.namespace import Namespace
from shopvoice.sources.tables import StoredTable
from tests.by_hand import LEXICON

ENRICHER = WordListEnricher(LEXICON)


def day(number: float) -> datetime:
    """Return the timestamp for a day of the year 2026, where day 1 is January 1."""
    return datetime(2026, 1, 1) + timedelta(days=number - 1)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in local_rows
    )


def column(rows: DataFrame, col) -> list:
    return [row[0] for row in rows.select(col).collect()]


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the DuckDB result, allowing for floating-point rounding."""
    columns, expected = run_sql(statement, data_dir)
    assert result_df.columns == columns
    actual, expected = (
        sorted(to_multiset(rows).elements(), key=_row_sort_key)
        for rows in (result_df, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    exact_values = [0 if isinstance(value, float) else value for value in row]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _values_match(found: object, expected: object) -> bool:
    both_floats = isinstance(found, float) and isinstance(expected, float)
    return (
        math.isclose(found, expected, rel_tol=1e-13)
        if both_floats
        else found == expected
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_operator_output_rows(rows: DataFrame) -> int:
    """Return the largest output row count of any operator in a collected DataFrame's plan."""

    def max_output_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return max_output_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return max_output_rows(node.plan())
        metric = node.metrics().get("numOutputRows")
        children = node.children()
        child_maxima = [
            max_output_rows(children.apply(i)) for i in range(children.size())
        ]
        return max([metric.get().value() if metric.isDefined() else 0, *child_maxima])

    return max_output_rows(rows._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def broken(rows: DataFrame) -> DataFrame:
    """Wrap a DataFrame so that evaluating any row fails the task with "out of order"."""
    return rows.where(
        assert_true(monotonically_increasing_id() < 0, "out of order").isNull()
    )


def fail_on_nth_call(
    number: int, transform: Callable[..., DataFrame]
) -> Callable[..., DataFrame]:
    """Wrap ``transform`` so that call ``number`` (1-based) returns a DataFrame that fails on evaluation."""
    call_counter = count(1)

    def flaky_transform(*args, **kwargs) -> DataFrame:
        df = transform(*args, **kwargs)
        return broken(df) if next(call_counter) == number else df

    return flaky_transform


def reopen_namespace(namespace: Namespace) -> Namespace:
    """Reopen the namespace's directory under a new name to simulate a new process with no catalog entries for it."""
    return Namespace(namespace.spark, f"later_{uuid4().hex[:8]}", namespace.folder.path)


def write_landing_file(landing_dir: Path, lines: Iterable[str]) -> Path:
    landing_dir.mkdir(exist_ok=True)
    path = landing_dir / f"{uuid4().hex}.txt"
    path.write_text("".join(f"{line}\n" for line in lines))
    return path


def get_matching_files(table: StoredTable, condition: str) -> set[str]:
    """Return the table's data files that contain rows matching ``condition``."""
    return set(column(table.read().where(condition), input_file_name()))


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
