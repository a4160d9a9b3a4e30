"""Validate source tables and cast them to the declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shopvoice.functions.expressions import ColumnOrName, as_column
from shopvoice.functions.money import round_to_cents
from shopvoice.schemas import ORDERS

# Source types that can be cast to each declared type without changing their meaning.
_CONVERTIBLE: dict[type[DataType], tuple[type[DataType], ...]] = {
    StringType: (IntegralType,),
    TimestampNTZType: (DateType, TimestampType),
    DoubleType: (NumericType,),
}


class SchemaMismatchError(ValueError):
    """Raised when an input is missing a declared column or has a column of an incompatible type."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the columns in ``schema`` and cast them to their declared types, with no other transformation."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        expected_type = type(field.dataType)
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not isinstance(
            actual_types[field.name],
            (expected_type, NullType, *_CONVERTIBLE.get(expected_type, ())),
        ):
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def map_orders(source_df: DataFrame, mapping: Mapping[str, ColumnOrName]) -> DataFrame:
    """Map a source system's order table to the bronze orders schema.

    ``mapping`` gives a source column or expression for each bronze column; unmapped columns are null.
    Amounts are rounded to the nearest cent.
    """
    unknown_columns = sorted(set(mapping) - set(ORDERS.names))
    if unknown_columns:
        raise SchemaMismatchError(f"orders have no column {', '.join(unknown_columns)}")
    columns: list[Column] = [
        as_column(mapping.get(name, lit(None))).alias(name) for name in ORDERS.names
    ]
    return conform_to_schema(source_df.select(*columns), ORDERS).withColumn(
        "amount", round_to_cents("amount")
    )
