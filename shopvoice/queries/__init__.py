"""Predefined queries over a directory of Parquet tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. Queries that write tables do so in a new
namespace under the cluster's shared directory and return the stored result.

Each module has a companion ``*_sql.py`` with equivalent DuckDB SQL. These reference queries are written
independently of the Spark code, and the tests compare the results of the two.
"""
