"""Run SQL queries against named DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from siftwell.functions.columns import named


def run_sql(
    query: str, tables: Mapping[str, DataFrame], integer_flags: bool = False
) -> DataFrame:
    """Run a query using the keys of ``tables`` as table names, without modifying the session's views.

    If ``integer_flags`` is set, boolean columns are cast to 0 and 1. This supports queries written for
    databases without a boolean type, since Spark rejects comparisons such as ``in_stock = 1``.
    """
    if integer_flags:
        tables = {name: _cast_booleans_to_int(df) for name, df in tables.items()}
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **tables)


def _cast_booleans_to_int(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: named(name).cast("int")
            for name, dtype in df.dtypes
            if dtype == "boolean"
        }
    )
