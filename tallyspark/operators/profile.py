"""Column width profile used to size spreadsheet columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_widths(df: DataFrame, table: str) -> DataFrame:
    """(Table, Column, Width): 2 + max(len(header), longest non-NULL value as text).

    One aggregate pass computes every column's longest text in parallel; the
    single result row is unpivoted into one row per column.
    """
    cols = df.columns
    longest = df.agg(*[F.max(F.length(F.col(c).cast("string"))).alias(c) for c in cols])
    longest = longest.select(*[F.col(c).cast("int").alias(c) for c in cols])
    long = longest.unpivot([], cols, "Column", "_len")
    return long.select(F.lit(table).alias("Table"), "Column",
                       (F.greatest(F.length("Column"), F.coalesce("_len", F.lit(0))) + 2).cast("int").alias("Width"))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [column_widths(df, name) for name, df in tables.items()])
