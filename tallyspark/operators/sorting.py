"""Adaptive column sort: numeric when every value reads as money, else text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.money import parse_money
from tallyspark.operators.ordering import with_ordinal


def adaptive_sort(df: DataFrame, column: str, tie_order: list[str], ascending: bool = True,
                  position: str = "Position") -> DataFrame:
    """Number every row 1..n sorted by ``column``.

    If every value parses under the money rule the column sorts as numbers,
    otherwise the whole column sorts as text by code point (NULL as '').
    Ties keep ``tie_order``, whatever the direction. The all-numeric test is
    one partially aggregated boolean (a scalar subquery); the numbering is
    the distributed range-partitioned ordinal, never a single-task window.
    """
    parsed = parse_money(column)
    numeric = df.select(F.coalesce(F.bool_and(parsed.isNotNull()), F.lit(True))).scalar()
    num_key = F.when(numeric, parsed)
    text_key = F.when(~numeric, F.coalesce(F.col(column), F.lit("")))
    keys = [num_key.asc() if ascending else num_key.desc(),
            text_key.asc() if ascending else text_key.desc()]
    keys += [F.col(c).asc() for c in tie_order]
    return with_ordinal(df, keys, position)
