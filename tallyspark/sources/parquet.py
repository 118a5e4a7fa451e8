"""Read ledger tables from Parquet with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schema as S


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{S.table(name).name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One ledger table, every row, its declared columns in declared order."""
    t = S.table(name)
    return spark.read.schema(t.struct).parquet(table_path(folder, t.name)).select(*t.column_names)


def read_ledger(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    """A name -> DataFrame mapping over a folder holding ``<table>.parquet`` files."""
    names = names or [t.name for t in S.LEDGER_TABLES]
    return {S.table(n).name: read_table(spark, folder, n) for n in names}
