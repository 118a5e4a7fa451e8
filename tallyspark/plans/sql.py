"""Parameterised read-only SQL over the ledger tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schema as S
from tallyspark.session import configure
from tallyspark.sources.parquet import read_ledger

# What Spark's parser makes of statements that do more than query.
_ACTIONS = ("org.apache.spark.sql.catalyst.plans.logical.Command", "org.apache.spark.sql.catalyst.plans.logical.ParsedStatement",
            "org.apache.spark.sql.catalyst.plans.logical.InsertIntoDir", "org.apache.spark.sql.catalyst.plans.logical.CompoundPlanStatement")


def is_query(spark: SparkSession, statement: str) -> bool:
    """Whether a statement only queries, by the plan that Spark parses from it; bad syntax raises."""
    jvm = spark.sparkContext._jvm
    loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
    actions = [jvm.java.lang.Class.forName(name, False, loader) for name in _ACTIONS]
    nodes = [spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)]
    while nodes:
        node = nodes.pop()
        if any(action.isInstance(node) for action in actions):
            return False
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return True


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], query: str, args: dict | None = None,
            fetch_one: bool = False) -> DataFrame:
    """Run one read-only statement with named parameters (``:name``) over the given tables.

    Each table is visible under its snake_case name and its ledger name.
    Statements that are not queries are refused; writes are separate jobs.
    """
    if not is_query(spark, query):
        raise ValueError("only read-only queries are allowed")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        df.createOrReplaceTempView(S.table(name).ledger_name)
    out = spark.sql(query, args=args or {})
    return out.limit(1) if fetch_one else out


PAYMENTS_BY_SOURCE_TYPE = """
SELECT a.AccountType, count(*) AS Payments, sum(p.Amount) AS Total
FROM payments p JOIN accounts a ON a.AccountID = p.SourceAccountID
WHERE p.PaymentDate >= :start AND p.PaymentDate < :end
GROUP BY a.AccountType
"""


def sql_query(spark: SparkSession, ledger_dir: str, query: str = PAYMENTS_BY_SOURCE_TYPE,
              args: dict | None = None) -> DataFrame:
    """Run ``query`` over every ledger table of ``ledger_dir`` (by default: 2024 payments by source type)."""
    configure(spark)
    if args is None and query is PAYMENTS_BY_SOURCE_TYPE:
        args = {"start": dt.date(2024, 1, 1), "end": dt.date(2025, 1, 1)}
    return run_sql(spark, read_ledger(spark, ledger_dir), query, args)


SQL_QUERY_SQL = """
SELECT a.AccountType, count(*) AS Payments, sum(p.Amount) AS Total
FROM payments p JOIN accounts a ON a.AccountID = p.SourceAccountID
WHERE p.PaymentDate >= DATE '2024-01-01' AND p.PaymentDate < DATE '2025-01-01'
GROUP BY a.AccountType
"""
