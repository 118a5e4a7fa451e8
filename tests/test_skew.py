"""One shared account holding a third of all payments: results stay exact, hot keys collapse map-side."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.operators.quality import dangling_references, repeated_values
from tallyspark.plans import quality, reports
from tallyspark.sources.parquet import read_table
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql


@pytest.fixture(scope="module")
def skewed(spark, sf001):
    """A copy of the tables where account 1 is the source of every third payment (made up for the test)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pay = read_table(spark, sf001, "payments").withColumn(
        "SourceAccountID", F.when(F.col("PaymentID") % 3 == 0, F.lit(1)).otherwise(F.col("SourceAccountID")))
    pay.coalesce(1).write.parquet(os.path.join(folder, "payments.parquet"))
    for name in ("accounts", "categories", "budget", "goals", "goal_account_links"):
        read_table(spark, sf001, name).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job,sql", [
    (reports.record_lookup, reports.RECORD_LOOKUP_SQL),
    (reports.spending_by_account_type, reports.SPENDING_BY_ACCOUNT_TYPE_SQL),
    (quality.check_domains, quality.CHECK_DOMAINS_SQL),
    (reports.budget_vs_actual_by_month, reports.BUDGET_VS_ACTUAL_BY_MONTH_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_skewed_results_are_exact(spark, skewed, job, sql):
    assert_same_rows(rows_of_spark(job(spark, skewed)), rows_of_sql(duck(skewed), sql))


def test_hot_key_is_reduced_before_the_shuffle(spark, skewed):
    plan = reports.spending_by_account_type(spark, skewed)._jdf.queryExecution().executedPlan().toString()
    lines = plan.split("\n")
    scan = max(i for i, ln in enumerate(lines) if "payments.parquet" in ln)
    above = [ln for ln in lines[:scan] if "Exchange" in ln or "HashAggregate" in ln]
    # Nearest the scan: a partial aggregate, then the first shuffle.
    assert "partial_sum" in above[-1] and "Exchange hashpartitioning" in above[-2]


def test_rows_of_one_bad_value_meet_in_several_tasks(spark):
    rows = spark.range(4000).select(F.col("id").alias("PaymentID"), F.lit(-1).cast("long").alias("CategoryID"))
    categories = spark.range(5).select(F.col("id").alias("CategoryID"))
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        for found, n in ((repeated_values(rows, "PaymentID", "CategoryID"), 3999),
                         (dangling_references(rows, S.PAYMENTS, {"CategoryID": (categories, "CategoryID")}), 4000)):
            sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == n and max(sizes) < n / 2
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
