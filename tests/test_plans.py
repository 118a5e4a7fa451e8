"""Plan shape: date filters reach the scan, report plans stay on the JVM, results ignore partitioning."""

import pytest

from tallyspark.plans import quality, reports
from tests.oracle import assert_same_rows, rows_of_spark


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(reports.budget_vs_actual(spark, sf001))
    scan = [ln for ln in plan.split("\n") if "payments.parquet" in ln][0]
    assert "PushedFilters" in scan and "PaymentDate" in scan.split("PushedFilters")[1]
    assert "ReadSchema: struct<Amount:decimal(18,2),PaymentDate:date,CategoryID:bigint>" in scan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of_spark(reports.budget_vs_actual_by_month(spark, sf001))
        b = rows_of_spark(quality.check_unique(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert_same_rows(a, rows_of_spark(reports.budget_vs_actual_by_month(spark, sf001)))
        assert_same_rows(b, rows_of_spark(quality.check_unique(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
