"""Rules that keep malformed or repeated input from changing a ledger, and streams over both table layouts."""

import pytest
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.functions.money import parse_whole_number
from tallyspark.operators import changes
from tallyspark.plans import reports, sql, streams


def test_the_last_of_repeated_updates_holds(spark):
    current = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    updates = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z"), (1, None)], "id long, name string").coalesce(1)
    assert sorted(map(tuple, changes.update_by_key(current, updates, "id", ["name"]).collect())) == [(1, None), (2, "b")]


def test_a_small_fraction_is_no_whole_number(spark):
    df = spark.createDataFrame([("10.000000001",), ("10.0",)], "t string")
    assert [r[0] for r in df.select(parse_whole_number("t")).collect()] == [None, 10]


@pytest.mark.parametrize("query", ["WITH x AS (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '/x' USING parquet SELECT * FROM x",
                                   "FROM t INSERT INTO u SELECT *", "DROP TABLE t", "WITH x AS (SELECT 1) DELETE FROM t"])
def test_statements_that_write_are_refused(spark, query):
    with pytest.raises(ValueError):
        sql.run_sql(spark, {}, query)


def test_text_that_names_a_statement_is_no_write(spark):
    assert sql.run_sql(spark, {}, "SELECT 'insert into t' AS a").first()[0] == "insert into t"


def test_streams_read_tables_of_many_files(spark, sf0001, tmp_path):
    for name in ("payments", "categories", "budget"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/ledger/{name}.parquet")
    run = lambda: streams.stream_budget_actuals(spark, f"{tmp_path}/ledger", f"{tmp_path}/work")
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(run()) == rows(reports.budget_vs_actual_by_month(spark, sf0001))
    spark.read.parquet(f"{sf0001}/payments.parquet").withColumn("PaymentID", F.col("PaymentID") + 10**9).write.mode("append").parquet(
        f"{tmp_path}/ledger/payments.parquet")
    assert rows(run()) == rows(reports.budget_vs_actual_by_month(spark, f"{tmp_path}/ledger"))


def test_a_comment_does_not_hide_a_write(spark, sf0001, tmp_path):
    hidden = f"WITH a AS (SELECT 1 AS x) -- it's\nINSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING parquet SELECT * FROM a"
    with pytest.raises(ValueError):
        sql.sql_query(spark, sf0001, hidden, {})
    assert not (tmp_path / "out").exists()
    assert sql.sql_query(spark, sf0001, "/* INSERT INTO x */ SELECT 'DELETE FROM y' AS t, :n AS n -- it's", {"n": 2}).collect() == [("DELETE FROM y", 2)]


def test_an_explicit_null_detail_stays_null(spark):
    frame = lambda name, rows: spark.createDataFrame(rows, S.table(name).struct)
    batch = spark.createDataFrame([(1, "Card", "Loan", (None, None))], "o long, AccountName string, AccountType string, Detail struct<InterestRate: decimal(9,4), DueDate: date>")
    batch = batch.withColumn("Detail", F.struct("Detail.InterestRate", "Detail.DueDate", F.lit(None).cast("decimal(18,2)").alias("EstimatedAmount"), F.lit(None).cast("int").alias("DueDay")))
    _, debts, _, _ = changes.open_accounts(frame("accounts", []), frame("debts", []), frame("bills", []), batch, "o")
    assert [(r.DebtID, r.InterestRate, r.MinimumPayment) for r in debts.collect()] == [(1, None, 0)]
