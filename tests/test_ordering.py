"""Distributed numbering gives 1..n in order, also over shuffled input."""

from pyspark.sql import functions as F

from tallyspark.operators.ordering import assign_ids, with_ordinal
from tallyspark.operators.sorting import adaptive_sort


def test_ordinal_after_shuffle_is_dense_and_ordered(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"))
    shuffled = base.repartition(13, "k").groupBy("k").agg(F.count("*").alias("c"))
    out = with_ordinal(shuffled, ["k"], "n", num_partitions=6).collect()
    by_k = sorted(out, key=lambda r: r.k)
    assert [r.n for r in by_k] == list(range(1, len(by_k) + 1))


def test_assign_ids_starts_after(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "o long")
    got = {r.o: r.ID for r in assign_ids(df, ["o"], "ID", 41).collect()}
    assert got == {1: 42, 2: 43, 3: 44}


def test_adaptive_sort_numeric_and_text(spark):
    # Balance texts made up for the test. Money-like text: all values parse, so the sort is numeric.
    rows = [("a", 1, "$1,000"), ("a", 2, "9"), ("a", 3, "20")]
    df = spark.createDataFrame(rows, "SourceFile string, LineNumber long, Balance string")
    got = [r.Balance for r in adaptive_sort(df, "Balance", ["SourceFile", "LineNumber"]).orderBy("Position").collect()]
    assert got == ["9", "20", "$1,000"]
    # One blank value makes the whole column sort as text.
    df2 = spark.createDataFrame(rows + [("a", 4, "")], df.schema)
    got = [r.Balance for r in adaptive_sort(df2, "Balance", ["SourceFile", "LineNumber"]).orderBy("Position").collect()]
    assert got == ["", "$1,000", "20", "9"]
    desc = adaptive_sort(df2, "Balance", ["SourceFile", "LineNumber"], ascending=False).orderBy("Position")
    assert [r.Balance for r in desc.collect()] == ["9", "20", "$1,000", ""]
