"""Tasks keep their size when tables grow. The rows are made up."""

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.ordering import with_ordinal
from tallyspark.session import configure


@pytest.fixture
def few_partitions(spark):
    """The session with three shuffle partitions, and scans that aren't split for more cores."""
    names = {"spark.sql.shuffle.partitions": "3", "spark.sql.files.minPartitionNum": "1"}
    before = {n: spark.conf.get(n, None) for n in names}
    for n, v in names.items():
        spark.conf.set(n, v)
    yield configure(spark)
    for n, v in before.items():
        spark.conf.set(n, v) if v else spark.conf.unset(n)


def test_groups_are_dealt_over_many_partitions(few_partitions):
    plan = few_partitions.range(10).groupBy(F.expr("id % 5")).count()._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan and ", 200)" in plan


def test_a_large_table_is_read_in_small_splits(few_partitions, tmp_path):
    few_partitions.range(0, 5_000_000, 1, 1).select(F.xxhash64("id").alias("x")).write.option("parquet.block.size", 4 << 20).parquet(str(tmp_path / "t"))
    assert few_partitions.read.parquet(str(tmp_path / "t")).rdd.getNumPartitions() > 1


def test_numbered_rows_lie_in_ranges_that_fit_their_size(few_partitions):
    rows = few_partitions.range(100).withColumn("k", -F.col("id"))
    assert "rangepartitioning(k" in (plan := _shuffled(rows)) and ", 200)" in plan
    assert [r.n for r in with_ordinal(rows, ["k"], "n").orderBy("k").collect()] == list(range(1, 101))


def _shuffled(rows):
    """The plan of the rows that with_ordinal stores."""
    seen, plain = [], type(rows).checkpoint

    def checkpoint(df, *args, **kw):
        seen.append(df._jdf.queryExecution().executedPlan().toString())
        return plain(df, *args, **kw)
    with pytest.MonkeyPatch.context() as m:
        m.setattr(type(rows), "checkpoint", checkpoint)
        with_ordinal(rows, ["k"], "n")
    return seen[0]


def test_generated_code_is_small_enough_to_be_compiled(few_partitions):
    assert int(few_partitions.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
