"""Distributed row numbering and ID assignment.

A global ``row_number()`` window with no partition moves every row into one
task. Instead, rows are range-partitioned on the order keys and sorted
within each partition; each partition's row count (one number per
partition) gives its offset, and a row's ordinal is its partition's offset
plus its index inside the partition.

The counts and the numbering are two uses of the same range-partitioned
rows. Spark would plan them as two shuffles (the count side is column-pruned,
so the exchange is not reused) whose sampled range bounds can differ when the
input order is not fixed, so the partitioned rows are checkpointed to the
shared checkpoint folder first: both uses then read identical partitions,
and a lost executor cannot change them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_ordinal(df: DataFrame, order_by, name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order_by`` (rows tied on every key get distinct numbers)."""
    keys = [_key(c) for c in order_by]
    # Without a number, Spark fits the ranges to the size of the rows.
    sizes = [num_partitions] if num_partitions else []
    ranged = (df.repartitionByRange(*sizes, *keys).sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so the unpartitioned window and
    # the broadcast below stay small at any data size.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local_index = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local_index + 1).cast("long"))
            .drop("_part", "_mono", "_offset"))


def max_id(existing: DataFrame, id_col: str) -> Column:
    """The largest existing ID (0 for an empty table) as a scalar subquery."""
    return existing.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def assign_ids(batch: DataFrame, order_by, id_col: str, after: Column | int = 0,
               num_partitions: int | None = None) -> DataFrame:
    """Give each batch row ``id_col`` = after + 1, after + 2, ... in ``order_by`` order."""
    after = F.lit(after) if isinstance(after, int) else after
    numbered = with_ordinal(batch, order_by, "_ord", num_partitions)
    return numbered.withColumn(id_col, (F.col("_ord") + after).cast("long")).drop("_ord")
