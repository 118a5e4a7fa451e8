"""Structured Streaming jobs that keep ledger figures current as rows arrive.

Sources are file streams over a table folder (new Parquet files are new
rows). Every query checkpoints its source offsets (and state) under a
checkpoint folder, so a stopped query resumes where it left off.

* Monthly figures: the state is one running sum per (month, category),
  bounded by the calendar and the category list, kept in complete mode with
  no watermark, so a payment dated years back still updates its month.
* Balance snapshots: each micro-batch is reduced to the latest change per
  (account, UTC day) and appended; the winner over all batches is the same
  whatever the batch boundaries or redeliveries, so no streaming state (and
  no lateness limit) is needed.
* Payment ingest: each micro-batch is checked against accounts and categories
  and added to the ledger's own payments table as one named version.

``foreachBatch`` outputs are written once per batch ID: a replayed batch
whose output is already committed is skipped, so a restart never repeats it.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.functions.dates import month_start, utc_date
from tallyspark.sources.store import LedgerStore


def table_stream(spark: SparkSession, ledger_dir: str, table: str, files: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of a ledger table's rows with its declared schema.

    The table is ``<table>.parquet`` in ``ledger_dir``, a single file or a
    folder of part files, unless ``files`` is another pattern. A stream takes
    a single file only by a pattern, so the table's own path is one too.
    """
    t = S.table(table)
    files = files or f"{t.name[:-1]}[{t.name[-1]}].parquet"
    reader = spark.readStream.schema(t.struct)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{ledger_dir.rstrip('/')}/{files}").select(*t.column_names)


def _committed(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path}/attempt=*/_SUCCESS")
        return True
    except AnalysisException:
        return False


def write_batch_once(df: DataFrame, batch_id: int, sink: str) -> None:
    """Write one micro-batch's output under its batch ID unless it was already committed.

    Each attempt has its own folder, so files that a stopped run left behind
    are never mixed with those of the next one.
    """
    path = f"{sink}/batch={batch_id:012d}"
    if not _committed(df.sparkSession, path):
        df.write.parquet(f"{path}/attempt={time.time_ns()}")


def _run(query, wait: bool):
    if wait:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise exc
    return query


def monthly_actuals_query(payments: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                          wait: bool = True):
    """Keep (Month, CategoryID, Actual) current; each trigger writes the full table."""
    totals = (payments.groupBy(month_start("PaymentDate").alias("Month"), "CategoryID")
              .agg(F.sum("Amount").alias("Actual")))
    w = (totals.writeStream.outputMode("complete")
         .foreachBatch(lambda df, bid: write_batch_once(df, bid, sink))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return _run(w.start(), wait)


def latest_monthly_actuals(spark: SparkSession, sink: str) -> DataFrame:
    """The monthly totals written by the most recent trigger."""
    snaps = spark.read.parquet(sink)
    last = snaps.select(F.max(F.struct("batch", "attempt"))).scalar()
    return snaps.where(F.struct("batch", "attempt") == last).drop("batch", "attempt")


def daily_latest(updates: DataFrame) -> DataFrame:
    """(AccountID, Day, ChangedAt, UpdateID, Balance) of the latest change per account and UTC day."""
    return (updates.groupBy("AccountID", utc_date("ChangedAt").alias("Day"))
            # Latest change wins: later ChangedAt, then larger UpdateID.
            .agg(F.max_by(F.struct("ChangedAt", "UpdateID", "Balance"), F.struct("ChangedAt", "UpdateID")).alias("w"))
            .select("AccountID", "Day", "w.ChangedAt", "w.UpdateID", "w.Balance"))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def latest_balances(spark: SparkSession, sink: str) -> DataFrame:
    """(AccountID, Day, Balance, UpdateID): the winner over every batch written so far."""
    return _winners(spark, sink).select("AccountID", "Day", "Balance", "UpdateID")


def _winners(spark: SparkSession, sink: str, upto: int | None = None) -> DataFrame:
    """Winners with their ChangedAt, from the newest compacted snapshot plus the partials after it."""
    cols = ["AccountID", "Day", "ChangedAt", "UpdateID", "Balance"]
    compacted = _read_or_none(spark, f"{sink}/compacted")
    partials = _read_or_none(spark, f"{sink}/partials")
    parts = []
    last = None
    if compacted is not None:
        if upto is not None:
            compacted = compacted.where(F.col("upto") <= upto)
        last = compacted.select(F.coalesce(F.max("upto"), F.lit(-1))).scalar()
        parts.append(compacted.where(F.col("upto") == last).select(*cols))
    if partials is not None:
        newer = partials if last is None else partials.where(F.col("batch") > last)
        if upto is not None:
            newer = newer.where(F.col("batch") <= upto)
        parts.append(newer.select(*cols))
    if not parts:
        raise FileNotFoundError(f"no balance snapshots under {sink}")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return daily_latest(rows)


def _snapshot_batch(sink: str, compact_every: int):
    def run(df: DataFrame, batch_id: int) -> None:
        write_batch_once(daily_latest(df), batch_id, f"{sink}/partials")
        if compact_every and batch_id % compact_every == compact_every - 1:
            path = f"{sink}/compacted/upto={batch_id:012d}"
            if not _committed(df.sparkSession, path):
                _winners(df.sparkSession, sink, upto=batch_id).write.parquet(f"{path}/attempt={time.time_ns()}")
    return run


def balance_snapshot_query(updates: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                           wait: bool = True, compact_every: int = 50):
    """Append each micro-batch's per-(account, day) winners to ``sink``.

    Every ``compact_every`` batches the winners so far are written as one
    compacted snapshot, so readers skip the partials it already covers.
    """
    w = (updates.writeStream.outputMode("append")
         .foreachBatch(_snapshot_batch(sink, compact_every))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return _run(w.start(), wait)


# Reasons a payment is quarantined, in the order they are tested.
PAYMENT_REASONS = ("missing_field", "unknown_source", "unknown_destination", "unknown_category")


def classify_payments(payments: DataFrame, accounts: DataFrame, categories: DataFrame) -> DataFrame:
    """Payments with Reason = the first failing rule, NULL when the row is valid."""
    acc_src = accounts.select(F.col("AccountID").alias("SourceAccountID"), F.lit(True).alias("_src"))
    acc_dst = accounts.select(F.col("AccountID").alias("DestinationAccountID"), F.lit(True).alias("_dst"))
    cats = categories.select("CategoryID", F.lit(True).alias("_cat")).distinct()
    j = (payments.join(acc_src.distinct(), "SourceAccountID", "left")
         .join(acc_dst.distinct(), "DestinationAccountID", "left")
         .join(cats, "CategoryID", "left"))
    missing = (F.col("Amount").isNull() | F.col("PaymentDate").isNull() | F.col("SourceAccountID").isNull()
               | F.col("CategoryID").isNull())
    reason = (F.when(missing, F.lit("missing_field"))
              .when(F.col("_src").isNull(), F.lit("unknown_source"))
              .when(F.col("DestinationAccountID").isNotNull() & F.col("_dst").isNull(), F.lit("unknown_destination"))
              .when(F.col("_cat").isNull(), F.lit("unknown_category")))
    return j.select(*S.PAYMENTS.column_names, reason.alias("Reason"))


def payment_ingest_query(payments: DataFrame, accounts: DataFrame, categories: DataFrame, store: LedgerStore, checkpoint: str,
                         available_now: bool = True, wait: bool = True):
    """Add valid payments to the store's payments table, and invalid ones to ``quarantine_payment_stream``.

    Each micro-batch is checked once, and its rows are published together as
    one version named after the checkpoint folder and the batch. A batch that
    is replayed after a stop finds its name in the version log and adds
    nothing.
    """
    def ingest(batch: DataFrame, batch_id: int) -> None:
        tagged = classify_payments(batch, accounts, categories).checkpoint()
        store.publish({}, appended={"payments": tagged.where("Reason is null").drop("Reason"),
                                    "quarantine_payment_stream": tagged.where("Reason is not null").select("PaymentID", "Reason")},
                      batch=f"{checkpoint}#{batch_id}")

    w = payments.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return _run(w.start(), wait)
