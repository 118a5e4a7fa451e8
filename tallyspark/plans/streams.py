"""Streaming jobs over a ledger folder, drained with an available-now trigger.

Each job starts (or resumes, when given the same ``work_root``) its
streaming query, waits until every available file is processed, and returns
the figures as they stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.operators import reports as R
from tallyspark.plans.changes import upsert_history
from tallyspark.session import configure, run_dir
from tallyspark.sources.parquet import read_ledger, read_table
from tallyspark.sources.store import LedgerStore
from tallyspark.streaming import jobs as J


def _payments(spark, ledger_dir, max_files):
    return J.table_stream(spark, ledger_dir, "payments", max_files_per_trigger=max_files)


def drain_monthly_actuals(spark: SparkSession, ledger_dir: str, work_root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    J.monthly_actuals_query(_payments(spark, ledger_dir, max_files_per_trigger),
                            f"{work_root}/monthly_actuals", f"{work_root}/checkpoint")
    return J.latest_monthly_actuals(spark, f"{work_root}/monthly_actuals")


def stream_budget_actuals(spark: SparkSession, ledger_dir: str, work_root: str | None = None) -> DataFrame:
    """Budget against actual for every month, kept current from the payments stream."""
    configure(spark)
    work_root = work_root or run_dir(spark, "stream_budget_actuals")
    monthly = drain_monthly_actuals(spark, ledger_dir, work_root)
    t = read_ledger(spark, ledger_dir, ["categories", "budget"])
    return R.budget_vs_actual_from_monthly(monthly, t["categories"], t["budget"])


def stream_spending_by_category(spark: SparkSession, ledger_dir: str, work_root: str | None = None) -> DataFrame:
    """Monthly spending per budget category and its share, kept current from the payments stream."""
    configure(spark)
    work_root = work_root or run_dir(spark, "stream_spending_by_category")
    monthly = drain_monthly_actuals(spark, ledger_dir, work_root)
    return R.spending_from_monthly(monthly, read_table(spark, ledger_dir, "categories"))


def stream_balance_snapshots(spark: SparkSession, ledger_dir: str, work_root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest balance per account and day from the balance-update stream, merged into balance history.

    The merged balance history is published as a new version in the store
    under ``work_root``; the returned DataFrame is the per-day snapshot.
    """
    configure(spark)
    work_root = work_root or run_dir(spark, "stream_balance_snapshots")
    updates = J.table_stream(spark, ledger_dir, "balance_updates", max_files_per_trigger=max_files_per_trigger)
    J.balance_snapshot_query(updates, f"{work_root}/daily", f"{work_root}/checkpoint")
    latest = J.latest_balances(spark, f"{work_root}/daily")
    store = LedgerStore(spark, f"{work_root}/store", base=ledger_dir)
    # The months touched are bounded by the calendar, so listing them is small.
    months = [r[0] for r in latest.select(F.date_format("Day", "yyyy-MM")).distinct().collect()]
    upsert_history(store, latest, months)
    return latest


def payment_stream_ingest(spark: SparkSession, ledger_dir: str, work_root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Take the payments stream into a ledger that starts without payments; returns its payments table.

    The ledger is the store under ``work_root``; invalid rows are quarantined
    there. A later run with the same ``work_root`` goes on where this one ended.
    """
    configure(spark)
    work_root = work_root or run_dir(spark, "payment_stream_ingest")
    store = LedgerStore(spark, f"{work_root}/store", base=ledger_dir)
    if not store.has_version("payments"):
        store.publish({"payments": spark.createDataFrame([], S.PAYMENTS.struct)})
    J.payment_ingest_query(_payments(spark, ledger_dir, max_files_per_trigger), store.read("accounts"), store.read("categories"),
                           store, f"{work_root}/checkpoint")
    return store.read("payments")


PAYMENT_STREAM_INGEST_SQL = """
SELECT p.* FROM payments p
WHERE p.Amount IS NOT NULL AND p.PaymentDate IS NOT NULL AND p.SourceAccountID IS NOT NULL
  AND p.CategoryID IS NOT NULL
  AND p.SourceAccountID IN (SELECT AccountID FROM accounts)
  AND (p.DestinationAccountID IS NULL OR p.DestinationAccountID IN (SELECT AccountID FROM accounts))
  AND p.CategoryID IN (SELECT CategoryID FROM categories)
"""

STREAM_BALANCE_SNAPSHOTS_SQL = """
SELECT AccountID, CAST(ChangedAt AT TIME ZONE 'UTC' AS DATE) AS Day,
       arg_max(Balance, (ChangedAt, UpdateID)) AS Balance, max_by(UpdateID, (ChangedAt, UpdateID)) AS UpdateID
FROM balance_updates GROUP BY ALL
"""
