"""Streams drained to the end equal their batch forms, and a restart neither loses nor repeats rows."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from tallyspark.operators import changes as C
from tallyspark.operators.reports import budget_vs_actual
from tallyspark.plans import reports as P
from tallyspark.plans import streams as ST
from tallyspark.sources.parquet import read_table
from tallyspark.sources.store import LedgerStore
from tallyspark.streaming import jobs as J
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql


def test_stream_budget_actuals_equals_batch(spark, sf001):
    got = rows_of_spark(ST.stream_budget_actuals(spark, sf001))
    assert_same_rows(got, rows_of_sql(duck(sf001), P.BUDGET_VS_ACTUAL_BY_MONTH_SQL))


def test_stream_spending_equals_batch(spark, sf001):
    got = rows_of_spark(ST.stream_spending_by_category(spark, sf001))
    assert_same_rows(got, rows_of_sql(duck(sf001), P.MONTHLY_SPENDING_TREND_SQL))


def _split_into_files(src: str, table: str, parts: int) -> str:
    """Copy one table into ``parts`` Parquet files (in row order) in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"{table}.part{i:03d}.parquet"))
    return folder


BALANCE_SNAPSHOT_SQL = ST.STREAM_BALANCE_SNAPSHOTS_SQL


def test_balance_snapshots_restart(spark, sf001):
    folder = _split_into_files(sf001, "balance_updates", 6)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    updates = J.table_stream(spark, folder, "balance_updates", "balance_updates.part*.parquet", 2)
    # First run: stop after the first trigger, as if the job were interrupted.
    q = J.balance_snapshot_query(updates, f"{work}/daily", f"{work}/checkpoint", available_now=True, wait=False)
    q.awaitTermination()
    # Resume over the same checkpoint: nothing new, nothing repeated.
    J.balance_snapshot_query(J.table_stream(spark, folder, "balance_updates", "balance_updates.part*.parquet", 2),
                             f"{work}/daily", f"{work}/checkpoint")
    got = rows_of_spark(J.latest_balances(spark, f"{work}/daily"))
    assert_same_rows(got, rows_of_sql(duck(sf001), BALANCE_SNAPSHOT_SQL))


def test_balance_snapshots_job_merges_history(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    latest = ST.stream_balance_snapshots(spark, sf001, work_root=work)
    from tallyspark.sources.store import LedgerStore
    merged = LedgerStore(spark, f"{work}/store", base=sf001).read("balance_history")
    before = read_table(spark, sf001, "balance_history")
    old_max = before.agg({"HistoryID": "max"}).first()[0]
    # Every snapshot key is in the merged history with the snapshot balance.
    joined = latest.join(merged, (latest.AccountID == merged.AccountID) & (latest.Day == merged.DateRecorded))
    assert joined.where(latest.Balance != merged.Balance).count() == 0
    assert latest.join(merged.withColumnRenamed("DateRecorded", "Day"), ["AccountID", "Day"], "left_anti").count() == 0
    # Untouched rows keep everything; new rows have fresh IDs above the old maximum.
    assert merged.where(f"HistoryID <= {old_max}").count() == before.count()
    new_ids = merged.where(f"HistoryID > {old_max}")
    assert new_ids.select("HistoryID").distinct().count() == new_ids.count()


def test_payment_ingest_restart_exactly_once(spark, sf001):
    folder = _split_into_files(sf001, "payments", 5)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = {n: read_table(spark, sf001, n) for n in ("accounts", "categories", "budget")}
    store = LedgerStore(spark, f"{work}/store", base=sf001)
    store.publish({"payments": spark.createDataFrame([], read_table(spark, sf001, "payments").schema)})
    stream = lambda: J.table_stream(spark, folder, "payments", "payments.part*.parquet", 2)
    J.payment_ingest_query(stream(), t["accounts"], t["categories"], store, f"{work}/checkpoint")
    first = store.version()
    # A stop after publishing and before the stream noted it: the last batch is replayed.
    last = max((f for f in os.listdir(f"{work}/checkpoint/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{work}/checkpoint/commits/{name}")
    J.payment_ingest_query(stream(), t["accounts"], t["categories"], store, f"{work}/checkpoint")
    ingested = store.read("payments")
    assert store.version() == first == 4
    want = J.classify_payments(read_table(spark, sf001, "payments"), t["accounts"], t["categories"])
    assert_same_rows(rows_of_spark(ingested), rows_of_spark(want.where("Reason IS NULL").drop("Reason")))
    assert_same_rows(rows_of_spark(ingested), rows_of_sql(duck(sf001), ST.PAYMENT_STREAM_INGEST_SQL))
    assert store.read("quarantine_payment_stream").count() + ingested.count() == read_table(spark, sf001, "payments").count()
    # The ledger's reports see the ingested payments.
    report = budget_vs_actual(ingested, t["categories"], t["budget"], 2024, 6)
    assert report.agg({"Actual": "sum"}).first()[0] > 0


def test_record_daily_balances_is_idempotent(spark, sf001):
    day = dt.date(2025, 6, 30)
    hist, acc = read_table(spark, sf001, "balance_history"), read_table(spark, sf001, "accounts")
    once = C.snapshot_balances(hist, acc, day)
    once_rows = rows_of_spark(once)
    twice = rows_of_spark(C.snapshot_balances(spark.createDataFrame(once_rows, once.schema), acc, day))
    assert_same_rows(once_rows, twice)
    active = acc.where("Status = 'Active'").count()
    day_rows = once.where(once.DateRecorded == day)
    assert day_rows.select("AccountID").distinct().join(
        acc.where("Status = 'Active'").select("AccountID"), "AccountID").count() == active


def test_budget_stream_resumes_with_late_files(spark, sf001):
    """Files arriving after a stop, holding back-dated payments, still update their own months."""
    import shutil

    src = _split_into_files(sf001, "payments", 6)
    live = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    for f in files[:3]:
        shutil.copy(os.path.join(src, f), os.path.join(live, f))

    def drain():
        stream = J.table_stream(spark, live, "payments", "payments.part*.parquet", 1)
        J.monthly_actuals_query(stream, f"{work}/monthly", f"{work}/checkpoint")
        return J.latest_monthly_actuals(spark, f"{work}/monthly")

    drain()
    for f in files[3:]:
        shutil.copy(os.path.join(src, f), os.path.join(live, f))
    monthly = drain()
    t = {n: read_table(spark, sf001, n) for n in ("categories", "budget")}
    from tallyspark.operators.reports import budget_vs_actual_from_monthly
    got = rows_of_spark(budget_vs_actual_from_monthly(monthly, t["categories"], t["budget"]))
    assert_same_rows(got, rows_of_sql(duck(sf001), P.BUDGET_VS_ACTUAL_BY_MONTH_SQL))


def test_balance_snapshot_compaction(spark, sf001):
    """With compaction every two batches, the winners equal those of the whole feed."""
    folder = _split_into_files(sf001, "balance_updates", 5)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    updates = J.table_stream(spark, folder, "balance_updates", "balance_updates.part*.parquet", 1)
    J.balance_snapshot_query(updates, f"{work}/daily", f"{work}/checkpoint", compact_every=2)
    assert os.path.isdir(f"{work}/daily/compacted/upto=000000000003")
    got = rows_of_spark(J.latest_balances(spark, f"{work}/daily"))
    assert_same_rows(got, rows_of_sql(duck(sf001), BALANCE_SNAPSHOT_SQL))
