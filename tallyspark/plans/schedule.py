"""Schedule jobs: upcoming items, month events and the calendar grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import schedule as O
from tallyspark.session import configure
from tallyspark.sources.parquet import read_ledger


def _ledger(spark, folder):
    configure(spark)
    return read_ledger(spark, folder, ["debts", "bills", "accounts"])


def upcoming_items(spark: SparkSession, ledger_dir: str, as_of: dt.date = dt.date(2025, 6, 15),
                   k: int = 10) -> DataFrame:
    t = _ledger(spark, ledger_dir)
    return O.upcoming_items(t["debts"], t["bills"], t["accounts"], as_of, k)


def calendar_events(spark: SparkSession, ledger_dir: str, year: int = 2025, month: int = 2) -> DataFrame:
    t = _ledger(spark, ledger_dir)
    return O.calendar_events(t["debts"], t["bills"], t["accounts"], year, month)


def calendar_grid(spark: SparkSession, ledger_dir: str, year: int = 2025, month: int = 2,
                  today: dt.date = dt.date(2025, 2, 14)) -> DataFrame:
    t = _ledger(spark, ledger_dir)
    events = O.calendar_events(t["debts"], t["bills"], t["accounts"], year, month)
    return O.calendar_grid(events, year, month, today)


UPCOMING_ITEMS_SQL = """
WITH c AS (
  SELECT strftime(d.DueDate, '%Y-%m-%d') AS Date, a.AccountName AS Item, d.MinimumPayment AS Amount
  FROM debts d JOIN accounts a USING (AccountID)
  WHERE d.DueDate IS NOT NULL AND d.DueDate >= DATE '2025-06-15'
  UNION ALL
  SELECT '2025-06-' || right('00' || CAST(b.DueDate AS VARCHAR), 2), a.AccountName, b.EstimatedAmount
  FROM bills b JOIN accounts a USING (AccountID))
SELECT CAST(row_number() OVER (ORDER BY Date COLLATE "C" NULLS FIRST, Item COLLATE "C" NULLS FIRST,
                                        Amount NULLS FIRST) AS INTEGER) AS Position, Date, Item, Amount
FROM c ORDER BY Position LIMIT 10
"""

CALENDAR_EVENTS_SQL = """
SELECT CAST(day(d.DueDate) AS INTEGER) AS Day, 'debt' AS Kind, a.AccountName
FROM debts d JOIN accounts a USING (AccountID)
WHERE d.DueDate >= DATE '2025-02-01' AND d.DueDate < DATE '2025-03-01'
UNION ALL
SELECT b.DueDate, 'bill', a.AccountName FROM bills b JOIN accounts a USING (AccountID)
WHERE b.DueDate IS NOT NULL
"""

CALENDAR_GRID_SQL = f"""
WITH days AS (SELECT CAST(range AS DATE) AS Date FROM range(DATE '2025-02-01', DATE '2025-03-01', INTERVAL 1 DAY)),
ev AS ({CALENDAR_EVENTS_SQL})
SELECT d.Date,
       CAST((day(d.Date) - 1 + isodow(DATE '2025-02-01') - 1) // 7 + 1 AS INTEGER) AS WeekRow,
       CAST(isodow(d.Date) AS INTEGER) AS Weekday,
       d.Date = DATE '2025-02-14' AS IsToday,
       ev.Kind AS EventKind, ev.AccountName
FROM days d LEFT JOIN ev ON ev.Day = day(d.Date)
"""


def upcoming_items_by_account(spark: SparkSession, ledger_dir: str, as_of: dt.date = dt.date(2025, 6, 15),
                              k: int = 3) -> DataFrame:
    t = _ledger(spark, ledger_dir)
    return O.upcoming_items_by_account(t["debts"], t["bills"], t["accounts"], as_of, k)


UPCOMING_ITEMS_BY_ACCOUNT_SQL = """
WITH c AS (
  SELECT d.AccountID, strftime(d.DueDate, '%Y-%m-%d') AS Date, a.AccountName AS Item, d.MinimumPayment AS Amount
  FROM debts d JOIN accounts a USING (AccountID)
  WHERE d.DueDate IS NOT NULL AND d.DueDate >= DATE '2025-06-15'
  UNION ALL
  SELECT b.AccountID, '2025-06-' || right('00' || CAST(b.DueDate AS VARCHAR), 2), a.AccountName, b.EstimatedAmount
  FROM bills b JOIN accounts a USING (AccountID)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY AccountID ORDER BY Date COLLATE "C" NULLS FIRST,
                                                                    Amount NULLS FIRST) AS INTEGER) AS Position
      FROM c)
SELECT AccountID, Position, Date, Item, Amount FROM r WHERE Position <= 3
"""
