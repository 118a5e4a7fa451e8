"""Due-date schedule: upcoming items, month calendars and the Monday-first grid."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import bill_due_text, in_month


def upcoming_items(debts: DataFrame, bills: DataFrame, accounts: DataFrame, as_of: dt.date,
                   k: int = 10) -> DataFrame:
    """The first ``k`` items due: debts due on or after ``as_of`` and every bill of this month.

    Sorted by the date text (NULLs first), then Item, then Amount (NULLs first).
    The top-k is planned as a per-partition top-k plus one merge of at most
    k rows per partition, so only k rows are ever numbered.
    """
    names = accounts.select("AccountID", F.col("AccountName").alias("Item"))
    debt_items = (debts.where(F.col("DueDate").isNotNull() & (F.col("DueDate") >= F.lit(as_of)))
                  .join(names, "AccountID")
                  .select(F.date_format("DueDate", "yyyy-MM-dd").alias("Date"), "Item",
                          F.col("MinimumPayment").alias("Amount")))
    bill_items = (bills.join(names, "AccountID")
                  .select(bill_due_text("DueDate", as_of.year, as_of.month).alias("Date"), "Item",
                          F.col("EstimatedAmount").alias("Amount")))
    order = [F.col("Date").asc_nulls_first(), F.col("Item").asc_nulls_first(),
             F.col("Amount").asc_nulls_first()]
    top = debt_items.unionByName(bill_items).orderBy(*order).limit(k)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("Position"), "Date", "Item", "Amount")


def calendar_events(debts: DataFrame, bills: DataFrame, accounts: DataFrame,
                    year: int, month: int) -> DataFrame:
    """(Day, Kind, AccountName): debts due in the month, and every bill by its stored day.

    Bills recur monthly, so a bill's day is kept whatever the month's length.
    Bills without a day are skipped. Repeats stay.
    """
    names = accounts.select("AccountID", "AccountName")
    debt_ev = (debts.where(in_month("DueDate", year, month)).join(names, "AccountID")
               .select(F.dayofmonth("DueDate").alias("Day"), F.lit("debt").alias("Kind"), "AccountName"))
    bill_ev = (bills.where(F.col("DueDate").isNotNull()).join(names, "AccountID")
               .select(F.col("DueDate").cast("int").alias("Day"), F.lit("bill").alias("Kind"), "AccountName"))
    return debt_ev.unionByName(bill_ev)


def month_days(spark, year: int, month: int, today: dt.date) -> DataFrame:
    """Every date of the month with WeekRow (Monday-first), Weekday (1 = Monday) and IsToday."""
    first = dt.date(year, month, 1)
    last = dt.date(year, month, calendar.monthrange(year, month)[1])
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("Date"))
    first_wd = first.weekday()
    return days.select(
        "Date",
        (F.floor((F.dayofmonth("Date") - 1 + F.lit(first_wd)) / 7) + 1).cast("int").alias("WeekRow"),
        (F.weekday("Date") + 1).cast("int").alias("Weekday"),
        (F.col("Date") == F.lit(today)).alias("IsToday"),
        F.dayofmonth("Date").alias("_day"))


def calendar_grid(events: DataFrame, year: int, month: int, today: dt.date) -> DataFrame:
    """Place (Day, Kind, AccountName) events on the month's dates; days the month lacks vanish.

    Events meet the month's dates (at most 31 rows, broadcast) in an inner
    join; dates without events are found against the distinct event days.
    """
    days = month_days(events.sparkSession, year, month, today)
    ev = events.select(F.col("Day").alias("_day"), F.col("Kind").alias("EventKind"), "AccountName")
    with_events = ev.join(F.broadcast(days), "_day")
    event_days = ev.select("_day").distinct()
    empty = (days.join(event_days, "_day", "left_anti")
             .withColumn("EventKind", F.lit(None).cast("string"))
             .withColumn("AccountName", F.lit(None).cast("string")))
    cols = ["Date", "WeekRow", "Weekday", "IsToday", "EventKind", "AccountName"]
    return with_events.select(*cols).unionByName(empty.select(*cols))


def upcoming_items_by_account(debts: DataFrame, bills: DataFrame, accounts: DataFrame, as_of: dt.date,
                              k: int = 3) -> DataFrame:
    """The first ``k`` items due per account, ordered as in ``upcoming_items``.

    The per-account rank is a window limited to k rows per group, which
    Spark plans as a per-partition group limit before the shuffle, so an
    account with many detail rows sends at most k rows per task.
    """
    names = accounts.select("AccountID", F.col("AccountName").alias("Item"))
    debt_items = (debts.where(F.col("DueDate").isNotNull() & (F.col("DueDate") >= F.lit(as_of)))
                  .join(names, "AccountID")
                  .select("AccountID", F.date_format("DueDate", "yyyy-MM-dd").alias("Date"), "Item",
                          F.col("MinimumPayment").alias("Amount")))
    bill_items = (bills.join(names, "AccountID")
                  .select("AccountID", bill_due_text("DueDate", as_of.year, as_of.month).alias("Date"), "Item",
                          F.col("EstimatedAmount").alias("Amount")))
    order = [F.col("Date").asc_nulls_first(), F.col("Amount").asc_nulls_first()]
    rank = F.row_number().over(Window.partitionBy("AccountID").orderBy(*order))
    return (debt_items.unionByName(bill_items).withColumn("Position", rank.cast("int"))
            .where(F.col("Position") <= k).select("AccountID", "Position", "Date", "Item", "Amount"))
