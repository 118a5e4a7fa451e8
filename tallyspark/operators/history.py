"""What recorded balances and dated movements tell about the past.

Movements are first added up per account and day. However busy an account is,
it then has at most one row for each day of the calendar, so a window over an
account's days stays small, and a third of all payments in one account costs
no more than a row per day from each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.operators.projection import revenue_credits


def movements(payments: DataFrame, revenue: DataFrame) -> DataFrame:
    """``AccountID``, ``Date``, ``Kind``, ``RecordID`` and ``Change`` for each way in which a payment or revenue row moves a balance.

    A payment takes its amount out of its source ('out') and puts it into its
    destination, if it has one ('in'); revenue credits accounts by its
    allocations ('revenue').
    """
    move = lambda df, account, date, kind, record, change: df.select(
        F.col(account).alias("AccountID"), F.col(date).alias("Date"), F.lit(kind).alias("Kind"), F.col(record).alias("RecordID"), change.cast(S.MONEY).alias("Change"))
    paid = payments.where("DestinationAccountID is not null")
    return (move(payments, "SourceAccountID", "PaymentDate", "out", "PaymentID", -F.col("Amount"))
            .unionByName(move(paid, "DestinationAccountID", "PaymentDate", "in", "PaymentID", F.col("Amount")))
            .unionByName(move(revenue_credits(revenue), "AccountID", "DateReceived", "revenue", "RevenueID", F.col("Credit"))))


def balance_reconciliation(history: DataFrame, accounts: DataFrame, moved: DataFrame) -> DataFrame:
    """How much of each change between two recorded balances of an account its ``movements`` explain.

    Of records that repeat an account and day, the one with the largest
    HistoryID counts. A movement belongs to the first record on its day or
    later. Accounts not in ``accounts`` and an account's first record are left
    out.
    """
    records = history.select("AccountID", F.col("DateRecorded").alias("Day"), F.struct("HistoryID", "Balance").alias("record"), F.lit(None).cast(S.MONEY).alias("moved"))
    changes = moved.select("AccountID", F.col("Date").alias("Day"), F.lit(None).cast(records.schema["record"].dataType).alias("record"), F.col("Change").alias("moved"))
    days = records.unionByName(changes).groupBy("AccountID", "Day").agg(F.max("record").alias("record"), F.coalesce(F.sum("moved"), F.lit(0)).alias("moved"))
    by_day = Window.partitionBy("AccountID").orderBy("Day")
    so_far = days.withColumn("so_far", F.sum("moved").over(by_day)).where("record is not null")
    before = lambda c: F.lag(c).over(by_day)
    rows = so_far.select("AccountID", before("Day").alias("FromDay"), F.col("Day").alias("ToDay"),
                         (F.col("record.Balance") - before("record.Balance")).cast(S.MONEY).alias("Change"),
                         (F.col("so_far") - before("so_far")).cast(S.MONEY).alias("Moved")).where("FromDay is not null")
    return rows.join(accounts.select("AccountID").distinct(), "AccountID", "left_semi").withColumn("Unexplained", (F.col("Change") - F.col("Moved")).cast(S.MONEY))


def _counted(kind: str, balance: Column) -> Column:
    """An account's part of savings or debt at a balance."""
    if kind == "Savings":
        return F.when(F.col("AccountType").isin(list(S.SAVINGS_TYPES)), balance)
    return F.when(F.col("AccountType").isin(list(S.DEBT_TYPES)) & (balance < 0), -balance)


def net_worth_history(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """``Month``, ``Savings``, ``Debt`` and ``NetWorth`` for every month from the first record to the last.

    An account counts with its last record up to the end of the month. Instead
    of a row for each account and month, only the changes from one month with
    records to the next are added up, and then the months in turn.
    """
    month = F.trunc("DateRecorded", "month")
    last = (history.groupBy("AccountID", month.alias("Month")).agg(F.max_by("Balance", F.struct("DateRecorded", "HistoryID")).alias("Balance"))
            .join(accounts.select("AccountID", "AccountType"), "AccountID"))
    by_month = Window.partitionBy("AccountID").orderBy("Month")
    kinds = ("Savings", "Debt")
    steps = last.withColumn("_before", F.lag("Balance").over(by_month)).select(
        "Month", *((F.coalesce(_counted(k, F.col("Balance")), F.lit(0)) - F.coalesce(_counted(k, F.col("_before")), F.lit(0))).alias(k) for k in kinds))
    # One row for each month of the calendar from here on.
    months = (history.agg(F.min(month).alias("a"), F.max(month).alias("b")).where("a is not null")
              .select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("Month")))
    sums = months.join(steps.groupBy("Month").agg(*(F.sum(k).alias(k) for k in kinds)), "Month", "left")
    running = lambda k: F.coalesce(F.sum(k).over(Window.orderBy("Month")), F.lit(0)).cast(S.MONEY).alias(k)
    return sums.select("Month", *(running(k) for k in kinds)).withColumn("NetWorth", (F.col("Savings") - F.col("Debt")).cast(S.MONEY))


def account_register(accounts: DataFrame, moved: DataFrame) -> DataFrame:
    """Each account's ``movements`` in order, with the balance after each; the last one leaves the current balance.

    Movements are ordered by date, kind (in, out, revenue) and RecordID. The
    balance at the end of a day comes from the sums of the days after it, and
    the rows of one day are added up among themselves, so that an account's
    whole past is never in one window.
    """
    known = moved.join(accounts.select("AccountID").distinct(), "AccountID", "left_semi")
    days = known.groupBy("AccountID", "Date").agg(F.sum("Change").alias("_day"))
    later = Window.partitionBy("AccountID").orderBy(F.desc("Date")).rowsBetween(Window.unboundedPreceding, -1)
    closing = (days.withColumn("_later", F.coalesce(F.sum("_day").over(later), F.lit(0))).join(accounts.select("AccountID", "Balance"), "AccountID")
               .select("AccountID", "Date", (F.col("Balance") - F.col("_later")).alias("_closing")))
    rest = Window.partitionBy("AccountID", "Date").orderBy(F.desc("Kind"), F.desc("RecordID")).rowsBetween(Window.unboundedPreceding, -1)
    within = known.withColumn("_rest", F.coalesce(F.sum("Change").over(rest), F.lit(0)))
    return (within.join(closing, ["AccountID", "Date"])
            .select("AccountID", "Date", "Kind", "RecordID", "Change", (F.col("_closing") - F.col("_rest")).cast(S.MONEY).alias("BalanceAfter")))
