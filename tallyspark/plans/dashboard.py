"""The dashboard: four panels recomputed for one day and published together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import reports as R
from tallyspark.operators import schedule as SC
from tallyspark.session import configure, run_dir
from tallyspark.sources.parquet import read_ledger
from tallyspark.sources.store import LedgerStore

PANEL_COLUMNS = ["Panel", "Label", "Amount", "Percent", "Position"]


def dashboard_panels(t: dict[str, DataFrame], as_of: dt.date, k: int = 10) -> DataFrame:
    """(Panel, Label, Amount, Percent, Position) rows of the upcoming, goals, spending and debt panels."""
    none_int = F.lit(None).cast("int")
    upcoming = SC.upcoming_items(t["debts"], t["bills"], t["accounts"], as_of, k).select(
        F.lit("upcoming").alias("Panel"), F.col("Item").alias("Label"), "Amount",
        F.lit(None).cast("double").alias("Percent"), "Position")
    goals = R.goal_progress(t["goals"], t["goal_account_links"], t["accounts"]).select(
        F.lit("goals").alias("Panel"), "Label", F.col("CurrentAmount").alias("Amount"),
        F.col("GoalPercent").alias("Percent"), none_int.alias("Position"))
    spending = R.spending_by_category(t["payments"], t["categories"], as_of.year, as_of.month).select(
        F.lit("spending").alias("Panel"), F.col("CategoryName").alias("Label"), F.col("TotalAmount").alias("Amount"),
        F.col("SharePercent").cast("double").alias("Percent"), none_int.alias("Position"))
    debt = R.debt_distribution(t["accounts"]).select(
        F.lit("debt").alias("Panel"), F.col("AccountName").alias("Label"), F.col("AbsoluteBalance").alias("Amount"),
        F.col("SharePercent").cast("double").alias("Percent"), none_int.alias("Position"))
    return upcoming.unionByName(goals).unionByName(spending).unionByName(debt)


def dashboard_refresh(spark: SparkSession, ledger_dir: str, as_of: dt.date = dt.date(2025, 6, 15),
                      store_root: str | None = None) -> DataFrame:
    """Recompute every panel and publish them as one dashboard version; returns what was published."""
    configure(spark)
    t = read_ledger(spark, ledger_dir, ["accounts", "debts", "bills", "payments", "categories", "goals",
                                        "goal_account_links"])
    store = LedgerStore(spark, store_root or run_dir(spark, "dashboard"))
    store.publish({"dashboard": dashboard_panels(t, as_of)})
    return store.read("dashboard")
