"""Write jobs: apply a batch to the ledger held in a ``LedgerStore`` and publish the result.

Each job reads the current tables from the store, computes the new tables
as one Spark plan, writes them to new folders and publishes them together
as one version (plus a quarantine table of rejected rows with a reason).
The returned DataFrame is read back from what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import changes as C
from tallyspark.operators.edits import edit_goals, edit_revenue, edit_rows
from tallyspark.session import configure, run_dir
from tallyspark.sources.store import LedgerStore


def open_store(spark: SparkSession, ledger_dir: str, job: str, store_root: str | None = None) -> LedgerStore:
    """A store for one run of ``job`` whose unwritten tables read from ``ledger_dir``."""
    configure(spark)
    return LedgerStore(spark, store_root or run_dir(spark, job), base=ledger_dir)


def record_daily_balances(spark: SparkSession, ledger_dir: str, day: dt.date = dt.date(2025, 6, 30),
                          store_root: str | None = None) -> DataFrame:
    """Record each Active account's balance for ``day`` and return the new balance history."""
    store = open_store(spark, ledger_dir, "record_daily_balances", store_root)
    return snapshot_day(store, day)


def snapshot_day(store: LedgerStore, day: dt.date) -> DataFrame:
    """Record each Active account's balance for ``day``, rewriting only that month of history."""
    active = C.active_balances(store.read("accounts"), day)
    return upsert_history(store, active, [day.strftime("%Y-%m")])


def append_records(store: LedgerStore, table: str, batch: DataFrame, order_col: str) -> DataFrame:
    """Append a batch to ``table``, whose files so far stay as they are; returns the accepted rows as written.

    New IDs are the only ones above the previous largest key, so the
    appended rows are read back from the table by that bound.
    """
    existing = store.read(table)
    before = store.largest_id(table)
    ch = C.append_rows(existing, batch, table, order_col, F.lit(before).cast("long"))
    store.publish({f"quarantine_{table}": ch.rejected}, appended={table: ch.accepted.select(*existing.columns)})
    return store.read(table).where(F.col(existing.columns[0]) > F.lit(before))


def update_records(store: LedgerStore, table: str, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Apply keyed column updates to ``table``; returns the whole new table."""
    store.publish({table: C.update_by_key(store.read(table), updates, key, columns)})
    return store.read(table)


def edit_records(store: LedgerStore, table: str, edits: DataFrame, order_col: str) -> DataFrame:
    """Apply edits to ``table`` in order under its constraints; returns the whole new table.

    Rejected edits are kept in ``quarantine_<table>_edits`` with a reason.
    """
    change = edit_rows(store.read(table), edits, table, order_col)
    store.publish({table: change.table, f"quarantine_{table}_edits": change.rejected})
    return store.read(table)


def edit_revenue_entries(store: LedgerStore, edits: DataFrame, order_col: str) -> DataFrame:
    """Apply edits to revenue entries; returns the whole new table.

    Rejected edits are kept in ``quarantine_revenue_edits`` with a reason.
    """
    change = edit_revenue(store.read("revenue"), edits, order_col)
    store.publish({"revenue": change.table, "quarantine_revenue_edits": change.rejected})
    return store.read("revenue")


def edit_goals_and_links(store: LedgerStore, edits: DataFrame, order_col: str) -> DataFrame:
    """Apply edits to goals and their links as one version; returns each goal with its ``LinkedAccounts``.

    Rejected edits are kept in ``quarantine_goal_edits`` with a reason.
    """
    change, links = edit_goals(store.read("goals"), store.read("goal_account_links"), edits, order_col)
    store.publish({"goals": change.table, "goal_account_links": links, "quarantine_goal_edits": change.rejected})
    linked = store.read("goal_account_links").groupBy("GoalID").agg(F.array_sort(F.collect_list("AccountID")).alias("_linked"))
    return (store.read("goals").join(linked, "GoalID", "left")
            .withColumn("LinkedAccounts", F.coalesce("_linked", F.array().cast("array<bigint>"))).drop("_linked"))


def save_budgets(store: LedgerStore, entries: DataFrame) -> DataFrame:
    """Apply (CategoryID, AmountText) entries to the budget; returns the whole new budget."""
    store.publish({"budget": C.upsert_budgets(store.read("budget"), entries)})
    return store.read("budget")


def relink_goals(store: LedgerStore, goals: DataFrame, new_links: DataFrame) -> DataFrame:
    """Replace the links of ``goals`` with ``new_links``; returns the whole new links table."""
    links = C.replace_goal_links(store.read("goal_account_links"), goals, new_links)
    store.publish({"goal_account_links": links})
    return store.read("goal_account_links")


def intake_goals(store: LedgerStore, entries: DataFrame, order_col: str) -> DataFrame:
    """Add goal entries with their linked accounts; goals and links publish as one version."""
    ch, links = C.add_goals(store.read("goals"), store.read("goal_account_links"), entries, order_col)
    report = ch.accepted.select("GoalID", "GoalName", "TargetAmount", "TargetDate", "Notes", "LinkedAccounts")
    store.publish({"goals": ch.table, "goal_account_links": links, "quarantine_goals": ch.rejected,
                   "goal_intake_report": report})
    return store.read("goal_intake_report")


def onboard_accounts(store: LedgerStore, batch: DataFrame, order_col: str) -> DataFrame:
    """Open accounts and route their details; accounts, debts and bills publish as one version."""
    ch, debts, bills, report = C.open_accounts(store.read("accounts"), store.read("debts"),
                                               store.read("bills"), batch, order_col)
    store.publish({"accounts": ch.table, "debts": debts, "bills": bills,
                   "quarantine_accounts": ch.rejected, "onboarding_report": report})
    return store.read("onboarding_report")


def intake_revenue(store: LedgerStore, batch: DataFrame, order_col: str) -> DataFrame:
    """Append valid revenue entries; returns the accepted rows as stored."""
    existing = store.read("revenue")
    before = store.largest_id("revenue")
    ch = C.intake_revenue(existing, batch, order_col, F.lit(before).cast("long"))
    store.publish({"quarantine_revenue": ch.rejected}, appended={"revenue": ch.accepted.select(*existing.columns)})
    return store.read("revenue").where(F.col("RevenueID") > F.lit(before))


def resolve_payment_categories(store: LedgerStore, batch: DataFrame) -> DataFrame:
    """Resolve a batch's category names to IDs; unmatched rows go to quarantine."""
    resolved, unmatched = C.resolve_category_names(batch, store.read("categories"))
    store.publish({"resolved_payments": resolved, "quarantine_payment_categories": unmatched})
    return store.read("resolved_payments")


# Balance history is stored in monthly parts, so recording a day rewrites
# only that day's month and carries every other month over unwritten.
HISTORY_PART = "_month"


def _month_text(col):
    return F.date_format(F.trunc(col, "month"), "yyyy-MM")


def upsert_history(store: LedgerStore, latest: DataFrame, months: list[str]) -> DataFrame:
    """Merge (AccountID, Day, Balance) rows falling in ``months`` into balance history.

    Only the named months are read and rewritten; new HistoryIDs continue
    after the largest ID of the whole table, which the store records with
    each version. The first call on a table not yet stored in parts writes
    every month once.
    """
    recorded = store.max_id("balance_history")
    if store.is_partitioned("balance_history") and recorded is not None:
        touched = store.read("balance_history", months)
        merged = C.merge_balances(touched, latest, id_floor=F.lit(recorded).cast("long"))
        rows, replaced = merged, months
    else:
        full = store.read("balance_history")
        floor = full.select(F.coalesce(F.max("HistoryID"), F.lit(0)).cast("long")).scalar()
        rows, replaced = C.merge_balances(full, latest, id_floor=floor), None
    rows = rows.withColumn(HISTORY_PART, _month_text("DateRecorded"))
    store.publish({}, partitioned={"balance_history": (rows, HISTORY_PART, replaced or [], "HistoryID")})
    return store.read("balance_history")
