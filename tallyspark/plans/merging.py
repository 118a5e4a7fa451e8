"""Jobs that merge accounts, or whole ledgers, and publish all tables they change as one version."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.operators import merging as M
from tallyspark.operators.ordering import assign_ids
from tallyspark.plans.changes import HISTORY_PART, open_store
from tallyspark.sources.store import LedgerStore

REPORT = "Table string, RecordID long, Column string, OldAccountID long, NewAccountID long"


def merge_repeated_accounts(store: LedgerStore) -> DataFrame:
    """Merge accounts of exactly the same name into the one with the lowest ID.

    All references in the ledger move to the account that stays. Returns one
    row for each changed reference; a second run finds nothing to change.
    """
    accounts = store.read("accounts")
    moved = M.repeated_accounts(accounts).checkpoint()
    if moved.isEmpty():
        return store.spark.createDataFrame([], REPORT)
    tables = {n: store.read(n) for n in (*M.ACCOUNT_COLUMNS, "revenue")}
    changes = M.account_reference_changes(tables, moved).checkpoint()
    changed = {r[0] for r in changes.select("Table").distinct().collect()}
    new = {n: M.with_moved_references(df, n, changes) for n, df in tables.items() if S.table(n).ledger_name in changed}
    kept = accounts.join(moved, accounts["AccountID"] == moved["Old"], "left_anti")
    store.publish({"accounts": kept, **new, "account_merge_report": changes})
    return store.read("account_merge_report")


def account_merge(spark: SparkSession, ledger_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the repeated accounts of a ledger folder; returns the changed references."""
    return merge_repeated_accounts(open_store(spark, ledger_dir, "account_merge", store_root))


def consolidate(store: LedgerStore, other: dict[str, DataFrame]) -> DataFrame:
    """Take the rows of another ledger into this one, with new IDs; returns the payments taken over.

    Accounts and payments are numbered on without gaps, in order of their old
    IDs; a name that is taken gets the account's new ID in brackets. Categories
    become those of exactly the same name, or new ones. Rows that refer to an
    account, category or goal which the other ledger lacks go to
    ``quarantine_consolidation``, as their IDs could mean something else here.
    This ledger's own files stay as they are.
    """
    floor = {n: store.largest_id(n) for n in other}
    numbered = assign_ids(other["accounts"].withColumn("Old", F.col("AccountID")), ["Old"], "AccountID", floor["accounts"])
    accounts = M.with_free_names(numbered, store.read("accounts"), "AccountID", "AccountName")
    account_ids = accounts.select("Old", F.col("AccountID").alias("New"))

    named = lambda df, alias: df.groupBy("CategoryName").agg(F.min("CategoryID").alias(alias))
    names = named(other["categories"], "_first").join(named(store.read("categories"), "_known"), "CategoryName", "left").checkpoint()
    new_categories = assign_ids(names.where("_known is null"), ["_first"], "CategoryID", floor["categories"]).select("CategoryID", "CategoryName").checkpoint()
    category_ids = (other["categories"].join(names, "CategoryName").join(new_categories.withColumnRenamed("CategoryID", "_new"), "CategoryName", "left")
                    .select(F.col("CategoryID").alias("Old"), F.coalesce("_known", "_new").alias("New")))
    goal_ids = other["goals"].select(F.col("GoalID").alias("Old"), M.shifted(other["goals"], "GoalID", floor["goals"]).alias("New"))

    taken: dict[str, DataFrame] = {"accounts": accounts, "categories": new_categories}
    refused = []

    def take(name: str, references: dict[str, DataFrame]) -> DataFrame:
        """A table's rows with new references; those with a reference to nothing are refused."""
        rows = other[name].withColumns({f"_{c}": F.col(c) for c in references})
        for column, ids in references.items():
            rows = M.with_new_ids(rows, column, ids)
        lost = reduce(lambda a, b: a | b, (F.col(f"_{c}").isNotNull() & F.col(c).isNull() for c in references))
        required = reduce(lambda a, b: a | b, (F.col(c).isNull() for c in references if c != "DestinationAccountID"))
        rows = rows.withColumn("_lost", lost | required).checkpoint()
        refused.append(rows.where("_lost").select(F.lit(S.table(name).ledger_name).alias("Table"), F.col(S.table(name).key).alias("RecordID")))
        return rows.where("not _lost").select(*other[name].columns)

    for name in ("debts", "bills", "balance_history"):
        rows = take(name, {"AccountID": account_ids})
        taken[name] = rows.withColumn(S.table(name).key, M.shifted(other[name], S.table(name).key, floor[name]))
    taken["goals"] = other["goals"].withColumn("GoalID", M.shifted(other["goals"], "GoalID", floor["goals"]))
    links = take("goal_account_links", {"GoalID": goal_ids, "AccountID": account_ids})
    taken["goal_account_links"] = links.withColumn("LinkID", M.shifted(other["goal_account_links"], "LinkID", floor["goal_account_links"]))
    payments = take("payments", {"DestinationAccountID": account_ids, "SourceAccountID": account_ids, "CategoryID": category_ids})
    taken["payments"] = assign_ids(payments.withColumnRenamed("PaymentID", "_old"), ["_old"], "PaymentID", floor["payments"])

    named_accounts = M.allocation_accounts(other["revenue"])
    changes = (named_accounts.join(account_ids, F.col("AccountID") == F.col("Old"), "left")
               .select(F.lit("Revenue").alias("Table"), F.col("RevenueID").alias("RecordID"), F.lit("Allocations").alias("Column"),
                       F.col("AccountID").alias("OldAccountID"), F.col("New").alias("NewAccountID")).checkpoint())
    strangers = changes.where("NewAccountID is null").select("Table", "RecordID").distinct()
    refused.append(strangers)
    revenue = other["revenue"].join(strangers, F.col("RevenueID") == F.col("RecordID"), "left_anti")
    taken["revenue"] = (M.with_moved_references(revenue, "revenue", changes.where("NewAccountID is not null"))
                        .withColumn("RevenueID", M.shifted(other["revenue"], "RevenueID", floor["revenue"])))

    rows = {n: df.select(*S.table(n).column_names) for n, df in taken.items()}
    if store.is_partitioned("balance_history"):
        rows["balance_history"] = rows["balance_history"].withColumn(HISTORY_PART, F.date_format("DateRecorded", "yyyy-MM"))
    store.publish({"quarantine_consolidation": reduce(DataFrame.unionByName, refused)}, appended=rows)
    return store.read("payments").where(F.col("PaymentID") > floor["payments"])
