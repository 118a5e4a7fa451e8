"""Give rows of linked tables new IDs so that every reference follows.

References to accounts stand in ID columns and in the keys of allocation
objects. Both are found by joining the references with the renumbered IDs,
as one row for each change; tables then take their changes by their own key,
which no account, however busy, makes uneven.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.functions.allocations import ACCOUNT_KEY, MAP_COL, with_allocation_map, with_renamed_accounts
from tallyspark.operators.quality import repeated_values

#: Columns that hold account IDs, by table.
ACCOUNT_COLUMNS = {
    "debts": ("AccountID",), "bills": ("AccountID",), "payments": ("SourceAccountID", "DestinationAccountID"),
    "balance_history": ("AccountID",), "goal_account_links": ("AccountID",),
}


def allocation_accounts(revenue: DataFrame) -> DataFrame:
    """``RevenueID`` and ``AccountID`` for each account that a revenue row's allocations name."""
    keys = with_allocation_map(revenue.select("RevenueID", "Allocations")).select("RevenueID", F.explode(F.map_keys(MAP_COL)).alias("_key"))
    return keys.where(F.col("_key").rlike(ACCOUNT_KEY)).select("RevenueID", F.col("_key").try_cast("bigint").alias("AccountID"))


def repeated_accounts(accounts: DataFrame) -> DataFrame:
    """``Old`` and ``New`` AccountID for each account whose exact name an account with a lower ID has."""
    return repeated_values(accounts, "AccountID", "AccountName").select(F.col("AccountID").alias("Old"), F.col("KeptID").alias("New"))


def account_reference_changes(tables: dict[str, DataFrame], moved: DataFrame) -> DataFrame:
    """One row for each reference to an account in ``moved``: Table, RecordID, Column, OldAccountID, NewAccountID."""
    found = []
    for name, columns in ACCOUNT_COLUMNS.items():
        found += [(name, c, tables[name].select(F.col(S.table(name).key).alias("RecordID"), F.col(c).alias("Old")).where("Old is not null")) for c in columns]
    found.append(("revenue", "Allocations", allocation_accounts(tables["revenue"]).toDF("RecordID", "Old")))
    rows = [refs.join(moved, "Old").select(F.lit(S.table(name).ledger_name).alias("Table"), "RecordID", F.lit(c).alias("Column"),
                                           F.col("Old").alias("OldAccountID"), F.col("New").alias("NewAccountID")) for name, c, refs in found]
    return reduce(DataFrame.unionByName, rows)


def with_moved_references(df: DataFrame, table: str, changes: DataFrame) -> DataFrame:
    """A table after its rows of ``changes`` (see ``account_reference_changes``); all its other values stay."""
    t = S.table(table)
    own = changes.where(F.col("Table") == t.ledger_name)
    if table == "revenue":
        text = lambda c: F.col(c).cast("string")
        renames = own.groupBy("RecordID").agg(F.map_from_entries(F.collect_set(F.struct(text("OldAccountID"), text("NewAccountID")))).alias("_renames"))
        return with_renamed_accounts(df.join(renames, df[t.key] == F.col("RecordID"), "left"), "_renames").select(*df.columns)
    columns = ACCOUNT_COLUMNS[table]
    new = own.groupBy("RecordID").agg(*(F.max(F.when(F.col("Column") == c, F.col("NewAccountID"))).alias(f"_{c}") for c in columns))
    return df.join(new, df[t.key] == F.col("RecordID"), "left").select(
        *(F.coalesce(f"_{c}", c).alias(c) if c in columns else F.col(c) for c in df.columns))


def shifted(rows: DataFrame, key: str, floor: int) -> Column:
    """New IDs above ``floor`` that keep the order and the gaps of the old ones."""
    lowest = rows.select(F.coalesce(F.min(key), F.lit(0)).cast("long")).scalar()
    return F.col(key) - lowest + F.lit(floor + 1)


def with_free_names(rows: DataFrame, taken: DataFrame, key: str, name: str) -> DataFrame:
    """Add the row's ID in brackets to each name that ``taken`` or a row with a lower ID has."""
    while True:
        rows = rows.checkpoint()
        used = rows.join(taken.select(name).distinct(), name, "left_semi").select(key)
        clash = used.unionByName(repeated_values(rows, key, name).select(key)).distinct().withColumn("_clash", F.lit(True)).checkpoint()
        if clash.isEmpty():
            return rows
        numbered = F.concat(F.col(name), F.lit(" ("), F.col(key).cast("string"), F.lit(")"))
        rows = rows.join(clash, key, "left").withColumn(name, F.when(F.col("_clash"), numbered).otherwise(F.col(name))).drop("_clash")


def with_new_ids(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Replace ``column`` by its ``New`` ID, which becomes NULL where ``ids`` doesn't have the old one."""
    # Rows without a reference would all meet in one task of the join.
    given = rows.where(F.col(column).isNotNull()).join(ids, F.col(column) == F.col("Old"), "left")
    return (given.withColumn(column, F.col("New")).select(*rows.columns)
            .unionByName(rows.where(F.col(column).isNull())))
