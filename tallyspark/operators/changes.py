"""Set-based writes: each takes the current table(s) and a batch and returns new tables.

Writes are joins, never row-at-a-time statements. New IDs continue after the
current maximum in a stated batch order, assigned by the distributed
ordinal (see ``ordering``). Defaults fill columns a batch omits, not columns
it sets to NULL. Callers publish the returned tables together through the
``LedgerStore``, so a multi-table change appears as one version.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.functions.allocations import MAP_COL, allocation_check, normalized_allocations, with_allocation_map
from tallyspark.functions.money import parse_number
from tallyspark.operators.ordering import assign_ids, max_id, with_ordinal
from tallyspark.operators.quality import REQUIRED, UNIQUE, missing_columns


@dataclass
class Change:
    """Rows accepted into a table, the full new table, and rejected rows with a reason."""
    accepted: DataFrame
    table: DataFrame
    rejected: DataFrame


def with_defaults(batch: DataFrame, table: str) -> DataFrame:
    """Add each declared column the batch omits, filled with its default (or NULL)."""
    t = S.table(table)
    cols = []
    for c in t.columns:
        if c.name in batch.columns:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(c.default).cast(c.dtype).alias(c.name))
    extra = [c for c in batch.columns if c not in t.column_names]
    return batch.select(*cols, *extra)


def _first_by_value(df: DataFrame, column: str, order_col: str) -> DataFrame:
    """Rows that hold the first (lowest ``order_col``) occurrence of their non-NULL value."""
    firsts = df.groupBy(column).agg(F.min(order_col).alias("_first"))
    return (df.join(firsts, column).where(F.col(order_col) == F.col("_first")).drop("_first"))


def append_rows(existing: DataFrame, batch: DataFrame, table: str, order_col: str, floor: Column | None = None) -> Change:
    """Append ``batch`` (ordered by ``order_col``) to ``existing`` with new IDs.

    A row is rejected when a required column is NULL, or when a unique column
    equals a value already in the table or one of an earlier accepted row.
    Accepted rows get IDs max+1, max+2, ... in batch order, ``floor`` being the
    largest ID so far if it is known.
    """
    t = S.table(table)
    rows = with_defaults(batch, table).withColumn("_missing", missing_columns(batch, table, REQUIRED[t.name]))
    missing = rows.where(F.size("_missing") > 0).select(
        order_col, F.concat(F.lit("required:"), F.array_join("_missing", ",")).alias("Reason"))
    ok = rows.where(F.size("_missing") == 0).drop("_missing")
    rejected = [missing]
    for col in UNIQUE.get(t.name, ()):
        clash = ok.join(existing.select(col), col, "left_semi")
        rejected.append(clash.select(order_col, F.lit(f"unique:{col}").alias("Reason")))
        ok = ok.join(existing.select(col), col, "left_anti")
        firsts = _first_by_value(ok, col, order_col)
        rejected.append(ok.join(firsts.select(order_col), order_col, "left_anti")
                        .select(order_col, F.lit(f"unique:{col}").alias("Reason")))
        ok = firsts
    accepted = assign_ids(ok.drop(t.key), [order_col], t.key, max_id(existing, t.key) if floor is None else floor)
    accepted = accepted.select(*t.column_names, order_col)
    new_table = existing.select(*t.column_names).unionByName(accepted.select(*t.column_names))
    rej = rejected[0]
    for r in rejected[1:]:
        rej = rej.unionByName(r)
    return Change(accepted, new_table, batch.join(rej, order_col, "inner"))


def last_of_each(rows: DataFrame, key: str) -> DataFrame:
    """The last row of each key, in the order of the rows."""
    values = F.struct(*[c for c in rows.columns if c != key])
    numbered = rows.select(key, values.alias("_values"), F.monotonically_increasing_id().alias("_row"))
    return (numbered.groupBy(key).agg(F.max_by("_values", "_row").alias("_last"))
            .select(key, "_last.*"))


def update_by_key(current: DataFrame, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Set ``columns`` from ``updates`` where the key matches; other rows and columns keep their values.

    Unknown keys add nothing, and an update may set a value to NULL. Of
    several updates of one key, the last row holds.
    """
    u = last_of_each(updates, key).select(F.col(key), *[F.col(c).alias(f"_new_{c}") for c in columns],
                                          F.lit(True).alias("_matched"))
    joined = current.join(u, key, "left")
    out = [F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).cast(current.schema[c].dataType).alias(c)
           if c in columns else F.col(c) for c in current.columns]
    return joined.select(*out)


def upsert_budgets(budget: DataFrame, entries: DataFrame) -> DataFrame:
    """Apply (CategoryID, AmountText) entries: update rows of that category, insert the rest.

    Blank or non-numeric amounts are skipped. New BudgetIDs continue after the
    current maximum in CategoryID order. A repeated batch changes nothing.
    """
    parsed = last_of_each(entries.select("CategoryID", parse_number("AmountText", S.MONEY).alias("_amount"))
                          .where(F.col("_amount").isNotNull()), "CategoryID")
    updated = (budget.join(parsed, "CategoryID", "left")
               .select("BudgetID", "CategoryID",
                       F.coalesce("_amount", "AllocatedAmount").cast(S.MONEY).alias("AllocatedAmount")))
    new = parsed.join(budget.select("CategoryID"), "CategoryID", "left_anti")
    new = assign_ids(new, ["CategoryID"], "BudgetID", max_id(budget, "BudgetID"))
    new = new.select("BudgetID", "CategoryID", F.col("_amount").alias("AllocatedAmount"))
    return updated.unionByName(new)


def merge_balances(history: DataFrame, latest: DataFrame, day_col: str = "Day", id_floor=None) -> DataFrame:
    """Upsert (AccountID, Day, Balance) into balance history.

    Every history row with that account and DateRecorded = Day keeps its
    HistoryID and takes the balance; pairs without a row get one new row with
    an ID above the previous maximum (``id_floor`` when ``history`` is only
    part of the table). All other rows pass through unchanged.
    """
    upd = latest.select("AccountID", F.col(day_col).alias("DateRecorded"),
                        F.col("Balance").alias("_new"), F.lit(True).alias("_hit"))
    touched = history.join(upd, ["AccountID", "DateRecorded"], "left")
    kept = touched.select("HistoryID", "AccountID", "DateRecorded",
                          F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("Balance")).cast(S.MONEY).alias("Balance"))
    fresh = upd.join(history.select("AccountID", "DateRecorded"), ["AccountID", "DateRecorded"], "left_anti")
    floor = max_id(history, "HistoryID") if id_floor is None else id_floor
    fresh = assign_ids(fresh, ["AccountID", "DateRecorded"], "HistoryID", floor)
    fresh = fresh.select("HistoryID", "AccountID", "DateRecorded", F.col("_new").cast(S.MONEY).alias("Balance"))
    return kept.unionByName(fresh)


def active_balances(accounts: DataFrame, day: dt.date) -> DataFrame:
    """(AccountID, Day, Balance) for every account whose Status is exactly 'Active'."""
    return (accounts.where(F.col("Status") == F.lit("Active"))
            .select("AccountID", F.lit(day).alias("Day"), "Balance"))


def snapshot_balances(history: DataFrame, accounts: DataFrame, day: dt.date) -> DataFrame:
    """Record every exactly-'Active' account's balance for ``day``; idempotent within the day."""
    return merge_balances(history, active_balances(accounts, day))


def replace_goal_links(links: DataFrame, goals: DataFrame, new_links: DataFrame) -> DataFrame:
    """Replace all links of every goal in ``goals`` with ``new_links`` (GoalID, AccountID).

    Links of IDs that are not goals stay with their LinkIDs. New LinkIDs
    continue after the largest LinkID before the change (IDs are never
    reused), in GoalID then AccountID order; an empty list clears a goal.
    """
    goal_ids = goals.select("GoalID")
    kept = links.join(goal_ids, "GoalID", "left_anti")
    fresh = new_links.join(goal_ids, "GoalID", "left_semi")
    fresh = assign_ids(fresh, ["GoalID", "AccountID"], "LinkID", max_id(links, "LinkID"))
    cols = S.GOAL_ACCOUNT_LINKS.column_names
    return kept.select(*cols).unionByName(fresh.select(*cols))


def add_goals(goals: DataFrame, links: DataFrame, entries: DataFrame, order_col: str,
              accounts_col: str = "LinkedAccounts") -> tuple[Change, DataFrame]:
    """Add goal entries (with an array of linked account IDs) and one link per listed account.

    Entries without a GoalName ('' or NULL) or TargetAmount are rejected and
    add no links. Goal IDs follow entry order; LinkIDs follow goal order,
    then list order. Returns the goals change and the new links table.
    """
    change = append_rows(goals, entries.drop(accounts_col), "goals", order_col)
    accepted = change.accepted.join(entries.select(order_col, accounts_col), order_col)
    exploded = accepted.select("GoalID", F.posexplode(accounts_col).alias("_pos", "AccountID"))
    new_links = assign_ids(exploded, ["GoalID", "_pos"], "LinkID", max_id(links, "LinkID"))
    cols = S.GOAL_ACCOUNT_LINKS.column_names
    all_links = links.select(*cols).unionByName(new_links.select(*cols))
    accepted = accepted.withColumn(accounts_col, F.coalesce(accounts_col, F.array().cast("array<bigint>")))
    return Change(accepted, change.table, change.rejected), all_links


def open_accounts(accounts: DataFrame, debts: DataFrame, bills: DataFrame, batch: DataFrame,
                  order_col: str) -> tuple[Change, DataFrame, DataFrame, DataFrame]:
    """Open accounts and route each one's optional detail to Debts or Bills by its type.

    ``batch`` holds account columns plus an optional ``Detail`` struct with
    InterestRate, MinimumPayment, DueDate (debt terms) and EstimatedAmount,
    DueDay (bill terms). Debt types go to Debts, bill types to Bills, other
    types nowhere; an account without a detail adds no detail row.
    Returns (accounts change, new debts, new bills, routing report).
    """
    change = append_rows(accounts, batch.drop("Detail"), "accounts", order_col)
    acc = change.accepted.join(batch.select(order_col, "Detail"), order_col)
    table = (F.when(F.col("AccountType").isin(list(S.DEBT_TYPES)), F.lit("Debts"))
             .when(F.col("AccountType").isin(list(S.BILL_TYPES)), F.lit("Bills")))
    routed = acc.where(F.col("Detail").isNotNull()).withColumn("DetailTable", table).where(
        F.col("DetailTable").isNotNull())
    # One numbering over (table, batch order) serves both tables: Bills sort
    # first, so a debt's rank is its ordinal less the number of bills.
    numbered = with_ordinal(routed, ["DetailTable", order_col], "_ord")
    n_bills = routed.where(F.col("DetailTable") == "Bills").select(F.count(F.lit(1))).scalar()
    rank = F.col("_ord") - F.when(F.col("DetailTable") == "Debts", n_bills).otherwise(F.lit(0))
    numbered = numbered.withColumn("_rank", rank)
    # A default fills a field that the batch leaves out, not one that it sets to NULL.
    given = lambda name: F.col(f"Detail.{name}") if name in batch.schema["Detail"].dataType.names else F.lit(0)
    new_debts = numbered.where(F.col("DetailTable") == "Debts").select(
        (F.col("_rank") + max_id(debts, "DebtID")).cast("long").alias("DebtID"), "AccountID",
        given("InterestRate").cast(S.RATE).alias("InterestRate"),
        given("MinimumPayment").cast(S.MONEY).alias("MinimumPayment"),
        F.col("Detail.DueDate").cast("date").alias("DueDate"))
    new_bills = numbered.where(F.col("DetailTable") == "Bills").select(
        (F.col("_rank") + max_id(bills, "BillID")).cast("long").alias("BillID"), "AccountID",
        given("EstimatedAmount").cast(S.MONEY).alias("EstimatedAmount"),
        F.col("Detail.DueDay").cast("int").alias("DueDate"))
    routed = (new_debts.select("AccountID", F.lit("Debts").alias("DetailTable"), F.col("DebtID").alias("DetailID"))
              .unionByName(new_bills.select("AccountID", F.lit("Bills").alias("DetailTable"),
                                            F.col("BillID").alias("DetailID"))))
    report = (change.accepted.join(routed, "AccountID", "left")
              .select("AccountID", "AccountName", "AccountType", "DetailTable", "DetailID"))
    debts_out = debts.select(*S.DEBTS.column_names).unionByName(new_debts)
    bills_out = bills.select(*S.BILLS.column_names).unionByName(new_bills)
    return change, debts_out, bills_out, report


def intake_revenue(revenue: DataFrame, batch: DataFrame, order_col: str, floor: Column | None = None) -> Change:
    """Append revenue entries whose fields are present and whose allocations are valid.

    Accepted entries get RevenueIDs after the current maximum in batch order,
    with Allocations rewritten to the numeric entries above 0 ('{}' if none).
    """
    # Stored, so that allocations are parsed once and not for every use of a row.
    tagged = (with_allocation_map(batch).withColumns({"_alloc_reason": allocation_check("Allocations")["Reason"], "_rewritten": normalized_allocations()})
              .drop(MAP_COL).checkpoint())
    bad_alloc = tagged.where("_alloc_reason is not null").select(
        order_col, F.concat(F.lit("allocation:"), F.col("_alloc_reason")).alias("Reason"))
    ok = (tagged.where("_alloc_reason is null").withColumn("Allocations", F.col("_rewritten"))
          .drop("_alloc_reason", "_rewritten"))
    change = append_rows(revenue, ok, "revenue", order_col, floor)
    rejected = change.rejected.select(order_col, "Reason").unionByName(bad_alloc)
    return Change(change.accepted, change.table, batch.join(rejected, order_col))


def resolve_category_names(batch: DataFrame, categories: DataFrame,
                           name_col: str = "CategoryName") -> tuple[DataFrame, DataFrame]:
    """Replace category names by IDs (exact match; lowest ID for a shared name).

    Returns (every row with CategoryID, NULL when unmatched; the unmatched rows).
    The name -> ID map is one row per distinct category name.
    """
    ids = categories.groupBy(F.col("CategoryName").alias(name_col)).agg(F.min("CategoryID").alias("CategoryID"))
    resolved = batch.join(ids, name_col, "left")
    return resolved, resolved.where(F.col("CategoryID").isNull())
