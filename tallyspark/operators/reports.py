"""Ledger reports: lookups, detail joins, budget and spending aggregations.

Every operator takes DataFrames and returns a DataFrame with a fixed schema.
Fact tables (payments) are aggregated before they meet a dimension, so the
only shuffle of a report carries partial sums keyed by category or month;
dimension joins are left to the planner and AQE, which broadcast a side only
when its measured size is below the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.functions.dates import in_month, month_start
from tallyspark.functions.money import format_money

M = S.MONEY


def _names(names) -> list[str]:
    return list(S.BUDGET_CATEGORY_NAMES if names is None else names)


def lookup_by_keys(table: DataFrame, keys: DataFrame, key: str, keys_col: str | None = None) -> DataFrame:
    """Rows of ``table`` whose ``key`` is among ``keys``; each row once, however often its key repeats.

    The keys are made distinct first: the partial aggregate collapses a hot
    key (such as a shared account) inside each map task, before the shuffle.
    """
    k = keys.select(F.col(keys_col or key).alias(key)).distinct()
    return table.join(k, key, "left_semi")


def budget_categories(categories: DataFrame, names=None) -> DataFrame:
    """(CategoryID, CategoryName) for categories whose name is exactly a budget name."""
    return categories.where(F.col("CategoryName").isin(_names(names))).select("CategoryID", "CategoryName")


def budget_allocations(budget: DataFrame) -> DataFrame:
    """CategoryID -> AllocatedAmount; for a repeated CategoryID the highest BudgetID wins."""
    return (budget.groupBy("CategoryID")
            .agg(F.max_by("AllocatedAmount", "BudgetID").cast(M).alias("AllocatedAmount")))


def goal_accounts(links: DataFrame) -> DataFrame:
    """GoalID -> AccountIDs of its link rows in LinkID order, repeats kept."""
    ordered = F.array_sort(F.collect_list(F.struct("LinkID", "AccountID")))
    return (links.groupBy("GoalID")
            .agg(F.transform(ordered, lambda e: e["AccountID"]).alias("AccountIDs")))


def account_directory(accounts: DataFrame) -> DataFrame:
    return accounts.select("AccountID", "AccountName")


def balance_series(history: DataFrame, accounts: DataFrame, account_name: str) -> DataFrame:
    """(DateRecorded, Balance) of every account with exactly that name, oldest first."""
    ids = accounts.where(F.col("AccountName") == F.lit(account_name)).select("AccountID")
    return (history.join(ids, "AccountID", "left_semi")
            .select("DateRecorded", "Balance").orderBy("DateRecorded"))


def budget_sheet(categories: DataFrame, budget: DataFrame, names=None) -> DataFrame:
    """Each budget category with its AllocatedAmount, NULL (not 0) when none is set."""
    return (budget_categories(categories, names)
            .join(budget_allocations(budget), "CategoryID", "left")
            .select("CategoryID", "CategoryName", "AllocatedAmount"))


def goal_account_flags(accounts: DataFrame, links: DataFrame, goal_id: int) -> DataFrame:
    """Every account with Linked = whether goal ``goal_id`` links to it."""
    linked = (links.where(F.col("GoalID") == F.lit(goal_id)).select("AccountID").distinct()
              .withColumn("Linked", F.lit(True)))
    return (accounts.select("AccountID", "AccountName").join(linked, "AccountID", "left")
            .select("AccountID", "AccountName", F.coalesce("Linked", F.lit(False)).alias("Linked")))


def actuals_by_category(payments: DataFrame, year: int, month: int) -> DataFrame:
    """(CategoryID, Actual) summed over payments dated in that month; refunds subtract."""
    return (payments.where(in_month("PaymentDate", year, month))
            .groupBy("CategoryID").agg(F.sum("Amount").alias("Actual")))


def actuals_by_month(payments: DataFrame) -> DataFrame:
    """(Month, CategoryID, Actual) for every month and category that has payments."""
    return (payments.groupBy(month_start("PaymentDate").alias("Month"), "CategoryID")
            .agg(F.sum("Amount").alias("Actual")))


def _variance(df: DataFrame) -> DataFrame:
    allocated = F.coalesce("AllocatedAmount", F.lit(0)).cast(M)
    actual = F.coalesce("Actual", F.lit(0)).cast(M)
    return (df.withColumn("Allocated", allocated).withColumn("Actual", actual)
            .withColumn("Remaining", (F.col("Allocated") - F.col("Actual")).cast(M))
            .withColumn("OverBudget", F.col("Remaining") < 0))


def budget_vs_actual(payments: DataFrame, categories: DataFrame, budget: DataFrame,
                     year: int, month: int, names=None) -> DataFrame:
    """Allocated, Actual, Remaining and OverBudget for each budget category in one month."""
    cats = budget_categories(categories, names)
    out = (cats.join(budget_allocations(budget), "CategoryID", "left")
           .join(actuals_by_category(payments, year, month), "CategoryID", "left")
           .withColumnRenamed("CategoryName", "Category"))
    return _variance(out).select("CategoryID", "Category", "Allocated", "Actual", "Remaining", "OverBudget")


def budget_vs_actual_from_monthly(monthly: DataFrame, categories: DataFrame, budget: DataFrame,
                                  names=None) -> DataFrame:
    """Budget against actual for every month present in ``monthly`` (Month, CategoryID, Actual).

    A month is present when it has any payment, whatever its category. Each
    month row carries the list of budget categories (a scalar bounded by the
    categories table) and is exploded against it, so no join pairs rows.
    """
    cats = budget_categories(categories, names).join(budget_allocations(budget), "CategoryID", "left")
    cat_list = cats.select(F.collect_list(F.struct("CategoryID", "CategoryName", "AllocatedAmount"))).scalar()
    months = monthly.select("Month").distinct()
    grid = months.select("Month", F.explode(cat_list).alias("c")).select("Month", "c.*")
    out = (grid.join(monthly, ["Month", "CategoryID"], "left")
           .withColumnRenamed("CategoryName", "Category"))
    return _variance(out).select("Month", "CategoryID", "Category", "Allocated", "Actual",
                                 "Remaining", "OverBudget")


def budget_vs_actual_by_month(payments: DataFrame, categories: DataFrame, budget: DataFrame,
                              names=None) -> DataFrame:
    return budget_vs_actual_from_monthly(actuals_by_month(payments), categories, budget, names)


def share_percent(part, total):
    """100 x part / total, rounded half away from zero to one decimal (decimal(4,1))."""
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else total
    return F.round(p.cast("decimal(20,2)") * 100 / t.cast("decimal(28,2)"), 1).cast("decimal(4,1)")


def spending_from_monthly(monthly: DataFrame, categories: DataFrame, names=None) -> DataFrame:
    """(Month, CategoryName, TotalAmount, SharePercent) from (Month, CategoryID, Actual).

    Categories that share a name are summed together; names totalling 0 or
    less are dropped. A month has at most one row per budget name, so the
    share window holds a bounded number of rows per month.
    """
    cats = budget_categories(categories, names)
    totals = (monthly.join(cats, "CategoryID")
              .groupBy("Month", "CategoryName").agg(F.sum("Actual").cast(M).alias("TotalAmount"))
              .where(F.col("TotalAmount") > 0))
    month_total = F.sum("TotalAmount").over(Window.partitionBy("Month"))
    return totals.select("Month", "CategoryName", "TotalAmount",
                         share_percent("TotalAmount", month_total).alias("SharePercent"))


def spending_by_category(payments: DataFrame, categories: DataFrame, year: int, month: int,
                         names=None) -> DataFrame:
    """Positive spending per budget category name for one month, with its percent share."""
    monthly = actuals_by_category(payments, year, month).withColumn("Month", F.lit(0))
    return spending_from_monthly(monthly, categories, names).drop("Month")


def monthly_spending_trend(payments: DataFrame, categories: DataFrame, names=None) -> DataFrame:
    return spending_from_monthly(actuals_by_month(payments), categories, names)


def debt_accounts(accounts: DataFrame, debt_types=S.DEBT_TYPES) -> DataFrame:
    """Accounts of an exact debt type with a negative balance, any status."""
    return accounts.where(F.col("AccountType").isin(list(debt_types)) & (F.col("Balance") < 0))


def debt_distribution(accounts: DataFrame, debt_types=S.DEBT_TYPES) -> DataFrame:
    """Each debt account's AbsoluteBalance and its percent share of all debt.

    The total is a scalar subquery (one partial-aggregated value), not an
    unpartitioned window, so the rows stay spread over all tasks.
    """
    debts = debt_accounts(accounts, debt_types).select(
        "AccountID", "AccountName", (-F.col("Balance")).cast(M).alias("AbsoluteBalance"))
    total = debts.select(F.sum("AbsoluteBalance")).scalar()
    return debts.withColumn("SharePercent", share_percent("AbsoluteBalance", total))


def goal_progress(goals: DataFrame, links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each goal's CurrentAmount from its linked balances, GoalPercent and display Label.

    Links are first counted per (goal, account), so an account shared by many
    links meets the accounts table once per goal rather than once per link.
    """
    per_pair = links.groupBy("GoalID", "AccountID").agg(F.count(F.lit(1)).alias("_links"))
    current = (per_pair.join(accounts.select("AccountID", "Balance"), "AccountID")
               .groupBy("GoalID").agg(F.sum(F.col("Balance") * F.col("_links")).alias("_cur")))
    out = goals.join(current, "GoalID", "left").withColumn(
        "CurrentAmount", F.coalesce("_cur", F.lit(0)).cast(M))
    pct = F.when(F.col("TargetAmount") > 0,
                 F.col("CurrentAmount").cast("double") * 100 / F.col("TargetAmount").cast("double")
                 ).otherwise(F.lit(0.0))
    label = F.concat(F.col("GoalName"), F.lit(": "), format_money("CurrentAmount"), F.lit(" / "),
                     format_money("TargetAmount"))
    return out.select("GoalID", "GoalName", "TargetAmount", "CurrentAmount",
                      pct.alias("GoalPercent"), label.alias("Label"))


def debt_details(debts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Debt rows with their account's name and signed balance; orphans drop."""
    return (debts.join(accounts.select("AccountID", "AccountName", "Balance"), "AccountID")
            .select("DebtID", "AccountName", "InterestRate", "MinimumPayment", "DueDate", "Balance"))


def bill_details(bills: DataFrame, accounts: DataFrame) -> DataFrame:
    """Bill rows with their account's name; orphans drop."""
    return (bills.join(accounts.select("AccountID", "AccountName"), "AccountID")
            .select("BillID", "AccountName", "EstimatedAmount", "DueDate"))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(Table, Rows, IsEmpty) for each named table; every row counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("Rows")).select(F.lit(name).alias("Table"), "Rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("IsEmpty", F.col("Rows") == 0)


def spending_by_account_type(payments: DataFrame, accounts: DataFrame, categories: DataFrame,
                             names=None) -> DataFrame:
    """(Month, AccountType, Category, Actual): monthly budget-category spending by the paying account's type.

    Payments are first summed per (month, source account, category): the
    partial aggregate collapses a hot source account inside each map task, so
    the join to accounts sees one row per account, month and category.
    """
    per_source = (payments.groupBy(month_start("PaymentDate").alias("Month"), "SourceAccountID", "CategoryID")
                  .agg(F.sum("Amount").alias("_amt")))
    typed = per_source.join(accounts.select(F.col("AccountID").alias("SourceAccountID"), "AccountType"),
                            "SourceAccountID")
    cats = budget_categories(categories, names).withColumnRenamed("CategoryName", "Category")
    return (typed.join(cats, "CategoryID")
            .groupBy("Month", "AccountType", "Category").agg(F.sum("_amt").cast(M).alias("Actual")))


def category_name_audit(categories: DataFrame) -> DataFrame:
    """Categories whose names collide once case and surrounding white space are ignored.

    One row per category in a colliding group: CategoryID, CategoryName,
    NormalizedName, GroupSize and KeptID (the lowest CategoryID of the group).
    """
    norm = F.lower(F.regexp_replace("CategoryName", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))
    named = categories.select("CategoryID", "CategoryName", norm.alias("NormalizedName"))
    groups = (named.groupBy("NormalizedName")
              .agg(F.count(F.lit(1)).alias("GroupSize"), F.min("CategoryID").alias("KeptID"))
              .where(F.col("GroupSize") > 1))
    return named.join(groups, "NormalizedName").select("CategoryID", "CategoryName", "NormalizedName",
                                                       F.col("GroupSize").cast("int"), "KeptID")


def goal_progress_history(links: DataFrame, history: DataFrame, accounts: DataFrame) -> DataFrame:
    """(GoalID, Month, CurrentAmount): each goal's linked balances at the end of every month.

    An account's balance for a month is its latest record on or before that
    month's end (latest DateRecorded, then HistoryID), carried forward through
    months without a record, from its first record to the last month any
    account recorded. A goal has a row for each month in which at least one
    linked account has a balance; repeated links count again, and links to
    accounts that no longer exist add nothing (as in ``goal_progress``).

    Each account's month grid is bounded by the calendar, so the carry-forward
    window partitioned by account holds at most one row per month, and links
    are counted per (goal, account) before the join.
    """
    month = month_start("DateRecorded")
    month_end = (history.groupBy("AccountID", month.alias("Month"))
                 .agg(F.max_by("Balance", F.struct("DateRecorded", "HistoryID")).alias("_bal")))
    last_month = history.select(F.max(month)).scalar()
    starts = month_end.groupBy("AccountID").agg(F.min("Month").alias("_first"))
    grid = starts.select("AccountID", F.explode(F.sequence("_first", last_month, F.expr("INTERVAL 1 MONTH")))
                         .alias("Month"))
    carry = Window.partitionBy("AccountID").orderBy("Month").rowsBetween(Window.unboundedPreceding, 0)
    balances = (grid.join(month_end, ["AccountID", "Month"], "left")
                .select("AccountID", "Month", F.last("_bal", ignorenulls=True).over(carry).alias("_bal")))
    per_pair = (links.join(accounts.select("AccountID"), "AccountID", "left_semi")
                .groupBy("GoalID", "AccountID").agg(F.count(F.lit(1)).alias("_links")))
    return (per_pair.join(balances, "AccountID")
            .groupBy("GoalID", "Month").agg(F.sum(F.col("_bal") * F.col("_links")).cast(M).alias("CurrentAmount")))
