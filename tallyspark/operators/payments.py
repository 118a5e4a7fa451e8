"""Reports that look for something in the payment history: double entries, outliers, habits, gaps.

A third of all payments may share one account, and many of them one category.
Each report therefore counts or sums before it orders anything, and windows run
over rows that the calendar or a number's digits bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.functions.dates import in_month, month_start
from tallyspark.operators.reports import actuals_by_month, budget_categories, budget_vs_actual_from_monthly

M = S.MONEY
#: All that a payment says, but for its ID.
CONTENT = ["SourceAccountID", "DestinationAccountID", "Amount", "PaymentDate", "CategoryID", "Notes"]


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Payments that say the same as one with a lower PaymentID, the lowest of which is ``OriginalID``.

    NULL equals NULL, and notes compare exactly.
    """
    repeated = (payments.groupBy(*CONTENT).agg(F.min("PaymentID").alias("OriginalID"), F.count(F.lit(1)).alias("_n"))
                .where("_n > 1").select(*(F.col(c).alias(f"_{c}") for c in CONTENT), "OriginalID"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CONTENT]
    return (payments.join(repeated, same).where("PaymentID != OriginalID")
            .select("PaymentID", "OriginalID", "SourceAccountID", "Amount", "PaymentDate"))


def typical_amounts(payments: DataFrame, keys: list[str], least: int = 1) -> DataFrame:
    """The exact median of the positive amounts of each group of ``least`` payments or more, as ``Typical``.

    Of two middle amounts the lower one counts. Amounts are first counted by
    length and leading digits, which gives a group some thousand rows at most;
    only amounts that start like the median are then put in order.
    """
    cents = (F.col("Amount") * 100).cast("decimal(20,0)").cast("string")
    start = F.length(cents) * 1000 + F.substring(cents, 1, 3).cast("int")
    counts = (payments.where("Amount > 0").groupBy(*keys, "Amount").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", start))
    group = Window.partitionBy(*keys)
    up_to = group.orderBy("_start").rowsBetween(Window.unboundedPreceding, 0)
    middle = (counts.groupBy(*keys, "_start").agg(F.sum("_n").alias("_n"))
              .select(*keys, "_start", "_n", F.sum("_n").over(up_to).alias("_end"), F.sum("_n").over(group).alias("_all"))
              .withColumn("_place", F.floor((F.col("_all") + 1) / 2) - F.col("_end") + F.col("_n"))
              .where((F.col("_all") >= least) & F.col("_place").between(1, F.col("_n"))).select(*keys, "_start", "_place"))
    below = group.orderBy("Amount").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.join(middle, [*keys, "_start"]).withColumn("_end", F.sum("_n").over(below))
            .where("_end >= _place").groupBy(*keys).agg(F.min("Amount").alias("Typical")))


def unusual_payments(payments: DataFrame, factor: int = 10, least: int = 5) -> DataFrame:
    """Payments of at least ``factor`` times what their account typically pays in that category.

    Only positive amounts count, in groups of at least ``least`` payments.
    """
    keys = ["SourceAccountID", "CategoryID"]
    return (payments.join(typical_amounts(payments, keys, least), keys).where(F.col("Amount") >= F.col("Typical") * factor)
            .select("PaymentID", *keys, "Amount", "Typical"))


def recurring_payments(payments: DataFrame, bills: DataFrame, debts: DataFrame, months: int = 3) -> DataFrame:
    """Unbroken runs of at least ``months`` calendar months with an equal payment between the same accounts.

    ``Listed`` says whether the receiving account has a bill or a debt entered.
    """
    keys = ["SourceAccountID", "DestinationAccountID", "CategoryID", "Amount"]
    paid = payments.where("Amount > 0").select(*keys, month_start("PaymentDate").alias("Month")).distinct()
    number = F.year("Month") * 12 + F.month("Month")
    # Months in a row keep their distance to their place in the list.
    runs = (paid.withColumn("_run", number - F.row_number().over(Window.partitionBy(*keys).orderBy("Month")))
            .groupBy(*keys, "_run").agg(F.min("Month").alias("FirstMonth"), F.max("Month").alias("LastMonth"),
                                        F.count(F.lit(1)).cast("int").alias("Months"))
            .where(F.col("Months") >= months))
    listed = (bills.select("AccountID").unionByName(debts.select("AccountID")).distinct()
              .select(F.col("AccountID").alias("DestinationAccountID"), F.lit(True).alias("_listed")))
    return (runs.join(listed, "DestinationAccountID", "left")
            .select(*keys, "FirstMonth", "LastMonth", "Months", F.coalesce("_listed", F.lit(False)).alias("Listed")))


def missed_payments(accounts: DataFrame, debts: DataFrame, bills: DataFrame, payments: DataFrame, year: int, month: int) -> DataFrame:
    """Accounts whose debts and bills ask for more than the month's payments to them, with the amount missing."""
    due = (debts.select("AccountID", F.col("MinimumPayment").alias("_due"))
           .unionByName(bills.select("AccountID", F.col("EstimatedAmount").alias("_due")))
           .groupBy("AccountID").agg(F.sum("_due").cast(M).alias("Expected")).where("Expected > 0"))
    paid = (payments.where(in_month("PaymentDate", year, month) & F.col("DestinationAccountID").isNotNull())
            .groupBy(F.col("DestinationAccountID").alias("AccountID")).agg(F.sum("Amount").alias("_paid")))
    return (accounts.select("AccountID", "AccountName").join(due, "AccountID").join(paid, "AccountID", "left")
            .withColumn("Paid", F.coalesce("_paid", F.lit(0)).cast(M)).where("Paid < Expected")
            .select("AccountID", "AccountName", "Expected", "Paid", (F.col("Expected") - F.col("Paid")).cast(M).alias("Missing")))


def monthly_cash_flow(revenue: DataFrame, payments: DataFrame, categories: DataFrame) -> DataFrame:
    """Income, spending, debt payments, savings transfers and what was left, for each month with any movement."""
    income = revenue.groupBy(month_start("DateReceived").alias("Month")).agg(F.sum("Amount").alias("_sum"))
    uses = (budget_categories(categories).select("CategoryID", F.lit("Spending").alias("_use"))
            .unionByName(budget_categories(categories, ["Debt Payment"]).select("CategoryID", F.lit("DebtPaid").alias("_use")))
            .unionByName(budget_categories(categories, ["Savings Transfer"]).select("CategoryID", F.lit("Saved").alias("_use"))))
    spent = actuals_by_month(payments).join(uses, "CategoryID", "left").select("Month", "_use", F.col("Actual").alias("_sum"))
    total = lambda use: F.coalesce(F.sum(F.when(F.col("_use") == use, F.col("_sum"))), F.lit(0)).cast(M).alias(use)
    return (income.select("Month", F.lit("Income").alias("_use"), "_sum").unionByName(spent)
            .groupBy("Month").agg(*map(total, ("Income", "Spending", "DebtPaid", "Saved")))
            .withColumn("Left", (F.col("Income") - F.col("Spending") - F.col("DebtPaid") - F.col("Saved")).cast(M)))


def budget_vs_actual_by_account_type(payments: DataFrame, accounts: DataFrame, categories: DataFrame, budget: DataFrame) -> DataFrame:
    """Budget against actual by month, with a further row for each type of account that paid.

    Allocations stand in the total rows only (``IsTotal``). Payments of accounts
    that no longer exist have no AccountType.
    """
    per_source = (payments.groupBy(month_start("PaymentDate").alias("Month"), "CategoryID", "SourceAccountID")
                  .agg(F.sum("Amount").alias("Actual")))
    types = accounts.select(F.col("AccountID").alias("SourceAccountID"), "AccountType")
    by_type = (per_source.join(types, "SourceAccountID", "left")
               .groupBy("Month", "CategoryID", "AccountType").agg(F.sum("Actual").alias("Actual")))
    monthly = by_type.groupBy("Month", "CategoryID").agg(F.sum("Actual").alias("Actual"))
    null = lambda kind: F.lit(None).cast(kind)
    totals = budget_vs_actual_from_monthly(monthly, categories, budget).select(
        "Month", "CategoryID", "Category", F.lit(True).alias("IsTotal"), null("string").alias("AccountType"),
        "Allocated", "Actual", "Remaining", "OverBudget")
    return totals.unionByName(by_type.join(budget_categories(categories), "CategoryID").select(
        "Month", "CategoryID", F.col("CategoryName").alias("Category"), F.lit(False).alias("IsTotal"), "AccountType",
        null(M).alias("Allocated"), F.col("Actual").cast(M).alias("Actual"), null(M).alias("Remaining"), null("boolean").alias("OverBudget")))
