"""Jobs that search the payment history, and monthly figures over payments and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import payments as P
from tallyspark.plans.reports import BUDGET_VS_ACTUAL_BY_MONTH_SQL
from tallyspark.session import configure
from tallyspark.sources.parquet import read_ledger


def _read(spark: SparkSession, ledger_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    tables = read_ledger(spark, ledger_dir, list(names))
    return [tables[n] for n in names]


def duplicate_payments(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Payments entered twice, each with the one it repeats."""
    return P.duplicate_payments(*_read(spark, ledger_dir, "payments"))


def unusual_payments(spark: SparkSession, ledger_dir: str, factor: int = 10, least: int = 5) -> DataFrame:
    """Payments far above what the same account usually pays in that category."""
    return P.unusual_payments(*_read(spark, ledger_dir, "payments"), factor, least)


def missed_payments(spark: SparkSession, ledger_dir: str, year: int = 2025, month: int = 6) -> DataFrame:
    """Accounts whose debts and bills one month's payments didn't cover."""
    return P.missed_payments(*_read(spark, ledger_dir, "accounts", "debts", "bills", "payments"), year, month)


def monthly_cash_flow(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """What came in, what went out and what was left, month by month."""
    return P.monthly_cash_flow(*_read(spark, ledger_dir, "revenue", "payments", "categories"))


def budget_vs_actual_by_account_type(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every month's budget against actual, with the spending of each type of account."""
    return P.budget_vs_actual_by_account_type(*_read(spark, ledger_dir, "payments", "accounts", "categories", "budget"))


DUPLICATE_PAYMENTS_SQL = """
SELECT PaymentID, first AS OriginalID, SourceAccountID, Amount, PaymentDate FROM (
  SELECT *, min(PaymentID) OVER (PARTITION BY SourceAccountID, DestinationAccountID, Amount, PaymentDate, CategoryID, Notes) AS first FROM payments)
WHERE PaymentID <> first
"""

UNUSUAL_PAYMENTS_SQL = """
SELECT PaymentID, SourceAccountID, CategoryID, Amount, Typical FROM (
  SELECT *, list_sort(list(Amount) OVER w)[(count(*) OVER w + 1) // 2] AS Typical, count(*) OVER w AS n
  FROM payments WHERE Amount > 0 WINDOW w AS (PARTITION BY SourceAccountID, CategoryID))
WHERE n >= 5 AND Amount >= 10 * Typical
"""

MISSED_PAYMENTS_SQL = """
WITH e AS (SELECT AccountID, sum(x) AS Expected FROM (SELECT AccountID, MinimumPayment AS x FROM debts UNION ALL SELECT AccountID, EstimatedAmount FROM bills) GROUP BY 1),
p AS (SELECT DestinationAccountID AS AccountID, sum(Amount) AS s FROM payments WHERE date_trunc('month', PaymentDate) = DATE '2025-06-01' GROUP BY 1)
SELECT AccountID, AccountName, Expected, coalesce(s, 0) AS Paid, Expected - coalesce(s, 0) AS Missing
FROM accounts JOIN e USING (AccountID) LEFT JOIN p USING (AccountID) WHERE Expected > 0 AND coalesce(s, 0) < Expected
"""

MONTHLY_CASH_FLOW_SQL = """
WITH m AS (
  SELECT date_trunc('month', DateReceived)::DATE AS Month, 'income' AS use, Amount FROM revenue
  UNION ALL SELECT date_trunc('month', PaymentDate)::DATE, CategoryName, Amount FROM payments LEFT JOIN categories USING (CategoryID)),
s AS (
  SELECT Month, coalesce(sum(Amount) FILTER (use = 'income'), 0) AS Income,
         coalesce(sum(Amount) FILTER (use IN ('Housing', 'Utilities', 'Groceries', 'Transportation', 'Healthcare', 'Insurance', 'Entertainment',
                                              'Shopping', 'Gifts/Donations', 'Miscellaneous')), 0) AS Spending,
         coalesce(sum(Amount) FILTER (use = 'Debt Payment'), 0) AS DebtPaid, coalesce(sum(Amount) FILTER (use = 'Savings Transfer'), 0) AS Saved
  FROM m GROUP BY Month)
SELECT *, Income - Spending - DebtPaid - Saved AS "Left" FROM s
"""

BUDGET_VS_ACTUAL_BY_ACCOUNT_TYPE_SQL = f"""
WITH t AS ({BUDGET_VS_ACTUAL_BY_MONTH_SQL})
SELECT Month, CategoryID, Category, true AS IsTotal, NULL AS AccountType, Allocated, Actual, Remaining, OverBudget FROM t
UNION ALL
SELECT t.Month, t.CategoryID, Category, false, AccountType, NULL, sum(Amount), NULL, NULL
FROM t JOIN payments p ON p.CategoryID = t.CategoryID AND date_trunc('month', PaymentDate) = t.Month LEFT JOIN accounts a ON a.AccountID = SourceAccountID
GROUP BY ALL
"""
