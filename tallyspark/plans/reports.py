"""Report jobs over a ledger folder: each reads the tables it needs and runs one report.

Every job takes ``(spark, ledger_dir)`` plus keyword parameters and returns
a DataFrame. The SQL constants are the same reports written for DuckDB over
views named like the tables; the test suite compares both engines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import reports as R
from tallyspark.session import configure
from tallyspark.sources.parquet import read_ledger, read_table


def _ledger(spark, ledger_dir, *names):
    configure(spark)
    return read_ledger(spark, ledger_dir, list(names))


def table_scan(spark: SparkSession, ledger_dir: str, table: str = "payments") -> DataFrame:
    """One ledger table as stored, with its declared columns and types."""
    configure(spark)
    return read_table(spark, ledger_dir, table)


def record_lookup(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Accounts rows for every SourceAccountID that payments reference."""
    t = _ledger(spark, ledger_dir, "accounts", "payments")
    return R.lookup_by_keys(t["accounts"], t["payments"], "AccountID", "SourceAccountID")


def budget_categories(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return R.budget_categories(_ledger(spark, ledger_dir, "categories")["categories"])


def budget_allocations(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return R.budget_allocations(_ledger(spark, ledger_dir, "budget")["budget"])


def goal_accounts(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return R.goal_accounts(_ledger(spark, ledger_dir, "goal_account_links")["goal_account_links"])


def account_directory(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return R.account_directory(_ledger(spark, ledger_dir, "accounts")["accounts"])


def account_balance_history(spark: SparkSession, ledger_dir: str,
                            account_name: str = "Household Checking") -> DataFrame:
    t = _ledger(spark, ledger_dir, "balance_history", "accounts")
    return R.balance_series(t["balance_history"], t["accounts"], account_name)


def budget_sheet(spark: SparkSession, ledger_dir: str) -> DataFrame:
    t = _ledger(spark, ledger_dir, "categories", "budget")
    return R.budget_sheet(t["categories"], t["budget"])


def goal_account_flags(spark: SparkSession, ledger_dir: str, goal_id: int = 1) -> DataFrame:
    t = _ledger(spark, ledger_dir, "accounts", "goal_account_links")
    return R.goal_account_flags(t["accounts"], t["goal_account_links"], goal_id)


def budget_vs_actual(spark: SparkSession, ledger_dir: str, year: int = 2024, month: int = 6) -> DataFrame:
    t = _ledger(spark, ledger_dir, "payments", "categories", "budget")
    return R.budget_vs_actual(t["payments"], t["categories"], t["budget"], year, month)


def budget_vs_actual_by_month(spark: SparkSession, ledger_dir: str) -> DataFrame:
    t = _ledger(spark, ledger_dir, "payments", "categories", "budget")
    return R.budget_vs_actual_by_month(t["payments"], t["categories"], t["budget"])


def spending_by_category(spark: SparkSession, ledger_dir: str, year: int = 2024, month: int = 6) -> DataFrame:
    t = _ledger(spark, ledger_dir, "payments", "categories")
    return R.spending_by_category(t["payments"], t["categories"], year, month)


def monthly_spending_trend(spark: SparkSession, ledger_dir: str) -> DataFrame:
    t = _ledger(spark, ledger_dir, "payments", "categories")
    return R.monthly_spending_trend(t["payments"], t["categories"])


def debt_distribution(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return R.debt_distribution(_ledger(spark, ledger_dir, "accounts")["accounts"])


def goal_progress(spark: SparkSession, ledger_dir: str) -> DataFrame:
    t = _ledger(spark, ledger_dir, "goals", "goal_account_links", "accounts")
    return R.goal_progress(t["goals"], t["goal_account_links"], t["accounts"])


def debt_details(spark: SparkSession, ledger_dir: str) -> DataFrame:
    t = _ledger(spark, ledger_dir, "debts", "accounts")
    return R.debt_details(t["debts"], t["accounts"])


def bill_details(spark: SparkSession, ledger_dir: str) -> DataFrame:
    t = _ledger(spark, ledger_dir, "bills", "accounts")
    return R.bill_details(t["bills"], t["accounts"])


COUNTED_TABLES = ("accounts", "debts", "bills", "categories", "budget", "payments", "revenue",
                  "balance_history", "goals", "goal_account_links", "balance_updates", "account_import")


def table_counts(spark: SparkSession, ledger_dir: str) -> DataFrame:
    t = _ledger(spark, ledger_dir, *COUNTED_TABLES)
    return R.table_counts(t)


_BUDGET_NAMES_SQL = ("('Housing','Utilities','Groceries','Transportation','Healthcare','Insurance',"
                     "'Entertainment','Shopping','Gifts/Donations','Miscellaneous')")

RECORD_LOOKUP_SQL = """
SELECT * FROM accounts WHERE AccountID IN (SELECT SourceAccountID FROM payments)
"""

BUDGET_CATEGORIES_SQL = f"""
SELECT CategoryID, CategoryName FROM categories WHERE CategoryName IN {_BUDGET_NAMES_SQL}
"""

BUDGET_ALLOCATIONS_SQL = """
SELECT CategoryID, arg_max(AllocatedAmount, BudgetID) AS AllocatedAmount FROM budget GROUP BY CategoryID
"""

GOAL_ACCOUNTS_SQL = """
SELECT GoalID, list(AccountID ORDER BY LinkID) AS AccountIDs FROM goal_account_links GROUP BY GoalID
"""

ACCOUNT_DIRECTORY_SQL = "SELECT AccountID, AccountName FROM accounts"

ACCOUNT_BALANCE_HISTORY_SQL = """
SELECT DateRecorded, Balance FROM balance_history
WHERE AccountID IN (SELECT AccountID FROM accounts WHERE AccountName = 'Household Checking')
ORDER BY DateRecorded
"""

BUDGET_SHEET_SQL = f"""
SELECT c.CategoryID, c.CategoryName, a.AllocatedAmount
FROM categories c
LEFT JOIN (SELECT CategoryID, arg_max(AllocatedAmount, BudgetID) AS AllocatedAmount
           FROM budget GROUP BY CategoryID) a USING (CategoryID)
WHERE c.CategoryName IN {_BUDGET_NAMES_SQL}
"""

GOAL_ACCOUNT_FLAGS_SQL = """
SELECT a.AccountID, a.AccountName,
       a.AccountID IN (SELECT AccountID FROM goal_account_links WHERE GoalID = 1) AS Linked
FROM accounts a
"""


def _bva_sql(first: str, nxt: str) -> str:
    return f"""
SELECT c.CategoryID, c.CategoryName AS Category,
       CAST(coalesce(a.AllocatedAmount, 0) AS DECIMAL(18,2)) AS Allocated,
       CAST(coalesce(p.Actual, 0) AS DECIMAL(18,2)) AS Actual,
       CAST(coalesce(a.AllocatedAmount, 0) - coalesce(p.Actual, 0) AS DECIMAL(18,2)) AS Remaining,
       coalesce(a.AllocatedAmount, 0) - coalesce(p.Actual, 0) < 0 AS OverBudget
FROM categories c
LEFT JOIN (SELECT CategoryID, arg_max(AllocatedAmount, BudgetID) AS AllocatedAmount
           FROM budget GROUP BY CategoryID) a USING (CategoryID)
LEFT JOIN (SELECT CategoryID, sum(Amount) AS Actual FROM payments
           WHERE PaymentDate >= DATE '{first}' AND PaymentDate < DATE '{nxt}'
           GROUP BY CategoryID) p USING (CategoryID)
WHERE c.CategoryName IN {_BUDGET_NAMES_SQL}
"""


BUDGET_VS_ACTUAL_SQL = _bva_sql("2024-06-01", "2024-07-01")

BUDGET_VS_ACTUAL_BY_MONTH_SQL = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', PaymentDate) AS Month FROM payments),
actual AS (SELECT date_trunc('month', PaymentDate) AS Month, CategoryID, sum(Amount) AS Actual
           FROM payments GROUP BY ALL),
alloc AS (SELECT CategoryID, arg_max(AllocatedAmount, BudgetID) AS AllocatedAmount
          FROM budget GROUP BY CategoryID)
SELECT CAST(m.Month AS DATE) AS Month, c.CategoryID, c.CategoryName AS Category,
       CAST(coalesce(a.AllocatedAmount, 0) AS DECIMAL(18,2)) AS Allocated,
       CAST(coalesce(p.Actual, 0) AS DECIMAL(18,2)) AS Actual,
       CAST(coalesce(a.AllocatedAmount, 0) - coalesce(p.Actual, 0) AS DECIMAL(18,2)) AS Remaining,
       coalesce(a.AllocatedAmount, 0) - coalesce(p.Actual, 0) < 0 AS OverBudget
FROM months m CROSS JOIN categories c
LEFT JOIN alloc a ON a.CategoryID = c.CategoryID
LEFT JOIN actual p ON p.Month = m.Month AND p.CategoryID = c.CategoryID
WHERE c.CategoryName IN {_BUDGET_NAMES_SQL}
"""

_SHARE_SQL = "CAST(round(CAST(TotalAmount AS DECIMAL(38,10)) * 100 / sum(TotalAmount) OVER ({part}), 1) AS DECIMAL(4,1))"

SPENDING_BY_CATEGORY_SQL = f"""
WITH t AS (
  SELECT c.CategoryName, CAST(sum(p.Amount) AS DECIMAL(18,2)) AS TotalAmount
  FROM payments p JOIN categories c USING (CategoryID)
  WHERE p.PaymentDate >= DATE '2024-06-01' AND p.PaymentDate < DATE '2024-07-01'
    AND c.CategoryName IN {_BUDGET_NAMES_SQL}
  GROUP BY c.CategoryName HAVING sum(p.Amount) > 0)
SELECT CategoryName, TotalAmount, {_SHARE_SQL.format(part='')} AS SharePercent FROM t
"""

MONTHLY_SPENDING_TREND_SQL = f"""
WITH t AS (
  SELECT CAST(date_trunc('month', p.PaymentDate) AS DATE) AS Month, c.CategoryName,
         CAST(sum(p.Amount) AS DECIMAL(18,2)) AS TotalAmount
  FROM payments p JOIN categories c USING (CategoryID)
  WHERE c.CategoryName IN {_BUDGET_NAMES_SQL}
  GROUP BY ALL HAVING sum(p.Amount) > 0)
SELECT Month, CategoryName, TotalAmount, {_SHARE_SQL.format(part='PARTITION BY Month')} AS SharePercent FROM t
"""

DEBT_DISTRIBUTION_SQL = """
WITH d AS (SELECT AccountID, AccountName, CAST(-Balance AS DECIMAL(18,2)) AS AbsoluteBalance FROM accounts
           WHERE AccountType IN ('Credit Card', 'Loan', 'Line of Credit') AND Balance < 0)
SELECT AccountID, AccountName, AbsoluteBalance,
       CAST(round(CAST(AbsoluteBalance AS DECIMAL(38,10)) * 100 / (SELECT sum(AbsoluteBalance) FROM d), 1)
            AS DECIMAL(4,1)) AS SharePercent
FROM d
"""

GOAL_PROGRESS_SQL = """
WITH cur AS (SELECT l.GoalID, sum(a.Balance) AS c FROM goal_account_links l
             JOIN accounts a USING (AccountID) GROUP BY l.GoalID),
g AS (SELECT g.*, CAST(coalesce(cur.c, 0) AS DECIMAL(18,2)) AS CurrentAmount
      FROM goals g LEFT JOIN cur USING (GoalID))
SELECT GoalID, GoalName, TargetAmount, CurrentAmount,
       CASE WHEN TargetAmount > 0 THEN CAST(CurrentAmount AS DOUBLE) * 100 / CAST(TargetAmount AS DOUBLE)
            ELSE 0 END AS GoalPercent,
       GoalName || ': $' || format('{:,.2f}', CAST(CurrentAmount AS DOUBLE)) || ' / $'
                || format('{:,.2f}', CAST(TargetAmount AS DOUBLE)) AS Label
FROM g
"""

DEBT_DETAILS_SQL = """
SELECT d.DebtID, a.AccountName, d.InterestRate, d.MinimumPayment, d.DueDate, a.Balance
FROM debts d JOIN accounts a USING (AccountID)
"""

BILL_DETAILS_SQL = """
SELECT b.BillID, a.AccountName, b.EstimatedAmount, b.DueDate FROM bills b JOIN accounts a USING (AccountID)
"""

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"Table\", count(*) AS Rows, count(*) = 0 AS IsEmpty FROM {t}" for t in COUNTED_TABLES)

TABLE_SCAN_SQL = "SELECT * FROM payments"



def spending_by_account_type(spark: SparkSession, ledger_dir: str) -> DataFrame:
    t = _ledger(spark, ledger_dir, "payments", "accounts", "categories")
    return R.spending_by_account_type(t["payments"], t["accounts"], t["categories"])


def category_name_audit(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return R.category_name_audit(_ledger(spark, ledger_dir, "categories")["categories"])


SPENDING_BY_ACCOUNT_TYPE_SQL = f"""
SELECT CAST(date_trunc('month', p.PaymentDate) AS DATE) AS Month, a.AccountType, c.CategoryName AS Category,
       CAST(sum(p.Amount) AS DECIMAL(18,2)) AS Actual
FROM payments p JOIN accounts a ON a.AccountID = p.SourceAccountID JOIN categories c USING (CategoryID)
WHERE c.CategoryName IN {_BUDGET_NAMES_SQL}
GROUP BY ALL
"""

CATEGORY_NAME_AUDIT_SQL = r"""
WITH n AS (SELECT CategoryID, CategoryName,
                  lower(regexp_replace(CategoryName, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+$', '', 'g')) AS NormalizedName
           FROM categories),
g AS (SELECT NormalizedName, count(*) AS GroupSize, min(CategoryID) AS KeptID FROM n GROUP BY 1 HAVING count(*) > 1)
SELECT n.CategoryID, n.CategoryName, n.NormalizedName, CAST(g.GroupSize AS INTEGER) AS GroupSize, g.KeptID
FROM n JOIN g USING (NormalizedName)
"""


def goal_progress_history(spark: SparkSession, ledger_dir: str) -> DataFrame:
    t = _ledger(spark, ledger_dir, "goal_account_links", "balance_history", "accounts")
    return R.goal_progress_history(t["goal_account_links"], t["balance_history"], t["accounts"])


GOAL_PROGRESS_HISTORY_SQL = """
WITH me AS (SELECT AccountID, CAST(date_trunc('month', DateRecorded) AS DATE) AS Month,
                   arg_max(Balance, (DateRecorded, HistoryID)) AS bal
            FROM balance_history GROUP BY ALL),
lim AS (SELECT max(CAST(date_trunc('month', DateRecorded) AS DATE)) AS last FROM balance_history),
grid AS (SELECT s.AccountID, CAST(g.m AS DATE) AS Month
         FROM (SELECT AccountID, min(Month) AS first FROM me GROUP BY AccountID) s, lim,
              LATERAL (SELECT unnest(generate_series(s.first, lim.last, INTERVAL 1 MONTH)) AS m) g),
carried AS (SELECT grid.AccountID, grid.Month,
                   last_value(me.bal IGNORE NULLS) OVER (PARTITION BY grid.AccountID ORDER BY grid.Month
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal
            FROM grid LEFT JOIN me USING (AccountID, Month))
SELECT l.GoalID, c.Month, CAST(sum(c.bal) AS DECIMAL(18,2)) AS CurrentAmount
FROM goal_account_links l JOIN carried c USING (AccountID)
WHERE l.AccountID IN (SELECT AccountID FROM accounts)
GROUP BY l.GoalID, c.Month
"""
