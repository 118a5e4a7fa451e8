"""Data-quality jobs over a ledger folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schema as S
from tallyspark.operators import quality as Q
from tallyspark.session import configure, run_dir
from tallyspark.sources.parquet import read_ledger
from tallyspark.sources.store import LedgerStore


def _ledger(spark, folder, names=None):
    configure(spark)
    return read_ledger(spark, folder, names)


def check_required(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return Q.check_required(_ledger(spark, ledger_dir))


def check_unique(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return Q.check_unique(_ledger(spark, ledger_dir, ["accounts", "categories", "budget"]))


def check_domains(spark: SparkSession, ledger_dir: str) -> DataFrame:
    t = _ledger(spark, ledger_dir, ["accounts", "payments", "budget", "categories"])
    return Q.check_domains(t["accounts"], t["payments"], t["budget"], t["categories"])


def ledger_quality_audit(spark: SparkSession, ledger_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the violations table as a new store version and return it as written."""
    store = LedgerStore(spark, store_root or run_dir(spark, "quality_audit"))
    store.publish({"violations": Q.quality_audit(_ledger(spark, ledger_dir))})
    return store.read("violations")


def _required_sql() -> str:
    parts = []
    for name, cols in Q.REQUIRED.items():
        t = S.table(name)
        for c in cols:
            cond = f"{c} IS NULL" + (f" OR {c} = ''" if t.column(c).nonempty else "")
            parts.append(f"SELECT '{t.ledger_name}' AS \"Table\", {t.key} AS RecordID, '{c}' AS \"Column\" "
                         f"FROM {name} WHERE {cond}")
    return "\nUNION ALL\n".join(parts)


CHECK_REQUIRED_SQL = _required_sql()

CHECK_UNIQUE_SQL = """
WITH v AS (
  SELECT 'Accounts' AS t, AccountID AS id, 'AccountName' AS c, AccountName AS v FROM accounts
  UNION ALL SELECT 'Categories', CategoryID, 'CategoryName', CategoryName FROM categories
  UNION ALL SELECT 'Budget', BudgetID, 'CategoryID', CAST(CategoryID AS VARCHAR) FROM budget),
k AS (SELECT t, c, v, min(id) AS kept FROM v WHERE v IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT v.t AS "Table", v.id AS RecordID, v.c AS "Column", v.v AS Value, k.kept AS KeptID
FROM v JOIN k USING (t, c, v) WHERE v.id <> k.kept
"""

CHECK_DOMAINS_SQL = """
SELECT 'Accounts' AS "Table", AccountID AS RecordID, 'AccountType' AS "Column", AccountType AS Value,
       'domain' AS Reason FROM accounts
WHERE AccountType IS NULL OR AccountType NOT IN ('Checking','Savings','Investment','Cash','Credit Card','Loan',
      'Line of Credit','Utilities','Insurance','Subscription')
UNION ALL
SELECT 'Accounts', AccountID, 'Status', Status, 'domain' FROM accounts
WHERE Status IS NOT NULL AND Status NOT IN ('Active', 'Inactive', 'Closed')
UNION ALL
SELECT 'Payments', PaymentID, 'SourceAccountID', CAST(SourceAccountID AS VARCHAR), 'reference' FROM payments
WHERE SourceAccountID IS NOT NULL AND SourceAccountID NOT IN (SELECT AccountID FROM accounts)
UNION ALL
SELECT 'Payments', PaymentID, 'DestinationAccountID', CAST(DestinationAccountID AS VARCHAR), 'reference'
FROM payments
WHERE DestinationAccountID IS NOT NULL AND DestinationAccountID NOT IN (SELECT AccountID FROM accounts)
UNION ALL
SELECT 'Payments', PaymentID, 'CategoryID', CAST(CategoryID AS VARCHAR), 'reference' FROM payments
WHERE CategoryID IS NOT NULL AND CategoryID NOT IN (SELECT CategoryID FROM categories)
UNION ALL
SELECT 'Budget', BudgetID, 'CategoryID', CAST(CategoryID AS VARCHAR), 'reference' FROM budget
WHERE CategoryID IS NOT NULL AND CategoryID NOT IN (SELECT CategoryID FROM categories)
"""
