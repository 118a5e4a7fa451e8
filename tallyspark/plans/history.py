"""Reports on the past: recorded balances against movements, net worth by month, account registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import history as H
from tallyspark.session import configure
from tallyspark.sources.parquet import read_ledger


def balance_reconciliation(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """How much of every change between two recorded balances payments and revenue explain."""
    configure(spark)
    t = read_ledger(spark, ledger_dir, ["balance_history", "accounts", "payments", "revenue"])
    return H.balance_reconciliation(t["balance_history"], t["accounts"], H.movements(t["payments"], t["revenue"]))


def net_worth_history(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Savings, debt and net worth of every month, from the recorded balances."""
    configure(spark)
    t = read_ledger(spark, ledger_dir, ["balance_history", "accounts"])
    return H.net_worth_history(t["balance_history"], t["accounts"])


def account_register(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every movement of every account with the balance after it."""
    configure(spark)
    t = read_ledger(spark, ledger_dir, ["accounts", "payments", "revenue"])
    return H.account_register(t["accounts"], H.movements(t["payments"], t["revenue"]))


# Credits of valid allocations. Percents are read as decimals with 12 digits after the point; of a repeated key, the last entry counts.
_MOVES = """
WITH entries AS (
  SELECT RevenueID, DateReceived, Amount, e.key AS k, json_extract_string(e.value, '$') AS v, e.type AS t
  FROM (SELECT * FROM revenue WHERE json_valid(Allocations) AND json_type(Allocations) = 'OBJECT'), json_each(Allocations) e
  QUALIFY row_number() OVER (PARTITION BY RevenueID, e.key ORDER BY e.id DESC) = 1),
numbers AS (
  SELECT *, CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR regexp_full_match(v, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
                 THEN TRY_CAST(trim(v) AS DECIMAL(20,12)) END AS n FROM entries),
valid AS (
  SELECT RevenueID FROM numbers GROUP BY RevenueID
  HAVING bool_and(n IS NOT NULL OR (v = '' AND v IS NOT NULL)) AND coalesce(sum(n) FILTER (n > 0), 0) BETWEEN 99.5 AND 100.5),
moves AS (
  SELECT SourceAccountID AS AccountID, PaymentDate AS Date, 'out' AS Kind, PaymentID AS RecordID, -Amount AS Change FROM payments
  UNION ALL SELECT DestinationAccountID, PaymentDate, 'in', PaymentID, Amount FROM payments WHERE DestinationAccountID IS NOT NULL
  UNION ALL SELECT TRY_CAST(k AS BIGINT), DateReceived, 'revenue', RevenueID, CAST(round(Amount::DECIMAL(18,2) * n::DECIMAL(20,12), 0) / 100 AS DECIMAL(18,2))
  FROM numbers SEMI JOIN valid USING (RevenueID) WHERE n > 0 AND regexp_full_match(k, '0|[1-9][0-9]*'))
"""

BALANCE_RECONCILIATION_SQL = _MOVES + """,
r AS (SELECT AccountID, DateRecorded AS d, arg_max(Balance, HistoryID) AS b FROM balance_history WHERE AccountID IN (SELECT AccountID FROM accounts) GROUP BY ALL),
p AS (SELECT AccountID, lag(d) OVER w AS f, d, b - lag(b) OVER w AS c FROM r WINDOW w AS (PARTITION BY AccountID ORDER BY d)),
m AS (SELECT p.AccountID, p.d, sum(Change) AS s FROM p JOIN moves ON moves.AccountID = p.AccountID AND Date > f AND Date <= d GROUP BY ALL)
SELECT AccountID, f AS FromDay, d AS ToDay, c AS Change, coalesce(s, 0) AS Moved, c - coalesce(s, 0) AS Unexplained
FROM p LEFT JOIN m USING (AccountID, d) WHERE f IS NOT NULL
"""

ACCOUNT_REGISTER_SQL = _MOVES + """
SELECT AccountID, Date, Kind, RecordID, Change, Balance - coalesce(sum(Change) OVER (
  PARTITION BY AccountID ORDER BY Date DESC, Kind DESC, RecordID DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BalanceAfter
FROM moves JOIN accounts USING (AccountID)
"""

NET_WORTH_HISTORY_SQL = """
WITH m AS (SELECT unnest(generate_series(date_trunc('month', min(DateRecorded)), date_trunc('month', max(DateRecorded)), INTERVAL 1 MONTH))::DATE AS Month FROM balance_history),
b AS (SELECT Month, AccountID, arg_max(Balance, (DateRecorded, HistoryID)) AS b
      FROM m JOIN balance_history ON DateRecorded < Month + INTERVAL 1 MONTH GROUP BY ALL),
s AS (SELECT Month, sum(b) FILTER (AccountType IN ('Checking', 'Savings', 'Investment', 'Cash')) AS s,
             -sum(b) FILTER (b < 0 AND AccountType IN ('Credit Card', 'Loan', 'Line of Credit')) AS d
      FROM b JOIN accounts USING (AccountID) GROUP BY Month)
SELECT Month, coalesce(s, 0) AS Savings, coalesce(d, 0) AS Debt, coalesce(s, 0) - coalesce(d, 0) AS NetWorth FROM m LEFT JOIN s USING (Month)
"""
