"""Revenue allocation and projection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import projection as O
from tallyspark.session import configure
from tallyspark.sources.parquet import read_ledger


def allocate_revenue(spark: SparkSession, ledger_dir: str) -> DataFrame:
    configure(spark)
    t = read_ledger(spark, ledger_dir, ["revenue", "accounts"])
    return O.allocate_revenue(t["revenue"], t["accounts"])


def net_worth_projection(spark: SparkSession, ledger_dir: str) -> DataFrame:
    configure(spark)
    t = read_ledger(spark, ledger_dir, ["accounts", "debts"])
    return O.net_worth_projection(t["accounts"], t["debts"])


def debt_payoff_projection(spark: SparkSession, ledger_dir: str) -> DataFrame:
    configure(spark)
    t = read_ledger(spark, ledger_dir, ["accounts", "debts"])
    return O.debt_payoff(t["accounts"], t["debts"])


_TERMS_SQL = """
WITH d AS (SELECT AccountID, CAST(-Balance AS DOUBLE) AS B FROM accounts
           WHERE AccountType IN ('Credit Card', 'Loan', 'Line of Credit') AND Balance < 0),
f AS (SELECT AccountID, InterestRate AS rate, MinimumPayment AS pay FROM debts
      QUALIFY row_number() OVER (PARTITION BY AccountID ORDER BY DebtID) = 1),
t AS (SELECT d.AccountID, d.B, coalesce(CAST(f.rate AS DOUBLE), 0) / 1200 AS r,
             coalesce(CAST(f.pay AS DOUBLE), 0) AS P FROM d LEFT JOIN f USING (AccountID)),
y AS (SELECT unnest([3, 5, 7, 10]) AS Year),
p AS (SELECT t.AccountID, CAST(y.Year AS INTEGER) AS Year,
             round(greatest(0, CASE WHEN r = 0 THEN B - P * 12 * y.Year
                   ELSE B * pow(1 + r, 12 * y.Year) - P * (pow(1 + r, 12 * y.Year) - 1) / r END), 2) AS Remaining
      FROM t, y)
"""

DEBT_PAYOFF_PROJECTION_SQL = _TERMS_SQL + "SELECT AccountID, Year, Remaining, Remaining = 0 AS PaidOff FROM p"

NET_WORTH_PROJECTION_SQL = _TERMS_SQL + """
, s AS (SELECT coalesce(CAST(sum(Balance) AS DOUBLE), 0) AS Savings FROM accounts
        WHERE AccountType IN ('Checking', 'Savings', 'Investment', 'Cash'))
SELECT y.Year, coalesce(sum(p.Remaining), 0) AS DebtRemaining, s.Savings,
       s.Savings - coalesce(sum(p.Remaining), 0) AS NetWorth
FROM y LEFT JOIN p USING (Year) CROSS JOIN s GROUP BY y.Year, s.Savings
"""
