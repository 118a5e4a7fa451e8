"""Revenue allocation and debt / net-worth projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.functions.allocations import ACCOUNT_KEY, MAP_COL, allocation_check, with_allocation_map
from tallyspark.operators.reports import debt_accounts

M = S.MONEY


def revenue_credits(revenue: DataFrame) -> DataFrame:
    """``AccountID``, ``RevenueID``, ``DateReceived`` and ``Credit`` for each entry of a valid allocation that credits an account.

    A positive entry whose key is an AccountID in plain digits credits
    round(Amount x percent / 100, 2), halves away from zero.
    """
    parsed = with_allocation_map(revenue.select("RevenueID", "DateReceived", "Amount", "Allocations"))
    # The validity test sits inside the generator (an invalid row explodes to
    # nothing) rather than in a Filter, which the optimizer would push below
    # the parse and so evaluate the JSON parse once more per reference.
    valid_map = F.when(allocation_check("Allocations")["Valid"], F.col(MAP_COL))
    entries = (parsed.select("RevenueID", "DateReceived", "Amount", F.explode(valid_map).alias("AccountKey", "_v"))
               .select("RevenueID", "DateReceived", "Amount", "AccountKey", F.col("_v.num").alias("Value"))
               .where((F.col("Value") > 0) & F.col("AccountKey").rlike(ACCOUNT_KEY)))
    # Amount x percent is the credit in cents. Cut to 16 decimals, the percent keeps the product exact within 38 digits.
    percent = (F.floor("Value", F.lit(16))).cast("decimal(19,16)")
    cents = F.round(F.col("Amount") * percent, 0)
    return entries.select(F.col("AccountKey").try_cast("bigint").alias("AccountID"), "RevenueID", "DateReceived", (cents / 100).cast(M).alias("Credit"))


def allocate_revenue(revenue: DataFrame, accounts: DataFrame) -> DataFrame:
    """Credit accounts their share of revenue under valid allocations (see ``revenue_credits``).

    Credits are summed per account (a partial aggregate, so a shared account
    collapses map-side) before meeting the accounts table.
    """
    per_account = revenue_credits(revenue).groupBy("AccountID").agg(F.sum("Credit").cast(M).alias("Credited"))
    return (per_account.join(accounts.select("AccountID", "Balance"), "AccountID")
            .select("AccountID", "Credited", (F.col("Balance") + F.col("Credited")).cast(M).alias("NewBalance")))


def _debt_terms(accounts: DataFrame, debts: DataFrame) -> DataFrame:
    """Debt accounts with B, r and P from their lowest-DebtID detail row (missing -> 0)."""
    first = (debts.groupBy("AccountID")
             .agg(F.min_by(F.struct("InterestRate", "MinimumPayment"), "DebtID").alias("_t")))
    return (debt_accounts(accounts).select("AccountID", "Balance").join(first, "AccountID", "left")
            .select("AccountID",
                    (-F.col("Balance")).cast("double").alias("B"),
                    (F.coalesce(F.col("_t.InterestRate"), F.lit(0)).cast("double") / 1200).alias("r"),
                    F.coalesce(F.col("_t.MinimumPayment"), F.lit(0)).cast("double").alias("P")))


def debt_payoff(accounts: DataFrame, debts: DataFrame, years=S.PROJECTION_YEARS) -> DataFrame:
    """(AccountID, Year, Remaining, PaidOff) under minimum payments and monthly compounding.

    Remaining = max(0, B(1+r)^n - P((1+r)^n - 1)/r), or max(0, B - Pn) when
    r = 0, with n = 12 x Year, rounded to cents.
    """
    t = _debt_terms(accounts, debts).select("*", F.explode(F.array(*[F.lit(y) for y in years])).alias("Year"))
    n = F.col("Year") * 12
    growth = F.pow(1 + F.col("r"), n)
    amortized = F.col("B") * growth - F.col("P") * (growth - 1) / F.col("r")
    flat = F.col("B") - F.col("P") * n
    remaining = F.round(F.greatest(F.lit(0.0), F.when(F.col("r") == 0, flat).otherwise(amortized)), 2)
    return t.select("AccountID", F.col("Year").cast("int").alias("Year"), remaining.alias("Remaining"),
                    (remaining == 0).alias("PaidOff"))


def net_worth_projection(accounts: DataFrame, debts: DataFrame, years=S.PROJECTION_YEARS) -> DataFrame:
    """(Year, DebtRemaining, Savings, NetWorth) for each projection year."""
    savings = (accounts.where(F.col("AccountType").isin(list(S.SAVINGS_TYPES)))
               .select(F.coalesce(F.sum("Balance"), F.lit(0)).cast("double")).scalar())
    per_year = debt_payoff(accounts, debts, years).groupBy("Year").agg(F.sum("Remaining").alias("_debt"))
    year_rows = (accounts.sparkSession.range(1)
                 .select(F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("Year"))
                 .select(F.col("Year").cast("int").alias("Year")))
    out = year_rows.join(per_year, "Year", "left")
    debt = F.coalesce("_debt", F.lit(0.0))
    return out.select("Year", debt.alias("DebtRemaining"), savings.alias("Savings"),
                      (savings - debt).alias("NetWorth"))
