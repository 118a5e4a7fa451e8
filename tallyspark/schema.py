"""Declared schema of the ledger: one registry drives reading, conforming,
defaults, validation and schema evolution.

Each ledger table has a snake_case name (its file and view name) and a
ledger name (the name used in CSV files, workbook sheets and reports).
The first column of every ledger table is its integer primary key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 4)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    default: object = None
    # Required text columns that must also be non-empty ('' counts as missing).
    nonempty: bool = False

    @property
    def is_text(self) -> bool:
        return isinstance(self.dtype, T.StringType)


@dataclass(frozen=True)
class Table:
    name: str
    ledger_name: str
    columns: tuple[Column, ...]
    unique: tuple[str, ...] = field(default=())

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


def _c(name, dtype, required=False, default=None, nonempty=False) -> Column:
    return Column(name, dtype, required, default, nonempty)


LONG, STR, DATE, INT, TS = T.LongType(), T.StringType(), T.DateType(), T.IntegerType(), T.TimestampType()

ACCOUNTS = Table("accounts", "Accounts", (
    _c("AccountID", LONG), _c("AccountName", STR, True), _c("AccountType", STR, True),
    _c("Balance", MONEY, True, 0), _c("Status", STR, False, "Active"),
), unique=("AccountName",))
DEBTS = Table("debts", "Debts", (
    _c("DebtID", LONG), _c("AccountID", LONG, True), _c("InterestRate", RATE, False, 0),
    _c("MinimumPayment", MONEY, False, 0), _c("DueDate", DATE),
))
BILLS = Table("bills", "Bills", (
    _c("BillID", LONG), _c("AccountID", LONG, True), _c("EstimatedAmount", MONEY, False, 0),
    _c("DueDate", INT),
))
REVENUE = Table("revenue", "Revenue", (
    _c("RevenueID", LONG), _c("SourceName", STR, True, nonempty=True), _c("Amount", MONEY, True),
    _c("DateReceived", DATE, True), _c("Allocations", STR),
))
PAYMENTS = Table("payments", "Payments", (
    _c("PaymentID", LONG), _c("SourceAccountID", LONG, True), _c("DestinationAccountID", LONG),
    _c("Amount", MONEY, True), _c("PaymentDate", DATE, True), _c("CategoryID", LONG, True),
    _c("Notes", STR),
))
BUDGET = Table("budget", "Budget", (
    _c("BudgetID", LONG), _c("CategoryID", LONG, True), _c("AllocatedAmount", MONEY, True, 0),
), unique=("CategoryID",))
BALANCE_HISTORY = Table("balance_history", "BalanceHistory", (
    _c("HistoryID", LONG), _c("AccountID", LONG, True), _c("DateRecorded", DATE, True),
    _c("Balance", MONEY, True),
))
GOALS = Table("goals", "Goals", (
    _c("GoalID", LONG), _c("GoalName", STR, True, nonempty=True), _c("TargetAmount", MONEY, True),
    _c("TargetDate", DATE), _c("Notes", STR),
))
GOAL_ACCOUNT_LINKS = Table("goal_account_links", "GoalAccountLinks", (
    _c("LinkID", LONG), _c("GoalID", LONG, True), _c("AccountID", LONG, True),
))
CATEGORIES = Table("categories", "Categories", (
    _c("CategoryID", LONG), _c("CategoryName", STR, True),
), unique=("CategoryName",))

# The ten ledger tables, in declaration order.
LEDGER_TABLES: tuple[Table, ...] = (
    ACCOUNTS, DEBTS, BILLS, REVENUE, PAYMENTS, BUDGET, BALANCE_HISTORY, GOALS,
    GOAL_ACCOUNT_LINKS, CATEGORIES,
)

# Feeds that arrive from outside the ledger.
BALANCE_UPDATES = Table("balance_updates", "BalanceUpdates", (
    _c("UpdateID", LONG), _c("AccountID", LONG, True), _c("ChangedAt", TS, True),
    _c("Balance", MONEY, True), _c("ReceivedAt", TS, True), _c("Source", STR),
))
ACCOUNT_IMPORT = Table("account_import", "AccountImport", (
    _c("SourceFile", STR), _c("LineNumber", LONG), _c("AccountName", STR), _c("AccountID", STR),
    _c("Balance", STR), _c("AccountType", STR), _c("Status", STR), _c("Institution", STR),
))
FEED_TABLES: tuple[Table, ...] = (BALANCE_UPDATES, ACCOUNT_IMPORT)

TABLES: dict[str, Table] = {t.name: t for t in LEDGER_TABLES + FEED_TABLES}
BY_LEDGER_NAME: dict[str, Table] = {t.ledger_name: t for t in LEDGER_TABLES}


def table(name: str) -> Table:
    """Look a table up by snake_case or ledger name."""
    if name in TABLES:
        return TABLES[name]
    if name in BY_LEDGER_NAME:
        return BY_LEDGER_NAME[name]
    raise KeyError(f"unknown ledger table {name!r}")


# Domain lists of the ledger, as the application declares them.
ACCOUNT_TYPES = ("Checking", "Savings", "Investment", "Cash", "Credit Card", "Loan",
                 "Line of Credit", "Utilities", "Insurance", "Subscription")
ACCOUNT_STATUSES = ("Active", "Inactive", "Closed")
DEBT_TYPES = ("Credit Card", "Loan", "Line of Credit")
BILL_TYPES = ("Utilities", "Insurance", "Subscription")
SAVINGS_TYPES = ("Checking", "Savings", "Investment", "Cash")

# The fifteen seed categories, in CategoryID order 1-15.
SEED_CATEGORIES = ("Housing", "Utilities", "Groceries", "Transportation", "Healthcare",
                   "Insurance", "Entertainment", "Shopping", "Gifts/Donations", "Salary",
                   "Freelance Income", "Investment Income", "Debt Payment", "Savings Transfer",
                   "Miscellaneous")
# The ten categories that take part in budgeting, matched by exact name.
BUDGET_CATEGORY_NAMES = ("Housing", "Utilities", "Groceries", "Transportation", "Healthcare",
                         "Insurance", "Entertainment", "Shopping", "Gifts/Donations",
                         "Miscellaneous")

PROJECTION_YEARS = (3, 5, 7, 10)
