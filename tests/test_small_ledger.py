"""A small hand-made ledger (invented rows) with results worked out by hand, and boundary inputs."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tallyspark import schema as S
from tallyspark.functions.dates import bill_due_text
from tallyspark.operators import changes as C
from tallyspark.operators import projection as PR
from tallyspark.operators import reports as R
from tallyspark.operators import schedule as SC

AS_OF = dt.date(2025, 7, 15)
d = dt.date


@pytest.fixture(scope="module")
def ledger(spark):
    # Invented rows shaped like a household's demo data.
    rows = {
        "accounts": [(1, "Everyday", "Checking", D("1800"), "Active"), (2, "Reserve", "Savings", D("6000"), "Active"),
                     (3, "Card", "Credit Card", D("-500"), "Active"), (4, "Van", "Loan", D("-9500"), "Closed"),
                     (5, "Power", "Utilities", D("0"), "Active"), (6, "Cover", "Insurance", D("0"), "Active"),
                     (7, "Old card", "Credit Card", D("40"), "Open")],
        "debts": [(1, 3, D("20"), D("50"), d(2025, 7, 15)), (2, 4, D("0"), D("300"), d(2025, 8, 1)),
                  (3, 99, D("5"), D("10"), d(2025, 7, 20))],
        "bills": [(1, 5, D("90"), 31), (2, 6, D("140"), 10)],
        "categories": [(i + 1, n) for i, n in enumerate(S.SEED_CATEGORIES)],
        "budget": [(1, 1, D("1000")), (2, 3, D("200"))],
        "payments": [(1, 1, None, D("750"), d(2025, 7, 1), 1, None), (2, 1, None, D("300"), d(2025, 7, 31), 3, None),
                     (3, 1, None, D("-50"), d(2025, 7, 9), 3, None), (4, 1, None, D("-20"), d(2025, 7, 9), 8, None),
                     (5, 1, 3, D("100"), d(2025, 7, 18), 13, None), (6, 1, None, D("60"), d(2025, 8, 1), 3, None)],
        "goals": [(1, "Buffer", D("12000"), None, None), (2, "Trip", D("0"), None, None)],
        "goal_account_links": [(1, 1, 1), (2, 1, 2)],
        "revenue": [(1, "Pay", D("2000"), d(2025, 7, 15), '{"1": 60, "2": 40}')],
        "balance_history": [(1, 1, d(2025, 7, 14), D("1700")), (2, 1, d(2025, 7, 15), D("1750"))],
    }
    return {n: spark.createDataFrame(r, S.table(n).struct) for n, r in rows.items()}


def test_debt_details_drop_orphans(ledger):
    got = sorted(r.DebtID for r in R.debt_details(ledger["debts"], ledger["accounts"]).collect())
    assert got == [1, 2]


def test_debt_distribution(ledger):
    got = {r.AccountName: (r.AbsoluteBalance, r.SharePercent) for r in R.debt_distribution(ledger["accounts"]).collect()}
    assert got == {"Card": (D("500.00"), D("5.0")), "Van": (D("9500.00"), D("95.0"))}


def test_spending_by_category(ledger):
    got = {r.CategoryName: (r.TotalAmount, r.SharePercent)
           for r in R.spending_by_category(ledger["payments"], ledger["categories"], 2025, 7).collect()}
    assert got == {"Housing": (D("750.00"), D("75.0")), "Groceries": (D("250.00"), D("25.0"))}


def test_budget_vs_actual(ledger):
    out = R.budget_vs_actual(ledger["payments"], ledger["categories"], ledger["budget"], 2025, 7).collect()
    got = {r.Category: (r.Allocated, r.Actual, r.Remaining, r.OverBudget) for r in out}
    assert len(got) == 10
    assert got["Housing"] == (D("1000.00"), D("750.00"), D("250.00"), False)
    assert got["Groceries"] == (D("200.00"), D("250.00"), D("-50.00"), True)
    assert got["Shopping"] == (D("0.00"), D("-20.00"), D("20.00"), False)
    assert all(v == (D("0.00"),) * 3 + (False,) for k, v in got.items() if k not in ("Housing", "Groceries", "Shopping"))


def test_goal_progress(ledger):
    out = {r.GoalName: r for r in R.goal_progress(ledger["goals"], ledger["goal_account_links"],
                                                  ledger["accounts"]).collect()}
    assert out["Buffer"].CurrentAmount == D("7800.00") and out["Buffer"].GoalPercent == pytest.approx(65.0)
    assert out["Buffer"].Label == "Buffer: $7,800.00 / $12,000.00"
    assert out["Trip"].CurrentAmount == D("0.00") and out["Trip"].GoalPercent == 0.0


def test_upcoming_items(ledger):
    out = SC.upcoming_items(ledger["debts"], ledger["bills"], ledger["accounts"], AS_OF).orderBy("Position").collect()
    assert [(r.Position, r.Date, r.Item, r.Amount) for r in out] == [
        (1, "2025-07-10", "Cover", D("140.00")), (2, "2025-07-15", "Card", D("50.00")),
        (3, "2025-07-31", "Power", D("90.00")), (4, "2025-08-01", "Van", D("300.00"))]


def test_calendar_events_and_grid(ledger):
    july = SC.calendar_events(ledger["debts"], ledger["bills"], ledger["accounts"], 2025, 7).collect()
    assert sorted((r.Day, r.AccountName) for r in july) == [(10, "Cover"), (15, "Card"), (31, "Power")]
    sept = SC.calendar_events(ledger["debts"], ledger["bills"], ledger["accounts"], 2025, 9)
    assert sorted((r.Day, r.AccountName) for r in sept.collect()) == [(10, "Cover"), (31, "Power")]
    grid = SC.calendar_grid(sept, 2025, 9, AS_OF).collect()
    assert len({r.Date for r in grid}) == 30
    assert [r.AccountName for r in grid if r.AccountName] == ["Cover"]
    first = [r for r in grid if r.Date == d(2025, 9, 1)][0]
    assert (first.WeekRow, first.Weekday) == (1, 1)  # 1 September 2025 is a Monday
    last = [r for r in grid if r.Date == d(2025, 9, 30)][0]
    assert (last.WeekRow, last.Weekday) == (5, 2)


def test_snapshot_balances(spark, ledger):
    once = C.snapshot_balances(ledger["balance_history"], ledger["accounts"], AS_OF)
    rows = sorted((r.AccountID, r.DateRecorded, r.Balance, r.HistoryID) for r in once.collect())
    assert len(rows) == 6
    assert (1, d(2025, 7, 14), D("1700.00"), 1) in rows and (1, AS_OF, D("1800.00"), 2) in rows
    assert {r[0] for r in rows if r[3] > 2} == {2, 3, 5, 6}
    again = C.snapshot_balances(spark.createDataFrame(once.collect(), once.schema), ledger["accounts"], AS_OF)
    assert sorted((r.AccountID, r.DateRecorded, r.Balance, r.HistoryID) for r in again.collect()) == rows


def test_allocate_revenue(ledger):
    got = {r.AccountID: r.Credited for r in PR.allocate_revenue(ledger["revenue"], ledger["accounts"]).collect()}
    assert got == {1: D("1200.00"), 2: D("800.00")}


def test_bill_due_text(spark):
    df = spark.createDataFrame([(5,), (31,), (None,), (0,)], "day int")
    got = [r.t for r in df.select(bill_due_text("day", 2025, 2).alias("t")).collect()]
    assert got == ["2025-02-05", "2025-02-31", None, "2025-02-00"]


def test_update_by_key_sets_null_and_ignores_unknown(spark, ledger):
    upd = spark.createDataFrame([(1, None), (0, D("9"))], "DebtID long, InterestRate decimal(9,4)")
    out = {r.DebtID: r for r in C.update_by_key(ledger["debts"], upd, "DebtID", ["InterestRate"]).collect()}
    assert set(out) == {1, 2, 3} and out[1].InterestRate is None and out[2].InterestRate == D("0.0000")
    assert out[1].MinimumPayment == D("50.00")


def test_upsert_budgets_is_idempotent(spark, ledger):
    entries = spark.createDataFrame([(1, "1200"), (3, ""), (5, "abc"), (7, "300")], "CategoryID long, AmountText string")
    once = C.upsert_budgets(ledger["budget"], entries)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == [(1, 1, D("1200.00")), (2, 3, D("200.00")), (3, 7, D("300.00"))]
    again = C.upsert_budgets(spark.createDataFrame(rows, once.schema), entries)
    assert sorted(tuple(r) for r in again.collect()) == rows


def test_append_defaults_and_unique_names(spark, ledger):
    batch = spark.createDataFrame([(1, "New", "Cash"), (2, "Card", "Cash"), (3, "New", "Savings"), (4, "Other", None)],
                                  "o long, AccountName string, AccountType string")
    ch = C.append_rows(ledger["accounts"], batch, "accounts", "o")
    acc = sorted((r.AccountID, r.AccountName, r.Balance, r.Status) for r in ch.accepted.collect())
    assert acc == [(8, "New", D("0.00"), "Active")]
    assert sorted(r.o for r in ch.rejected.collect()) == [2, 3, 4]

