"""Merging accounts and ledgers: every reference follows its row, on small ledgers made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from tallyspark import schema as S
from tallyspark.plans.merging import consolidate, merge_repeated_accounts
from tallyspark.session import run_dir
from tallyspark.sources.store import LedgerStore

DAY, D = dt.date(2025, 1, 31), Decimal
LEDGER = {
    "accounts": [(1, "Cash", "Cash", D(5), "Active"), (2, "cash", "Cash", D(0), None), (5, "Cash", "Loan", D(-9), "Closed"), (7, "Cash", "Cash", D(1), "Active"), (9, "Visa", "Credit Card", D(-3), "Active")],
    "debts": [(4, 5, D(1), D(2), DAY), (6, 77, None, None, None)],
    "bills": [(3, 9, D(10), 31)],
    "categories": [(1, "Housing"), (4, "housing"), (8, "Housing")],
    "payments": [(1, 7, 5, D("1.50"), DAY, 1, "a"), (2, 2, None, D(3), DAY, 8, None), (5, 9, 77, D(4), DAY, 4, ""), (6, 78, 1, D(4), DAY, 4, ""), (9, 1, 1, D(-4), DAY, 99, "x")],
    "balance_history": [(1, 5, DAY, D(7)), (2, 5, DAY, D(8)), (3, 77, DAY, D(9))],
    "goals": [(2, "Car", D(100), None, None), (3, "Trip", D(10), DAY, "n")],
    "goal_account_links": [(1, 2, 7), (2, 2, 1), (3, 3, 9), (4, 44, 1), (5, 2, 7)],
    "revenue": [(1, "Pay", D(100), DAY, '{"7": 30.25, "1": "20", "9": 49.75}'), (2, "Pay", D(1), DAY, ' {"5": "abc", "7": 100, "05": 1} '), (3, "Pay", D(1), DAY, '{"9": 1'),
                (4, "Pay", D(1), DAY, None), (5, "Pay", D(1), DAY, '{"77": 100}'), (6, "Pay", D(1), DAY, '{"2": 100.0, "5": "", "7": ""}')],
}


@pytest.fixture
def ledger(spark):
    return {n: spark.createDataFrame(rows, S.table(n).struct) for n, rows in LEDGER.items()}


@pytest.fixture
def store(spark, ledger):
    store = LedgerStore(spark, run_dir(spark, "merging-test"))
    store.publish(ledger)
    return store


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


def test_repeated_accounts_become_one(store):
    before = store.version()
    report = sorted(tuple(r) for r in merge_repeated_accounts(store).collect())
    assert report == sorted([
        ("Debts", 4, "AccountID", 5, 1), ("Payments", 1, "SourceAccountID", 7, 1), ("Payments", 1, "DestinationAccountID", 5, 1),
        ("BalanceHistory", 1, "AccountID", 5, 1), ("BalanceHistory", 2, "AccountID", 5, 1),
        ("GoalAccountLinks", 1, "AccountID", 7, 1), ("GoalAccountLinks", 5, "AccountID", 7, 1), ("Revenue", 1, "Allocations", 7, 1),
        ("Revenue", 2, "Allocations", 5, 1), ("Revenue", 2, "Allocations", 7, 1), ("Revenue", 6, "Allocations", 5, 1), ("Revenue", 6, "Allocations", 7, 1)])
    assert store.version() == before + 1
    assert rows(store.read("accounts")) == [a for a in LEDGER["accounts"] if a[0] in (1, 2, 9)]
    assert rows(store.read("payments")) == [(1, 1, 1, D("1.50"), DAY, 1, "a"), *LEDGER["payments"][1:]]
    assert rows(store.read("bills")) == LEDGER["bills"]
    texts = {r.RevenueID: r.Allocations for r in store.read("revenue").collect()}
    assert [json.loads(texts[i]) for i in (1, 2, 6)] == [{"1": 50.25, "9": 49.75}, {"1": "abc", "05": 1}, {"2": 100, "1": ""}]
    assert all(texts[r[0]] == r[4] for r in LEDGER["revenue"] if r[0] in (3, 4, 5))
    assert merge_repeated_accounts(store).count() == 0 and store.version() == before + 1


def test_another_ledger_is_taken_over_with_its_references(spark, store, ledger):
    more = spark.createDataFrame([(50, "Boat")], S.CATEGORIES.struct)
    payment = spark.createDataFrame([(20, 1, None, D(2), DAY, 50, "boat")], S.PAYMENTS.struct)
    other = ledger | {"categories": ledger["categories"].unionByName(more), "payments": ledger["payments"].unionByName(payment)}
    before, old = store.version(), {n: rows(store.read(n)) for n in LEDGER}
    taken = rows(consolidate(store, other))
    # Accounts 1, 2, 5, 7 and 9 become 10 to 14; categories go by name, and Boat is new.
    assert taken == [(10, 13, 12, D("1.50"), DAY, 1, "a"), (11, 11, None, D(3), DAY, 1, None), (12, 10, None, D(2), DAY, 9, "boat")]
    assert store.version() == before + 1
    new = {n: [r for r in rows(store.read(n)) if r not in old[n]] for n in LEDGER}
    assert all(set(old[n]) <= set(rows(store.read(n))) for n in LEDGER)
    assert [(a[0], a[1]) for a in new["accounts"]] == [(10, "Cash (10)"), (11, "cash (11)"), (12, "Cash (12)"), (13, "Cash (13)"), (14, "Visa (14)")]
    assert new["categories"] == [(9, "Boat")]
    assert [r[1:] for r in new["debts"]] == [(12, D(1), D(2), DAY)] and [r[1] for r in new["bills"]] == [14]
    assert [r[1] for r in new["balance_history"]] == [12, 12]
    goal = {r[1]: r[0] for r in new["goals"]}
    assert sorted(r[1:] for r in new["goal_account_links"]) == sorted([(goal["Car"], 13), (goal["Car"], 10), (goal["Trip"], 14), (goal["Car"], 13)])
    assert [None if r[4] is None or r[4] == '{"9": 1' else json.loads(r[4]) for r in new["revenue"]] == [
        {"13": 30.25, "10": 20, "14": 49.75}, {"12": "abc", "13": 100, "05": 1}, None, None, {"11": 100, "12": "", "13": ""}]
    refused = sorted(tuple(r) for r in store.read("quarantine_consolidation").collect())
    assert refused == [("BalanceHistory", 3), ("Debts", 6), ("GoalAccountLinks", 4), ("Payments", 5), ("Payments", 6), ("Payments", 9), ("Revenue", 5)]
    for name in LEDGER:
        keys = [r[0] for r in rows(store.read(name))]
        assert len(keys) == len(set(keys))


def test_renamed_accounts_stay_unique(spark, store, ledger):
    # The first ledger already has the name that the first clash would get.
    store.publish({}, appended={"accounts": spark.createDataFrame([(10, "Cash (11)", "Cash", D(0), None)], S.ACCOUNTS.struct)})
    consolidate(store, ledger)
    names = [r[1] for r in rows(store.read("accounts")) if r[0] > 10]
    assert names == ["Cash (11) (11)", "cash (12)", "Cash (13)", "Cash (14)", "Visa (15)"]
