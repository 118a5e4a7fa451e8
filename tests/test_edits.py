"""Ordered edits under constraints against a plain loop over them, on rows made up for the tests."""

import random

from pyspark.sql import functions as F

from tallyspark.operators.edits import edit_rows
from tallyspark.plans.changes import edit_records, open_store

ACCOUNTS = "AccountID long, AccountName string, AccountType string, Balance long, Status string"
EDITS = "o long, AccountID long, Sets array<string>, AccountName string, Balance long, Status string"


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema).withColumn("Balance", F.col("Balance").cast("decimal(18,2)"))


def one_by_one(accounts, edits):
    rows, rejected = {a[0]: list(a) for a in accounts}, {}
    for order, key, sets, name, balance, status in sorted(edits, key=lambda e: e[0]):
        if key not in rows:
            continue
        empty = [c for c, v in (("AccountName", name), ("Balance", balance)) if c in sets and v is None]
        if empty:
            rejected[order] = "required:" + ",".join(empty)
        elif "AccountName" in sets and any(r[1] == name for k, r in rows.items() if k != key):
            rejected[order] = "unique:AccountName"
        else:
            for i, c, v in ((1, "AccountName", name), (3, "Balance", balance), (4, "Status", status)):
                if c in sets:
                    rows[key][i] = v
    return sorted(map(tuple, rows.values())), rejected


def check(spark, accounts, edits):
    change = edit_rows(frame(spark, accounts, ACCOUNTS), frame(spark, edits, EDITS), "accounts", "o")
    table, rejected = one_by_one(accounts, edits)
    assert sorted(tuple(r) for r in change.table.collect()) == table
    assert {r.o: r.Reason for r in change.rejected.collect()} == rejected
    return rejected


def test_edits_hold_as_if_applied_one_by_one(spark):
    for seed in range(3):
        r = random.Random(seed)
        names = ["Cash", "cash", "Loan", "A", "B", "", "Cash "]
        accounts = [(i, r.choice(names), "Cash", i, "Active") for i in range(1, 11)]
        columns = ["AccountName", "Balance", "Status"]
        edits = [(o, r.randrange(0, 12), r.sample(columns, r.randrange(0, 4)), r.choice([*names, "C", "D", None] if o % 5 else names),
                  r.choice([None, 5, 7]) if o % 3 == 0 else 1, r.choice([None, "Closed"])) for o in range(40)]
        assert len(check(spark, accounts, edits)) > 8


def test_names_pass_along_a_chain_and_swap_through_a_third(spark):
    accounts = [(i, n, "Cash", 0, None) for i, n in enumerate(["A", "B", "C"], 1)]
    set_name = lambda o, key, name: (o, key, ["AccountName"], name, None, None)
    assert check(spark, accounts, [set_name(1, 1, "X"), set_name(2, 2, "A"), set_name(3, 3, "B"), set_name(4, 1, "C")]) == {}
    assert set(check(spark, accounts, [set_name(1, 1, "B"), set_name(2, 2, "A"), set_name(3, 2, "B")])) == {1, 2}


def test_no_edits_and_no_rows(spark):
    assert check(spark, [(1, "A", "Cash", 0, None)], []) == {}
    assert check(spark, [], [(1, 1, ["AccountName"], "A", None, None)]) == {}


def test_edits_are_published_with_their_rejections(spark, sf0001):
    store = open_store(spark, sf0001, "edit-test")
    first, second = store.read("accounts").where("Balance != 0").orderBy("AccountID").limit(2).collect()
    edits = frame(spark, [(1, first.AccountID, ["Status"], None, None, "Closed"), (2, second.AccountID, ["AccountName"], first.AccountName, None, None)], EDITS)
    after = {r.AccountID: r for r in edit_records(store, "accounts", edits, "o").collect()}
    assert after[first.AccountID].Status == "Closed" and after[first.AccountID].AccountName == first.AccountName
    assert after[second.AccountID] == second
    assert [r.Reason for r in store.read("quarantine_accounts_edits").collect()] == ["unique:AccountName"]
