"""Edits of revenue entries and of goals with their links, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.operators.changes import intake_revenue
from tallyspark.operators.edits import edit_revenue
from tallyspark.plans import changes as C
from tallyspark.sources.store import LedgerStore

DAY = dt.date(2025, 1, 5)


def test_a_goal_and_its_links_change_as_one_or_not_at_all(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path))
    store.publish({"goals": spark.createDataFrame([(i, f"G{i}", D(10), None, None) for i in (1, 2, 3, 4)], S.GOALS.struct),
                   "goal_account_links": spark.createDataFrame([(1, 1, 7), (2, 1, 7), (3, 2, 8), (4, 3, 9), (5, 4, 9), (9, 77, 9)], S.GOAL_ACCOUNT_LINKS.struct)})
    edits = [(1, "New", D(5), DAY, "n", [5, 6], 1), (2, "", D(5), DAY, "n", [5], 2), (3, "Bare", D(5), None, None, None, 3), (8, "No goal", D(5), None, None, [5], 4)]
    edits = spark.createDataFrame(edits, S.GOALS.struct.simpleString()[7:-1] + ",LinkedAccounts:array<bigint>,at:long")
    before = store.version()
    found = {r.GoalID: (r.GoalName, r.LinkedAccounts) for r in C.edit_goals_and_links(store, edits, "at").collect()}
    assert found == {1: ("New", [5, 6]), 2: ("G2", [8]), 3: ("Bare", []), 4: ("G4", [9])}
    assert store.version() == before + 1
    links = {r.LinkID: (r.GoalID, r.AccountID) for r in store.read("goal_account_links").collect()}
    assert links == {3: (2, 8), 5: (4, 9), 9: (77, 9), 10: (1, 5), 11: (1, 6)}
    assert [r["at"] for r in store.read("quarantine_goal_edits").collect()] == [2]


def parses(df):
    """How often the plan of ``df`` parses JSON."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json")


def test_new_entries_are_parsed_once(spark):
    """Rows made up for the test."""
    batch = spark.createDataFrame([(1, "Pay", D(10), DAY, '{"1": 100}'), (2, "Gift", D(5), DAY, '{"1": 50}')], S.REVENUE.struct)
    change = intake_revenue(batch.limit(0), batch.withColumnRenamed("RevenueID", "at"), "at")
    assert [parses(change.table), parses(change.rejected)] == [0, 0]
    assert [r["at"] for r in change.rejected.collect()] == [2]


def test_edits_are_parsed_once(spark):
    """Rows made up for the test."""
    batch = spark.createDataFrame([(1, "Pay", D(10), DAY, '{"1": 100}'), (2, "Gift", D(5), DAY, '{"1": 50}')], S.REVENUE.struct)
    change = edit_revenue(batch, batch.withColumn("at", F.col("RevenueID")), "at")
    assert [parses(change.table), parses(change.rejected)] == [0, 0]
    assert [r["at"] for r in change.rejected.collect()] == [2]
