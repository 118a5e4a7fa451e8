"""The versioned store: multi-table publish, monthly parts carried over unwritten."""

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.plans.changes import append_records, open_store, snapshot_day
from tallyspark.sources import store as store_module
from tallyspark.sources.parquet import read_table


def test_snapshot_rewrites_only_its_month(spark, sf001):
    store = open_store(spark, sf001, "store-test")
    base = read_table(spark, sf001, "balance_history")
    first = snapshot_day(store, dt.date(2025, 6, 30))
    assert store.is_partitioned("balance_history")
    layout_1 = store.layout()["balance_history"]
    second = snapshot_day(store, dt.date(2025, 7, 1))
    layout_2 = store.layout()["balance_history"]
    changed = {p for p in layout_2 if layout_1.get(p) != layout_2[p]}
    assert changed == {"2025-07"}
    rows_1, rows_2 = first.count(), second.count()
    assert rows_1 >= base.count() and rows_2 >= rows_1
    ids = second.select("HistoryID")
    assert ids.distinct().count() == rows_2
    # Running the same day again changes nothing.
    again = snapshot_day(store, dt.date(2025, 7, 1))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in second.collect())


def test_publish_is_one_version_for_many_tables(spark, sf0001):
    store = open_store(spark, sf0001, "store-multi")
    v = store.publish({"accounts": read_table(spark, sf0001, "accounts").limit(5),
                       "debts": read_table(spark, sf0001, "debts").limit(3)})
    assert store.version() == v == 1
    assert store.read("accounts").count() == 5 and store.read("debts").count() == 3
    assert store.read("bills").count() == read_table(spark, sf0001, "bills").count()


def test_largest_id_is_recorded(spark, sf0001):
    store = open_store(spark, sf0001, "store-maxid")
    hist = snapshot_day(store, dt.date(2025, 6, 30))
    assert store.max_id("balance_history") == hist.agg({"HistoryID": "max"}).first()[0]
    hist = snapshot_day(store, dt.date(2025, 8, 2))
    assert store.max_id("balance_history") == hist.agg({"HistoryID": "max"}).first()[0]


def test_appends_carry_old_folders_over_unwritten(spark, sf0001):
    store = open_store(spark, sf0001, "store-append")
    before = read_table(spark, sf0001, "accounts")
    folders = []
    for i in range(2):
        batch = spark.createDataFrame([(1, f"New {i}", "Cash"), (2, None, "Cash")], "o long, AccountName string, AccountType string")
        added = append_records(store, "accounts", batch, "o")
        assert [(r.AccountName, r.AccountID) for r in added.collect()] == [(f"New {i}", before.agg({"AccountID": "max"}).first()[0] + i + 1)]
        folders.append(store.current()["accounts"])
    assert len(folders[0]) == 2 and set(folders[0]) < set(folders[1]) and f"{sf0001}/accounts.parquet" in folders[0]
    assert store.read("accounts").count() == before.count() + 2
    assert store.read("accounts").schema == before.schema


def test_many_appends_are_folded_into_one_folder(spark, sf0001, monkeypatch):
    monkeypatch.setattr(store_module, "MOST_FOLDERS", 3)
    store = open_store(spark, sf0001, "store-fold")
    row = lambda i: spark.createDataFrame([(i, f"c{i}")], "CategoryID long, CategoryName string")
    for i in range(1001, 1005):
        store.publish({}, appended={"categories": row(i)})
    assert len(store.current()["categories"]) == 2
    assert store.read("categories").count() == read_table(spark, sf0001, "categories").count() + 4
    assert store.largest_id("categories") == 1004


def test_a_named_batch_is_published_once(spark, sf0001):
    store = open_store(spark, sf0001, "store-batch")
    row = spark.createDataFrame([(1001, "c")], "CategoryID long, CategoryName string")
    assert [store.publish({}, appended={"categories": row}, batch=b) for b in ("a", "a", "b")] == [1, 1, 2]
    assert store.read("categories").where("CategoryID = 1001").count() == 2


def test_rows_added_to_a_table_in_parts_join_their_months(spark, sf0001):
    store = open_store(spark, sf0001, "store-parts")
    history = snapshot_day(store, dt.date(2025, 6, 30))
    n, top = history.count(), store.largest_id("balance_history")
    new = history.limit(40).select((F.col("HistoryID") + top).alias("HistoryID"), "AccountID", "DateRecorded", "Balance",
                                   F.date_format("DateRecorded", "yyyy-MM").alias("_month"))
    store.publish({}, appended={"balance_history": new})
    assert store.is_partitioned("balance_history") and store.read("balance_history").count() == n + 40
    again = snapshot_day(store, dt.date(2025, 6, 30))
    assert again.count() == n + 40 and again.select("HistoryID").distinct().count() == n + 40
