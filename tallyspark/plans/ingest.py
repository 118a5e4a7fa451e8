"""Ingest jobs: raw account export lines into the accounts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import configure, run_dir
from tallyspark.sources.account_import import load_account_lines
from tallyspark.sources.parquet import read_table
from tallyspark.sources.store import LedgerStore


def account_import_load(spark: SparkSession, ledger_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the account_import lines, replace accounts with the kept rows and quarantine the rest."""
    configure(spark)
    kept, quarantine = load_account_lines(read_table(spark, ledger_dir, "account_import"))
    store = LedgerStore(spark, store_root or run_dir(spark, "account_import"), base=ledger_dir)
    store.publish({"accounts": kept, "quarantine_account_import": quarantine})
    return store.read("accounts")


class ImportRejected(ValueError):
    """A strict import met lines that it can't load."""


def account_import_repair(spark: SparkSession, ledger_dir: str, store_root: str | None = None, strict: bool = False) -> DataFrame:
    """Load account lines whose balances may read like '$1,000.00', and say which ones were repaired.

    The rows are written beside the accounts table first. In ``strict`` mode
    any rejected line raises ``ImportRejected`` then, and accounts stay as they were.
    """
    configure(spark)
    kept, quarantine = load_account_lines(read_table(spark, ledger_dir, "account_import"), repair=True)
    store = LedgerStore(spark, store_root or run_dir(spark, "account_import_repair"), base=ledger_dir)
    store.publish({"account_import_report": kept, "quarantine_account_import": quarantine})
    if strict and not store.read("quarantine_account_import").isEmpty():
        raise ImportRejected("some lines can't be loaded; quarantine_account_import lists them")
    store.publish({"accounts": store.read("account_import_report").drop("Repaired")})
    return store.read("account_import_report")
