"""File jobs: CSV export and import, and the start-up job (evolve, seed, export)."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.session import configure, run_dir
from tallyspark.sources import csv_files as CSV
from tallyspark.sources.parquet import read_ledger
from tallyspark.sources.store import LedgerStore


def ledger_csv_export(spark: SparkSession, ledger_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every ledger table of ``ledger_dir`` as ``<Ledger>.csv`` under ``out_dir``."""
    configure(spark)
    out_dir = out_dir or run_dir(spark, "csv_export")
    return CSV.export_tables(read_ledger(spark, ledger_dir), out_dir)


def import_csv_folder(store: LedgerStore, folder: str) -> DataFrame:
    """Replace each store table that has a CSV file in ``folder`` with its loaded rows.

    Tables without a file stay unchanged; a header-only file empties its
    table. Rejected rows go to ``quarantine_import`` with table, record and
    reason. All replaced tables publish together as one version. The report
    counts what was written: every row read is either loaded or rejected.
    """
    spark = store.spark
    loaded = CSV.import_folder(spark, folder)
    if not loaded:
        return spark.createDataFrame([], "Table string, RowsRead bigint, RowsLoaded bigint, RowsRejected bigint")
    quarantine = reduce(lambda a, b: a.unionByName(b), [ld.rejected for ld in loaded.values()])
    store.publish({**{name: ld.rows for name, ld in loaded.items()}, "quarantine_import": quarantine})
    CSV.release(loaded)
    rejected = store.read("quarantine_import").groupBy("Table").agg(F.count(F.lit(1)).alias("RowsRejected"))
    written = reduce(lambda a, b: a.unionByName(b), [
        store.read(name).agg(F.count(F.lit(1)).alias("RowsLoaded"))
        .select(F.lit(S.table(name).ledger_name).alias("Table"), "RowsLoaded") for name in loaded])
    report = (written.join(rejected, "Table", "left")
              .withColumn("RowsRejected", F.coalesce("RowsRejected", F.lit(0)).cast("long")))
    return report.select("Table", (F.col("RowsLoaded") + F.col("RowsRejected")).alias("RowsRead"),
                         "RowsLoaded", "RowsRejected")


def _read_or_none(store: LedgerStore, name: str) -> DataFrame | None:
    """A table, or None if neither the version log nor the ledger folder has it; one that can't be read is an error."""
    try:
        return store.read(name)
    except KeyError:
        return None
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND" and not store.has_version(name):
            return None
        raise


def seed_rows(spark: SparkSession) -> DataFrame:
    """The fifteen seed categories with IDs 1-15."""
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(S.SEED_CATEGORIES)], S.CATEGORIES.struct)


def evolve_table(df: DataFrame | None, table: str, spark: SparkSession) -> tuple[DataFrame, bool, int]:
    """Create a missing table empty; add missing declared columns filled with defaults.

    Extra columns stay; nothing is dropped or retyped. Returns the table,
    whether it was created and how many columns were added.
    """
    t = S.table(table)
    if df is None:
        return spark.createDataFrame([], t.struct), True, 0
    added = [c for c in t.columns if c.name not in df.columns]
    for c in added:
        df = df.withColumn(c.name, F.lit(c.default).cast(c.dtype))
    declared = [c.name for c in t.columns]
    df = df.select(*declared, *[c for c in df.columns if c not in declared])
    return df, False, len(added)


def ledger_startup(store: LedgerStore, export_dir: str | None = None) -> DataFrame:
    """Evolve the schema, seed categories if the table is entirely empty, then export to CSV.

    Returns (Table, Created, ColumnsAdded, RowsAfter). A second run finds
    nothing to create, add or seed.
    """
    spark = store.spark
    tables, created, added = {}, {}, {}
    for t in S.LEDGER_TABLES:
        tables[t.name], created[t.name], added[t.name] = evolve_table(_read_or_none(store, t.name), t.name, spark)
    cats = tables["categories"]
    changed = {n: df for n, df in tables.items() if created[n] or added[n]}
    # Seeding is gated on the table being entirely empty (a one-row probe).
    if cats.isEmpty():
        seeds = seed_rows(spark)
        for c in cats.columns:
            if c not in seeds.columns:
                seeds = seeds.withColumn(c, F.lit(None).cast(cats.schema[c].dataType))
        changed["categories"] = seeds.select(*cats.columns)
    version = store.publish(changed) if changed else store.version()
    current = {t.name: store.read(t.name) for t in S.LEDGER_TABLES}
    CSV.export_tables(current, export_dir or f"{store.root}/exports/v{version:06d}-{uuid.uuid4().hex[:8]}")
    rows = [spark.range(1).select(F.lit(t.ledger_name).alias("Table"), F.lit(created[t.name]).alias("Created"),
                                  F.lit(added[t.name]).cast("int").alias("ColumnsAdded"),
                                  current[t.name].select(F.count(F.lit(1))).scalar().alias("RowsAfter"))
            for t in S.LEDGER_TABLES]
    return reduce(lambda a, b: a.unionByName(b), rows)
