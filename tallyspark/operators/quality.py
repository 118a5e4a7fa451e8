"""Data-quality checks: required values, unique values, domains, references.

Each check returns the failing rows with a reason instead of raising, and
the ``split_*`` forms return (valid, rejected) DataFrames so loaders can
quarantine bad rows. Uniqueness uses a partially aggregated group-by per
value (first ID and count), so a value held by a third of all rows still
collapses map-side; only repeated values are joined back, with the rows of
each value dealt over several tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.functions.allocations import check_allocations


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _missing(t: S.Table, col: str, empty_is_missing: bool = True) -> Column:
    c = F.col(col)
    if empty_is_missing and t.column(col).nonempty:
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


# Parts over which the rows of one value are dealt in a join.
PARTS = 32


def _spread_join(rows: DataFrame, values: DataFrame, on: list[str], key: str, how: str) -> DataFrame:
    """Join rows with ``values``, one row per value, so that a value held by many rows doesn't meet in one task."""
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int"))
    values = values.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.join(values, [*on, "_part"], how).drop("_part")


# Columns that must hold a value, per ledger table.
REQUIRED = {
    "accounts": ("AccountName", "AccountType", "Balance"),
    "debts": ("AccountID",),
    "bills": ("AccountID",),
    "revenue": ("SourceName", "Amount", "DateReceived"),
    "payments": ("SourceAccountID", "Amount", "PaymentDate", "CategoryID"),
    "budget": ("CategoryID", "AllocatedAmount"),
    "balance_history": ("AccountID", "DateRecorded", "Balance"),
    "goals": ("GoalName", "TargetAmount"),
    "goal_account_links": ("GoalID", "AccountID"),
    "categories": ("CategoryName",),
}

# Unique columns (besides the key), per ledger table.
UNIQUE = {"accounts": ("AccountName",), "categories": ("CategoryName",), "budget": ("CategoryID",)}


def missing_columns(df: DataFrame, table: str, columns=None, empty_is_missing: bool = True) -> Column:
    """Array of the required columns that are missing in the row (empty when none).

    With ``empty_is_missing``, '' also counts as missing in the columns that
    must be non-empty (goal names, revenue sources); otherwise only NULL does.
    """
    t = S.table(table)
    cols = columns if columns is not None else REQUIRED.get(t.name, tuple(t.required))
    return F.array_compact(F.array(*[F.when(_missing(t, c, empty_is_missing), F.lit(c)) for c in cols]))


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    """(Table, RecordID, Column) for every required value that is missing."""
    out = []
    for name, df in tables.items():
        t = S.table(name)
        out.append(df.select(F.lit(t.ledger_name).alias("Table"), F.col(t.key).cast("long").alias("RecordID"),
                             F.explode(missing_columns(df, name)).alias("Column")))
    return _union(out)


def split_required(df: DataFrame, table: str, columns=None,
                   empty_is_missing: bool = True) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with a Missing array)."""
    m = missing_columns(df, table, columns, empty_is_missing)
    tagged = df.withColumn("_missing", m)
    valid = tagged.where(F.size("_missing") == 0).drop("_missing")
    rejected = tagged.where(F.size("_missing") > 0).withColumnRenamed("_missing", "Missing")
    return valid, rejected


def repeated_values(df: DataFrame, key: str, column: str) -> DataFrame:
    """(key, column, KeptID) for rows whose non-NULL value is held by a row with a lower key."""
    firsts = (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.min(key).alias("KeptID"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    return (_spread_join(df.select(key, column), firsts, [column], key, "inner")
            .where(F.col(key) != F.col("KeptID")).select(key, column, "KeptID"))


def check_unique(tables: dict[str, DataFrame], unique=None) -> DataFrame:
    """(Table, RecordID, Column, Value, KeptID) for each row repeating a unique value."""
    unique = UNIQUE if unique is None else unique
    out = []
    for name, cols in unique.items():
        if name not in tables:
            continue
        t = S.table(name)
        for col in cols:
            rep = repeated_values(tables[name], t.key, col)
            out.append(rep.select(F.lit(t.ledger_name).alias("Table"), F.col(t.key).alias("RecordID"),
                                  F.lit(col).alias("Column"), F.col(col).cast("string").alias("Value"),
                                  F.col("KeptID").cast("long").alias("KeptID")))
    return _union(out)


def split_unique(df: DataFrame, table: str, columns=None) -> tuple[DataFrame, DataFrame]:
    """(kept rows, rejected rows): per value the lowest key is kept; a repeated key keeps one row."""
    t = S.table(table)
    cols = columns if columns is not None else UNIQUE.get(t.name, ())
    kept, rejected = df, None
    for col in cols:
        rep = repeated_values(kept, t.key, col).select(t.key, F.lit(col).alias("_col"))
        rej = kept.join(rep, t.key, "left_semi")
        kept = kept.join(rep.select(t.key), t.key, "left_anti")
        rej = rej.withColumn("Reason", F.lit(f"unique:{col}"))
        rejected = rej if rejected is None else rejected.unionByName(rej)
    return kept, rejected


def _domain_failures(df: DataFrame, t: S.Table, col: str, allowed, allow_null: bool) -> DataFrame:
    c = F.col(col)
    bad = ~c.isin(list(allowed))
    bad = (c.isNotNull() & bad) if allow_null else (c.isNull() | bad)
    return df.where(bad).select(F.lit(t.ledger_name).alias("Table"), F.col(t.key).alias("RecordID"),
                                F.lit(col).alias("Column"), c.cast("string").alias("Value"),
                                F.lit("domain").alias("Reason"))


def dangling(df: DataFrame, t: S.Table, col: str, target: DataFrame, target_key: str) -> DataFrame:
    """Rows whose non-NULL ``col`` is no ``target_key`` in ``target``.

    The referenced IDs are made distinct first (map-side, so a hot ID costs
    one row per task), anti-joined with the target, and only the missing IDs
    are joined back to the rows.
    """
    ids = df.select(F.col(col).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    missing = ids.join(target.select(F.col(target_key).alias("_id")), "_id", "left_anti")
    return (_spread_join(df.select(t.key, F.col(col).alias("_id")), missing, ["_id"], t.key, "left_semi")
            .select(F.lit(t.ledger_name).alias("Table"), F.col(t.key).alias("RecordID"),
                    F.lit(col).alias("Column"), F.col("_id").cast("string").alias("Value"),
                    F.lit("reference").alias("Reason")))


def dangling_references(df: DataFrame, t: S.Table, refs: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows whose non-NULL reference columns point to nothing, for several columns in two passes.

    Pass one takes the distinct (column, ID) pairs of every reference column
    in a single scan (partial aggregation, so a hot ID costs one row per
    task) and anti-joins each column's IDs with its target. Pass two scans
    the rows once, marks the failing columns against those missing IDs and
    emits one row per failure.
    """
    cols = list(refs)
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).alias("_id")) for c in cols]))
                      .alias("_p")).select("_p._col", "_p._id").where(F.col("_id").isNotNull()).distinct()
    targets = _union([target.select(F.lit(c).alias("_col"), F.col(key).alias("_id"))
                      for c, (target, key) in refs.items()])
    missing = pairs.join(targets, ["_col", "_id"], "left_anti")
    rows = df.select(t.key, F.explode(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).alias("_id"))
                                                 for c in cols])).alias("_p")).select(t.key, "_p._col", "_p._id")
    return (_spread_join(rows, missing, ["_col", "_id"], t.key, "left_semi")
            .select(F.lit(t.ledger_name).alias("Table"), F.col(t.key).alias("RecordID"),
                    F.col("_col").alias("Column"), F.col("_id").cast("string").alias("Value"),
                    F.lit("reference").alias("Reason")))


def check_domains(accounts: DataFrame, payments: DataFrame, budget: DataFrame,
                  categories: DataFrame) -> DataFrame:
    """(Table, RecordID, Column, Value, Reason) for off-list values and dangling references."""
    A, P, B = S.ACCOUNTS, S.PAYMENTS, S.BUDGET
    return _union([
        _domain_failures(accounts, A, "AccountType", S.ACCOUNT_TYPES, allow_null=False),
        _domain_failures(accounts, A, "Status", S.ACCOUNT_STATUSES, allow_null=True),
        dangling_references(payments, P, {"SourceAccountID": (accounts, "AccountID"),
                                          "DestinationAccountID": (accounts, "AccountID"),
                                          "CategoryID": (categories, "CategoryID")}),
        dangling(budget, B, "CategoryID", categories, "CategoryID"),
    ])


def quality_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """(Table, RecordID, Rule, Column): the union of every check's findings."""
    req = check_required(tables).select("Table", "RecordID", F.lit("required").alias("Rule"), "Column")
    uni = check_unique(tables).select("Table", "RecordID", F.lit("unique").alias("Rule"), "Column")
    dom = check_domains(tables["accounts"], tables["payments"], tables["budget"], tables["categories"])
    dom = dom.select("Table", "RecordID", F.col("Reason").alias("Rule"), "Column")
    alloc = (check_allocations(tables["revenue"]).where(~F.col("Valid"))
             .select(F.lit(S.REVENUE.ledger_name).alias("Table"), F.col("RevenueID").alias("RecordID"),
                     F.lit("allocation").alias("Rule"), F.lit("Allocations").alias("Column")))
    return _union([req, uni, dom, alloc])
