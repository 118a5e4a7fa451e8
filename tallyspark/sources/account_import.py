"""Raw lines of accounts CSV exports into typed account rows.

Lines arrive with every field as text, in any column order, with extra
columns. Lines whose balance or ID cannot be read are quarantined; a
repeated ID keeps its first line (lines ordered by SourceFile, then
LineNumber); lines without an ID take new IDs after the largest parsed one;
finally a repeated AccountName keeps the lowest AccountID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.functions.money import parse_money, parse_number
from tallyspark.operators.ordering import assign_ids
from tallyspark.operators.quality import repeated_values

LINE_ORDER = ["SourceFile", "LineNumber"]
# An ID: optional spaces, digits, optional '.' followed only by zeros.
WHOLE_ID = r"^ *([0-9]+)(\.0*)? *$"
# Digits with a fraction that is not all zeros: a malformed ID, not a missing one.
FRACTIONAL_ID = r"^ *[0-9]+\.[0-9]*[1-9][0-9]* *$"


def load_account_lines(lines: DataFrame, repair: bool = False) -> tuple[DataFrame, DataFrame]:
    """(kept accounts rows, quarantined lines with SourceFile, LineNumber and Reason).

    With ``repair``, balances may hold dollar signs and commas, and the kept
    rows say in ``Repaired`` whether theirs did.
    """
    repaired = [F.col("Balance").rlike("[$,]").alias("Repaired")] if repair else []
    extra = ["Repaired"] if repair else []
    parsed = lines.select(
        *LINE_ORDER, "AccountName", "AccountType", "Status",
        F.when(F.col("AccountID").rlike(WHOLE_ID),
               F.regexp_extract("AccountID", WHOLE_ID, 1).try_cast("bigint")).alias("_id"),
        F.col("AccountID").rlike(FRACTIONAL_ID).alias("_bad_id"),
        parse_money("Balance").alias("Balance") if repair else parse_number("Balance", S.MONEY).alias("Balance"), *repaired)
    reason = (F.when(F.col("_bad_id"), F.lit("bad_id"))
              .when(F.col("Balance").isNull(), F.lit("bad_balance")))
    tagged = parsed.withColumn("Reason", reason)
    bad = tagged.where(F.col("Reason").isNotNull()).select(*LINE_ORDER, "Reason")
    ok = tagged.where(F.col("Reason").isNull()).drop("Reason", "_bad_id")

    with_id = ok.where(F.col("_id").isNotNull())
    first_line = with_id.groupBy("_id").agg(F.min(F.struct(*LINE_ORDER)).alias("_first"))
    flagged = with_id.join(first_line, "_id").withColumn(
        "_is_first", F.struct(*LINE_ORDER) == F.col("_first"))
    # Identical lines (same file and line) are copies: only one copy is kept.
    firsts = flagged.where("_is_first").dropDuplicates(LINE_ORDER + ["_id"])
    repeat_id = flagged.join(firsts.select(*LINE_ORDER), LINE_ORDER, "left_anti").select(
        *LINE_ORDER, F.lit("repeated_id").alias("Reason"))
    copies = (flagged.where("_is_first").groupBy(*LINE_ORDER).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1)
              .select(*LINE_ORDER, F.explode(F.array_repeat(F.lit("repeated_id"), (F.col("_n") - 1).cast("int")))
                      .alias("Reason")))
    max_parsed = firsts.select(F.coalesce(F.max("_id"), F.lit(0)).cast("long")).scalar()
    no_id = ok.where(F.col("_id").isNull()).drop("_id")
    numbered = assign_ids(no_id, LINE_ORDER, "AccountID", max_parsed)
    rows = (firsts.select(F.col("_id").alias("AccountID"), *LINE_ORDER, "AccountName", "AccountType", "Balance", "Status", *extra)
            .unionByName(numbered.select("AccountID", *LINE_ORDER, "AccountName", "AccountType", "Balance", "Status", *extra)))
    dup_names = repeated_values(rows, "AccountID", "AccountName")
    repeat_name = rows.join(dup_names.select("AccountID"), "AccountID", "left_semi").select(
        *LINE_ORDER, F.lit("repeated_name").alias("Reason"))
    kept = rows.join(dup_names.select("AccountID"), "AccountID", "left_anti").select(*S.ACCOUNTS.column_names, *extra)
    quarantine = bad.unionByName(repeat_id).unionByName(copies).unionByName(repeat_name)
    return kept, quarantine
