"""Apply a batch of edits in order under the table's constraints, as if one after another.

Whether an edit may take a unique value depends on who holds it at that
moment, and so on earlier edits. The edits aren't replayed one by one:
each turn decides all edits whose outcome no open edit can change any more.

* An edit is refused if another row surely holds the value at its turn: since
  before, and until an edit of that row that comes later.
* The first open edit of a value is accepted if no other row can hold it.

The earliest open edit of all is always decided, so the turns end; names taken
by chains of edits need one turn for each link. Per value only the two rows
that may hold it longest matter, so a value shared by many rows stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.functions.allocations import MAP_COL, allocation_check, normalized_allocations, with_allocation_map
from tallyspark.operators.changes import Change, replace_goal_links, update_by_key
from tallyspark.operators.quality import REQUIRED, UNIQUE, missing_columns

START, FOREVER = -(2**63), 2**63 - 1
#: The column of a batch that lists the columns each edit sets.
SETS = "Sets"


def _sets(column: str) -> Column:
    return F.array_contains(SETS, column)


def decide_unique(current: DataFrame, wanted: DataFrame) -> DataFrame:
    """``at`` and ``ok`` for each edit of a unique value.

    ``current`` has ``id`` and ``value``; ``wanted`` has ``at`` (a distinct
    number for each edit, in order), ``id`` and the new ``value``.
    """
    claimed = wanted.select("value").distinct()
    starts = (current.join(claimed, "value", "left_semi").unionByName(current.join(wanted.select("id").distinct(), "id", "left_semi")).distinct()
              .select("id", "value", F.lit(START).alias("at"), F.lit(True).alias("ok")))
    events = starts.unionByName(wanted.select("id", "value", "at", F.lit(None).cast("boolean").alias("ok"))).checkpoint()
    later = Window.partitionBy("id").orderBy("at")
    while not events.where("ok is null").isEmpty():
        held = events.where("ok is null or ok").select(
            "id", "value", "ok", F.coalesce(F.lead("at").over(later), F.lit(FOREVER)).alias("sure"),
            F.coalesce(F.min(F.when(F.col("ok"), F.col("at"))).over(later.rowsBetween(1, Window.unboundedFollowing)), F.lit(FOREVER)).alias("maybe"))
        holders = held.where("ok").groupBy("value", "id").agg(F.max("sure").alias("sure"), F.max("maybe").alias("maybe"))
        longest = holders.groupBy("value").agg(F.max(F.struct("sure", "id")).alias("s"), F.max(F.struct("maybe", "id")).alias("m"))
        # A row doesn't stand in its own way: for the one that holds a value longest, the next one counts.
        second = (holders.join(longest, "value").groupBy("value").agg(
            F.max(F.when(F.col("id") != F.col("s.id"), F.col("sure"))).alias("sure_2"),
            F.max(F.when(F.col("id") != F.col("m.id"), F.col("maybe"))).alias("maybe_2")))
        open_edits = events.where("ok is null").drop("ok")
        first = open_edits.groupBy("value").agg(F.min("at").alias("first"))
        values = first.join(longest.join(second, "value"), "value", "left")
        sure = F.when(F.col("s.id") == F.col("id"), F.col("sure_2")).otherwise(F.col("s.sure"))
        maybe = F.when(F.col("m.id") == F.col("id"), F.col("maybe_2")).otherwise(F.col("m.maybe"))
        ok = (F.when(sure > F.col("at"), F.lit(False))
              .when((F.col("at") == F.col("first")) & F.coalesce(maybe < F.col("at"), F.lit(True)), F.lit(True)))
        events = (events.where("ok is not null")
                  .unionByName(open_edits.join(values, "value").select("id", "value", "at", ok.alias("ok"))).checkpoint())
    return events.where(F.col("at") > START).select("at", "ok")


def edit_rows(current: DataFrame, edits: DataFrame, table: str, order_col: str) -> Change:
    """Apply ``edits`` to ``current`` in the order of ``order_col``, each as a whole or not at all.

    An edit has the key of its row, the new values, and in ``Sets`` the names
    of the columns that it sets; other columns keep their values. It is
    rejected if it sets a required column to NULL (reason ``required:...``), or
    a unique one to a value that another row has at that moment
    (``unique:...``), even if its own row has it already. Edits of unknown keys
    change nothing. Numbers in ``order_col`` must be distinct.
    """
    t = S.table(table)
    unique = UNIQUE.get(t.name, ())
    if len(unique) > 1:
        raise ValueError(f"{table} has several unique columns; edits are ordered by one")
    columns = [c for c in t.column_names if c != t.key and c in edits.columns]
    empty = F.array_compact(F.array(*(F.when(_sets(c) & F.col(c).isNull(), F.lit(c)) for c in columns if c in REQUIRED[t.name])))
    known = edits.join(current.select(t.key), t.key, "left_semi").withColumn("_empty", empty).checkpoint()
    filled = known.where(F.size("_empty") == 0)
    refused = known.where(F.size("_empty") > 0).withColumn("Reason", F.concat(F.lit("required:"), F.array_join("_empty", ",")))
    for c in unique:
        if c in columns:
            decided = decide_unique(current.select(F.col(t.key).alias("id"), F.col(c).alias("value")),
                                    filled.where(_sets(c)).select(F.col(order_col).alias("at"), F.col(t.key).alias("id"), F.col(c).alias("value")))
            taken = decided.where("not ok").select(F.col("at").alias(order_col))
            refused = refused.unionByName(filled.join(taken, order_col, "left_semi").withColumn("Reason", F.lit(f"unique:{c}")))
            filled = filled.join(taken, order_col, "left_anti")
    # The last accepted edit of a column holds, also one that sets it to NULL.
    last = filled.groupBy(t.key).agg(*(F.max_by(F.when(_sets(c), F.struct(F.col(c).alias("v"))), F.when(_sets(c), F.col(order_col))).alias(f"_{c}") for c in columns))
    new = [F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.v")).otherwise(F.col(c)).cast(current.schema[c].dataType).alias(c)
           if c in columns else F.col(c) for c in current.columns]
    return Change(filled.drop("_empty"), current.join(last, t.key, "left").select(*new), refused.drop("_empty"))


def _missing_reason(edits: DataFrame, table: str) -> Column:
    missing = missing_columns(edits, table)
    return F.when(F.size(missing) > 0, F.concat(F.lit("required:"), F.array_join(missing, ",")))


def _last_accepted(judged: DataFrame, key: str, fields: list[str], order_col: str) -> DataFrame:
    """The values of each row's last edit that has no ``Reason`` against it."""
    return (judged.where("Reason is null").groupBy(key).agg(F.max_by(F.struct(*fields), order_col).alias("_edit"))
            .select(key, "_edit.*"))


def edit_revenue(revenue: DataFrame, edits: DataFrame, order_col: str) -> Change:
    """Replace the values of revenue entries, under the rules for new entries.

    ``edits`` has RevenueID and all values of an entry. An edit without a
    source, amount or date, or with invalid allocations, changes nothing. A
    row's last accepted edit counts, with its allocations rewritten to the
    entries above 0. Edits of unknown rows add none.
    """
    fields = [c for c in S.REVENUE.column_names if c != "RevenueID"]
    reason = F.coalesce(_missing_reason(edits, "revenue"), F.concat(F.lit("allocation:"), allocation_check("Allocations")["Reason"]))
    # Stored, so that allocations are parsed once and not for every use of an edit.
    judged = with_allocation_map(edits).withColumns({"Reason": reason, "_rewritten": normalized_allocations()}).drop(MAP_COL).checkpoint()
    rejected = judged.where("Reason is not null").drop("_rewritten")
    accepted = _last_accepted(judged.withColumn("Allocations", F.col("_rewritten")), "RevenueID", fields, order_col)
    return Change(accepted, update_by_key(revenue, accepted, "RevenueID", fields), rejected)


def edit_goals(goals: DataFrame, links: DataFrame, edits: DataFrame, order_col: str) -> tuple[Change, DataFrame]:
    """Replace the values of goals together with their links; returns the goals' change and the new links.

    ``edits`` has GoalID, all values of a goal and ``LinkedAccounts``, the
    accounts to link (NULL or empty: none). An edit without a name or target
    amount changes neither the goal nor its links. A goal's last accepted edit counts.
    """
    fields = [c for c in S.GOALS.column_names if c != "GoalID"]
    judged = edits.withColumn("Reason", _missing_reason(edits, "goals"))
    accepted = _last_accepted(judged, "GoalID", [*fields, "LinkedAccounts"], order_col).join(goals.select("GoalID"), "GoalID", "left_semi")
    new_links = accepted.select("GoalID", F.explode("LinkedAccounts").alias("AccountID"))
    change = Change(accepted, update_by_key(goals, accepted, "GoalID", fields), judged.where("Reason is not null"))
    return change, replace_goal_links(links, accepted, new_links)
