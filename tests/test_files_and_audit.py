"""CSV export round trip, the quality audit as a union of checks, and the dashboard panels."""

import datetime as dt

from pyspark.sql import functions as F
from tallyspark.plans import dashboard as DB
from tallyspark.plans import reports as R
from tests.oracle import duck, rows_of_sql


def test_dashboard_panels_match_reports(spark, sf001):
    got = DB.dashboard_refresh(spark, sf001, dt.date(2025, 6, 15))
    panels = {p: got.where(F.col("Panel") == p) for p in ("upcoming", "goals", "spending", "debt")}
    con = duck(sf001)
    assert panels["upcoming"].count() == 10
    assert panels["goals"].count() == con.execute("SELECT count(*) FROM goals").fetchone()[0]
    spend = R.spending_by_category(spark, sf001, 2025, 6).collect()
    assert sorted((r.Label, r.Amount) for r in panels["spending"].collect()) == sorted(
        (r.CategoryName, r.TotalAmount) for r in spend)
    debt = rows_of_sql(con, R.DEBT_DISTRIBUTION_SQL)
    assert panels["debt"].count() == len(debt)
