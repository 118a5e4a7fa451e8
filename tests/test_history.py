"""Reconciliation, net worth by month and account registers against SQL, and on days made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tallyspark import schema as S
from tallyspark.operators import history as H
from tallyspark.plans import history as P
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

JOBS = {P.balance_reconciliation: P.BALANCE_RECONCILIATION_SQL, P.net_worth_history: P.NET_WORTH_HISTORY_SQL, P.account_register: P.ACCOUNT_REGISTER_SQL}
day = lambda d, m=1: dt.date(2025, m, d)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_jobs_match_sql(spark, odd, job):
    assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_sql(duck(odd), JOBS[job]))


@pytest.fixture
def ledger(spark):
    rows = {
        "accounts": [(1, "A", "Checking", D(100), "Closed"), (2, "B", "Loan", D(-5), None), (3, "C", "cash", D(1), None)],
        "payments": [(1, 1, 2, D(10), day(5), 1, None), (2, 1, 1, D(3), day(5), 1, None), (3, 9, 1, D(-2), day(7), 1, None), (4, 1, None, D(1), day(9), 1, None)],
        "revenue": [(1, "Pay", D(50), day(7), '{"1": 50, "2": 50}'), (2, "Pay", D(50), day(7), '{"1": 5}')],
        # Two rows of one day, a month without records, and an account that is gone.
        "balance_history": [(1, 1, day(5), D(100)), (3, 1, day(7), D(130)), (2, 1, day(7), D(999)), (4, 1, day(1, 3), D(131)), (5, 2, day(6), D(-20)),
                            (6, 2, day(1, 3), D(20)), (7, 8, day(1, 4), D(7)), (8, 3, day(1), D(7))],
    }
    return {n: spark.createDataFrame(r, S.table(n).struct) for n, r in rows.items()}


def test_movements_count_from_the_day_after_a_record_to_the_next_one(ledger):
    moved = H.movements(ledger["payments"], ledger["revenue"])
    found = sorted(tuple(r) for r in H.balance_reconciliation(ledger["balance_history"], ledger["accounts"], moved).collect())
    assert found == [(1, day(5), day(7), D(30), D(23), D(7)), (1, day(7), day(1, 3), D(1), D(-1), D(2)), (2, day(6), day(1, 3), D(40), D(25), D(15))]


def test_balances_carry_over_months_without_records(ledger, spark):
    found = [tuple(r) for r in H.net_worth_history(ledger["balance_history"], ledger["accounts"]).orderBy("Month").collect()]
    assert found == [(day(1, 1), D(130), D(20), D(110)), (day(1, 2), D(130), D(20), D(110)), (day(1, 3), D(131), D(0), D(131)), (day(1, 4), D(131), D(0), D(131))]
    none = spark.createDataFrame([], S.BALANCE_HISTORY.struct)
    assert H.net_worth_history(none, ledger["accounts"]).count() == 0


def test_registers_end_at_the_current_balance(ledger):
    rows = H.account_register(ledger["accounts"], H.movements(ledger["payments"], ledger["revenue"])).where("AccountID = 1").collect()
    kept = [(r.Date.day, r.Kind, r.RecordID, r.BalanceAfter) for r in sorted(rows, key=lambda r: (r.Date, r.Kind, r.RecordID))]
    assert kept == [(5, "in", 2, D(91)), (5, "out", 1, D(81)), (5, "out", 2, D(78)), (7, "in", 3, D(76)), (7, "revenue", 1, D(101)), (9, "out", 4, D(100))]
