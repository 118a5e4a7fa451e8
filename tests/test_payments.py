"""Searches of the payment history against SQL, and on payments made up for the tests."""

import datetime as dt
import statistics
from decimal import Decimal as D

import pytest

from tallyspark import schema as S
from tallyspark.operators import payments as O
from tallyspark.plans import payments as P
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

JOBS = {P.duplicate_payments: P.DUPLICATE_PAYMENTS_SQL, P.unusual_payments: P.UNUSUAL_PAYMENTS_SQL, P.missed_payments: P.MISSED_PAYMENTS_SQL,
        P.monthly_cash_flow: P.MONTHLY_CASH_FLOW_SQL, P.budget_vs_actual_by_account_type: P.BUDGET_VS_ACTUAL_BY_ACCOUNT_TYPE_SQL}


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, which, job):
    folder = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_sql(duck(folder), JOBS[job]))


def paid(spark, *rows):
    """(account, destination, amount, date, category, notes), numbered from 1."""
    return spark.createDataFrame([(i, a, b, D(str(x)), day, c, n) for i, (a, b, x, day, c, n) in enumerate(rows, 1)], S.PAYMENTS.struct)


def test_only_equal_payments_repeat_each_other(spark):
    day = dt.date(2025, 1, 5)
    rows = [(1, None, 5, day, 1, None), (1, None, 5, day, 1, ""), (1, None, 5, day, 1, None), (1, 2, 5, day, 1, None), (1, None, 5, day, 1, "a"),
            (1, None, 5, day, 1, "A"), (1, None, 5, day, 1, None)]
    assert sorted((r.PaymentID, r.OriginalID) for r in O.duplicate_payments(paid(spark, *rows)).collect()) == [(3, 1), (7, 1)]


@pytest.mark.parametrize("amounts", [[1, 2, 3, 4], ["0.01"], ["0.09", "0.1", "1", "99999999999999.99"], [1234.56, 1234.57, 1234.58, 1239, 1240, 12], [7] * 9 + [1, 2]])
def test_typical_amount_is_the_lower_median(spark, amounts):
    rows = [(1, None, x, dt.date(2025, 1, 5), 1, None) for x in [*amounts, -4, 0]]
    found = O.typical_amounts(paid(spark, *rows), ["SourceAccountID"]).collect()
    assert [r.Typical for r in found] == [statistics.median_low([D(str(x)) for x in amounts])]


def test_a_month_without_payment_ends_a_run(spark):
    months = [(2024, 11), (2024, 12), (2025, 1), (2025, 1), (2025, 3), (2025, 4), (2025, 6), (2025, 7), (2025, 8), (2025, 9)]
    payments = paid(spark, *((1, 2, 5, dt.date(y, m, 28), 1, str(i)) for i, (y, m) in enumerate(months)))
    bills = spark.createDataFrame([(1, 2, D(5), 1)], S.BILLS.struct)
    found = O.recurring_payments(payments, bills, spark.createDataFrame([], S.DEBTS.struct)).orderBy("FirstMonth").collect()
    assert [(r.FirstMonth, r.LastMonth, r.Months, r.Listed) for r in found] == [
        (dt.date(2024, 11, 1), dt.date(2025, 1, 1), 3, True), (dt.date(2025, 6, 1), dt.date(2025, 9, 1), 4, True)]
