"""Report jobs agree with their DuckDB statements on the shared tables and on odd rows."""

import pytest

from tallyspark.plans import reports as P
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (P.table_scan, P.TABLE_SCAN_SQL),
    (P.record_lookup, P.RECORD_LOOKUP_SQL),
    (P.budget_categories, P.BUDGET_CATEGORIES_SQL),
    (P.budget_allocations, P.BUDGET_ALLOCATIONS_SQL),
    (P.goal_accounts, P.GOAL_ACCOUNTS_SQL),
    (P.account_directory, P.ACCOUNT_DIRECTORY_SQL),
    (P.budget_sheet, P.BUDGET_SHEET_SQL),
    (P.goal_account_flags, P.GOAL_ACCOUNT_FLAGS_SQL),
    (P.budget_vs_actual, P.BUDGET_VS_ACTUAL_SQL),
    (P.budget_vs_actual_by_month, P.BUDGET_VS_ACTUAL_BY_MONTH_SQL),
    (P.spending_by_category, P.SPENDING_BY_CATEGORY_SQL),
    (P.monthly_spending_trend, P.MONTHLY_SPENDING_TREND_SQL),
    (P.debt_distribution, P.DEBT_DISTRIBUTION_SQL),
    (P.goal_progress, P.GOAL_PROGRESS_SQL),
    (P.debt_details, P.DEBT_DETAILS_SQL),
    (P.bill_details, P.BILL_DETAILS_SQL),
    (P.table_counts, P.TABLE_COUNTS_SQL),
    (P.spending_by_account_type, P.SPENDING_BY_ACCOUNT_TYPE_SQL),
    (P.category_name_audit, P.CATEGORY_NAME_AUDIT_SQL),
    (P.goal_progress_history, P.GOAL_PROGRESS_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_sql(duck(folder), sql))


def test_balance_history_is_oldest_first(spark, sf001):
    got = rows_of_spark(P.account_balance_history(spark, sf001))
    want = rows_of_sql(duck(sf001), P.ACCOUNT_BALANCE_HISTORY_SQL)
    assert [r[0] for r in got] == sorted(r[0] for r in got)
    assert_same_rows(got, want)


def test_sql_query_matches_sql(spark, sf001):
    from tallyspark.plans import sql as Q

    assert_same_rows(rows_of_spark(Q.sql_query(spark, sf001)), rows_of_sql(duck(sf001), Q.SQL_QUERY_SQL))
    one = Q.sql_query(spark, sf001, "SELECT * FROM Accounts WHERE AccountID = :id", {"id": 1}).collect()
    assert len(one) <= 1
    import pytest
    with pytest.raises(ValueError):
        Q.sql_query(spark, sf001, "DROP TABLE accounts")
