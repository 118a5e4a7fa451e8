"""Account export lines loaded by Spark equal a plain-Python reading of the same rules."""

import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyspark.plans.ingest import ImportRejected, account_import_load, account_import_repair
from tallyspark.sources.parquet import read_table
from tallyspark.sources.store import LedgerStore

NUM = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _money(text):
    if text is None or not NUM.match(text):
        return None
    return Decimal(text.strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)


def expected_accounts(lines, repair=False):
    lines = sorted(lines, key=lambda r: (r.SourceFile, r.LineNumber))
    ok = []
    for r in lines:
        aid = r.AccountID
        m = re.fullmatch(r" *([0-9]+)(\.0*)? *", aid or "")
        bad_id = bool(re.fullmatch(r" *[0-9]+\.[0-9]*[1-9][0-9]* *", aid or ""))
        bal = _money(r.Balance.translate({36: None, 44: None}) if repair and r.Balance else r.Balance)
        if bad_id or bal is None:
            continue
        ok.append((int(m.group(1)) if m else None, r, bal))
    seen, rows = set(), []
    for i, r, bal in ok:
        if i is None:
            continue
        if i in seen:
            continue
        seen.add(i)
        rows.append((i, r, bal))
    nxt = max(seen, default=0)
    for i, r, bal in ok:
        if i is None:
            nxt += 1
            rows.append((nxt, r, bal))
    best, unnamed = {}, []
    for i, r, bal in rows:
        if r.AccountName is None:  # NULL names never repeat
            unnamed.append((i, r, bal))
        elif r.AccountName not in best or i < best[r.AccountName][0]:
            best[r.AccountName] = (i, r, bal)
    repaired = lambda r: (any(c in r.Balance for c in "$,"),) if repair else ()
    return {(i, r.AccountName, r.AccountType, bal, r.Status, *repaired(r)) for i, r, bal in list(best.values()) + unnamed}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_account_import_load(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = read_table(spark, folder, "account_import").collect()
    got = {tuple(r) for r in account_import_load(spark, folder).collect()}
    assert got == expected_accounts(lines)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_repaired_balances_load(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {tuple(r) for r in account_import_repair(spark, folder).collect()}
    assert got == expected_accounts(read_table(spark, folder, "account_import").collect(), repair=True)


def test_a_strict_import_leaves_accounts_alone(spark, sf0001, tmp_path):
    with pytest.raises(ImportRejected):
        account_import_repair(spark, sf0001, str(tmp_path), strict=True)
    store = LedgerStore(spark, str(tmp_path), base=sf0001)
    assert not store.has("accounts") and store.read("quarantine_account_import").count() > 0


def test_parse_money_cases(spark):
    rows = [("1234.56",), ("12,345.67",), ("$1,000.00",), ("",), ("-500",), ("1.2e+03",), ("N/A",),
            (" 42.10 ",), ("(250.00)",), ("inf",), ("-",), (".5",), ("0.125",)]
    df = spark.createDataFrame(rows, "Balance string")
    from tallyspark.functions.money import parse_money
    got = [r.a for r in df.select(parse_money("Balance").alias("a")).collect()]
    want = [Decimal("1234.56"), Decimal("12345.67"), Decimal("1000.00"), None, Decimal("-500.00"),
            Decimal("1200.00"), None, Decimal("42.10"), None, None, None, Decimal("0.50"), Decimal("0.13")]
    assert got == want
