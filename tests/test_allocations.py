"""Allocation JSON rules checked against a plain-Python reading of the same rows."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from tallyspark.functions.money import parse_whole_number
from tallyspark.operators.projection import revenue_credits
from tallyspark.plans import projection as PR
from tallyspark.sources.parquet import read_table

NUM = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _entries(text):
    """Parsed entries, or None when the text is not one JSON object."""
    s = text.strip()
    if not (s.startswith("{") and s.endswith("}")):
        return None
    try:
        obj = json.loads(s, object_pairs_hook=lambda kv: dict(kv))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return obj


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return Decimal(repr(v)) if isinstance(v, float) else Decimal(v)
    if isinstance(v, str) and NUM.match(v):
        return Decimal(v.strip())
    return None


def expected_check(text):
    if text is None:
        return True, Decimal(0), None
    obj = _entries(text)
    if obj is None:
        return False, None, "malformed"
    total = Decimal(0)
    for v in obj.values():
        if v == "":
            continue
        n = _number(v)
        if n is None:
            return False, None, "non_numeric"
        if n > 0:
            total += n
    ok = total == 0 or Decimal("99.5") <= total <= Decimal("100.5")
    return ok, total, None if ok else "total"


@pytest.fixture(params=["sf001", "odd"])
def revenue_dir(request):
    return request.getfixturevalue(request.param)


def test_allocate_revenue(spark, revenue_dir):
    rev = read_table(spark, revenue_dir, "revenue").collect()
    balances = {r.AccountID: r.Balance for r in read_table(spark, revenue_dir, "accounts").collect()}
    credited = {}
    for r in rev:
        valid, _, _ = expected_check(r.Allocations)
        if not valid or r.Allocations is None:
            continue
        for k, v in _entries(r.Allocations).items():
            n = _number(v) if v != "" else None
            if n is None or n <= 0 or not re.fullmatch(r"0|[1-9][0-9]*", k) or int(k) not in balances:
                continue
            c = (r.Amount * n / 100).quantize(Decimal("0.01"), ROUND_HALF_UP)
            credited[int(k)] = credited.get(int(k), Decimal(0)) + c
    got = {r.AccountID: (r.Credited, r.NewBalance) for r in PR.allocate_revenue(spark, revenue_dir).collect()}
    assert got == {a: (c, balances[a] + c) for a, c in credited.items()}


# Made-up texts: valid ones, those that only look like one object, and percents of many digits or sizes.
STRICT = {
    '{"1":100}],[{"2":5}': (False, None, "malformed"), '{"1":100},"w":{"2":5}': (False, None, "malformed"), '{"1":100} x}': (False, None, "malformed"),
    '{"1":100}': (True, Decimal(100), None), '{"1": 99.49999999999}': (False, Decimal("99.5"), "total"), '{"1": 99.5}': (True, Decimal("99.5"), None),
    '{"1": 0.00000000001}': (False, Decimal(0), "total"), '{"1": 1e40}': (False, None, "total"), '{"1": -1e40}': (True, Decimal(0), None),
    '{"1": "100.50000000000000001"}': (False, Decimal("100.5"), "total"), '{"1": 900000000, "2": 900000000}': (False, None, "total"),
}


@pytest.mark.parametrize("amount, percents, credits", [
    ("0.01", {"1": "49.99999999", "2": "50.00000001"}, {1: "0.00", 2: "0.01"}), ("0.01", {"1": "50", "2": "50"}, {1: "0.01", 2: "0.01"}),
    ("-0.03", {"1": "50", "2": "50"}, {1: "-0.02", 2: "-0.02"}), ("9999999999999999.99", {"1": "100"}, {1: "9999999999999999.99"}),
    ("10", {"1": 1e40}, {}), ("5.00", {"1": "33.3", "2": "66.7", "01": 0}, {1: "1.67", 2: "3.34"})])
def test_credits_are_rounded_once(spark, amount, percents, credits):
    row = spark.createDataFrame([(1, Decimal(amount), None, json.dumps(percents))], "RevenueID long, Amount decimal(18,2), DateReceived date, Allocations string")
    assert {r.AccountID: str(r.Credit) for r in revenue_credits(row).collect()} == credits


def test_whole_numbers_are_told_by_their_digits(spark):
    texts = {"10": 10, " 10.0": 10, "1e3": 1000, "10.5": None, "10.0000000000000000000001": None, "1200e-2": 12, "1250e-2": None, "0e-5": 0,
             "1.25e2": 125, "-7.": -7, ".0": 0, "": None, "x": None, "1e30": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_whole_number("t")).collect()
    assert {r[0]: r[1] for r in rows} == texts
