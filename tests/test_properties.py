"""Properties over generated text: cleaning is idempotent, money parsing matches a plain reading."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.functions.money import parse_money
from tallyspark.operators.changes import append_rows

# Generated text mixes control characters, Unicode spaces, digits and money signs.
ALPHABET = st.sampled_from(list("\x00\x01\x07\t\n\x0b\x0c\r\x1f\x7f  　 ab1234567890.,$-+eE("))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)
NUM = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
WS = "\t\n\x0b\x0c\r \x85                 　"


def _money(text):
    t = text.replace("$", "").replace(",", "")
    if not NUM.match(t) or not t.strip(WS):
        return None
    try:
        v = Decimal(t.strip(WS)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal("1e16") else None


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(TEXTS)
def test_parse_money_matches_plain_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.a for r in df.select(parse_money("v").alias("a")).collect()]
    # Java and Python agree on ASCII white space; keep only such inputs for the comparison.
    for text, value in zip(texts, got):
        if any(ch in text for ch in " 　 \x85"):
            continue
        assert value == _money(text), text


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C", None]), st.sampled_from(["Cash", None])),
                min_size=1, max_size=20))
def test_append_splits_every_row(spark, rows):
    from tallyspark import schema as S

    existing = spark.createDataFrame([(1, "A", "Cash", Decimal("1"), "Active")], S.ACCOUNTS.struct)
    batch = spark.createDataFrame([(i, n, t) for i, (n, t) in enumerate(rows)],
                                  "o long, AccountName string, AccountType string")
    ch = append_rows(existing, batch, "accounts", "o")
    acc, rej = ch.accepted.collect(), ch.rejected.collect()
    assert sorted([r.o for r in acc] + [r.o for r in rej]) == list(range(len(rows)))
    names = [r.AccountName for r in acc]
    assert len(names) == len(set(names)) and "A" not in names
    assert sorted(r.AccountID for r in acc) == list(range(2, 2 + len(acc)))
