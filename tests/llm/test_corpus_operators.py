"""Each corpus operator against a plain reading of its rules, on small rows made up for the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tallyspark.llm import (fingerprints, language_model,
                            training_order, url_filter, vector_search)
from tallyspark.llm.words import string_bytes, word_hashes, word_spans

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, source string"


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


def made_up_texts():
    """Sentences of invented words, with copies, near copies, long and odd texts."""
    r = random.Random(5)
    vocabulary = ["".join(r.choice("aeiou") + r.choice("bdfklmnprst") for _ in range(r.randrange(1, 4))) for _ in range(300)]
    sentence = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    texts = [sentence(r.randrange(1, 200)) for _ in range(60)]
    base = sentence(120).split()
    for _ in range(30):
        near = list(base)
        for _ in range(r.randrange(0, 5)):
            near[r.randrange(len(near))] = r.choice(vocabulary)
        texts.append(" ".join(near))
    return texts + [texts[0], texts[0].upper(), None, "", " \t\n", "one", "One", "a\x00b   é", sentence(4000), "x" * 5000]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i * 7, t, None if i % 9 == 0 else f"s{i % 4}") for i, t in enumerate(made_up_texts())]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_follow_edits(corpus, nothing):
    rows, docs = corpus
    lexicon = fingerprints.learn_lexicon(docs)
    found = {r[0]: r[1] for r in docs.select("doc_id", fingerprints.fingerprint(F.col("text"), lexicon)).collect()}
    assert found[0] == found[90 * 7] == found[91 * 7]
    assert found[92 * 7] == found[93 * 7]  # null and empty
    assert len(set(found.values())) > 60
    ordered = sorted(rows, key=lambda r: -r[0])
    following = {r[0]: ordered[(i + 1) % len(ordered)][1] for i, r in enumerate(ordered)}
    assert {r.doc_id: r.next_text or "" for r in fingerprints.with_next(docs, ["text"], 6).collect()} == {k: v or "" for k, v in following.items()}
    assert fingerprints.with_next(nothing, ["text"], 6).count() == 0


def test_vector_search_matches_brute_force(spark):
    r = random.Random(2)
    vectors = [(i // 2 if i < 20 else i, [r.randrange(-3, 4) for _ in range(4)]) for i in range(500)]
    odd = [(None, [1, 1, 1, 1]), (900, None), (901, [1, None, 1, 1]), (902, [10**12, 1]), (903, [])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, vector array<long>").repartition(4)
    usable = [(i, v + [0] * (4 - len(v))) for i, v in vectors + [odd[3], odd[4]]]
    expected = []
    for n, (i, v) in enumerate(usable):
        if i % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, u)), j) for m, (j, u) in enumerate(usable) if m != n)[:5]
            expected += [(i, k, j, -s) for k, (s, j) in enumerate(scores, 1)]
    found = vector_search.top_k(df, F.col("vec_id") % 50 == 0, shard_rows=100, query_rows=4).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_language_model_beats_word_counts(corpus, nothing):
    rows, docs = corpus
    fold = F.col("doc_id") % 5
    found = {r.doc_id: r for r in language_model.score_texts(docs, fold != 0, fold == 1).collect()}
    counts = Counter(w for i, t, _ in rows if i % 5 for w in [*words(t), "\n"])
    total, size = sum(counts.values()), len(counts)
    for i, text, _ in rows:
        tokens = [*words(text), "\n"]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (size + 1))) for w in tokens)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert found[i].base_score == pytest.approx(base)
    held = [r for r in found.values() if r.doc_id % 5 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score <= 0 for r in found.values())
    assert language_model.score_texts(nothing, F.lit(True), F.lit(False)).count() == 0
    assert {r.n_known for r in language_model.score_texts(docs, F.lit(False), F.lit(False)).collect()} == {0}


def test_training_order_round_trip(corpus, tmp_path):
    from tokenizers import Tokenizer

    rows, docs = corpus
    file, path = os.path.join(TOKENIZERS, "word_bpe_49k.json"), str(tmp_path / "shards")
    index = training_order.write_training_order(docs, file, path, record=32, shard_records=50).orderBy("slot").collect()
    assert [r.slot for r in index] == list(range(len(index)))
    records = list(training_order.read_records(path, 0, record=32, shard_records=50))
    joined = defaultdict(list)
    for r in sorted(index, key=lambda r: r.start):
        joined[r.doc_id] += records[r.slot][: r.length].tolist()
    library = Tokenizer.from_file(file)
    assert joined == {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _ in rows}
    resumed = list(training_order.read_records(path, 77, record=32, shard_records=50))
    assert len(resumed) == len(records) - 77 and (resumed[0] == records[77]).all()


def test_records_travel_to_their_shards_compressed():
    """Ids made up for the test, small ones more often, as in texts."""
    ids = (np.random.default_rng(3).pareto(0.8, (4_000, 256)) * 9).clip(0, 49_000).astype("<u2")
    longs = [pa.array(np.arange(4_000))] * 4
    batch = pa.RecordBatch.from_arrays([*longs, pa.array([x.tobytes() for x in ids], pa.binary())], names=["row", "doc_id", "start", "length", "ids"])
    (dealt,) = training_order._by_shard(lambda rows: training_order.permute(rows, 4_000, 5), 1_000)(iter([batch]))
    assert dealt.column("shard").to_pylist() == [0, 1, 2, 3] and dealt.nbytes < 0.85 * ids.nbytes
    slots = [s for rows in dealt.column("rows").to_pylist() for s in pa.ipc.open_stream(rows).read_all().column("slot").to_pylist()]
    assert slots == list(range(4_000))


@pytest.mark.parametrize("size", [1, 2, 3, 100, 4097])
def test_permutation_is_one_to_one(size):
    order = training_order.permute(np.arange(size), size, key=9)
    assert sorted(order.tolist()) == list(range(size))
    assert size < 100 or (order != training_order.permute(np.arange(size), size, key=10)).any()


def test_long_words_are_cut_between_characters():
    texts = ["a" * 64, "b" * 65, "\u00e9x\u6f22\U0001f600" * 50 + " c", "", "d" * 500]
    data, offsets = string_bytes(pa.array(texts))
    starts, lengths = word_spans(data, offsets, 64)
    pieces = [data[a : a + n].tobytes().decode() for a, n in zip(starts, lengths)]
    assert "".join(pieces) == "".join(texts).replace(" ", "") and 0 < lengths.min() and lengths.max() <= 64
    hashes, ends = word_hashes(data, offsets, 64)
    assert len(hashes) == len(pieces) == ends[-1] and ends[1] == 1 and hashes[0] == word_hashes(data, offsets)[0][0]


def test_url_rules_and_learnt_verdicts(spark):
    urls = ["http://A.net/en", "https://example.net/en/1", "x.example.com/de/", "http://x.example.com/de/?a=1", "http://notexample.com/de/",
            "http://b.ORG/fr/#x", "http://net", None, "", "http://", "ftp://a.b.net/?q"]
    urls += [f"http://h{i}.example.com/{'de' if i % 3 else 'en'}/{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.RULES, trees=3).collect()}
    assert [found[i].rule for i in range(11)] == ["net/", "example.net/en/", None, "example.com/de/", None, "org/fr/", None, None, None, None, "net/"]
    assert (found[3].host, found[3].path, found[2].host, found[7].path) == ("x.example.com", "/de/", "", "")
    assert {r.verdict for r in found.values()} == {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0), url_filter.RULES).count() == 0


def test_url_verdicts_know_rare_suffixes(spark):
    # Addresses made up for the test, all written alike; half of the rare suffixes are mostly blocked.
    suffixes = ["ab", "ac", "ad", "ae", "af", "bc", "bd", "be", "bf", "cd"]
    urls = [f"http://h.{s}/{path}" for s in suffixes for path in ["xq"] * 4 + ["yq"]]
    pages = spark.createDataFrame([(u,) for u in urls], "url string").union(spark.range(60_000).select(F.lit("http://h.com/xq")))
    found = url_filter.judge_urls(pages, [(f"{s}/x", "block") for s in suffixes[:5]], trees=3).where("path = '/yq'").collect()
    assert {r.host[2:]: r.verdict for r in found} == {s: "block" if i < 5 else "allow" for i, s in enumerate(suffixes)}
