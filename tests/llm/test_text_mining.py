"""Collocations, SimHash groups and periodic runs against plain readings of their rules, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyspark.llm import collocations, periodic_runs, simhash_groups

SCHEMA = "doc_id long, text string, lang string, key string, phrase string, fingerprint string"
lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts():
    """Invented words in pieces, with copies, near copies, repeats, long and odd texts."""
    r = random.Random(11)
    vocabulary = ["".join(r.choice("aeiou") + r.choice("bdfklmnprst") for _ in range(r.randrange(1, 4))) for _ in range(60)]
    piece = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    texts = [r.choice([". ", ",\t", "\n", " ", "?! "]).join(piece(r.randrange(1, 12)) for _ in range(r.randrange(1, 25))) for _ in range(120)]
    base = piece(400).split()
    for _ in range(40):
        near = list(base)
        for _ in range(r.randrange(0, 6)):
            near[r.randrange(len(near))] = r.choice(vocabulary)
        texts.append(" ".join(near))
    loop = piece(23)
    return texts + [texts[0], texts[0].upper(), None, "", " \t\n", None, "one", "One two", "a\x00b   é É ß", piece(3000), "x" * 5000,
                    "la " * 40, f"{loop} {loop} {loop} end", "A a " * 9, f"{piece(5)} {'tick tock ' * 12}{piece(5)}", "... ,, !"]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i * 3 + 1, t, [None, "en", "de", "en"][i % 4], "k", "p", "f") for i, t in enumerate(made_up_texts())]
    rows.append(rows[5])
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_collocations(rows, least, top):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        found, longer = [], defaultdict(int)
        for phrase, a in counts.items():
            if len(phrase) == 3 and a >= least:
                for inner in (phrase[:2], phrase[1:]):
                    longer[inner] = max(longer[inner], a)
        for phrase, a in counts.items():
            if len(phrase) > 1 and a >= least and 100 * longer[phrase] < 50 * a:
                cut = min((10**6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-cut[0], -a, " ".join(phrase).encode(), counts[phrase[: cut[1]]], counts[phrase[cut[1] :]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_match_plain_counts(corpus, nothing, top):
    rows, docs = corpus
    found = sorted(tuple(r) for r in collocations.collocations(docs, top=top).collect())
    assert found == plain_collocations(rows, 10, top)
    assert len(found) > 20
    assert collocations.collocations(nothing).count() == 0


def test_long_texts_are_counted_in_parts(monkeypatch, corpus):
    rows, _ = corpus
    text = ". ".join(t for _, t, *_ in rows if t).encode()
    whole = collocations._READ[np.frombuffer(text, np.uint8)]
    monkeypatch.setattr(collocations, "GRAPH_BYTES", 500)
    totals = []
    for parts in ([whole], list(collocations._stretches(whole))):
        total = Counter()
        for part in parts:
            words, phrases, counts = collocations.phrase_graph(part, np.array([0, len(part)]))
            for p, c in zip(phrases.tolist(), counts.tolist()):
                total[b" ".join(words[i - 1] for i in p if i)] += c
        totals.append(total)
    assert len(parts) > 20 and totals[0] == totals[1]


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(corpus, nothing):
    rows, docs = corpus
    prints = {i: plain_simhash(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = sorted(tuple(r) for r in simhash_groups.simhash_groups(docs).collect())
    assert found == sorted((i, f"{prints[i]:016x}", group[i]) for i, *_ in rows)
    assert 10 < len(set(group.values())) < len(group) - 20
    assert simhash_groups.simhash_groups(nothing).count() == 0


def test_shingles_of_a_long_text_are_read_in_parts():
    text = " ".join(f"W{i % 97}" for i in range(500)).encode()
    whole = np.concatenate(list(simhash_groups.shingle_hashes(text)))
    assert np.array_equal(whole, np.concatenate(list(simhash_groups.shingle_hashes(text, stretch=9)))) and len(whole) == 497


@pytest.mark.parametrize("key_rows", [20_000, 5])
def test_close_fingerprints_are_all_connected(spark, key_rows):
    # Random fingerprints with neighbours up to six bits away; few rows to a key force them to be dealt to several tasks.
    r = random.Random(2)
    prints = {r.getrandbits(64) for _ in range(150)}
    for x in list(prints):
        for _ in range(r.choice([0, 1, 30])):
            prints.add(x ^ sum(1 << b for b in r.sample(range(64), r.randrange(1, 7))))
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    links = simhash_groups.close_fingerprints(spark.createDataFrame([(signed(x),) for x in prints], "fingerprint long"), key_rows).distinct().collect()

    def components(pairs):
        root = {signed(x): signed(x) for x in prints}
        def top(x):
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x
        for a, b in pairs:
            root[max(top(a), top(b))] = min(top(a), top(b))
        return {x: top(x) for x in root}

    close = [(signed(a), signed(b)) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 4]
    assert all(((a ^ b) % 2**64).bit_count() <= 4 for a, b in links)
    assert components(links) == components(close) and len(close) > 500


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((s, e - s, q) for (s, e), q in found.items())


def test_runs_and_collapsed_texts_match_a_plain_scan(corpus, nothing):
    rows, docs = corpus
    want = []
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        dropped = {j for s, n, q in runs for j in range(s + q, s + n)}
        want.append((i, len(words), runs, " ".join(w for j, w in enumerate(words) if j not in dropped)))
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(docs).collect()]
    assert sorted(found) == sorted(want) and sum(len(x[2]) for x in want) >= 4
    assert periodic_runs.periodic_runs(nothing).count() == 0


def test_runs_of_random_words_match_a_plain_scan():
    r = random.Random(3)
    for _ in range(400):
        words = [r.randrange(r.choice([1, 2, 3, 30])) for _ in range(r.randrange(0, 150))]
        for _ in range(r.randrange(0, 3)):
            at, n = r.randrange(len(words) + 1), r.randrange(1, 60)
            words[at:at] = words[at : at + n] * r.randrange(1, 5)
        begin, end, period = periodic_runs.find_runs(np.array(words, np.uint64), np.zeros(len(words), np.int64))
        assert list(zip(begin.tolist(), (end - begin).tolist(), period.tolist())) == plain_runs(words)


def test_digests_name_the_longest_run(corpus):
    _, docs = corpus
    found = {r.doc_id: r for r in periodic_runs.run_digests(docs.where(F.col("text").like("la la%") | F.col("text").isNull())).collect()}
    runs = [r for r in found.values() if r.n_runs]
    assert [(r.start, r.length, r.period, r.exponent_milli) for r in runs] == [(0, 40, 1, 40000)]
    assert all(r.start is None and r.runs_sha256 == r.collapsed_sha256 for r in found.values() if not r.n_runs)
