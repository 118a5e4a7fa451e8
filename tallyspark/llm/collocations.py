"""Find the phrases of a language whose words occur together far more often than apart.

Phrases of two words are the nodes of a weighted de Bruijn graph, and those of
three words the edges between overlapping nodes. A task follows each piece of
text through the graph; pieces that repeat are one path with a weight. Only
edges are counted: a node occurs as often as its edges leave it and pieces end
in it, and a word as often as nodes begin with it and pieces end in it. Tasks
send their counts to buckets in sorted blocks with a dictionary of their words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.corpus import read_corpus, stored
from tallyspark.llm.words import mix, slices, span_hashes, string_bytes, word_spans

#: Bytes of text that a task turns into one graph, and that a bucket's counts come from.
GRAPH_BYTES, BUCKET_BYTES = 3 * 2**20, 8 * 2**20
#: A-Z lower-cased; all that ends a piece as a line feed.
_READ = np.arange(256, dtype=np.uint8)
_READ[65:91] += 32
_READ[[*b".,;:!?", *range(10, 14)]] = 10
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key, in order, with the sum of its weights."""
    order = np.argsort(keys)
    keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(weights, first) if len(first) else weights


def phrase_graph(data: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words of some texts, and all phrases of up to three words with their counts.

    ``data`` holds texts as ``_READ`` gives them. A phrase is a row of three
    numbers of words, from 1; 0 stands for no word.
    """
    starts, lengths = word_spans(data, offsets)
    hashes = span_hashes(data, lengths)
    piece = np.searchsorted(np.flatnonzero(data == 10), starts) + np.searchsorted(offsets, starts, side="right")
    # Equal pieces are one path; its weight is their number.
    begin = np.flatnonzero(np.diff(piece, prepend=-1))
    if not len(begin):
        return [], np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
    size = np.diff(begin, append=len(piece))
    place = np.arange(len(piece)) - np.repeat(begin, size)
    path = mix(np.add.reduceat(mix(hashes + (place + 1).astype(np.uint64) * _FACTORS[0]), begin) + size.astype(np.uint64))
    _, first, weight = np.unique(path, return_index=True, return_counts=True)
    weights = np.zeros(len(begin), np.int64)
    weights[first] = weight
    kept = np.repeat(weights > 0, size)
    left = np.repeat(size, size)[kept] - place[kept]  # words from here to the end of the piece
    del place, piece
    weights = np.repeat(weights, size)[kept]
    _, at, code = np.unique(hashes[kept], return_index=True, return_inverse=True)
    starts, lengths = starts[kept], lengths[kept]
    words = [data[a : a + n].tobytes() for a, n in zip(starts[at], lengths[at])]

    code, count = code.astype(np.int64), len(at)
    pair, triple = np.flatnonzero(left >= 2), np.flatnonzero(left >= 3)
    nodes, node = np.unique(code[pair] * count + code[pair + 1], return_inverse=True)
    edges, flow = _summed(node[np.searchsorted(pair, triple)] * count + code[triple + 2], weights[triple])
    ends = np.flatnonzero(left == 2)
    leaving = np.bincount(edges // count, flow, len(nodes)) + np.bincount(node[np.searchsorted(pair, ends)], weights[ends], len(nodes))
    last = np.flatnonzero(left == 1)
    single = np.bincount(nodes // count, leaving, count) + np.bincount(code[last], weights[last], count)
    a, b = nodes // count + 1, nodes % count + 1
    phrases = np.concatenate([np.stack([np.arange(1, count + 1), np.zeros(count, np.int64), np.zeros(count, np.int64)], axis=1),
                              np.stack([a, b, np.zeros(len(a), np.int64)], axis=1),
                              np.stack([a[edges // count], b[edges // count], edges % count + 1], axis=1)])
    return words, phrases, np.concatenate([single, leaving, flow]).astype(np.int64)


def _phrase_ids(lang: str, words: list[bytes], phrases: np.ndarray) -> np.ndarray:
    """A hash of each phrase in its language."""
    hashes = span_hashes(np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words], np.int64))
    table = np.concatenate([np.zeros(1, np.uint64), hashes])
    ids = np.full(len(phrases), xxhash.xxh64_intdigest(lang), np.uint64)
    for i in range(3):
        ids = mix(ids * _FACTORS[i] + table[phrases[:, i]])
    return ids


def _stretches(data: np.ndarray) -> Iterator[np.ndarray]:
    """A text cut where pieces end, into parts of little more than ``GRAPH_BYTES``."""
    breaks, at = np.flatnonzero(data == 10), 0
    while at < len(data):
        i = np.searchsorted(breaks, at + GRAPH_BYTES)
        end = int(breaks[i]) if i < len(breaks) else len(data)
        yield data[at:end]
        at = end


def _graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    for batch in batches:
        langs = batch.column("lang")
        for lang in pc.unique(langs).to_pylist():
            for part in slices(batch.filter(pc.equal(langs, lang)), "text", GRAPH_BYTES):
                data, offsets = string_bytes(part.column("text"))
                for some in _stretches(_READ[data]) if len(part) == 1 else (_READ[data],):
                    yield lang, *phrase_graph(some, offsets if len(part) > 1 else np.array([0, len(some)]))


def _blocks(buckets: int):
    """Each bucket's phrases and their counts in one graph, in order, with the words they are made of."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, phrases, counts in _graphs(batches):
            bucket = ((_phrase_ids(lang, words, phrases) >> np.uint64(11)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = []
            for b in np.flatnonzero(np.diff(cuts)):
                some = order[cuts[b] : cuts[b + 1]]
                used, local = np.unique(np.append(phrases[some], 0), return_inverse=True)
                table = np.column_stack([local[:-1].reshape(-1, 3), counts[some]]).astype("<u4")
                # Bytes of one column and weight together are much alike.
                rows.append((int(b), lang, zstandard.compress(b"\n".join([words[i - 1] for i in used[1:]])),
                             zstandard.compress(table.view(np.uint8).T.tobytes())))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((),) * 4, (pa.int32(), pa.string(), pa.binary(), pa.binary()))],
                                             names=["bucket", "lang", "words", "phrases"])

    return blocks


def _add_up(least: int):
    """A bucket's phrases with at least so many occurrences, and how many words its single words stand for."""
    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        words = [zstandard.decompress(w).split(b"\n") for w in rows["words"]]
        tables = [np.ascontiguousarray(np.frombuffer(zstandard.decompress(t), np.uint8).reshape(16, -1).T).view("<u4") for t in rows["phrases"]]
        ids = np.concatenate([_phrase_ids(lang, w, t) for lang, w, t in zip(rows["lang"], words, tables)])
        _, at, which = np.unique(ids, return_index=True, return_inverse=True)
        total = np.bincount(which, np.concatenate([t[:, 3] for t in tables])).astype(np.int64)
        out = [(lang, None, 0, int(t[t[:, 1] == 0, 3].sum(dtype=np.int64))) for lang, t in zip(rows["lang"], tables)]
        ends = np.cumsum([len(t) for t in tables])
        often = np.flatnonzero(total >= least)
        block = np.searchsorted(ends, at[often], side="right")
        for i, j, n in zip(block.tolist(), (at[often] - ends[block]).tolist(), total[often].tolist()):
            phrase = [words[i][k - 1] for k in tables[i][j, :3].tolist() if k]
            out.append((rows["lang"].iloc[i], b" ".join(phrase).decode(), len(phrase), n))
        return pd.DataFrame(out, columns=["lang", "phrase", "words", "f"])

    return add_up


def phrase_counts(docs: DataFrame, least: int = 10) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` (1 to 3) and ``f``, its occurrences, if at least so many.

    Rows without a phrase add up to the number of all words of a language.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / BUCKET_BYTES))
    blocks = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        _blocks(buckets), "bucket int, lang string, words binary, phrases binary")
    return blocks.groupBy("bucket").applyInPandas(_add_up(least), "lang string, phrase string, words int, f long")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, absorbed: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts occur together than expected.

    Texts are lower-cased (A-Z) and end pieces at ``.,;:!?`` and line ends;
    words are parted by spaces and tabs. A phrase has two or three words within
    a piece and ``a`` occurrences, ``least`` or more. Of its cuts in two parts
    with ``l`` and ``r`` occurrences, the one with the lowest
    ``score = floor(1000000 * a * a / (l * r))`` counts, then the first.
    Phrases within a longer one that has ``absorbed`` percent of their
    occurrences are left out. ``n`` is the number of all words of the language;
    documents without one count as ``und``. Null and empty texts have no words,
    repeated rows count each, and other columns are left out.
    """
    counts = stored(phrase_counts(docs, least), "phrases")
    sizes = counts.where("words = 0").groupBy("lang").agg(F.sum("f").alias("n"))
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"))
    inner = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
    longer = (phrases.where("words = 3").select("lang", inner.alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    cuts = (phrases.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {absorbed} * a")
            .select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")}))
    part = lambda side, f: counts.where("words > 0").select("lang", F.col("phrase").alias(side), F.col("f").alias(f))
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .withColumn("score", F.expr("(cast(1000000 as decimal(38, 0)) * a * a) div (cast(l as decimal(38, 0)) * r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(read_corpus(spark, sf_dir, "documents"))
