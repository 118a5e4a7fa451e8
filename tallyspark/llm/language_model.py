"""Score texts with a bigram model by deleted interpolation.

The probability of a token mixes three estimates: how often it followed the
token before it, how often it occurs at all, and one over the vocabulary. The
weights depend on how often the token before it was seen, and are learnt by
expectation-maximisation on documents kept out of the counts for it.

Texts are encoded once, in blocks. Each block sends its distinct words and
pairs, with their counts, to the task that adds up those of all blocks, and
gets the totals back in the same order. So no task holds the vocabulary.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.corpus import read_corpus, stored
from tallyspark.llm.words import mix, slices, string_bytes, word_hashes

#: The hash of the token that ends every text.
END = np.uint64(1)
LEVELS = 16
_BIN = 4  # steps of a doubling in which EM tells probabilities apart


def _squeeze(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, those of one weight together, for the compression that follows."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _expand(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts with one role each: their words' hashes, most frequent first, and every token's place among them."""
    for batch in batches:
        for part in slices(batch, "text", 8 * 2**20):
            words, ends = word_hashes(*string_bytes(part.column("text")))
            roles = part.column("role").to_numpy(zero_copy_only=False)
            tokens = np.insert(words, ends[1:], END)
            text = np.repeat(np.arange(len(part)), np.diff(ends) + 1)
            for role in np.unique(roles):
                here = roles[text] == role
                vocabulary, code, counts = np.unique(tokens[here], return_inverse=True, return_counts=True)
                order = np.argsort(-counts, kind="stable")
                place = np.empty(len(order), np.uint32)
                place[order] = np.arange(len(order), dtype=np.uint32)
                lengths = (np.diff(ends) + 1)[roles == role]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int.from_bytes(os.urandom(7), "little")]), pa.array([int(role)], pa.int32()),
                     pa.array([part.column("doc_id").filter(pa.array(roles == role)).to_pylist()], pa.list_(pa.int64())),
                     pa.array([lengths.tolist()], pa.list_(pa.int64())), pa.array([_squeeze(vocabulary[order])], pa.binary()),
                     pa.array([_squeeze(place[code])], pa.binary()), pa.array([int(here.sum())], pa.int64())],
                    names=["block", "role", "doc_ids", "lengths", "vocabulary", "codes", "tokens"])


class Block:
    """One block's tokens, and the keys under which its words and pairs are counted."""

    def __init__(self, lengths, vocabulary: bytes, codes: bytes, buckets: int):
        self.lengths = np.asarray(lengths, dtype=np.int64)
        words, self.code = _expand(vocabulary, np.uint64), _expand(codes, np.uint32).astype(np.int64)
        # Before a text's first token stands the end of another one.
        end = int(np.flatnonzero(words == END)[0])
        self.before = np.concatenate([[end], self.code[:-1]])
        pairs, self.pair, self.pair_counts = np.unique(
            mix(words[self.before] * np.uint64(0x9E3779B97F4A7C15) + words[self.code]), return_inverse=True, return_counts=True)
        self.keys = {0: mix(words), 1: pairs}
        self.bucket = {k: (v >> np.uint64(11)) % np.uint64(buckets) for k, v in self.keys.items()}

    def counts(self) -> dict[int, np.ndarray]:
        return {0: np.bincount(self.code, minlength=len(self.keys[0])), 1: self.pair_counts}


def _ask(buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["lengths"], row["vocabulary"], row["codes"], buckets)
                rows = []
                for kind, counts in block.counts().items():
                    order = np.argsort(block.bucket[kind], kind="stable")
                    cuts = np.searchsorted(block.bucket[kind][order], np.arange(buckets + 1))
                    for b in np.flatnonzero(np.diff(cuts)):
                        some = order[cuts[b] : cuts[b + 1]]
                        rows.append((int(b), kind, row["block"], row["role"], _squeeze(block.keys[kind][some]),
                                     _squeeze(np.minimum(counts[some], 2**32 - 1).astype(np.uint32))))
                columns = zip(zip(*rows), (pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns],
                                                 names=["bucket", "kind", "block", "role", "keys", "counts"])

    return ask


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """The totals of one bucket's keys, for each block that asked, in its order. Role 0 doesn't count; role 2 tunes."""
    keys = [_expand(k, np.uint64) for k in rows["keys"]]
    every, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_expand(c, np.uint32) for c in rows["counts"]]).astype(np.float64)
    role = np.repeat(rows["role"].to_numpy(), [len(k) for k in keys])
    total = np.bincount(place, counts * (role > 0), len(every)).astype(np.int64)
    kept = np.bincount(place, counts * (role == 1), len(every)).astype(np.int64)
    out, at = [], 0
    bucket, kind = int(rows["bucket"].iloc[0]), int(rows["kind"].iloc[0])
    for block, asks, k in zip(rows["block"], rows["role"], keys):
        # What tunes the weights must not find itself in the counts.
        for which, found in ((0, total), (1, kept))[: 2 if asks == 2 else 1]:
            out.append((int(block), bucket, kind, which, _squeeze(found[place[at : at + len(k)]]), 0, 0))
        at += len(k)
    if kind == 0:
        out += [(-1, bucket, kind, which, b"", int((x > 0).sum()), int(x.sum())) for which, x in ((0, total), (1, kept))]
    return pd.DataFrame(out, columns=["block", "bucket", "kind", "which", "found", "words", "tokens"])


class _Estimates:
    """A block's tokens with the counts of all blocks."""

    def __init__(self, row, answers: pd.DataFrame, which: int, words: int, tokens: int, buckets: int):
        self.block = Block(row.lengths, row.vocabulary, row.codes, buckets)
        count = {k: np.zeros(len(v), np.int64) for k, v in self.block.keys.items()}
        order = {k: np.argsort(v, kind="stable") for k, v in self.block.bucket.items()}
        cuts = {k: np.searchsorted(v[order[k]], np.arange(buckets + 1)) for k, v in self.block.bucket.items()}
        for a in answers[answers["which"] == which].itertuples():
            count[a.kind][order[a.kind][cuts[a.kind][a.bucket] : cuts[a.kind][a.bucket + 1]]] = _expand(a.found, np.int64)
        self.seen, before, pair = count[0][self.block.code], count[0][self.block.before], count[1][self.block.pair]
        self.level = np.minimum(np.log2(before + 1).astype(np.int64), LEVELS - 1)
        self.by_pair, self.by_word, self.flat = pair / np.maximum(before, 1), self.seen / max(tokens, 1), 1 / (words + 1)


def learn_weights(seen: pd.DataFrame, rounds: int = 100) -> np.ndarray:
    """The three weights of each level, by expectation-maximisation on held-out ``n`` tokens with estimates ``pair`` and ``word``.

    Both are relative to the flat estimate. A token added to each estimate keeps all weights above 0.
    """
    weights = np.full((LEVELS, 3), 1 / 3)
    for level, rows in seen.groupby("level"):
        ratio, n = np.stack([rows["pair"], rows["word"], np.ones(len(rows))], axis=1), rows["n"].to_numpy()
        for _ in range(rounds):
            part = ratio * weights[level]
            part /= part.sum(axis=1, keepdims=True)
            got = n @ part + 1
            weights[level] = got / got.sum()
    return weights


def score_texts(docs: DataFrame, trains: Column, tunes: Column, bucket_keys: int = 2_000_000) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each document.

    Tokens are lower-cased words and an end, which null and empty texts have
    too. The model counts the documents where ``trains`` holds; those of them
    where ``tunes`` holds set the weights. ``score`` is the base-10 logarithm
    of the text's probability, ``base_score`` that under smoothed word counts
    alone. Without documents to count, every token is unknown. Repeated rows
    count and score each; other columns are left out.
    """
    spark = docs.sparkSession
    role = F.when(F.coalesce(trains, F.lit(False)), F.when(F.coalesce(tunes, F.lit(False)), 2).otherwise(1)).otherwise(0)
    blocks = stored(docs.select(F.col("doc_id").cast("long"), "text", role.alias("role")).mapInArrow(
        _encode, "block long, role int, doc_ids array<long>, lengths array<long>, vocabulary binary, codes binary, tokens long"), "blocks")
    total = blocks.agg(F.sum("tokens")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / bucket_keys))
    asked = blocks.select("block", "role", "lengths", "vocabulary", "codes").mapInArrow(
        _ask(buckets), "bucket int, kind int, block long, role int, keys binary, counts binary")
    answers = stored(asked.groupBy("bucket", "kind").applyInPandas(
        _add_up, "block long, bucket int, kind int, which int, found binary, words long, tokens long"), "answers")
    sizes = {r[0]: (r[1], r[2]) for r in answers.where("block < 0").groupBy("which").agg(F.sum("words"), F.sum("tokens")).collect()}
    (words, tokens), (kept_words, kept_tokens) = sizes.get(0, (0, 0)), sizes.get(1, (0, 0))
    answered = answers.where("block >= 0").select(*(F.col(c).alias(c) for c in ("block", "bucket", "kind", "which", "found")))

    def joined(blocks: DataFrame, use, schema: str) -> DataFrame:
        return blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInPandas(use, schema)

    def ratios(key, block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found = []
        for row in block.itertuples():
            e = _Estimates(row, answers, 1, kept_words, kept_tokens, buckets)
            binned = lambda p: np.where(p > 0, np.round(np.log2(np.maximum(p, 1e-300) / e.flat) * _BIN), -999).astype(np.int64)
            found.append(pd.DataFrame({"level": e.level, "pair": binned(e.by_pair), "word": binned(e.by_word)}).value_counts().reset_index(name="n"))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("level", "pair", "word", "n")}, dtype="int64")

    # At most as many rows as there are steps of both estimates.
    seen = (joined(blocks.where("role = 2"), ratios, "level long, pair long, word long, n long") if kept_tokens else
            spark.createDataFrame([], "level long, pair long, word long, n long"))
    seen = seen.groupBy("level", "pair", "word").agg(F.sum("n").alias("n")).toPandas()
    for c in ("pair", "word"):
        seen[c] = np.where(seen[c] > -999, 2.0 ** (seen[c].astype(float) / _BIN), 0.0)
    weights = learn_weights(seen)

    def scores(key, block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in block.itertuples():
            e = _Estimates(row, answers, 0, words, tokens, buckets)
            w = weights[e.level]
            mixed = np.log10(w[:, 0] * e.by_pair + w[:, 1] * e.by_word + w[:, 2] * e.flat)
            base = np.log10((e.seen + 0.1) / (tokens + 0.1 * (words + 1)))
            first = np.cumsum(e.block.lengths) - e.block.lengths
            out.append(pd.DataFrame({"doc_id": pd.array(list(row.doc_ids), "Int64"), "n_tokens": e.block.lengths,
                                     "n_known": np.add.reduceat((e.seen > 0).astype(np.int64), first), "train_tokens": tokens,
                                     "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(mixed, first)}))
        return pd.concat(out) if out else pd.DataFrame({c: [] for c in ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")})

    return joined(blocks, scores, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likelihood under a model of nine tenths of them."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10, F.lit(0))
    scored = score_texts(read_corpus(spark, sf_dir, "documents"), fold != 0, fold == 1)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
