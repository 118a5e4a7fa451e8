"""Group documents whose 64-bit SimHash fingerprints differ in a few bits, with a pigeonring filter.

Five segments of a fingerprint form a ring. If two fingerprints differ in at
most four bits, then from some segment on, every chain of consecutive segments
stays within its share of them: the first differs in none, two in at most one,
three in at most two. So fingerprints meet on keys of about 26 bits: a whole
segment, and two equal halves of the two segments after it. Few meet by
chance, and only those that meet are compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.corpus import read_corpus, small_or_shuffled, stored
from tallyspark.llm.near_duplicates import connected
from tallyspark.llm.words import string_bytes

#: Differing bits up to which fingerprints are linked.
MOST_BITS = 4
#: Rows of one key that a task compares; more are dealt to several tasks, each pair of parts to one.
KEY_ROWS = 20_000
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Halves of the five segments, as bits from the lowest on.
_WIDTHS = (7, 6, 7, 6, 7, 6, 7, 6, 6, 6)


def shingle_hashes(text: bytes, size: int = 4, stretch: int = 2**20) -> Iterator[np.ndarray]:
    """XXH64 (seed 42) of each run of ``size`` lower-cased words joined by a space, repeats included, some at a time.

    Fewer words count as one shingle, and no words as none.
    """
    words, at, any_yet = [], 0, False
    while at < len(text):
        space = _SPACE.search(text, at + stretch)
        end = space.start() if space else len(text)
        words = words[1 - size :] + text[at:end].translate(_LOWER).split()
        if len(words) >= size:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
            yield np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(words) - size + 1)
            any_yet = True
        at = end
    if words and not any_yet:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), 42)], np.uint64)


def fingerprint(text: bytes) -> int:
    """The SimHash of a text: a bit is set if it is in more than half of the shingles' hashes."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text):
        for some in np.array_split(hashes, len(hashes) // 2**16 + 1):
            ones += np.unpackbits(some.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, ends = string_bytes(batch.column("text"))
        found = np.fromiter((fingerprint(data[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])), np.uint64, len(batch))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])


def chain_masks() -> list[int]:
    """The bits on which fingerprints must be equal to meet: for each segment, itself and two halves of the next two."""
    begins = np.cumsum((0, *_WIDTHS)).tolist()
    half = lambda i: (2 ** _WIDTHS[i % 10] - 1) << begins[i % 10]
    # One differing bit at most in the second segment and two in both leave one of these pairs of halves equal.
    pairs = ((2, 3), (2, 4), (2, 5), (3, 4), (3, 5))
    return [half(i) | half(i + 1) | half(i + a) | half(i + b) for i in range(0, 10, 2) for a, b in pairs]


def _linked(members: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of the fingerprints which are connected, not every pair of them."""
    left = members
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= MOST_BITS
            if near.any():
                found, left = left[near], left[~near]
                reached.extend(found)
                yield np.full(len(found), at), found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each key; rows come in order of their keys."""
    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        size = np.diff(begin, append=len(keys))
        found = [x for b, n in zip(begin[size > 1], size[size > 1]) for x in _linked(np.unique(prints[b : b + n]))]
        a, b = (np.concatenate([np.zeros(0, np.uint64), *(x[i] for x in found)]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column("key").to_numpy()])
        prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
        if len(keys):
            last = int(np.searchsorted(keys, keys[-1]))  # this key may go on
            if last:
                yield links(keys[:last], prints[:last])
            keys, prints = keys[last:], prints[last:]
    if len(keys):
        yield links(keys, prints)


def close_fingerprints(prints: DataFrame, key_rows: int = KEY_ROWS) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct ``fingerprint`` values that connect all those within four bits of each other."""
    meets = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - 2**64 if m >= 2**63 else m))) for i, m in enumerate(chain_masks())]
    keys = prints.select("fingerprint", F.explode(F.array(*meets)).alias("key"))
    full = stored(keys.groupBy("key").count().where(F.col("count") > key_rows), "full")
    if not full.isEmpty():
        parts = F.ceil(F.col("count") / key_rows).cast("int")
        own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.coalesce(parts - 1, F.lit(0))))
        keys = (keys.join(small_or_shuffled(full, 16), "key", "left").select("key", "fingerprint", "count", own.alias("own"), other.alias("other"))
                .select("fingerprint", F.when(F.col("count").isNull(), F.col("key")).otherwise(
                    F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("key")))
    return keys.repartition("key").sortWithinPartitions("key").select("key", "fingerprint").mapInArrow(_compare, "a long, b long")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable over links, for each document.

    Documents are linked if their fingerprints differ in at most four bits.
    Null and empty texts and those without words have the fingerprint 0 and
    are linked like any other. Repeated rows come back each; other columns are
    left out. Equal fingerprints are compared once, and the close ones of a
    key give links that connect them, not all pairs.
    """
    signed = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_signed, "doc_id long, fingerprint long"), "signed")
    prints = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "prints")
    roots = connected(close_fingerprints(prints.select("fingerprint")))
    rooted = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return signed.join(groups, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_simhashes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are the same or nearly so."""
    return simhash_groups(read_corpus(spark, sf_dir, "documents"))
