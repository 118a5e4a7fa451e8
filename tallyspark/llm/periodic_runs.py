"""Find stretches of a text that repeat a block of words over and over, and collapse them to one copy.

A run of period q holds each of its words at least twice. So a word that
occurs once within a stretch can't be in a run there, and splits it; the parts
are judged anew until nothing changes. What is left of usual prose are short
parts or none. They are compared with themselves at every lag at which a run
may repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.words import join_words, mix, slices, span_hashes, string_bytes, word_spans

#: Words that a run has at least; it also holds its period twice.
SHORTEST = 12
#: Lags below this are all scanned, longer ones only where some words recur.
_EACH_LAG = 16


def _neighbours(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the same word stands before and after in the same text: -1 and a large number if nowhere."""
    keys = words ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    before, after = np.full(len(words), -1), np.full(len(words), len(words))
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    return before, after


def frequent_stretches(words: np.ndarray, text: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the stretches in which every word occurs at least twice, those that may hold a run.

    A word alone in its stretch splits it, and only stretches just split are looked at again.
    """
    before, after = _neighbours(words, text)
    begin = np.flatnonzero(np.diff(text, prepend=-1))
    end = np.append(begin[1:], len(text))
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        long = end - begin >= shortest
        begin, end = begin[long], end[long]
        if not len(begin):
            break
        size = end - begin
        first = np.cumsum(size) - size
        at = np.arange(size.sum()) + np.repeat(begin - first, size)
        alone = (before[at] < np.repeat(begin, size)) & (after[at] >= np.repeat(end, size))
        split = np.add.reduceat(alone, first) > 0
        done.append((begin[~split], end[~split]))
        cut = at[alone]
        # Parts of a split stretch lie between its begin, its lone words and its end.
        begin, end = np.sort(np.concatenate([begin[split], cut + 1])), np.sort(np.concatenate([cut, end[split]]))
    if not done:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([b for b, _ in done]), np.concatenate([e for _, e in done])


class _Names:
    """Equal stretches of 1, 2, 4, ... words by number, to compare stretches at once however long they are."""

    def __init__(self, words: np.ndarray, longest: int):
        self.top = longest.bit_length()
        self.levels = [np.unique(words, return_inverse=True)[1].astype(np.int64)]

    def of(self, level: int) -> np.ndarray:
        while len(self.levels) <= level:
            last, step = self.levels[-1], 2 ** (len(self.levels) - 1)
            pairs = last[:-step] * (last.max(initial=0) + 1) + last[step:] if len(last) > step else last[:0]
            self.levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))
        return self.levels[level]

    def reach(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from ``a`` and from ``b`` on are the same, or from the ones before them back."""
        reached = np.zeros(len(a), np.int64)
        for level in range(self.top - 1 if len(a) else -1, -1, -1):
            names, step = self.of(level), 2**level
            x, y = (a + reached, b + reached) if forward else (a - reached - step, b - reached - step)
            fits = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(names))
            same = np.zeros(len(a), bool)
            same[fits] = names[x[fits]] == names[y[fits]]
            reached += same * step
        return reached


def _near_lags(words: np.ndarray, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for lag in range(1, min(_EACH_LAG, len(words))):
        same = np.concatenate([[False], words[lag:] == words[:-lag], [False]])
        begin, end = np.flatnonzero(same[1:] & ~same[:-1]), np.flatnonzero(same[:-1] & ~same[1:]) + lag
        long = end - begin >= max(shortest, 2 * lag)
        yield begin[long], end[long], np.full(long.sum(), lag)


def _far_lags(words: np.ndarray, longest: int, shortest: int, known: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs with a period of ``_EACH_LAG`` or more, in stretches of up to ``longest`` words; ``known`` are those of smaller periods.

    Take k with 2k <= q < 4k. A run of period q has 2q words or more, so one
    of every k-th places lies in it with k words that recur q words on.
    """
    names = _Names(words, longest)
    level = (_EACH_LAG // 2).bit_length() - 1
    while 2 ** (level + 2) <= longest:
        k, gram = 2**level, names.of(level)
        place = np.arange(0, len(gram), k)
        # Within a run of a period up to k, what recurs later only repeats that run.
        covered = np.zeros(len(words) + 1, np.int64)
        short = known[2] <= k
        np.maximum.at(covered, known[0][short], known[1][short])
        place = place[np.maximum.accumulate(covered)[place] < place + 5 * k]
        order = np.argsort(gram, kind="stable")
        width = len(words) + 4 * k + 1
        keys = gram[order] * width + order
        low, high = (np.searchsorted(keys, gram[place] * width + place + d * k) for d in (2, 4))
        count = high - low
        a = np.repeat(place, count)
        b = order[np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)]
        back, on = names.reach(a, b, False), names.reach(a, b, True)
        begin, end, lag = a - back, b + on, b - a
        long = end - begin >= np.maximum(shortest, 2 * lag)
        found = np.unique(np.stack([begin[long], end[long], lag[long]]), axis=1)
        known = tuple(np.concatenate(x) for x in zip(known, found))
        yield found[0], found[1], found[2]
        level += 1


def find_runs(words: np.ndarray, text: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and period of each run of equal ``words``, in order of begin and period; a run stays within its ``text``.

    A run is as long as its smallest period lasts, and has ``shortest`` words and two periods at least.
    """
    begin, end = frequent_stretches(words, text, shortest)
    none = np.zeros(0, np.int64)
    if not len(begin):
        return none, none, none
    order = np.argsort(begin)
    begin, size = begin[order], (end - begin)[order]
    # The stretches side by side, each followed by a word that no other place has.
    first = np.cumsum(size + 1) - size - 1
    source = np.arange((size + 1).sum()) + np.repeat(begin - first, size + 1)
    codes = np.unique(words[np.minimum(source, len(words) - 1)], return_inverse=True)[1].astype(np.int64)
    codes[first + size] = len(codes) + np.arange(len(first))
    found = [np.concatenate(x) for x in zip((none, none, none), *_near_lags(codes, shortest))]
    if size.max() >= 2 * _EACH_LAG:
        found = [np.concatenate(x) for x in zip(found, *_far_lags(codes, int(size.max()), shortest, tuple(found)))]
    # A stretch found at several lags has the smallest as its period.
    order = np.lexsort((found[2], found[1], found[0]))
    b, e, q = (x[order] for x in found)
    new = np.ones(len(b), bool)
    new[1:] = (b[1:] != b[:-1]) | (e[1:] != e[:-1])
    b, e, q = b[new], e[new], q[new]
    order = np.lexsort((q, b))
    return source[b[order]], source[e[order] - 1] + 1, q[order]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 2 * 2**20):
            data, offsets = string_bytes(part.column("text"))
            starts, lengths = word_spans(data, offsets)
            ends = np.searchsorted(starts, offsets)
            text = np.repeat(np.arange(len(part)), np.diff(ends))
            begin, end, period = find_runs(span_hashes(data, lengths, by_case=True), text)
            # Words after a run's first period go.
            marks = np.zeros(len(text) + 1, np.int64)
            np.add.at(marks, begin + period, 1)
            np.add.at(marks, end, -1)
            kept = np.cumsum(marks[:-1]) == 0
            owner = text[begin]
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (begin - ends[owner], end - begin, period)],
                                              names=["start", "length", "period"])
            cuts = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(ends), pa.int64()), pa.ListArray.from_arrays(pa.array(cuts), runs),
                 join_words(data, offsets, starts, lengths, kept)], names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text of each document.

    A run is a stretch of consecutive words with a smallest period q, at least
    12 words and two periods long, that neither neighbouring word extends. It
    has a ``start`` (a word's number from 0), a ``length`` and a ``period``.
    ``collapsed`` leaves out what each run holds after its first q words, and
    joins the other words by one space. Null and empty texts have no words and
    no runs. Repeated rows come back each; other columns are left out.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _read, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row for each document: how many runs it has, the longest one, and digests of all runs and of the collapsed text.

    Of runs of one length, the first counts as the longest, and of those the one of the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (periodic_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
                    F.expr("(1000 * longest.length) div (-longest.period)").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
