"""Count a text's tokens under a SentencePiece BPE model by merging ragged numpy arrays.

Such a model joins, again and again, the neighbouring symbols whose union is
its best-ranked piece, leftmost first. No piece goes on after a word's end, so
each word with the spaces before it can be merged alone: all new words of a
batch lie end to end in one array, and every round applies each word's
best-ranked pair.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.corpus import read_corpus

SPACE = "▁"
_PRE_TOKENS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NONE = np.int64(2**62)
#: Words whose counts a worker remembers before it starts afresh.
REMEMBERED = 400_000


class PieceMerger:
    """The merges of one model, and how many symbols are left of a pre-token after them."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ranked = sorted(plain, key=lambda i: -model.get_score(i))
        pieces = {model.id_to_piece(i): rank for rank, i in enumerate(ranked)}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("this model has pieces that go on after a word's end")
        self.adds_space = model.encode("a", out_type=str)[0].startswith(SPACE)
        self.by_bytes = any(model.is_byte(i) for i in ids)
        chars = sorted({c for p in pieces for c in p})
        symbols = pieces | {c: len(pieces) + i for i, c in enumerate(chars) if c not in pieces}
        self.unknown = len(symbols)
        self.known = len(pieces)
        self.points = np.array([ord(c) for c in chars], dtype=np.uint32)
        self.ids = np.array([symbols[c] for c in chars], dtype=np.int64)
        pairs = sorted((symbols[p[:i]] * (self.unknown + 1) + symbols[p[i:]], rank) for p, rank in pieces.items()
                       for i in range(1, len(p)) if p[:i] in symbols and p[i:] in symbols)
        self.pairs, self.merged = (np.array(x, dtype=np.int64) for x in zip(*pairs))
        self.counts: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece, numbered by rank, that each pair of symbols makes, or a number above all."""
        key = left * (self.unknown + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], _NONE)

    def survivors(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each pre-token."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        at = np.minimum(np.searchsorted(self.points, points), len(self.points) - 1)
        symbols = np.where(self.points[at] == points, self.ids[at], self.unknown)
        word = np.repeat(np.arange(len(words)), lengths)
        total = np.zeros(len(words), dtype=np.int64)
        # A character without a piece is never merged: it costs its UTF-8 bytes, or one unknown token.
        lone = symbols >= self.known
        width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        extra = np.where(lone, width - 1, 0) if self.by_bytes else np.zeros(len(points), dtype=np.int64)
        np.add.at(total, word[extra > 0], extra[extra > 0])
        ranks = np.full(len(symbols), _NONE)
        ranks[:-1] = np.where(word[:-1] == word[1:], self.rank(symbols[:-1], symbols[1:]), _NONE)
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            best = np.minimum.reduceat(ranks, starts)
            over = best == _NONE
            total[word[starts[over]]] += sizes[over]
            if over.any():
                going = np.repeat(~over, sizes)
                symbols, word, ranks, best, sizes = symbols[going], word[going], ranks[going], best[~over], sizes[~over]
                if not len(symbols):
                    break
            symbols, word, ranks = self._merge(symbols, word, ranks, np.repeat(best, sizes))
        return total

    def _merge(self, symbols, word, ranks, best):
        """Apply each word's best pair wherever it occurs, as far as no merge makes a better pair."""
        hits = np.flatnonzero(ranks == best)
        # Of overlapping places, as in "aaa", every second one counts.
        run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
        hits = hits[(np.arange(len(hits)) - np.repeat(run, np.diff(run, append=len(hits)))) % 2 == 0]
        piece, last = ranks[hits], len(symbols) - 1
        touching = np.diff(hits, prepend=-9) == 2
        before = np.where(touching, hits - 2, hits - 1)
        has_left = (before >= 0) & (word[before] == word[hits])
        touching &= has_left
        left = np.where(has_left, self.rank(np.where(touching, piece, symbols[before]), piece), _NONE)
        after = np.minimum(hits + 2, last)
        has_right = (hits + 2 <= last) & (word[after] == word[hits])
        right = np.where(has_right, self.rank(piece, symbols[after]), _NONE)
        # A better pair must be merged before any place to its right.
        better = np.cumsum((left < piece) | (right < piece))
        first = np.flatnonzero(np.diff(word[hits], prepend=-1))
        earlier = np.concatenate([[0], better[:-1]])
        keep = earlier == np.repeat(earlier[first], np.diff(first, append=len(hits)))
        hits, piece, left, right, before, has_left = (x[keep] for x in (hits, piece, left, right, before, has_left))
        symbols, ranks = symbols.copy(), ranks.copy()
        symbols[hits] = piece
        ranks[hits] = right
        ranks[before[has_left]] = left[has_left]
        stays = np.ones(len(symbols), dtype=bool)
        stays[hits + 1] = False
        return symbols[stays], word[stays], ranks[stays]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        start = SPACE if self.adds_space else ""
        cut = [_PRE_TOKENS.findall(start + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.counts) > REMEMBERED:
            self.counts = {}
        new = list({w for words in cut for w in words if w not in self.counts})
        for i in range(0, len(new), 50_000):
            some = new[i : i + 50_000]
            self.counts.update(zip(some, self.survivors(some).tolist()))
        return [sum(map(self.counts.__getitem__, words)) for words in cut]


@lru_cache(maxsize=1)
def piece_merger(model_file: str) -> PieceMerger:
    """The merger of a Python worker, which keeps what it has counted from one task to the next."""
    return PieceMerger(model_file)


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add each text's number of tokens, without begin or end tokens; null and empty texts have none.

    ``model_file`` must be readable on every executor. An existing column
    ``name`` is replaced; repeated rows are counted alike.
    """
    docs = docs.drop(name)
    schema = docs.withColumn(name, F.lit(0).cast("long")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = piece_merger(model_file)
        for batch in batches:
            column = batch.column(text)
            counts = [n for i in range(0, len(column), 500)
                      for n in merger.count([t or "" for t in column.slice(i, 500).to_pylist()])]
            yield batch.append_column(name, pa.array(counts, pa.int64()))

    return docs.mapInArrow(count, schema)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens per document, and which documents overflow a context of ``limit`` tokens."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")), model_file)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
