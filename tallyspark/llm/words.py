"""Words of UTF-8 texts as 64-bit hashes, computed on whole Arrow batches with numpy.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D; A-Z are lower-cased. Words are compared by hash: two different words
share one with a probability of about 2 ** -64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, *range(9, 14)]] = False
_CASED_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_BYTE_VALUES = _CASED_VALUES[_LOWER]
_STEP = 0x9E3779B97F4A7C15
_AT_ONCE = 2**20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its values; null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(at) == 0 or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash, in order, and the offsets of each text's words; ``most`` cuts words as in ``word_spans``."""
    if len(data) == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    starts, lengths = word_spans(data, offsets, most)
    return span_hashes(data, lengths), np.searchsorted(starts, offsets).astype(np.int64)


def span_hashes(data: np.ndarray, lengths: np.ndarray, by_case: bool = False) -> np.ndarray:
    """The hashes of all words of ``data``, which have these lengths; ``by_case`` tells A-Z from a-z."""
    if len(lengths) == 0:
        return np.zeros(0, dtype=np.uint64)
    kept, ends = data[_IN_WORD[data]], np.cumsum(lengths)
    values = _CASED_VALUES if by_case else _BYTE_VALUES
    powers = np.full(int(lengths.max()), _STEP, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums, i = np.empty(len(lengths), np.uint64), 0
    while i < len(lengths):  # some words at a time, as each byte takes several numbers of eight
        at = int(ends[i] - lengths[i])
        j = max(i + 1, int(np.searchsorted(ends, at + _AT_ONCE, side="right")))
        begins = ends[i:j] - lengths[i:j] - at
        place = np.arange(int(ends[j - 1]) - at) - np.repeat(begins, lengths[i:j])
        sums[i:j] = np.add.reduceat(values[kept[at : int(ends[j - 1])]] * powers[place], begins)
        i = j
    return mix(sums + lengths.astype(np.uint64))


def join_words(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, lengths: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text's ``kept`` words joined by one space; ``starts`` and ``lengths`` are those of all words."""
    text = np.searchsorted(offsets, starts[kept], side="right") - 1
    gap = np.append(text[1:] == text[:-1], False)[: len(text)]
    # Between two words of a text stands at least one byte that is in neither; the first one becomes the space.
    ends = starts[kept] + lengths[kept]
    marks = np.zeros(len(data) + 1, dtype=np.int8)
    marks[starts[kept]] += 1
    marks[ends] -= 1
    taken = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
    taken[ends[gap]] = True
    out = data.copy()
    out[ends[gap]] = 32
    at = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.bincount(text, lengths[kept] + gap, len(offsets) - 1)).astype(np.int64)])
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(at), pa.py_buffer(out[taken])).cast(pa.string())


def word_spans(data: np.ndarray, offsets: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and how many bytes it has.

    With ``most`` (at least 7), a word of more bytes is cut between characters
    into pieces of at most so many, and each piece counts as a word.
    """
    inside = _IN_WORD[data]
    first, last = inside.copy(), inside.copy()
    if len(data):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cut = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        first[cut], last[cut - 1] = inside[cut], inside[cut - 1]
    starts = np.flatnonzero(first)
    lengths = np.flatnonzero(last) + 1 - starts
    return (starts, lengths) if most is None else _cut(data, starts, lengths, most)


def _cut(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    # A border moves back by up to three bytes to the start of its character, which lengthens the piece after it.
    step = most - 3
    pieces = np.where(lengths > most, -(-lengths // step), 1)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begins, ends = np.repeat(starts, pieces) + nth * step, np.repeat(starts + lengths, pieces)
    for _ in range(3):
        begins -= (nth > 0) & (data[begins] & 0xC0 == 0x80)
    inner = np.flatnonzero(nth > 0)
    ends[inner - 1] = begins[inner]
    return begins, ends - begins


def slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most_bytes`` of text, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    i = 0
    while i < len(ends):
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + most_bytes, side="right")))
        yield batch.slice(i, j - i)
        i = j
