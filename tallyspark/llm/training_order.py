"""Write token sequences in a random training order as shards of fixed-length records.

A keyed permutation gives every sequence its slot without sorting by random
numbers or keeping a table of them: a Feistel network shuffles a power of four
of numbers, and a number outside the range goes through it again until it
falls inside. A shard holds the next run of slots, so training reads its files
from front to back and can resume at any slot.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.corpus import read_corpus, stored
from tallyspark.llm.token_ids import token_ids
from tallyspark.llm.words import mix
from tallyspark.session import run_dir

END_ID = 2
ROUNDS = 6
#: Bytes of records that a task holds to deal them to their shards.
BUNDLE_BYTES = 48 * 2**20


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map 0, 1, ..., ``size`` - 1 onto themselves, in an order that ``key`` determines."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(key % 2**64) * np.uint64(ROUNDS))
    out = np.asarray(numbers).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _cut(tokenizer_file: str, record: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer_file)
        if encoder.tokenizer.get_vocab_size() > 2**16:
            raise ValueError("records hold ids of 16 bits")
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = []
                for doc, found in zip(part.column(0).to_pylist(), encoder.encode([t or "" for t in part.column(1).to_pylist()])):
                    ids = np.append(np.frombuffer(found, "<u4"), end_id).astype("<u2").tobytes()
                    rows += [(doc, i // 2, min(len(ids) - i, 2 * record) // 2, ids[i : i + 2 * record]) for i in range(0, len(ids), 2 * record)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                                 names=["doc_id", "start", "length", "ids"])

    return cut


def _by_shard(slots, shard_records: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows that go to one shard leave the task together and compressed, which takes less room than row by row."""
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > BUNDLE_BYTES:
                yield bundles(held)
                held, size = [], 0
        if held:
            yield bundles(held)

    def bundles(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        slot = slots(rows.column("row").to_numpy())
        order = np.argsort(slot)
        rows = rows.drop_columns(["row"]).add_column(0, "slot", pa.array(slot)).take(pa.array(order)).combine_chunks()
        shards, starts = np.unique(slot[order] // shard_records, return_index=True)
        packed = [_pack(rows.slice(a, b - a)) for a, b in zip(starts, [*starts[1:], len(slot)])]
        return pa.RecordBatch.from_arrays([pa.array(shards, pa.int64()), pa.array(packed, pa.binary())], names=["shard", "rows"])

    return deal


def _pack(rows: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
        stream.write_table(rows)
    return out.getvalue().to_pybytes()


def _write(path: str, record: int, shard_records: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task has one shard, which appears under its name once it is whole, also after a retry."""
        store, folder = fs.FileSystem.from_uri(path)
        found = [pa.ipc.open_stream(rows).read_all() for batch in batches for rows in batch.column("rows").to_pylist()]
        if not found:
            return
        rows = pa.concat_tables(found).sort_by("slot")
        slot = rows.column("slot").to_numpy()
        shard, part = int(slot[0]) // shard_records, f"{folder}/_{uuid.uuid4().hex}"
        with store.open_output_stream(part) as file:
            for batch in rows.select(["ids"]).to_batches(max_chunksize=4096):
                file.write(b"".join(ids.ljust(2 * record, b"\0") for ids in batch.column(0).to_pylist()))
        store.move(part, f"{folder}/{shard:06d}.bin")
        index = rows.select(["slot", "doc_id", "start", "length"])
        index = index.add_column(1, "shard", pa.array(slot // shard_records)).add_column(2, "offset", pa.array(slot % shard_records * 2 * record))
        yield from index.to_batches()

    return write


def write_training_order(docs: DataFrame, tokenizer_file: str, path: str, key: int = 1, record: int = 256,
                         shard_records: int = 65_536, end_id: int = END_ID) -> DataFrame:
    """Write all documents as records of ``record`` 16-bit ids in a random order, and return where each one went.

    ``path`` is a new folder that every executor can reach, as a path or URI
    that pyarrow's file systems read. Shard ``s`` is the file ``s.bin`` (six
    digits or more) with the slots from ``s * shard_records`` on; a short
    record is filled up with id 0. The result has ``slot``, ``shard``,
    ``offset`` (in bytes), ``doc_id``, ``start`` (the document's ids before
    the record) and ``length``. Null and empty texts give the end id alone;
    repeated rows are written each. A task holds one shard in memory.
    """
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder)
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _cut(tokenizer_file, record, end_id), "doc_id long, start long, length long, ids binary")
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces", level=6)
    # The number of rows of each task, one row for each, turns row ids into numbers without gaps.
    counts = {r[0]: r[1] for r in pieces.groupBy(F.shiftright("row", 33)).count().collect()}
    parts = np.array(sorted(counts), dtype=np.int64)
    before = np.cumsum([0, *(counts[p] for p in parts)])
    size = int(before[-1])

    def slots(rows: np.ndarray) -> np.ndarray:
        return permute(before[np.searchsorted(parts, rows >> 33)] + (rows & (2**33 - 1)), size, key)

    shards = max(1, -(-size // shard_records))
    return stored(pieces.mapInArrow(_by_shard(slots, shard_records), "shard long, rows binary")
                  .repartitionById(shards, F.col("shard").cast("int"))
                  .mapInArrow(_write(path, record, shard_records), "slot long, shard long, offset long, doc_id long, start long, length long"), "index")


def read_records(path: str, slot: int, record: int = 256, shard_records: int = 65_536) -> Iterator[np.ndarray]:
    """The records from ``slot`` on, in training order."""
    store, folder = fs.FileSystem.from_uri(path)
    shard, skip = divmod(slot, shard_records)
    while store.get_file_info(name := f"{folder}/{shard:06d}.bin").type == fs.FileType.File:
        with store.open_input_file(name) as file:
            file.seek(skip * 2 * record)
            while data := file.read(2 * record):
                yield np.frombuffer(data, "<u2")
        shard, skip = shard + 1, 0


def shuffled_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole corpus as shuffled training shards in the cluster's shared folder; where each record went."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return write_training_order(read_corpus(spark, sf_dir, "documents"), file, run_dir(spark, "training-order"))
