"""Token sequences written to binary shards in the order in which training reads them.

A keyed permutation gives every sequence a slot.  Slots have a fixed size and
follow one another in shards of a fixed number of slots, so a reader finds slot
n by arithmetic, reads forward only, and resumes at any slot.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import TokenIds, vocabulary_path
from quarry.llm.words import mix
from quarry.session import fresh_folder

ROUNDS = 6


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Give each number below ``size`` another one below ``size``, all different.

    A Feistel network permutes the numbers of an even count of bits; results
    beyond ``size`` go through it again until they fall inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([key], np.uint64)))
    out, open_ = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(open_):
        left, right = out[open_] >> np.uint64(half), out[open_] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[open_] = left << np.uint64(half) | right
        open_ = open_[out[open_] >= size]
    return out.astype(np.int64)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, which may be a plain path, and the path in it."""
    return fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")


def _slot(size: int, key: int) -> Column:
    @F.arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(), size, key))

    return slot


_SEQUENCE = pa.schema(
    [
        ("part", pa.int64()),
        ("place", pa.int64()),
        ("payload", pa.binary()),
        ("n_tokens", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("documents", pa.list_(pa.struct([("id", pa.int64()), ("start", pa.int64())]))),
    ]
)
_SEQUENCE_DDL = (
    "part long, place long, payload binary, n_tokens long, ids_crc32 long, documents array<struct<id:long,start:long>>"
)


class _Stream:
    """Ids of one task's texts on their way into sequences."""

    def __init__(self, length: int, kind: str):
        self.length, self.kind, self.part = length, kind, TaskContext.get().partitionId()
        self.squeeze = zstandard.ZstdCompressor(level=2)
        self.waiting = bytearray()
        self.texts: list[tuple[int | None, int, int]] = []
        self.begun = self.place = 0

    def add(self, key: int | None, ids: bytes) -> None:
        start = self.begun + len(self.waiting) // 4
        self.texts.append((key, start, start + len(ids) // 4))
        self.waiting += ids

    def sequences(self, final: bool = False) -> pa.RecordBatch:
        """All full sequences, and at the end of the task the rest."""
        rows, text = [], 0
        whole = len(self.waiting) // (4 * self.length) * self.length
        total = len(self.waiting) // 4 if final else whole
        ids = np.frombuffer(bytes(self.waiting[: 4 * total]), "<u4").astype(self.kind)
        for at in range(0, total, self.length):
            part = ids[at : at + self.length]
            first, last = self.begun + at, self.begun + at + len(part)
            inside = []
            while text < len(self.texts) and self.texts[text][1] < last:
                key, start, end = self.texts[text]
                inside.append({"id": key, "start": max(0, start - first)})
                if end > last:  # it runs on into the next sequence
                    break
                text += 1
            data = part.tobytes()
            rows.append((self.part, self.place, self.squeeze.compress(data), len(part), zlib.crc32(data), inside))
            self.place += 1
        del self.waiting[: 4 * total], self.texts[:text]
        self.begun += total
        columns = zip(*rows, strict=True) if rows else [[]] * len(_SEQUENCE)
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, _SEQUENCE, strict=True)], schema=_SEQUENCE)


def _cut_sequences(path: str, length: int, end_id: int, kind: str):
    """Join the ids of a task's texts and cut them into sequences; only the task's last one may be short."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, stream = TokenIds(path), _Stream(length, kind)
        end = int(end_id).to_bytes(4, "little")
        for batch in batches:
            keys = batch.column("_id").to_pylist()
            for key, ids in zip(keys, encoder.encode(batch.column("_text")), strict=True):
                stream.add(key, ids + end)
                if len(stream.waiting) > 256 * length:
                    yield stream.sequences()
        yield stream.sequences(final=True)

    return cut


def _write_shards(folder: str, length: int, kind: str, pad_id: int):
    """Write each shard of a task front to back; a repeated task replaces its files by equal ones."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        squeeze, padding = zstandard.ZstdDecompressor(), np.full(length, pad_id, kind).tobytes()
        shard = out = None
        attempt = uuid.uuid4().hex

        def finish() -> None:
            if out is not None:
                out.close()
                store.move(f"{base}/.{attempt}-{shard}", f"{base}/{shard_name(shard)}")

        for batch in batches:
            for number, data in zip(batch.column("shard").to_pylist(), batch.column("payload"), strict=True):
                if number != shard:
                    finish()
                    shard, out = number, store.open_output_stream(f"{base}/.{attempt}-{number}")
                ids = squeeze.decompress(data.as_py())
                out.write(ids + padding[len(ids) :])
            yield batch.drop_columns(["payload"])
        finish()

    return write


def shard_name(number: int) -> str:
    return f"shard-{number:08d}.bin"


def write_training_order(
    docs: DataFrame,
    folder: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    length: int = 2048,
    per_shard: int = 4096,
    order_key: int = 1,
    end_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all texts as token ids in a keyed random order and return where everything lies.

    The ids of every text and an end token follow one another and are cut into
    sequences of ``length``; a short last sequence of a task is padded with end
    tokens.  One row per sequence: ``slot``, ``shard``, ``byte_offset`` in that
    shard, ``n_tokens``, ``ids_crc32`` and ``documents``, the texts inside with
    the place where each starts.  Ids take two bytes if the vocabulary allows,
    else four, little-endian.  The folder, below the shared checkpoint folder
    by default, also gets ``layout.json``.  Keys are integers; null and empty
    texts are one end token; an empty table writes no shards.
    """
    spark = docs.sparkSession
    path = vocabulary_path(tokenizer_path)
    kind = "<u2" if max(TokenIds(path).merger.size, end_id + 1) <= 1 << 16 else "<u4"
    stored = fresh_folder(spark, "sequences")
    rows = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"))
    rows.mapInArrow(_cut_sequences(path, length, end_id, kind), _SEQUENCE_DDL).write.parquet(stored)
    sequences = spark.read.parquet(stored)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sequences.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.select("part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")).checkpoint()
    total = parts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    folder = folder or fresh_folder(spark, "training-order")
    store, base = _store(folder)
    store.create_dir(base, recursive=True)
    layout = {"sequences": total, "length": length, "per_shard": per_shard, "dtype": kind, "order_key": order_key}
    with store.open_output_stream(f"{base}/layout.json") as out:
        out.write(json.dumps(layout).encode())

    # One row for each task that cut sequences.
    numbered = sequences.join(F.broadcast(parts), "part").withColumn("slot", _slot(total, order_key)(F.col("first") + F.col("place")))
    slots = numbered.select(
        "slot",
        F.floor(F.col("slot") / per_shard).alias("shard"),
        (F.col("slot") % per_shard * (length * np.dtype(kind).itemsize)).cast("long").alias("byte_offset"),
        "n_tokens",
        "ids_crc32",
        "documents",
        "payload",
    )
    ordered = slots.repartitionByRange("shard").sortWithinPartitions("slot")
    written = ordered.mapInArrow(_write_shards(folder, length, kind, end_id), slots.drop("payload").schema)
    return written.checkpoint()


def read_slots(folder: str, first: int, count: int) -> np.ndarray:
    """``count`` sequences from slot ``first`` on, as rows; fewer at the end of the order."""
    store, base = _store(folder)
    with store.open_input_stream(f"{base}/layout.json") as file:
        layout = json.loads(file.read())
    length, per_shard, kind = layout["length"], layout["per_shard"], np.dtype(layout["dtype"])
    last, stride = min(first + count, layout["sequences"]), length * kind.itemsize
    found = [np.empty((0, length), kind)]
    while first < last:
        shard, at = divmod(first, per_shard)
        n = min(per_shard - at, last - first)
        with store.open_input_file(f"{base}/{shard_name(shard)}") as file:
            found.append(np.frombuffer(file.read_at(n * stride, at * stride), kind).reshape(n, length))
        first += n
    return np.concatenate(found)
