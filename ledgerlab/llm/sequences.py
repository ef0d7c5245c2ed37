"""Training sequences as fixed-stride binary shards in a keyed random order.

Documents become subword ids, each closed by an end id, and are cut into
sequences of ``length`` ids.  A keyed Feistel permutation gives every sequence
its global slot in the training order.  Shard files hold consecutive slots, so
slot ``s`` lies at byte ``(s % slots_per_shard) * 2 * length`` of file
``s // slots_per_shard``: a reader goes through the files in order and resumes
anywhere from the slot number alone.

The encoded sequences are stored once before they are ordered: their number must
be known to permute them, and a lost executor then never encodes a text again.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlab.llm.subwords import SubwordEncoder
from ledgerlab.llm.tables import store

ROUNDS = 6


def permuted_slots(indices: np.ndarray, total: int, key: str) -> np.ndarray:
    """Keyed permutation of ``range(total)``, applied to ``indices``.

    A Feistel network permutes the next power of four; results outside the
    range walk on until they fall inside (under four steps on average).
    """
    half = np.uint64(max(1, -(-(max(total, 2) - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [np.uint64(int.from_bytes(hashlib.sha256(f"{key}|{r}".encode()).digest()[:8], "big"))
            for r in range(ROUNDS)]

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        return (left << half) | right

    slots = once(np.asarray(indices, np.uint64))
    while (outside := slots >= total).any():
        slots[outside] = once(slots[outside])
    return slots.astype(np.int64)


def packed(batches: Iterator[pa.RecordBatch], encoder: SubwordEncoder,
           length: int) -> Iterator[tuple[bytes, list[int | None]]]:
    """Sequences of ``length`` ids with the keys of the documents in them; the last one is filled with end ids."""
    end, stride = np.array([encoder.end], "<u2").tobytes(), 2 * length
    buffer, inside = bytearray(), []
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            buffer += encoder.encode(text.as_py() or "").tobytes() + end
            inside.append(key)
            at = 0
            while len(buffer) - at >= stride:
                yield bytes(buffer[at:at + stride]), inside
                at += stride
                inside = [key] if len(buffer) > at else []
            del buffer[:at]
    if buffer:
        yield bytes(buffer) + end * ((stride - len(buffer)) // 2), inside


def write_file(folder: str, name: str, chunks: list[bytes]) -> None:
    """Write one file so that it appears complete or not at all; equal attempts may repeat it."""
    from pyarrow import fs

    if folder.startswith("file:"):
        folder = "file://" + folder.removeprefix("file:").replace("//", "/", 1).replace("//", "/")
    elif "://" not in folder:
        folder = "file://" + folder
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/.{name}.{TaskContext.get().taskAttemptId()}"
    with store.open_output_stream(part) as out:
        for chunk in chunks:
            out.write(chunk)
    store.move(part, f"{path}/{name}")


def write_sequences(docs: DataFrame, folder: str, ranks: bytes, order_key: str, length: int = 2048,
                    slots_per_shard: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the shards below ``folder`` and return their index, one row per sequence.

    Columns: ``slot, shard, file, offset, crc32, doc_ids``.  Null and empty
    texts are a lone end id.  An empty table writes nothing.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, first = TaskContext.get().partitionId(), [], 0
        for row in packed(batches, SubwordEncoder(ranks), length):
            rows.append(row)
            if len(rows) == 256:
                yield encoded(part, first, rows)
                first, rows = first + len(rows), []
        if rows:
            yield encoded(part, first, rows)

    def zstd(ids: bytes) -> bytes:
        """Sequences travel compressed, through the stored copy and the shuffle."""
        import zstandard

        return zstandard.compress(ids)

    def encoded(part: int, first: int, rows: list[tuple[bytes, list[int | None]]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([part] * len(rows), pa.int32()), pa.array(range(first, first + len(rows)), pa.int64()),
             pa.array([zstd(r[0]) for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))],
            names=["part", "number", "ids", "doc_ids"])

    sequences = store(docs.select(F.col(key).cast("long"), text).mapInArrow(
        encode, "part int, number long, ids binary, doc_ids array<long>"), "sequences")
    # One number per input partition: where its sequences start in the whole.
    sizes = sorted((r[0], r[1]) for r in sequences.groupBy("part").count().collect())
    total = sum(n for _, n in sizes)
    first = dict(zip((p for p, _ in sizes), np.cumsum([0, *(n for _, n in sizes)]).tolist()))

    @F.pandas_udf("long")
    def slot(part: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(permuted_slots(part.map(first).to_numpy() + number.to_numpy(), total, order_key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        shard, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                row["ids"] = zstandard.decompress(row["ids"])
                if rows and row["shard"] != shard:
                    yield finish(shard, rows)
                    rows = []
                shard = row["shard"]
                rows.append(row)
        if rows:
            yield finish(shard, rows)

    def finish(shard: int, rows: list[dict]) -> pa.RecordBatch:
        name = f"shard-{shard:07d}.bin"
        write_file(folder, name, [r["ids"] for r in rows])
        return pa.RecordBatch.from_arrays(
            [pa.array([r["slot"] for r in rows], pa.int64()), pa.array([shard] * len(rows), pa.int32()),
             pa.array([name] * len(rows)), pa.array([2 * length * i for i in range(len(rows))], pa.int64()),
             pa.array([zlib.crc32(r["ids"]) for r in rows], pa.int64()),
             pa.array([r["doc_ids"] for r in rows], pa.list_(pa.int64()))],
            names=["slot", "shard", "file", "offset", "crc32", "doc_ids"])

    placed = (sequences.select(slot("part", "number").alias("slot"), "ids", "doc_ids")
              .withColumn("shard", F.floor(F.col("slot") / slots_per_shard).cast("int")))
    shards = max(1, -(-total // slots_per_shard))
    ordered = placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("slot")
    return store(ordered.mapInArrow(
        write, "slot long, shard int, file string, offset long, crc32 long, doc_ids array<long>"), "sequence-index")


def read_sequences(folder: str, first_slot: int, count: int, length: int = 2048,
                   slots_per_shard: int = 4096) -> Iterator[np.ndarray]:
    """The sequences of ``count`` slots from ``first_slot`` on, read in order from a local or mounted folder."""
    stride = 2 * length
    for slot in range(first_slot, first_slot + count):
        with open(f"{folder}/shard-{slot // slots_per_shard:07d}.bin", "rb") as f:
            f.seek(slot % slots_per_shard * stride)
            yield np.frombuffer(f.read(stride), "<u2")
