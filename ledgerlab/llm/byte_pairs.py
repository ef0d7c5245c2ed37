"""Byte-level BPE encoding and decoding of whole texts, with long texts cut into overlapping chunks.

A text is first split into pieces (words, numbers, white space), and each
piece is then merged into subwords on its own.  The split runs from left to
right without looking back, so two scans that once start a piece at the same
place agree from there on.  That allows a long text to be split by many tasks:

1. cut it into chunks, each reaching a little into the next one;
2. split every chunk, although all but the first may start inside a piece;
3. let each chunk take over at the first piece start that it shares with its
   predecessor inside the overlap;
4. encode the pieces between these places and join the ids in order.

A text in which two chunks never meet (one word longer than the overlap) is
split in one go.  Shorter texts are one chunk and stay where they are.  Ids are stored packed, as little-endian unsigned 32-bit
integers, the form that trainers read.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlab.llm.subwords import SPLIT
from ledgerlab.llm.tables import store

# Characters of a chunk: some hundredths of a second of work.  Smaller ones cost more to move than they save.
CHUNK = 65536
OVERLAP = 256  # characters that a chunk reaches into the next one
# A piece that ends closer than this to a chunk's end might go on behind it: the longest suffix is "'re".
UNSURE = 3
# Pieces whose ids a task remembers, and the longest of them.
REMEMBERED, REMEMBERED_LENGTH = 100_000, 40
# Results handed back at once; a whole batch of long texts would have to fit into memory a second time.
SLICE = 256

PACKED = "<u4"


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """A rank file's subwords and their ids."""
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}


class PieceIds(dict):
    """Packed ids by piece, computed when first asked for."""

    def __init__(self, ranks: bytes):
        import tiktoken

        super().__init__()
        self._bpe = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=parse_ranks(ranks), special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._bpe.encode_ordinary(piece), PACKED).tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


def _slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        for first in range(0, len(batch), SLICE):
            yield batch.iloc[first:first + SLICE]


def _encoder(ranks: bytes):
    """A column function: the packed ids of whole texts; null stays null."""
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import regex

        split, ids = regex.compile(SPLIT).findall, PieceIds(ranks).__getitem__
        for texts in _slices(batches):
            yield pd.Series([None if t is None else b"".join(map(ids, split(t))) for t in texts], dtype=object)

    return encode


def cut_texts(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Chunks ``key, place, last, text`` of the ``text`` of each ``key``; none is shorter than ``chunk``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                last = max(len(text) // chunk - 1, 0)
                parts = [text[i * chunk:(i + 1) * chunk + overlap if i < last else None] for i in range(last + 1)]
                for a in range(0, last + 1, 1000):
                    rows = range(a, min(a + 1000, last + 1))
                    yield pa.RecordBatch.from_pydict({
                        "key": [key] * len(rows), "place": pa.array(rows, pa.int32()),
                        "last": pa.array([i == last for i in rows]), "text": parts[a:a + 1000]})

    return texts.select("key", "text").mapInArrow(cut, "key string, place int, last boolean, text string")


def _piece_starts(chunk: int):
    """A column function: where the pieces of a chunk start, counted in the whole text."""
    @F.pandas_udf("array<long>")
    def starts(texts: pd.Series, places: pd.Series) -> pd.Series:
        import regex

        split = regex.compile(SPLIT).findall
        return pd.Series([np.cumsum([place * chunk, *map(len, split(text)[:-1])]) for text, place in zip(texts, places)])

    return starts


def _segment_encoder(ranks: bytes):
    """A column function: packed ids of a chunk's pieces that start from ``first`` to before ``end``."""
    @F.pandas_udf("binary")
    def encode(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        ids = PieceIds(ranks).__getitem__
        for columns in batches:
            out = []
            for text, starts, first, end in zip(*columns):
                inside = starts[(starts >= first) & (starts < end)] - starts[0]
                stop = min(end - starts[0], len(text))
                out.append(b"".join(ids(text[a:b]) for a, b in zip(inside, [*inside[1:], stop])))
            yield pd.Series(out, dtype=object)

    return encode


def stitched_ids(texts: DataFrame, ranks: bytes, chunk: int, overlap: int) -> DataFrame:
    """``key, ids`` of each distinct text of ``key, text``."""
    parts = cut_texts(texts, chunk, overlap).distinct()
    parts = store(parts.withColumn("starts", _piece_starts(chunk)("text", "place")), "text-chunks")
    behind = (F.col("place") + 1) * chunk
    shared = parts.select(
        "key", "place", "last",
        F.filter("starts", lambda p: p <= F.col("place") * chunk + overlap).alias("head"),
        F.filter("starts", lambda p: p.between(behind, behind + overlap - UNSURE)).alias("tail"))
    before = shared.select("key", (F.col("place") + 1).alias("place"), F.col("tail").alias("_tail"))
    begins = shared.join(before, ["key", "place"], "left").select(
        "key", "place", F.when(F.col("place") == 0, F.lit(0).cast("long"))
        .otherwise(F.array_min(F.array_intersect("head", "_tail"))).alias("first"))
    ends = begins.select("key", (F.col("place") - 1).alias("place"), F.col("first").alias("end"))
    spans = store(begins.join(ends, ["key", "place"], "left"), "text-spans")
    torn = spans.where(F.col("first").isNull()).select("key").distinct()
    whole = parts.join(spans, ["key", "place"]).join(torn, "key", "left_anti").withColumn(
        "end", F.when(F.col("last"), F.lit(2**62)).otherwise(F.col("end")))
    encoded = whole.select("key", "place", _segment_encoder(ranks)("text", "starts", "first", "end").alias("ids"))
    joined = encoded.groupBy("key").agg(F.expr("listagg(ids, X'') WITHIN GROUP (ORDER BY place)").alias("ids"))
    at_once = texts.join(torn, "key", "left_semi").distinct().select("key", _encoder(ranks)("text").alias("ids"))
    return joined.unionByName(at_once)


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids", chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with the packed subword ids of ``text`` in column ``ids`` (replaced if there is one).

    ``ranks`` is a rank file's content.  A null text counts as empty and has no
    ids.  Control strings are ordinary text.  Equal long texts are encoded
    once; rows and other columns stay as they are.
    """
    content, encode = F.coalesce(F.col(text), F.lit("")), _encoder(ranks)
    is_long = F.length(content) > chunk
    short = docs.where(~is_long).withColumn(ids, encode(content))
    key = F.sha2(content.cast("binary"), 256)
    long = docs.where(is_long)
    found = store(stitched_ids(long.select(key.alias("key"), content.alias("text")), ranks, chunk, overlap), "text-ids")
    found = found.select(F.col("key").alias("_text_key"), F.col("ids").alias("_text_ids"))
    joined = long.join(found, key == F.col("_text_key"), "left").withColumn(ids, F.col("_text_ids"))
    return short.unionByName(joined.select(*short.columns))


def decoded(ids: str | Column, ranks: bytes) -> Column:
    """The bytes that packed ids stand for; they are UTF-8 if the ids are those of a whole text."""
    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        piece = {rank: content for content, rank in parse_ranks(ranks).items()}.__getitem__
        for packed in _slices(batches):
            yield pd.Series([None if p is None else b"".join(map(piece, np.frombuffer(p, PACKED).tolist()))
                             for p in packed], dtype=object)

    return decode(ids)
