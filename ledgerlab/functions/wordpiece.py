"""Uncased WordPiece tokenization of description text.

Rules (those of the classifiers' tokenizer): NULL text is ''; control
characters are dropped and white space unified; text is lower-cased, Unicode
decomposed and stripped of combining marks; it is split on white space and
every punctuation character (ASCII or Unicode category P*) becomes a word of its
own.  Each word of at most 100 characters is cut greedily into the longest
vocabulary piece matching at its start, then the longest ``##`` continuation
pieces; a word that cannot be covered, or is longer, becomes ``[UNK]``.

The vocabulary is a small, fixed table; it is size-checked, shipped once per
executor as a broadcast variable, and turned into a native (Rust) tokenizer once
per Python worker.  Tokenizing runs inside Arrow-batched pandas UDFs; counting,
padding and joining of the pieces stay in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlab.constants import CLS, PAD, SEP, UNK

# Longest word the tokenizer tries to cut into pieces.
MAX_WORD_CHARS = 100

TOKENS_TYPE = T.StructType([
    T.StructField("pieces", T.ArrayType(T.StringType())),
    T.StructField("ids", T.ArrayType(T.IntegerType())),
])


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in id order (piece ``i`` has id ``i``)."""

    pieces: tuple[str, ...]

    @property
    def size(self) -> int:
        return len(self.pieces)

    def id_of(self, piece: str) -> int:
        return self.pieces.index(piece)

    @property
    def pad_id(self) -> int:
        return self.id_of(PAD)

    @property
    def cls_id(self) -> int:
        return self.id_of(CLS)

    @property
    def sep_id(self) -> int:
        return self.id_of(SEP)

    @property
    def unk_id(self) -> int:
        return self.id_of(UNK)


def load_vocabulary(vocab: DataFrame) -> Vocabulary:
    """Collect a ``(piece_id, piece)`` table after checking its ids; every tokenizing task holds it."""
    fetched = vocab.select("piece_id", "piece").collect()
    rows = sorted((r.piece_id, r.piece) for r in fetched)
    if [i for i, _ in rows] != list(range(len(rows))):
        raise ValueError("vocabulary ids must run 0..n-1 without gaps")
    pieces = tuple(p for _, p in rows)
    if len(set(pieces)) != len(pieces):
        raise ValueError("vocabulary pieces must be distinct")
    for special in (PAD, UNK, CLS, SEP):
        if special not in pieces:
            raise ValueError(f"vocabulary lacks {special}")
    return Vocabulary(pieces)


_NATIVE: dict[int, object] = {}


def build_tokenizer(pieces: tuple[str, ...]):
    """Native tokenizer for ``pieces``, built once per process."""
    key = hash(pieces)
    tok = _NATIVE.get(key)
    if tok is None:
        from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

        model = models.WordPiece(vocab={p: i for i, p in enumerate(pieces)}, unk_token=UNK,
                                 max_input_chars_per_word=MAX_WORD_CHARS)
        tok = Tokenizer(model)
        tok.normalizer = normalizers.BertNormalizer(
            clean_text=True, handle_chinese_chars=False, strip_accents=True, lowercase=True)
        tok.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
        _NATIVE[key] = tok
    return tok


def id_lists(ids: list[list[int]]) -> pa.ListArray:
    """Lists of ids as one Arrow array."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()),
                                    pa.array(np.fromiter(chain.from_iterable(ids), np.int32)))


def piece_ids(tok, texts: pa.Array) -> pa.ListArray:
    """Ids of the pieces of each text; NULL is ''.

    No rule looks across a space, so each distinct word between spaces is
    tokenized once for all texts.
    """
    words = pc.split_pattern(pc.fill_null(texts, ""), " ")
    distinct = words.flatten().dictionary_encode()
    found = tok.encode_batch(distinct.dictionary.to_pylist(), add_special_tokens=False)
    by_word = id_lists([e.ids for e in found]).take(distinct.indices)
    return pa.ListArray.from_arrays(by_word.offsets.take(words.offsets), by_word.flatten())


class WordPiece:
    """Column functions bound to one vocabulary."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        shipped = spark.sparkContext.broadcast(vocabulary.pieces)

        @F.arrow_udf(TOKENS_TYPE)
        def _tokens(texts: pa.Array) -> pa.Array:
            ids = piece_ids(build_tokenizer(shipped.value), texts)
            pieces = pa.array(shipped.value, pa.string()).take(ids.values)
            return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ids.offsets, pieces), ids], ["pieces", "ids"])

        @F.arrow_udf(T.ArrayType(T.IntegerType()))
        def _ids(texts: pa.Array) -> pa.Array:
            return piece_ids(build_tokenizer(shipped.value), texts)

        @F.pandas_udf(T.ArrayType(T.StringType()))
        def _words(texts: pd.Series) -> pd.Series:
            tok = build_tokenizer(shipped.value)
            out = []
            for t in texts:
                norm = tok.normalizer.normalize_str(t if isinstance(t, str) else "")
                out.append([w for w, _ in tok.pre_tokenizer.pre_tokenize_str(norm)])
            return pd.Series(out)

        @F.pandas_udf(T.IntegerType())
        def _word_pieces(words: pd.Series) -> pd.Series:
            tok = build_tokenizer(shipped.value)
            out = []
            for w in words:
                found = [t.value for t in tok.model.tokenize(w)]
                out.append(0 if found == [UNK] else len(found))
            return pd.Series(out, dtype="int32")

        # Non-deterministic only to keep Catalyst from copying the calls into
        # pushed-down filters, which would tokenize the same text twice.
        self._tokens_udf = _tokens.asNondeterministic()
        self._ids_udf = _ids.asNondeterministic()
        self._words_udf = _words.asNondeterministic()
        self._word_pieces_udf = _word_pieces.asNondeterministic()

    def tokens(self, text="description") -> Column:
        """``struct<pieces array<string>, ids array<int>>`` without markers or truncation."""
        c = F.col(text) if isinstance(text, str) else text
        return self._tokens_udf(c)

    def ids(self, text="description") -> Column:
        """The ids of :meth:`tokens` alone, for callers that need no pieces."""
        c = F.col(text) if isinstance(text, str) else text
        return self._ids_udf(c)

    def words(self, text="description") -> Column:
        """Normalized words of the text, before they are cut into pieces."""
        c = F.col(text) if isinstance(text, str) else text
        return self._words_udf(c)

    def word_piece_count(self, word) -> Column:
        """Pieces a single word is cut into; 0 when it becomes ``[UNK]``."""
        c = F.col(word) if isinstance(word, str) else word
        return self._word_pieces_udf(c)

    def model_ids(self, ids, max_length: int) -> Column:
        """``[CLS]`` + the first ``max_length - 2`` ids + ``[SEP]``, unpadded."""
        if max_length < 2:
            raise ValueError("max_length must leave room for the two markers")
        c = F.col(ids) if isinstance(ids, str) else ids
        body = F.slice(c, 1, max_length - 2)
        return F.concat(F.array(F.lit(self.vocabulary.cls_id)), body,
                        F.array(F.lit(self.vocabulary.sep_id)))


def pad_to(ids, width, pad_id: int = 0) -> Column:
    """Right-pad an id array with ``pad_id`` up to ``width`` elements."""
    c = F.col(ids) if isinstance(ids, str) else ids
    w = F.col(width) if isinstance(width, str) else width
    return F.concat(c, F.array_repeat(F.lit(pad_id), w - F.size(c)))


def attention_mask(ids, width) -> Column:
    """1 for each real id, 0 for each padding position up to ``width``."""
    c = F.col(ids) if isinstance(ids, str) else ids
    w = F.col(width) if isinstance(width, str) else width
    return F.concat(F.array_repeat(F.lit(1), F.size(c)), F.array_repeat(F.lit(0), w - F.size(c)))
