"""Subword ids of texts from a byte-level BPE rank file."""

from __future__ import annotations

import base64
import os
from array import array

import numpy as np

# How a text is cut before byte pairs are merged: the pattern the rank files were made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file's content, from ``folder`` or the one that TOKENIZER_DIR names; read on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class SubwordEncoder:
    """Encodes texts as 16-bit subword ids."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        self.end = len(table)  # a free id: ends a document
        if self.end > 0xFFFF:
            raise ValueError("ids do not fit into 16 bits")
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self._opens = np.zeros(len(table), bool)
        self._opens[[rank for piece, rank in table.items() if piece[:1] == b" "]] = True

    def encode(self, text: str) -> np.ndarray:
        """The text's ids; text that looks like a control string is ordinary text."""
        return np.frombuffer(array("H", self._bpe.encode_ordinary(text)), np.uint16)

    def leading_ids(self, words: list[bytes]) -> np.ndarray:
        """The first subword id of each white-space free word."""
        ids = self.encode("".join(" " + w.decode("utf-8", "replace") for w in words))
        first = ids[self._opens[ids]]
        if len(first) != len(words):  # odd white space inside a word can open more subwords
            first = np.array([self.encode(" " + w.decode("utf-8", "replace"))[0] for w in words], np.uint16)
        return first
