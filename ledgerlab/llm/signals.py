"""Counts of a text's words, lines and characters, the raw material of quality rules and scores."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
MARKS = string.punctuation.encode()
UPPER, LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines",
         "n_upper", "n_lower", "n_digits", "n_exclamations", "n_stops", "n_bars", "n_marks")


def repeated_words(ids: np.ndarray) -> int:
    """Words covered by three-word windows that occur at least twice in the sequence."""
    if len(ids) < 4:
        return 0
    width = int(ids.max()) + 1
    pairs = np.unique(ids[:-1] * width + ids[1:], return_inverse=True)[1]
    _, place, count = np.unique(pairs[:-1] * width + ids[2:], return_inverse=True, return_counts=True)
    again = count[place] > 1
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift:len(ids) - 2 + shift] |= again
    return int(covered.sum())


def count_signals(text: bytes) -> tuple[int, ...]:
    """The values of ``NAMES`` for one UTF-8 text; words are runs without ASCII white space."""
    words = text.split()
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]

    def of(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    inside = sum(map(len, words)) - of(bytes(range(0x80, 0xC0)))  # continuation bytes are no characters
    return (len(words), inside, of(SYMBOLS), len(lines) - len(set(lines)), repeated_words(ids), len(numbers),
            len(lines), of(UPPER), of(LOWER), of(b"0123456789"), text.count(b"!"), of(b".?:;"), text.count(b"|"), of(MARKS))


def text_signals(text: Column) -> Column:
    """A struct of the counts in ``NAMES``; a null text counts as empty."""
    @F.pandas_udf(", ".join(f"{name} long" for name in NAMES))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_signals(t) for t in texts], columns=list(NAMES), dtype="int64")

    return count(F.coalesce(text, F.lit("")).cast("binary"))
