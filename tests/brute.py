"""Plain-Python versions of the text rules, used as brute-force references in tests."""

from __future__ import annotations

import unicodedata

import duckdb


def is_punctuation(ch: str) -> bool:
    cp = ord(ch)
    if 33 <= cp <= 47 or 58 <= cp <= 64 or 91 <= cp <= 96 or 123 <= cp <= 126:
        return True
    return unicodedata.category(ch).startswith("P")


def _is_control(ch: str) -> bool:
    if ch in "\t\n\r":
        return False
    return unicodedata.category(ch).startswith("C")


def _is_space(ch: str) -> bool:
    return ch in " \t\n\r" or unicodedata.category(ch) == "Zs"


def words(text: str | None) -> list[str]:
    """Uncased, accent-free words split at white space and around punctuation."""
    kept = []
    for ch in text or "":
        if ord(ch) == 0 or ord(ch) == 0xFFFD or _is_control(ch):
            continue
        kept.append(" " if _is_space(ch) else ch)
    lowered = "".join(kept).lower()
    stripped = "".join(c for c in unicodedata.normalize("NFD", lowered) if unicodedata.category(c) != "Mn")
    out = []
    for token in stripped.split():
        current = []
        for ch in token:
            if is_punctuation(ch):
                if current:
                    out.append("".join(current))
                    current = []
                out.append(ch)
            else:
                current.append(ch)
        if current:
            out.append("".join(current))
    return out


def word_pieces(word: str, vocab: set[str]) -> list[str]:
    """Greedy longest-match pieces of one word, or ['[UNK]']."""
    if len(word) > 100:
        return ["[UNK]"]
    pieces, start = [], 0
    while start < len(word):
        end, found = len(word), None
        while start < end:
            candidate = ("##" if start else "") + word[start:end]
            if candidate in vocab:
                found = candidate
                break
            end -= 1
        if found is None:
            return ["[UNK]"]
        pieces.append(found)
        start = end
    return pieces


def pieces(text: str | None, vocab: set[str]) -> list[str]:
    return [p for w in words(text) for p in word_pieces(w, vocab)]


def normalize(text: str | None) -> str | None:
    if text is None:
        return None
    lowered = unicodedata.normalize("NFD", text.lower())
    return " ".join("".join(c for c in lowered if unicodedata.category(c) != "Mn").split())


def read(data_dir: str, sql: str):
    """Run SQL over the stored tables with DuckDB and return a pandas frame."""
    con = duckdb.connect()
    for t in ("ledger_lines", "label_decisions", "model_runs", "scorer_outputs", "wordpiece_vocab"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


CURRENT_SQL = """
SELECT * FROM ledger_lines
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY load_id DESC) = 1
"""


def vocabulary(data_dir: str) -> tuple[list[str], set[str]]:
    frame = read(data_dir, "SELECT piece FROM wordpiece_vocab ORDER BY piece_id")
    ordered = list(frame["piece"])
    return ordered, set(ordered)
