"""Normalized description text.

Spark SQL has no Unicode decomposition, so the normalization runs as a
vectorized pandas UDF (Arrow batches); ASCII text, the common case, takes a
fast path that skips decomposition.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_description(text: str | None) -> str | None:
    """Lower-case, decompose (NFD), drop combining marks, collapse white space.

    NULL stays NULL; empty or all-space text becomes ''.  Applying it twice
    changes nothing, and composed and decomposed spellings agree.
    """
    if text is None:
        return None
    lowered = text.lower()
    if lowered.isascii():
        return " ".join(lowered.split())
    decomposed = unicodedata.normalize("NFD", lowered)
    kept = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")
    return " ".join(kept.split())


def _normalize_series(texts: pd.Series) -> pd.Series:
    return texts.map(normalize_description, na_action="ignore")


# Marked non-deterministic only so that Catalyst does not copy the call into
# pushed-down filters, which would run the Python code once per copy.
_normalize_batch = F.pandas_udf(_normalize_series, T.StringType()).asNondeterministic()


def normalized_text(col="description") -> Column:
    """Column of :func:`normalize_description` applied to ``col``."""
    c = F.col(col) if isinstance(col, str) else col
    return _normalize_batch(c)
