"""Quality scores learned from preferences between documents (Bradley-Terry).

Every labelled pair of a better and a worse document says that the better one
should score higher.  The score is linear in the text's traits; its weights
minimise the logistic loss of the score differences over the pairs.  The
threshold is a quantile: as many labelled documents fall below it as are
labelled low.

Only the fit sees labels, and it reads at most ``max_labelled`` of them.
Scoring is a SQL expression over every document's traits.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlab.llm.tables import store

PAIRS = 200_000
STEPS = 30


def traits(s: Column) -> dict[str, Column]:
    """Length-independent traits of a text from its ``text_signals``; all 0 for an empty text."""
    words, characters = F.greatest(s["n_words"], F.lit(1)), F.greatest(s["word_chars"], F.lit(1))

    def share(n: Column, of: Column) -> Column:
        return F.least(n / of, F.lit(1.0))

    return {
        "symbols": share(s["n_symbols"], words), "bars": share(s["n_bars"], words),
        "exclamations": share(s["n_exclamations"], words), "capitals": share(s["n_upper"], characters),
        "plain_letters": share(s["n_lower"], characters), "digits": share(s["n_digits"], characters),
        "stops": share(s["n_stops"], words), "repeated_words": share(s["n_repeat_words"], words),
        "repeated_lines": share(s["n_dup_lines"], F.greatest(s["n_lines"], F.lit(1))),
        "word_length": F.least(s["word_chars"] / words, F.lit(20.0)) / 10,
        "length": F.log1p(s["n_words"].cast("double")) / 10,
    }


def fit_preferences(values: np.ndarray, better: np.ndarray, seed: int = 0) -> np.ndarray:
    """Weights from labelled trait rows; ``better`` is true for label 1.

    Newton steps on the logistic loss of ``PAIRS`` random (better, worse)
    pairs.  With one label only there is no preference: all weights are 0.
    """
    high, low = values[better], values[~better]
    weights = np.zeros(values.shape[1])
    if len(high) and len(low):
        rng = np.random.default_rng(seed)
        diff = high[rng.integers(len(high), size=PAIRS)] - low[rng.integers(len(low), size=PAIRS)]
        penalty = 1e-3 * np.eye(len(weights))
        for _ in range(STEPS):
            wrong = 1 / (1 + np.exp(np.clip(diff @ weights, -30, 30)))
            slope = diff.T @ wrong / PAIRS - penalty @ weights
            bend = (diff * (wrong * (1 - wrong))[:, None]).T @ diff / PAIRS + penalty
            weights = weights + np.linalg.solve(bend, slope)
    return weights


def rank_quality(docs: DataFrame, signals: str, labelled: DataFrame, label: str,
                 max_labelled: int = 100_000, key: str = "doc_id") -> DataFrame:
    """Add ``score`` (0 to 1; 0.5 at the threshold) to ``docs``.

    ``docs`` and ``labelled`` both carry the ``signals`` column of
    ``text_signals``; ``labelled`` also a ``key`` and a 0/1 ``label``.  If there are
    more than ``max_labelled`` such rows, the weights are fitted on those whose
    key has the smallest hash; the threshold always comes from all of them.
    """
    named = traits(F.col(signals))
    rows = store(labelled.where(F.col(label).isin(0, 1)).select(
        F.xxhash64(key).alias("_place"), F.col(label).cast("int").alias("_label"),
        F.array(*(c.cast("double") for c in named.values())).alias("_x")), "labelled_traits")
    sample = rows.orderBy("_place", "_label", "_x").limit(max_labelled).collect()
    weights = fit_preferences(np.array([r["_x"] for r in sample]).reshape(-1, len(named)),
                              np.array([r["_label"] == 1 for r in sample], bool))
    threshold = 0.0
    if sample:
        share = rows.agg(F.avg("_label")).first()[0]
        scores = sum((F.col("_x")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
        threshold = rows.agg(F.percentile_approx(scores, 1 - share, 1_000_000)).first()[0]
    total = sum((c * float(w) for c, w in zip(named.values(), weights)), F.lit(-threshold))
    return docs.withColumn("score", 1 / (1 + F.exp(-total)))
