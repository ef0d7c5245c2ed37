"""Column functions over a row's array of class scores (logits).

All are built from Spark's array functions, so they run in the JVM next to the
scan without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def argmax_first(logits) -> Column:
    """0-based index of the largest logit; the smallest index wins a tie."""
    a = _col(logits)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def has_tie(logits) -> Column:
    """True when two or more positions hold the largest logit."""
    a = _col(logits)
    m = F.array_max(a)
    return F.size(F.filter(a, lambda x: x == m)) >= 2


def softmax_denominator(logits) -> Column:
    """Sum of exp(l_i - max): shifting by the maximum keeps exp from overflowing."""
    a = _col(logits)
    m = F.array_max(a)
    return F.aggregate(F.transform(a, lambda x: F.exp(x - m)), F.lit(0.0), lambda acc, x: acc + x)


def softmax(logits) -> Column:
    """Class probabilities in the order of the logits; they sum to 1."""
    a = _col(logits)
    m = F.array_max(a)
    total = softmax_denominator(a)
    return F.transform(a, lambda x: F.exp(x - m) / total)


def top_probability(logits) -> Column:
    """Softmax probability of the best class: exp(0) over the shifted sum."""
    return F.lit(1.0) / softmax_denominator(logits)


def log_probability(logits, index) -> Column:
    """Natural log of the softmax probability of the 0-based class ``index``."""
    a = _col(logits)
    picked = F.element_at(a, _col(index) + 1)
    return picked - F.array_max(a) - F.log(softmax_denominator(a))


def second_probability(logits) -> Column:
    """Second largest softmax probability (equal to the largest on a tie); 0 for one class."""
    ranked = F.sort_array(softmax(logits), asc=False)
    return F.coalesce(F.try_element_at(ranked, F.lit(2)), F.lit(0.0))


def decode_label(labels, index) -> Column:
    """Label at 0-based ``index`` of the run's label list."""
    return F.element_at(_col(labels), _col(index) + 1)


def encode_label(labels, label) -> Column:
    """0-based position of ``label`` in the list (exact match), NULL when absent."""
    pos = F.array_position(_col(labels), _col(label))
    return F.when(pos > 0, (pos - 1).cast("int"))


def suggested_label(classification="classification") -> Column:
    """The label field of a ``struct<label, score>`` classification."""
    return _col(classification).getField("label")
