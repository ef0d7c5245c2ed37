"""Temperatures that make a model's probabilities match how often it is right.

Logits are divided by one temperature per group of rows (a model run).  The
best one minimises the mean log loss on held-out rows.  In ``b = 1 / t`` that
loss is convex, so Newton steps find its minimum, halving the interval where a
step would leave it.  Each step is one aggregation with a row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWEST, HIGHEST = 0.05, 20.0


def _slopes(rows: DataFrame, group: str, at: dict[int, float]) -> dict[int, tuple[float, float]]:
    """First and second derivative of each group's summed loss at its ``b``."""
    b = F.create_map(*(F.lit(x) for pair in at.items() for x in pair))[F.col(group)]
    gaps = F.transform("logits", lambda x: x - F.array_max("logits"))
    start = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("x"), F.lit(0.0).alias("xx"))

    def add(total: Column, gap: Column) -> Column:
        weight = F.exp(F.col("b") * gap)
        return F.struct((total["n"] + weight).alias("n"), (total["x"] + weight * gap).alias("x"),
                        (total["xx"] + weight * gap * gap).alias("xx"))

    sums = rows.where(F.col(group).isin(list(at))).select(group, b.alias("b"), gaps.alias("gaps"), "true_class").select(
        group, F.get("gaps", F.col("true_class")).alias("own"), F.aggregate("gaps", start, add).alias("s"))
    mean = F.col("s.x") / F.col("s.n")
    found = sums.groupBy(group).agg(F.sum(mean - F.col("own")), F.sum(F.col("s.xx") / F.col("s.n") - mean * mean))
    return {r[0]: (r[1], r[2]) for r in found.collect()}


def fit_temperatures(rows: DataFrame, group: str = "run_id") -> dict[int, float]:
    """The best temperature, from 0.05 to 20, of each group of rows with ``logits`` and ``true_class``.

    ``rows`` is read many times and should be stored; it has few groups.  A
    group whose loss is the same at every temperature gets 1.
    """
    groups = [r[0] for r in rows.select(group).distinct().collect()]
    if not groups:
        return {}
    low, high = 1 / HIGHEST, 1 / LOWEST
    at_low, at_high = (_slopes(rows, group, dict.fromkeys(groups, b)) for b in (low, high))
    found, spans = {}, {}
    for g in groups:
        if at_low[g][0] == at_high[g][0] == 0:
            found[g] = 1.0
        elif at_high[g][0] <= 0:
            found[g] = LOWEST
        elif at_low[g][0] >= 0:
            found[g] = HIGHEST
        else:
            spans[g] = (low, high, 1.0)
    while spans:
        slopes = _slopes(rows, group, {g: b for g, (_, _, b) in spans.items()})
        for g, (first, last, b) in list(spans.items()):
            slope, bend = slopes[g]
            first, last = (first, b) if slope > 0 else (b, last)
            step = b - slope / bend if bend > 0 else first
            if not first < step < last:
                step = (first + last) / 2
            if slope == 0 or abs(step - b) <= 1e-12 * b or last - first <= 1e-12 * b:
                found[g] = 1 / step if slope else 1 / b
                del spans[g]
            else:
                spans[g] = (first, last, step)
    return found
