"""Document quality by weak supervision.

Each rule looks at one trait of a text and votes good, bad or abstains.  The
rules disagree and none is right everywhere, so expectation-maximisation over
the votes of all documents estimates how often each rule votes which way on
good and on bad documents.  A document is judged by the posterior probability
that it is good, not by having to pass every rule.

The votes of any number of documents come down to counts of vote patterns, at
most 3 to the power of the number of rules.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlab.llm.signals import text_signals

GOOD, ABSTAIN, BAD = 0, 1, 2
ITERATIONS = 100
# What rules are expected to do before any vote is seen: the chances of good, abstain and bad votes on good
# and on bad documents.  The belief weighs as much as PRIOR_SHARE of the documents.
VOTES_ON_GOOD, VOTES_ON_BAD, PRIOR_SHARE = (0.5, 0.49, 0.01), (0.2, 0.5, 0.3), 0.1


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``top / per`` is at or above ``bad``, good at or below ``good``, and abstains between.

    A negative ``good`` makes a rule that only ever finds faults.
    """

    name: str
    top: str
    per: str
    good: float
    bad: float

    def vote(self, signals: Column) -> Column:
        value = signals[self.top] / F.greatest(signals[self.per], F.lit(1))
        return F.when(signals["n_words"] == 0, ABSTAIN).when(value >= self.bad, BAD).when(
            value <= self.good, GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols", "n_words", -1, 0.25),
    Rule("bars", "n_bars", "n_words", -1, 0.15),
    Rule("capitals", "n_upper", "word_chars", 0.08, 0.25),
    Rule("exclamations", "n_exclamations", "n_words", -1, 0.25),
    Rule("marks", "n_marks", "word_chars", 0.08, 0.15),
    Rule("repeated_lines", "n_dup_lines", "n_lines", -1, 0.4),
    Rule("repeated_phrases", "n_repeat_words", "n_words", 0.1, 0.4),
    Rule("digits", "n_digits", "word_chars", -1, 0.3),
    Rule("long_words", "word_chars", "n_words", 10.0, 20.0),
)


def vote_pattern(signals: Column) -> Column:
    """All rules' votes as one number, a base-3 digit each."""
    return sum((rule.vote(signals) * 3**i for i, rule in enumerate(RULES)), F.lit(0)).cast("int")


def fit_posteriors(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Posterior probability of a good document for each vote pattern, by expectation-maximisation."""
    if not len(patterns):
        return np.zeros(0)
    votes = patterns[:, None] // 3 ** np.arange(len(RULES)) % 3
    good = np.where((votes == BAD).any(axis=1), 0.2, 0.9)
    for _ in range(ITERATIONS):
        log_odds = np.zeros(len(patterns))
        for weight, belief, sign in ((good * counts, VOTES_ON_GOOD, 1), ((1 - good) * counts, VOTES_ON_BAD, -1)):
            log_odds += sign * np.log(weight.sum() + 1)
            for i in range(len(RULES)):
                seen = np.bincount(votes[:, i], weight, 3) + PRIOR_SHARE * counts.sum() * np.array(belief)
                log_odds += sign * np.log(seen / seen.sum())[votes[:, i]]
        good = 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))
    return good


def judge(docs: DataFrame, signals: str, least: float = 0.5, quality: str = "quality",
          good: str = "good_quality") -> DataFrame:
    """Add column ``quality``, the posterior that a document is good, and ``good`` (at least ``least``).

    ``signals`` names the column made by ``text_signals``.  The accuracies are
    estimated from all rows of ``docs``, repeated ones included; it is read
    twice.  Null and empty texts get the posterior of their signals, like any
    other.  Columns named like the two results are replaced.
    """
    pattern = vote_pattern(F.col(signals))
    rows = docs.groupBy(pattern.alias("pattern")).count().orderBy("pattern").collect()
    found = fit_posteriors(np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], float))
    known = F.create_map(*(F.lit(x) for r, p in zip(rows, found) for x in (r[0], float(p)))) if rows \
        else F.create_map(F.lit(0), F.lit(0.5))
    judged = docs.withColumn(quality, F.element_at(known, pattern))
    return judged.withColumn(good, F.col(quality) >= least)


def base_failed(signals: Column) -> Column:
    """Texts too short or too repetitive to train on, whatever the rules say."""
    return (signals["n_words"] < 50) | (100 * signals["n_repeat_words"] > 50 * signals["n_words"])


def with_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``_signals`` that ``judge`` reads."""
    return docs.withColumn("_signals", text_signals(F.col(text)))
