"""Score texts with any classifier: a model is its labels and a function that loads it.

The function runs once per Python worker and returns the prediction function,
so a large model is loaded once and then fed batch after batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlab.functions.scores import argmax_first, top_probability

# Takes an array of texts and returns one row of numbers per text, one number per label.
Predict = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TextModel:
    """A text classifier: ``load()`` returns its prediction function; ``labels`` are in the order of its numbers."""

    name: str
    labels: Sequence[str]
    load: Callable[[], Predict]
    batch_size: int = 1024


def add_logits(df: DataFrame, model: TextModel, text: str = "text", out: str = "logits") -> DataFrame:
    """``df`` with the model's numbers for each text; a null text is given to the model as ''.

    A model that returns another number of rows or labels stops the job.
    """
    load, width = model.load, len(model.labels)

    def checked() -> Predict:
        predict = load()

        def run(texts: np.ndarray) -> np.ndarray:
            logits = np.asarray(predict(np.atleast_1d(texts)), float)
            if logits.shape != (texts.size, width):
                raise ValueError(f"the model returned {logits.shape} numbers for {texts.size} texts and {width} labels")
            return logits

        return run

    # Not deterministic only so that Spark does not repeat it for each use of the numbers.
    score = predict_batch_udf(checked, return_type=T.ArrayType(T.DoubleType()), batch_size=model.batch_size)
    return df.withColumn(out, score.asNondeterministic()(F.coalesce(F.col(text), F.lit(""))))


def add_classification(df: DataFrame, labels: Sequence[str], logits: str = "logits",
                       out: str = "classification") -> DataFrame:
    """``df`` with the label at the first largest logit and its softmax probability."""
    names = F.array(*map(F.lit, labels))
    return df.withColumn(out, F.struct(F.element_at(names, argmax_first(logits) + 1).alias("label"),
                                       top_probability(logits).alias("score")))
