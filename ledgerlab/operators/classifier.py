"""Text classifier on Spark MLlib: description pieces -> category.

Features are piece counts, L2-normalized.  The pieces are hashed into a few
hundred dimensions; set ``hashed_features`` to None for one feature per
vocabulary piece.  The network is MLlib's multilayer perceptron with one hidden
layer.

An *epoch* is one pass of mini-batch gradient steps over all training rows
(:mod:`ledgerlab.operators.network`), starting from the previous epoch's
weights.  MLlib's own optimizer goes over all rows for every single step and
keeps them as dense blocks, which takes hours for tens of millions of rows.
After each epoch the model, the label dictionary, the vocabulary and the
epoch's held-out metrics are stored in a checkpoint folder; a restarted
training run resumes after the last complete epoch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlab.functions.scores import argmax_first
from ledgerlab.functions.wordpiece import Vocabulary, WordPiece
from ledgerlab.operators.metrics import class_tallies, summary_metrics
from ledgerlab.operators.network import (
    ROWS_PER_TASK,
    activations,
    dealt_rows,
    dense_rows,
    first_weights,
    layer_views,
    train_pass,
)
from ledgerlab.sources.datasets import latest_attempt, load_dataset, new_attempt, save_dataset


# Version of the feature and network layout; part of a training run's key, so
# checkpoints written with another layout are never resumed.
MODEL_FORMAT = 1
# Rows of one matrix product when scoring.
ROWS_AT_ONCE = 512


@dataclass(frozen=True)
class TrainingSettings:
    """Network size, epochs and steps of one training run.

    An epoch averages the tasks' weights ``iterations_per_epoch`` times; a
    step takes ``block_size`` rows.
    """

    epochs: int = 5
    hidden: int = 32
    iterations_per_epoch: int = 3
    block_size: int = 128
    seed: int = 42
    max_length: int = 512
    hashed_features: int | None = 256


def piece_features(spark: SparkSession, vocabulary: Vocabulary, hashed_features: int | None) -> np.ndarray:
    """The feature that each piece of the vocabulary counts for: its MLlib hash, or one of its own."""
    if not hashed_features:
        return np.arange(vocabulary.size)
    pieces = spark.createDataFrame([(i, [piece]) for i, piece in enumerate(vocabulary.pieces)], "id int, piece array<string>")
    hashed = HashingTF(inputCol="piece", outputCol="hashed", numFeatures=hashed_features).transform(pieces)
    return np.array([r.hashed.indices[0] for r in hashed.orderBy("id").select("hashed").collect()], dtype=np.int64)


def count_vectors(ids: pa.ListArray, feature_of: np.ndarray, width: int, most: int) -> pa.StructArray:
    """Sparse vectors of length 1 with how often each feature occurs among the first ``most`` ids of each list."""
    sizes, flat = np.diff(ids.offsets), ids.flatten().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    first = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < most
    cells, counts = np.unique(row[first] * width + feature_of[flat[first]], return_counts=True)
    row, feature = np.divmod(cells, width)
    values = counts / np.sqrt(np.bincount(row, counts**2, len(sizes)))[row]
    ends = pa.array(np.cumsum([0, *np.bincount(row, minlength=len(sizes))]), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(np.zeros(len(sizes), np.int8)), pa.array(np.full(len(sizes), width, np.int32)),
         pa.ListArray.from_arrays(ends, pa.array(feature, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(values))],
        ["type", "size", "indices", "values"])


def featurize(df: DataFrame, wp: WordPiece, text: str = "text", max_length: int = 512,
              ids_col: str | None = None, hashed_features: int | None = None) -> DataFrame:
    """Add ``features``: normalized counts of the text's first ``max_length - 2`` pieces.

    Pass ``ids_col`` to reuse the piece ids of a text already tokenized, and
    ``hashed_features`` to hash pieces into that many dimensions instead of
    one dimension per vocabulary piece.
    """
    feature_of = piece_features(df.sparkSession, wp.vocabulary, hashed_features)
    width, most = hashed_features or wp.vocabulary.size, max_length - 2

    @F.arrow_udf(VectorUDT())
    def vectors(ids: pa.Array) -> pa.Array:
        return count_vectors(ids, feature_of, width, most)

    # Not deterministic only so that Spark does not repeat it for each use of the features.
    return df.withColumn("features", vectors.asNondeterministic()(F.col(ids_col) if ids_col else wp.ids(text)))


def layer_sizes(vocabulary: Vocabulary, n_classes: int, hidden: int,
                hashed_features: int | None = None) -> list[int]:
    """Input, hidden and output sizes of the perceptron."""
    return [hashed_features or vocabulary.size, hidden, n_classes]


def fresh_output_layer(weights: np.ndarray, layers: list[int], n_classes: int, seed: int) -> np.ndarray:
    """Keep every layer but the last and give the last a new random init for ``n_classes``.

    MLlib stores each affine layer as its weight matrix followed by its bias,
    layer after layer, so the kept part is a prefix of the weight vector.
    """
    kept = sum(i * o + o for i, o in zip(layers[:-2], layers[1:-1]))
    hidden = layers[-2]
    bound = float(np.sqrt(6.0 / (hidden + n_classes)))
    rng = np.random.default_rng(seed)
    fresh = np.concatenate([rng.uniform(-bound, bound, hidden * n_classes), np.zeros(n_classes)])
    return np.concatenate([np.asarray(weights)[:kept], fresh])


def network_probabilities(model: MultilayerPerceptronClassificationModel, features: str = "features") -> Column:
    """The network's class probabilities; MLlib computes them row by row, this many rows at once."""
    layers, weights = list(model.getLayers()), np.asarray(model.weights.toArray())

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def probabilities(indices: pa.Array, values: pa.Array) -> pa.Array:
        sizes, views = np.diff(indices.offsets), layer_views(weights, layers)
        ends, indices, values = np.cumsum([0, *sizes]), indices.flatten().to_numpy(), values.flatten().to_numpy()
        found = [np.zeros((0, layers[-1]))]
        for first in range(0, len(sizes), ROWS_AT_ONCE):
            own = sizes[first:first + ROWS_AT_ONCE]
            part = slice(ends[first], ends[first + len(own)])
            found.append(activations(views, dense_rows(indices[part], values[part], own, layers[0]))[-1])
        flat = np.concatenate(found).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, layers[-1]), pa.int32()), pa.array(flat))

    vector = F.unwrap_udt(features)
    # A dense vector stores no indices.
    indices = F.coalesce(vector.indices, F.sequence(F.lit(0), F.size(vector["values"]) - 1))
    return probabilities.asNondeterministic()(indices, vector["values"])


def predict(model, df: DataFrame) -> DataFrame:
    """Add ``probs`` (class probabilities) and ``pred_class`` (first most probable class)."""
    if isinstance(model, MultilayerPerceptronClassificationModel):
        return df.withColumn("probs", network_probabilities(model)).withColumn("pred_class", argmax_first("probs"))
    scored = model.transform(df.select(*df.columns))
    return (scored.withColumn("probs", vector_to_array("probability"))
            .withColumn("pred_class", argmax_first("probs"))
            .drop("rawPrediction", "probability", "prediction"))


def held_out_metrics(model: MultilayerPerceptronClassificationModel, test: DataFrame) -> DataFrame:
    """One row: test examples, weighted F1 and mean log loss of the model."""
    scored = predict(model, test).select(
        F.lit(1).alias("_all"), F.col("labels").cast("int").alias("true_class"), "pred_class",
        # A probability that underflowed to 0 counts as the smallest positive double.
        (-F.log(F.greatest(F.element_at("probs", F.col("labels").cast("int") + 1), F.lit(5e-324))))
        .alias("row_loss"))
    return summary_metrics(class_tallies(scored, ["_all"]), ["_all"]).select(
        "examples", "weighted_f1", "log_loss")


def network_model(spark: SparkSession, layers: list[int], weights: np.ndarray) -> MultilayerPerceptronClassificationModel:
    """MLlib's model with the given weights; it is made by a fit of no iterations, for which any row will do."""
    mlp = MultilayerPerceptronClassifier(layers=layers, maxIter=0, featuresCol="features", labelCol="label")
    row = spark.createDataFrame([(Vectors.sparse(layers[0], {}), 0.0)], ["features", "label"])
    return mlp.setInitialWeights(Vectors.dense(weights)).fit(row)


def epoch_root(root: str, epoch: int) -> str:
    """Folder holding the checkpoint attempts of one epoch."""
    return f"{root.rstrip('/')}/epoch={epoch:04d}"


def epoch_checkpoint(spark: SparkSession, root: str, epoch: int) -> str | None:
    """Folder of the newest complete checkpoint of ``epoch`` (metrics written), if any."""
    return latest_attempt(spark, epoch_root(root, epoch), marker="metrics")


def last_complete_epoch(spark: SparkSession, root: str, epochs: int) -> int:
    """Largest epoch such that it and every earlier epoch have a complete checkpoint."""
    done = 0
    for epoch in range(1, epochs + 1):
        if epoch_checkpoint(spark, root, epoch) is None:
            break
        done = epoch
    return done


def save_checkpoint(model, dictionary: DataFrame, vocabulary: DataFrame, metrics: DataFrame, root: str,
                    epoch: int) -> str:
    """Store one epoch as a new attempt folder; the metrics, written last, mark it complete.

    An attempt cut short by a stop lacks its metrics and is ignored, so
    nothing has to be removed before training resumes.
    """
    path = new_attempt(epoch_root(root, epoch))
    model.save(path + "/model")
    save_dataset(dictionary, path + "/dictionary")
    save_dataset(vocabulary, path + "/vocabulary")
    save_dataset(metrics, path + "/metrics")
    return path


def train_epochs(spark: SparkSession, train: DataFrame, test: DataFrame, dictionary: DataFrame,
                 vocabulary: DataFrame, n_classes: int, wp: WordPiece, root: str,
                 settings: TrainingSettings, initial_weights: np.ndarray | None = None,
                 first_epoch: int = 1) -> DataFrame:
    """Train ``settings.epochs`` epochs with a checkpoint after each; resume after a stop.

    ``train`` and ``test`` carry ``features``, ``labels`` and their shuffled
    ``position``.  With ``first_epoch`` 0 the network of ``initial_weights`` is
    stored and graded too, before any training.  Returns the per-epoch metrics
    (epoch, examples, weighted_f1, log_loss) read from the checkpoints.
    """
    layers = layer_sizes(wp.vocabulary, n_classes, settings.hidden, settings.hashed_features)
    done = last_complete_epoch(spark, root, settings.epochs)
    if done:
        weights = np.asarray(load_epoch_model(spark, root, done).weights.toArray())
    else:
        weights = first_weights(layers, settings.seed) if initial_weights is None else np.asarray(initial_weights)
    dealt, rounds = dealt_rows(train, settings.iterations_per_epoch)
    # The test rows come first in the shuffle and so lie in a few partitions; every epoch grades them.
    test = test.repartition(max(spark.sparkContext.defaultParallelism, test.count() // ROWS_PER_TASK), "position").persist()
    for epoch in range(done + 1 if done else first_epoch, settings.epochs + 1):
        if epoch:
            weights = train_pass(dealt, rounds, weights, layers, settings.block_size)
        model = network_model(spark, layers, weights)
        metrics = held_out_metrics(model, test).select(F.lit(epoch).cast("int").alias("epoch"), "*")
        save_checkpoint(model, dictionary, vocabulary, metrics, root, epoch)
    dealt.unpersist()
    test.unpersist()
    return epoch_metrics(spark, root, settings.epochs, first_epoch)


def epoch_metrics(spark: SparkSession, root: str, epochs: int, first: int = 1) -> DataFrame:
    """Stored metrics of epochs ``first``..``epochs``, one row each."""
    parts = [load_dataset(spark, epoch_checkpoint(spark, root, e) + "/metrics") for e in range(first, epochs + 1)]
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_epoch_model(spark: SparkSession, root: str, epoch: int) -> MultilayerPerceptronClassificationModel:
    """The network stored in the newest complete checkpoint of ``epoch``."""
    found = epoch_checkpoint(spark, root, epoch)
    if found is None:
        raise FileNotFoundError(f"no complete checkpoint of epoch {epoch} under {root}")
    return MultilayerPerceptronClassificationModel.load(found + "/model")


def load_epoch_dictionary(spark: SparkSession, root: str, epoch: int) -> DataFrame:
    """The label dictionary stored with the checkpoint of ``epoch``."""
    return load_dataset(spark, epoch_checkpoint(spark, root, epoch) + "/dictionary")
