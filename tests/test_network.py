"""Mini-batch training of the network in shares, and the model made of its weights."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.linalg import Vectors

from ledgerlab.functions.wordpiece import Vocabulary
from ledgerlab.operators import network
from ledgerlab.operators.classifier import count_vectors, network_model, piece_features, predict


def test_tasks_follow_the_rows_and_their_average_learns(spark, monkeypatch):
    monkeypatch.setattr(network, "ROWS_PER_TASK", 1000)
    rng, layers = random.Random(1), [12, 8, 3]
    rows = [(i, Vectors.sparse(12, sorted({4 * label + rng.randrange(4): 0.8, 4 * label + 3: 0.6}.items())), label)
            for i in range(6000) for label in (rng.randrange(3),)]
    table = spark.createDataFrame(rows, ["position", "features", "labels"])
    dealt, rounds = network.dealt_rows(table, 3)
    assert (dealt.rdd.getNumPartitions(), rounds) == (6, 3)
    weights = network.first_weights(layers, 1)
    for _ in range(3):
        weights = network.train_pass(dealt, rounds, weights, layers, 32)
    dealt.unpersist()
    scored = predict(network_model(spark, layers, weights), table).orderBy("position").collect()
    assert np.mean([r.pred_class == r.labels for r in scored]) > 0.99
    dense = np.array([r[1].toArray() for r in rows])
    assert np.allclose([r.probs for r in scored], network.activations(network.layer_views(weights, layers), dense)[-1])


def test_probabilities_are_those_of_mllib(spark):
    layers = [6, 4, 3]
    model = network_model(spark, layers, network.first_weights(layers, 3))
    rows = [(Vectors.sparse(6, {1: 0.6, 4: 0.8}),), (Vectors.sparse(6, {}),), (Vectors.dense([0.1, 0, 0.2, 0, 0, 0.9]),)]
    table = spark.createDataFrame(rows, ["features"])
    expected = [r.probability.toArray() for r in model.transform(table).collect()]
    assert np.allclose([r.probs for r in predict(model, table).collect()], expected, rtol=1e-12)


def test_counted_ids_are_the_features_of_their_pieces(spark):
    pieces = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "shop", "##s", "fuel", "7")
    texts = [[4, 5, 4, 6], [], [7, 7, 7, 7, 6], [1]]
    feature_of = piece_features(spark, Vocabulary(pieces), 5)
    found = count_vectors(pa.array([[0], *texts], pa.list_(pa.int32()))[1:], feature_of, 5, 4).to_pylist()
    rows = spark.createDataFrame([(i, [pieces[p] for p in t[:4]]) for i, t in enumerate(texts)], "id int, pieces array<string>")
    counted = HashingTF(inputCol="pieces", outputCol="counts", numFeatures=5).transform(rows)
    expected = Normalizer(inputCol="counts", outputCol="features").transform(counted).orderBy("id").collect()
    assert [Vectors.sparse(v["size"], v["indices"], v["values"]) for v in found] == [r.features for r in expected]
