"""Jobs around classifiers other than the trained network: the caller's own, and linear ones found by search."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlab.constants import DEFAULT_MAX_LENGTH, DEFAULT_SEED
from ledgerlab.functions.scores import argmax_first
from ledgerlab.functions.wordpiece import WordPiece, build_tokenizer, load_vocabulary
from ledgerlab.operators.linear import LinearSettings, SparseRows, linear_logits, logits_of, train_linear
from ledgerlab.operators.metrics import weighted_f1
from ledgerlab.operators.pools import encode_labels, label_dictionary
from ledgerlab.operators.sampling import holdout_size, shuffle_rows
from ledgerlab.operators.text_model import Predict, TextModel, add_classification, add_logits
from ledgerlab.plans.model import dictionary_labels
from ledgerlab.plans.training_data import labelled_extract_cache, source_key, unlabelled_extract_cache
from ledgerlab.session import reliable_checkpoint, work_dir
from ledgerlab.sources.datasets import content_key, job_table, latest_attempt, load_dataset, new_attempt, save_dataset
from ledgerlab.sources.runs import publish_run, published_run
from ledgerlab.sources.tables import read_wordpiece_vocab


def piece_count_model(spark: SparkSession, data_dir: str) -> TextModel:
    """A naive Bayes classifier over word pieces, from counts over the labelled lines.

    The counts, one per piece and label, are collected: both are small tables.
    """
    vocabulary = load_vocabulary(read_wordpiece_vocab(spark, data_dir))
    pool = labelled_extract_cache(spark, data_dir)
    labels = dictionary_labels(label_dictionary(pool))
    place = {label: i for i, label in enumerate(labels)}
    tokens = pool.select("label_string", WordPiece(spark, vocabulary).ids("text").alias("ids"))
    lines, counts = np.zeros(len(labels)), np.zeros((len(labels), vocabulary.size))
    for label, piece, n in tokens.select("label_string", F.explode(F.concat(F.array(F.lit(-1)), "ids")).alias("piece")) \
            .groupBy("label_string", "piece").count().collect():
        if piece < 0:  # one in each line
            lines[place[label]] = n
        else:
            counts[place[label], piece] = n
    prior = np.log(lines / max(lines.sum(), 1))
    weights = np.log((counts + 1) / (counts.sum(axis=1, keepdims=True) + vocabulary.size)).T
    pieces = vocabulary.pieces

    def load() -> Predict:
        tokenizer = build_tokenizer(pieces)

        def predict(texts: np.ndarray) -> np.ndarray:
            found = tokenizer.encode_batch(list(texts), add_special_tokens=False)
            return np.array([prior + weights[e.ids].sum(axis=0) for e in found]).reshape(-1, len(prior))

        return predict

    return TextModel("piece-counts", labels, load)


def publish_scores(spark: SparkSession, data_dir: str, model: TextModel, scored: DataFrame) -> int:
    """Store ``scored`` (tx_id, logits) as a model run and return its id.

    Review and queue jobs accept the id.  The same scores keep their id.
    """
    key = f"{model.name}:{list(model.labels)}:{content_key(scored.select('tx_id', 'logits'))}"
    run_id = int(hashlib.sha1(key.encode()).hexdigest()[:15], 16)
    if published_run(spark, data_dir, run_id) is None:
        entry = spark.range(1).select(
            F.lit(run_id).alias("run_id"), F.lit(model.name).alias("model_name"), F.localtimestamp().alias("created_at"),
            F.array(*map(F.lit, model.labels)).cast("array<string>").alias("labels"), F.lit(1).alias("epochs"),
            F.lit(0.0).alias("learning_rate"), F.lit(model.batch_size).alias("batch_size"),
            F.lit(0.0).alias("weight_decay"), F.lit(DEFAULT_MAX_LENGTH).alias("max_length"))
        publish_run(spark, data_dir, run_id, entry, scored.select(
            F.lit(run_id).alias("run_id"), F.lit(1).alias("epoch"), "tx_id", F.lit("predict").alias("split"), "logits",
            F.localtimestamp().alias("scored_at")))
    return run_id


def own_model_scoring(spark: SparkSession, data_dir: str, model: TextModel | None = None) -> DataFrame:
    """Score every 'Other' transaction with the caller's classifier and publish the scores for review.

    ``model`` is any :class:`~ledgerlab.operators.text_model.TextModel`; by
    default word-piece counts of the labelled lines decide.  Pass the result to
    :func:`publish_scores` to learn the run's id.
    """
    model = model or piece_count_model(spark, data_dir)
    scored = add_classification(add_logits(unlabelled_extract_cache(spark, data_dir), model), model.labels)
    stored = job_table(spark, "own_model_scores", scored.select("tx_id", "label_string", "text", "logits",
                                                                "classification"))
    publish_scores(spark, data_dir, model, stored)
    return stored


# Rates from careful to bold; small batches and large ones.
SEARCHED = (LinearSettings(2e-5, 16, 0.01), LinearSettings(0.01, 16, 0.01), LinearSettings(0.05, 16, 0.01),
            LinearSettings(0.05, 64, 0.0), LinearSettings(0.2, 64, 0.01), LinearSettings(0.2, 256, 0.0))


def _search_root(spark: SparkSession, data_dir: str) -> str:
    return f"{work_dir(spark)}/models/linear-{source_key(data_dir)}"


def training_settings_search(spark: SparkSession, data_dir: str, settings: Sequence[LinearSettings] = SEARCHED,
                             epochs: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train a classifier under each setting, choose the best on validation lines, and test only that one.

    A tenth of the shuffled labelled lines is the test, the next tenth
    validates.  The chosen classifier is stored with its setting;
    :func:`chosen_model` loads it for scoring.
    """
    vocabulary = load_vocabulary(read_wordpiece_vocab(spark, data_dir))
    pool = labelled_extract_cache(spark, data_dir)
    dictionary = reliable_checkpoint(label_dictionary(pool))
    labels = dictionary_labels(dictionary)
    shuffled = encode_labels(shuffle_rows(pool, seed), dictionary)
    tenth = holdout_size(pool.count(), 0.1)
    rows = reliable_checkpoint(shuffled.select(
        "position", "labels", WordPiece(spark, vocabulary).ids("text").alias("ids"),
        F.when(F.col("position") <= tenth, "test").when(F.col("position") <= 2 * tenth, "validation")
        .otherwise("train").alias("split")))
    weights = train_linear(rows.where("split = 'train'"), vocabulary.size, len(labels), settings, epochs)

    def f1(split: str, chosen: np.ndarray) -> dict[int, float]:
        # The shuffle puts these rows into few partitions; they are scored by all tasks.
        guesses = rows.where(F.col("split") == split).repartition("position").select("labels", F.posexplode(linear_logits(chosen)))
        graded = weighted_f1(guesses.select("pos", "labels", argmax_first("col").alias("guess")), "labels", "guess",
                             ["pos"])
        return {r.pos: r.weighted_f1 for r in graded.collect()}

    validated = f1("validation", weights)
    best = max(range(len(settings)), key=lambda i: (validated.get(i, 0.0), -i))
    tested = f1("test", weights[best:best + 1])
    table = spark.createDataFrame(
        [(i + 1, s.learning_rate, s.batch_size, s.weight_decay, validated.get(i), i == best,
          tested.get(0) if i == best else None) for i, s in enumerate(settings)],
        "setting int, learning_rate double, batch_size int, weight_decay double, validation_f1 double, "
        "chosen boolean, test_f1 double")
    path = new_attempt(_search_root(spark, data_dir))
    save_dataset(spark.createDataFrame(enumerate(weights[best].tolist()), "piece int, weights array<double>"),
                 f"{path}/weights")
    save_dataset(dictionary, f"{path}/dictionary")
    save_dataset(table, f"{path}/settings")
    return load_dataset(spark, f"{path}/settings")


def chosen_model(spark: SparkSession, data_dir: str) -> TextModel:
    """The classifier that the last settings search of ``data_dir`` chose."""
    path = latest_attempt(spark, _search_root(spark, data_dir), marker="settings")
    if path is None:
        raise FileNotFoundError("no settings search has run for these tables")
    stored = load_dataset(spark, f"{path}/weights").orderBy("piece").collect()
    weights, pieces = np.array([r.weights for r in stored]), load_vocabulary(read_wordpiece_vocab(spark, data_dir)).pieces

    def load() -> Predict:
        import pyarrow as pa

        tokenizer = build_tokenizer(pieces)

        def predict(texts: np.ndarray) -> np.ndarray:
            ids = [e.ids for e in tokenizer.encode_batch(list(texts), add_special_tokens=False)]
            rows = SparseRows(pa.array(ids, pa.list_(pa.int32())), len(pieces))
            return logits_of(weights, *rows.part(0, len(ids)))

        return predict

    return TextModel("linear-search", dictionary_labels(load_dataset(spark, f"{path}/dictionary")), load)
