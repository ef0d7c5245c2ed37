"""Classifier jobs: train with checkpoints, score the 'Other' lines, retarget, retrain.

Models live below ``<working folder>/models``; a training run is keyed by
its name and source folder, so running a job again resumes (or reuses) the
same checkpoints instead of starting over.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlab.constants import DEFAULT_RUN_ID
from ledgerlab.functions.wordpiece import WordPiece, load_vocabulary
from ledgerlab.operators.classifier import (
    MODEL_FORMAT,
    TrainingSettings,
    epoch_metrics,
    featurize,
    fresh_output_layer,
    last_complete_epoch,
    load_epoch_dictionary,
    load_epoch_model,
    predict,
    train_epochs,
)
from ledgerlab.operators.pools import as_examples, class_count, encode_labels, label_dictionary, labelled_pool
from ledgerlab.operators.sampling import shuffle_rows, train_test_split
from ledgerlab.plans.review import corrections_writeback_merge
from ledgerlab.plans.training_data import labelled_extract_cache, source_key, unlabelled_extract_cache
from ledgerlab.session import reliable_checkpoint, work_dir
from ledgerlab.sources.datasets import (
    cached_dataset,
    content_key,
    job_table,
    latest_attempt,
    load_dataset,
    new_attempt,
    save_dataset,
)
from ledgerlab.sources.tables import read_wordpiece_vocab

SETTINGS = TrainingSettings()


def model_root(spark: SparkSession, data_dir: str, name: str = "classifier",
               settings: TrainingSettings = SETTINGS) -> str:
    """Folder of a training run, keyed by its name, source folder and settings.

    Running again with the same key resumes (or reuses) the run; changed
    settings start a run of their own instead of resuming a different one.
    """
    fingerprint = hashlib.sha1(f"{MODEL_FORMAT}:{settings!r}".encode()).hexdigest()[:8]
    return f"{work_dir(spark)}/models/{name}-{source_key(data_dir)}-{fingerprint}"


def dictionary_labels(dictionary: DataFrame) -> list[str]:
    """Label strings in id order (the dictionary has one row per class)."""
    return [r.label_string for r in dictionary.orderBy("label_id").collect()]


def pool_features(spark: SparkSession, data_dir: str, pool: DataFrame, settings: TrainingSettings = SETTINGS) -> DataFrame:
    """``tx_id, position, split, labels, features`` of a labelled pool, stored once for all networks that meet its lines."""
    vocabulary = read_wordpiece_vocab(spark, data_dir)
    made_from = (MODEL_FORMAT, content_key(pool), content_key(vocabulary), settings.seed, settings.max_length,
                 settings.hashed_features)
    key = hashlib.sha1(repr(made_from).encode()).hexdigest()[:12]

    def build() -> DataFrame:
        split = encode_labels(train_test_split(pool, settings.seed), label_dictionary(pool)).drop("label_string")
        return featurize(split, WordPiece(spark, load_vocabulary(vocabulary)), "text", settings.max_length,
                         hashed_features=settings.hashed_features).select("tx_id", "position", "split", "labels", "features")

    return cached_dataset(spark, f"{work_dir(spark)}/extracts/features-{key}", build)


def _train_on_pool(spark: SparkSession, data_dir: str, pool: DataFrame, root: str,
                   settings: TrainingSettings, base_root: str | None = None,
                   initial: np.ndarray | None = None) -> DataFrame:
    """Split, encode and featurize ``pool`` (tx_id, label_string, text) and train on it.

    Training starts from the hidden layers of the model under ``base_root``,
    from the ``initial`` weights, which are then graded as epoch 0, or from nothing.
    """
    vocab_df = read_wordpiece_vocab(spark, data_dir)
    wp = WordPiece(spark, load_vocabulary(vocab_df))
    dictionary = reliable_checkpoint(label_dictionary(pool))
    n_classes = class_count(dictionary)
    feats = pool_features(spark, data_dir, pool, settings)
    train = feats.where(F.col("split") == "train")
    test = feats.where(F.col("split") == "test")
    first_epoch = 1 if initial is None else 0
    if base_root is not None:
        base = load_epoch_model(spark, base_root, settings.epochs)
        initial = fresh_output_layer(np.asarray(base.weights.toArray()), list(base.getLayers()), n_classes,
                                     settings.seed)
    return train_epochs(spark, train, test, dictionary, vocab_df, n_classes, wp, root, settings, initial,
                        first_epoch)


def ensure_trained(spark: SparkSession, data_dir: str, settings: TrainingSettings = SETTINGS,
                   root: str | None = None) -> str:
    """Train the classifier unless all its epochs are already checkpointed; return its folder.

    A run is keyed by the rows it learns from: after new lines are extracted,
    a new training starts.
    """
    pool = labelled_extract_cache(spark, data_dir)
    root = root or model_root(spark, data_dir, f"classifier-{content_key(pool)}", settings)
    if last_complete_epoch(spark, root, settings.epochs) < settings.epochs:
        _train_on_pool(spark, data_dir, pool, root, settings)
    return root


def classifier_training_run(spark: SparkSession, data_dir: str, root: str | None = None,
                            settings: TrainingSettings = SETTINGS) -> DataFrame:
    """Train description -> category on the train split, scoring the test split each epoch.

    Each epoch is checkpointed with the label dictionary and vocabulary; a
    restarted run resumes after the last complete epoch.  The last epoch's
    checkpoint is the final model used for scoring.  Returns the per-epoch
    metrics, also written as a table.
    """
    root = ensure_trained(spark, data_dir, settings, root)
    metrics = epoch_metrics(spark, root, settings.epochs)
    return job_table(spark, "classifier_metrics", metrics).select("epoch", "examples", "weighted_f1", "log_loss")


class Scorer:
    """A trained classifier ready to score rows with a ``text`` column.

    The model, its label list and the tokenizer are loaded once, so a stream
    can score every micro-batch without reloading them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str, settings: TrainingSettings = SETTINGS):
        self.settings = settings
        self.wp = WordPiece(spark, load_vocabulary(read_wordpiece_vocab(spark, data_dir)))
        self.model = load_epoch_model(spark, root, settings.epochs)
        self.labels = dictionary_labels(load_epoch_dictionary(spark, root, settings.epochs))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``input_ids`` and ``classification`` (label, probability).

        Each text is tokenized once; the ids and the model's features come
        from the same pieces.
        """
        wp, max_length = self.wp, self.settings.max_length
        with_ids = rows.withColumn("_ids", wp.ids("text")).withColumn("input_ids", wp.model_ids("_ids", max_length))
        feats = featurize(with_ids, wp, max_length=max_length, ids_col="_ids",
                          hashed_features=self.settings.hashed_features).drop("_ids")
        scored = predict(self.model, feats)
        label_list = F.array(*[F.lit(x) for x in self.labels])
        classification = F.struct(F.element_at(label_list, F.col("pred_class") + 1).alias("label"),
                                  F.element_at("probs", F.col("pred_class") + 1).alias("score"))
        return scored.withColumn("classification", classification).drop("features", "probs", "pred_class")


def score_texts(spark: SparkSession, data_dir: str, rows: DataFrame, root: str,
                settings: TrainingSettings = SETTINGS) -> DataFrame:
    """Score rows with ``text`` using the final model stored under ``root``."""
    return Scorer(spark, data_dir, root, settings).score(rows)


def relabel_suggestions(spark: SparkSession, data_dir: str, root: str | None = None,
                        settings: TrainingSettings = SETTINGS) -> DataFrame:
    """Score every 'Other' transaction with the trained classifier (written as a table)."""
    root = ensure_trained(spark, data_dir, settings, root)
    pool = unlabelled_extract_cache(spark, data_dir)
    scored = score_texts(spark, data_dir, pool, root, settings)
    out = scored.select("tx_id", "label_string", "text", "input_ids", "classification")
    return job_table(spark, "relabel_suggestions", out)


def retargeted_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the networks retargeted to the labels of ``data_dir``."""
    return f"{work_dir(spark)}/models/retargeted-{source_key(data_dir)}"


def model_retarget(spark: SparkSession, data_dir: str, source_root: str | None = None,
                   settings: TrainingSettings = SETTINGS) -> DataFrame:
    """Give a stored network a fresh output layer sized for the labelled pool's dictionary.

    Hidden layers keep their trained weights; the output layer is re-drawn.
    The new initial weights are stored with the dictionary; the result lists
    each layer with its size and whether it was kept or drawn fresh.
    """
    source_root = ensure_trained(spark, data_dir, settings, source_root)
    base = load_epoch_model(spark, source_root, settings.epochs)
    dictionary = label_dictionary(labelled_extract_cache(spark, data_dir))
    n_classes = dictionary.count()
    layers = list(base.getLayers())
    weights = fresh_output_layer(np.asarray(base.weights.toArray()), layers, n_classes, settings.seed)
    new_layers = layers[:-1] + [n_classes]
    path = new_attempt(retargeted_root(spark, data_dir))
    save_dataset(dictionary, path + "/dictionary")
    summary = []
    offset = 0
    for i, (n_in, n_out) in enumerate(zip(new_layers[:-1], new_layers[1:])):
        size = n_in * n_out + n_out
        part = weights[offset:offset + size]
        origin = "fresh" if i == len(new_layers) - 2 else "kept"
        summary.append((i + 1, n_in, n_out, origin, size, float(np.linalg.norm(part))))
        offset += size
    save_dataset(spark.createDataFrame([(new_layers, weights.tolist())], "layers array<int>, weights array<double>"),
                 path + "/initial_weights")
    return spark.createDataFrame(summary, "layer int, inputs int, outputs int, origin string, weights bigint, "
                                          "l2_norm double")


def retarget_weights_check(spark: SparkSession, data_dir: str, settings: TrainingSettings = SETTINGS) -> DataFrame:
    """Compare a retargeted network with its source, both as stored: one row.

    ``changed`` of the source's ``hidden_weights`` have another value, or none,
    in the retargeted network; ``classes`` is the number of its outputs.
    """
    source_root = ensure_trained(spark, data_dir, settings)
    model_retarget(spark, data_dir, source_root, settings)
    path = latest_attempt(spark, retargeted_root(spark, data_dir), "initial_weights")
    stored = load_dataset(spark, f"{path}/initial_weights").first()
    source = load_epoch_model(spark, source_root, settings.epochs)

    def hidden(layers: list[int], weights) -> np.ndarray:
        size = sum((n_in + 1) * n_out for n_in, n_out in zip(layers[:-2], layers[1:-1]))
        return np.asarray(weights)[:size]

    old, new = hidden(list(source.getLayers()), source.weights.toArray()), hidden(stored.layers, stored.weights)
    both = min(len(old), len(new))
    gaps = np.abs(old[:both] - new[:both])
    row = (len(old), len(old) - int((gaps == 0).sum()), float(gaps.max(initial=0.0)), stored.layers[-1])
    checked = spark.createDataFrame([row], "hidden_weights bigint, changed bigint, max_abs_diff double, classes bigint")
    return job_table(spark, "retarget_weights_check", checked)


def retargeted_training_run(spark: SparkSession, data_dir: str, source_root: str | None = None,
                            settings: TrainingSettings = SETTINGS) -> DataFrame:
    """Fine-tune the stored retargeted network on the labelled pool: metrics of epochs 0 (untrained) to the last.

    ``source_root`` is the folder of the network to start from, by default the
    classifier of ``data_dir``.  The run is keyed by the starting weights, so
    it resumes after a stop and starts anew from another network.
    """
    model_retarget(spark, data_dir, source_root, settings)
    path = latest_attempt(spark, retargeted_root(spark, data_dir), "initial_weights")
    start = load_dataset(spark, f"{path}/initial_weights")
    root = model_root(spark, data_dir, f"fine-tuned-{content_key(start)}", settings)
    if last_complete_epoch(spark, root, settings.epochs) < settings.epochs:
        _train_on_pool(spark, data_dir, labelled_extract_cache(spark, data_dir), root, settings,
                       initial=np.asarray(start.first().weights))
    metrics = epoch_metrics(spark, root, settings.epochs, first=0)
    return job_table(spark, "retargeted_training_metrics", metrics).select(
        "epoch", "examples", "weighted_f1", "log_loss")


def cross_validated_labels(spark: SparkSession, data_dir: str, folds: int = 5,
                           settings: TrainingSettings = SETTINGS) -> DataFrame:
    """Predict every rule-labelled line with a classifier that never saw it, to find doubtful rule labels.

    Each fold's classifier is a naive Bayes model over word pieces, fitted in
    one pass over the other folds.  A line whose prediction differs from its
    label is ``suspect``; these rows are also stored for review.  With nothing
    to learn from, a line keeps its label, with probability 0.
    """
    wp = WordPiece(spark, load_vocabulary(read_wordpiece_vocab(spark, data_dir)))
    placed = shuffle_rows(labelled_extract_cache(spark, data_dir), settings.seed)
    rows = reliable_checkpoint(
        # Counting needs neither the network's limit on text length nor its hashed features.
        featurize(placed, wp, "text", max_length=2**31 - 1)
        .select("tx_id", ((F.col("position") - 1) % folds).cast("int").alias("fold"), "label_string", "features"))
    seen = rows.groupBy("label_string").agg(F.collect_set("fold").alias("folds")).orderBy("label_string").collect()
    parts = []
    for fold in range(folds):
        labels = [r.label_string for r in seen if set(r.folds) != {fold}]
        mine = rows.where(F.col("fold") == fold)
        if not labels:
            parts.append(mine.select("tx_id", "fold", "label_string", F.col("label_string").alias("predicted_label"),
                                     F.lit(0.0).alias("label_probability")))
            continue
        known = F.array(*map(F.lit, labels))
        place = F.array_position(known, F.col("label_string")).cast("int")
        others = rows.where(F.col("fold") != fold).select("features", (place - 1).cast("double").alias("label"))
        scored = predict(NaiveBayes(smoothing=0.1).fit(others), mine)
        parts.append(scored.select(
            "tx_id", "fold", "label_string", F.element_at(known, F.col("pred_class") + 1).alias("predicted_label"),
            F.when(place > 0, F.get("probs", place - 1)).otherwise(0.0).alias("label_probability")))
    checked = job_table(spark, "cross_validated_labels", reduce(DataFrame.unionByName, parts).withColumn(
        "suspect", F.col("predicted_label") != F.col("label_string")))
    job_table(spark, "suspect_labels", checked.where("suspect"))
    return checked


def retrain_with_corrections(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID,
                             settings: TrainingSettings = SETTINGS) -> DataFrame:
    """Retrain on the labelled pool of the corrected transactions, warm-started from the old model.

    The merged transaction table is written and read back first; its
    labelled pool is split and trained on.  The old model's hidden layer is
    kept and its output layer re-drawn for the new dictionary; the new model's
    checkpoints are stored next to the old, under a key of the pool's rows, so
    that new decisions start a new training.
    """
    old_root = ensure_trained(spark, data_dir, settings)
    merged = corrections_writeback_merge(spark, data_dir, run_id)
    stored_pool = job_table(spark, "corrected_labelled_pool", as_examples(labelled_pool(merged)))
    root = model_root(spark, data_dir, f"classifier-corrected-{run_id}-{content_key(stored_pool)}", settings)
    if last_complete_epoch(spark, root, settings.epochs) < settings.epochs:
        _train_on_pool(spark, data_dir, stored_pool, root, settings, base_root=old_root)
    metrics = epoch_metrics(spark, root, settings.epochs)
    return job_table(spark, "retrain_metrics", metrics).select("epoch", "examples", "weighted_f1", "log_loss")
