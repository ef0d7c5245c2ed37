"""Published model runs: scores and registry entries of models trained here.

A published run is stored in the layout of ``scorer_outputs`` and
``model_runs`` below the working folder, one folder per run, so the tables a
folder was delivered with stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlab.session import work_dir
from ledgerlab.sources.datasets import latest_attempt, load_dataset, location_key, new_attempt, save_dataset
from ledgerlab.sources.tables import MODEL_RUNS, SCORER_OUTPUTS, read_model_runs, read_scorer_outputs


def _run_root(spark: SparkSession, data_dir: str, run_id: int) -> str:
    return f"{work_dir(spark)}/runs/{location_key(data_dir)}/run={run_id}"


def published_run(spark: SparkSession, data_dir: str, run_id: int) -> tuple[DataFrame, DataFrame] | None:
    """Registry entry and outputs of a run published for the tables of ``data_dir``, if there is one."""
    found = latest_attempt(spark, _run_root(spark, data_dir, run_id), marker="model_runs")
    if found is None:
        return None
    return (load_dataset(spark, f"{found}/model_runs", MODEL_RUNS),
            load_dataset(spark, f"{found}/scorer_outputs", SCORER_OUTPUTS))


def publish_run(spark: SparkSession, data_dir: str, run_id: int, entry: DataFrame, outputs: DataFrame) -> None:
    """Store a run; its registry entry, written last, makes it visible."""
    path = new_attempt(_run_root(spark, data_dir, run_id))
    save_dataset(outputs.select(*SCORER_OUTPUTS.names), f"{path}/scorer_outputs")
    save_dataset(entry.select(*MODEL_RUNS.names), f"{path}/model_runs")


def read_run(spark: SparkSession, data_dir: str, run_id: int) -> tuple[DataFrame, DataFrame]:
    """Registry entry and outputs of one run, delivered or published."""
    published = published_run(spark, data_dir, run_id)
    runs, outputs = published or (read_model_runs(spark, data_dir), read_scorer_outputs(spark, data_dir))
    mine = F.col("run_id") == F.lit(run_id)
    return runs.where(mine), outputs.where(mine)
