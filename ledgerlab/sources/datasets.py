"""Stored datasets: write, read back, and path-keyed extracts reused across runs.

A dataset folder holds one or more *attempts*; each attempt is a complete
Parquet write that Spark finishes with a ``_SUCCESS`` marker.  Readers take the
newest complete attempt, so a write cut short by a stop is simply ignored and
never has to be deleted, and a refresh is a new attempt next to the old ones.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlab.session import run_token, work_dir

ATTEMPT_PREFIX = "attempt="


def location_key(path: str) -> str:
    """Short stable name of a folder, to key what was built from it.

    A URI is taken as it is; only a plain local path depends on where the
    process runs.
    """
    whole = path if ":/" in path else os.path.abspath(path)
    return hashlib.sha1(whole.rstrip("/").encode()).hexdigest()[:12]


def content_key(df: DataFrame) -> str:
    """Short name of a table's rows, whatever their order: equal rows, equal name."""
    whole = F.xxhash64(*df.columns, *(F.isnull(c) for c in df.columns))
    n, mixed, total = df.agg(F.count(F.lit(1)), F.bit_xor(whole), F.sum(whole.cast("decimal(20,0)"))).first()
    return hashlib.sha1(f"{n}:{mixed}:{total}".encode()).hexdigest()[:12]


def filesystem(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path`` (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the folder holds a finished Spark write."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def complete_attempts(spark: SparkSession, root: str, marker: str = "") -> list[str]:
    """Complete attempt folders under ``root``, oldest first.

    An attempt is complete when ``<attempt>/<marker>/_SUCCESS`` exists (the
    attempt's own ``_SUCCESS`` when ``marker`` is empty).
    """
    fs, jpath = filesystem(spark, root)
    if not fs.exists(jpath):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(jpath)
                   if st.isDirectory() and st.getPath().getName().startswith(ATTEMPT_PREFIX))
    base = root.rstrip("/")
    return [f"{base}/{n}" for n in names if is_complete(spark, f"{base}/{n}/{marker}".rstrip("/"))]


def latest_attempt(spark: SparkSession, root: str, marker: str = "") -> str | None:
    """Newest complete attempt under ``root``, or None."""
    found = complete_attempts(spark, root, marker)
    return found[-1] if found else None


def new_attempt(root: str) -> str:
    """A fresh, sortable attempt folder name under ``root``."""
    return f"{root.rstrip('/')}/{ATTEMPT_PREFIX}{run_token()}"


def save_dataset(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet into a folder that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_dataset(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored dataset back, with its stored (or the given) schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_table(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as a new attempt under ``root`` and return the stored rows.

    The returned DataFrame reads the written files, which cuts the lineage of
    everything computed before the write.
    """
    path = new_attempt(root)
    save_dataset(df, path, partition_by)
    stored = load_dataset(df.sparkSession, path)
    return stored.select(*df.columns)


def save_if_changed(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Store ``df`` as a new attempt under ``root`` unless the newest one has the same rows; return its folder."""
    spark, columns = df.sparkSession, sorted(df.columns)
    found = latest_attempt(spark, root)
    if found and content_key(load_dataset(spark, found, df.schema).select(columns)) == content_key(df.select(columns)):
        return found
    path = new_attempt(root)
    save_dataset(df, path, partition_by)
    return path


def sized(df: DataFrame) -> DataFrame:
    """``df`` stored and read back, so that Spark knows its size and broadcasts it in joins only if it is small."""
    return job_table(df.sparkSession, "small", df)


def job_table(spark: SparkSession, job: str, df: DataFrame,
              partition_by: Sequence[str] = (), root: str | None = None) -> DataFrame:
    """Write a job's result table below the working folder and read it back."""
    return write_table(df, root or f"{work_dir(spark)}/tables/{job}", partition_by)


def cached_dataset(spark: SparkSession, root: str, build: Callable[[], DataFrame],
                   refresh: bool = False, partition_by: Sequence[str] = ()) -> DataFrame:
    """Return the dataset stored under ``root``, building it only when needed.

    * a complete attempt exists and ``refresh`` is false: read it, without
      calling ``build`` (the source is not touched);
    * otherwise ``build()`` is written as a new attempt and read back.

    Rows always come from the stored files, so a fresh build and a reuse give
    the same result.
    """
    if not refresh:
        found = latest_attempt(spark, root)
        if found is not None:
            return load_dataset(spark, found)
    built = build()
    path = new_attempt(root)
    save_dataset(built, path, partition_by)
    return load_dataset(spark, path).select(*built.columns)
