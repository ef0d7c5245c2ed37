"""Declared schemas of the stored tables and a reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER_LINES = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("tx_date", T.DateType()),
    T.StructField("posted_at", T.TimestampNTZType()),
    T.StructField("description", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("rule_based_label", T.StringType()),
])

LABEL_DECISIONS = T.StructType([
    T.StructField("decision_id", T.LongType()),
    T.StructField("tx_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("reviewer_id", T.LongType()),
    T.StructField("decided_at", T.TimestampNTZType()),
])

MODEL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("weight_decay", T.DoubleType()),
    T.StructField("max_length", T.IntegerType()),
])

SCORER_OUTPUTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("tx_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampNTZType()),
])

WORDPIECE_VOCAB = T.StructType([
    T.StructField("piece_id", T.IntegerType()),
    T.StructField("piece", T.StringType()),
])

SCHEMAS = {
    "ledger_lines": LEDGER_LINES,
    "label_decisions": LABEL_DECISIONS,
    "model_runs": MODEL_RUNS,
    "scorer_outputs": SCORER_OUTPUTS,
    "wordpiece_vocab": WORDPIECE_VOCAB,
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True)
                             for f in dtype.fields])
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType),
                         _strip_nullability(dtype.valueType), True)
    return dtype


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif _strip_nullability(have[field.name]) != _strip_nullability(field.dataType):
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Schema checks already passed, keyed by path, declared schema and the file's
# modification time and size, so a table is inferred once per change.
_CHECKED: set[tuple] = set()


def _file_version(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    status = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath)
    return status.getModificationTime(), status.getLen()


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a stored Parquet table with its declared schema.

    The stored schema is checked first, so a missing or mistyped column fails
    here instead of silently reading as NULL.  A check that passed is
    remembered until the file (or folder) changes.
    """
    declared = schema or SCHEMAS[name]
    path = table_path(data_dir, name)
    key = (path, declared.json(), _file_version(spark, path))
    if key not in _CHECKED:
        check_schema(spark.read.parquet(path).schema, declared, name)
        _CHECKED.add(key)
    return spark.read.schema(declared).parquet(path)


def read_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction lines as delivered, copies and versions included."""
    return read_table(spark, data_dir, "ledger_lines")


def read_label_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviewers' decision log."""
    return read_table(spark, data_dir, "label_decisions")


def read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry of trained classifiers."""
    return read_table(spark, data_dir, "model_runs")


def read_scorer_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored logits per run, epoch and transaction."""
    return read_table(spark, data_dir, "scorer_outputs")


def read_wordpiece_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subword vocabulary."""
    return read_table(spark, data_dir, "wordpiece_vocab")
