"""Readers of the stored tables and writers of the job outputs."""

from ledgerlab.sources.datasets import (
    cached_dataset,
    job_table,
    load_dataset,
    save_dataset,
    write_table,
)
from ledgerlab.sources.tables import (
    SCHEMAS,
    SchemaMismatch,
    read_label_decisions,
    read_ledger_lines,
    read_model_runs,
    read_scorer_outputs,
    read_table,
    read_wordpiece_vocab,
)

__all__ = [
    "SCHEMAS",
    "SchemaMismatch",
    "cached_dataset",
    "job_table",
    "load_dataset",
    "read_label_decisions",
    "read_ledger_lines",
    "read_model_runs",
    "read_scorer_outputs",
    "read_table",
    "read_wordpiece_vocab",
    "save_dataset",
    "write_table",
]
