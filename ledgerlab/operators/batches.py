"""Apply a pandas function to column batches of a DataFrame.

The function receives each Arrow batch as a pandas frame and returns the
columns it computes (a frame or a dict of columns, one value per row).  They
are added to the input's columns, replacing any column of the same name, and
the declared ``added`` schema types them.  Batches are processed where the
partitions live; nothing is gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame | dict],
                added: T.StructType) -> DataFrame:
    """``df`` with the columns ``fn`` computes per batch added or replaced."""
    replaced = {f.name: f for f in added.fields}
    out_schema = T.StructType([replaced.get(f.name, f) for f in df.schema.fields]
                              + [f for f in added.fields if f.name not in set(df.columns)])
    order = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            computed = fn(pdf)
            columns = computed if isinstance(computed, dict) else {c: computed[c] for c in computed.columns}
            merged = pdf.assign(**{name: list(values) if not isinstance(values, pd.Series) else values.values
                                   for name, values in columns.items()})
            yield merged[order]

    return df.mapInPandas(run, out_schema)
