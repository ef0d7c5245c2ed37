"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlab.operators.groups import connected_groups


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of ``links``; ``component`` is the smallest node connected to it."""
    return connected_groups(links, a, b).withColumnRenamed("group", "component")
