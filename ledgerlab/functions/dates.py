"""Calendar buckets used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_bucket(date_col="tx_date") -> Column:
    """Year and month as text, e.g. ``2022-07``; NULL stays NULL."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy-MM")


def year_bucket(date_col="tx_date") -> Column:
    """Year as text, e.g. ``2022``; NULL stays NULL."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy")


def lag_days(date_col="tx_date", posted_col="posted_at") -> Column:
    """Days from the transaction date to the date the line was posted."""
    return F.datediff(F.to_date(F.col(posted_col)), F.col(date_col))
