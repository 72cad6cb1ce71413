"""Write finished report tables as CSV files for people who read them outside Spark.

A report is already aggregated (arms by weeks by items, a few hundred rows), but
the writer does not gather it into one task: ``orderBy`` range-partitions the
rows, so the part files, taken in name order, hold the rows in report order.
An existing folder is never replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def export_report(df: DataFrame, path: str, order: Sequence[str | Column], header: bool = True) -> str:
    """Write ``df`` sorted by ``order``, missing values last, as CSV under ``path`` (which must not exist) and return the path."""
    last = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
    df.orderBy(*last).write.option("header", header).csv(path)
    return path
