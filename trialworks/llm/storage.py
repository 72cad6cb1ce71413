"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts the lineage, survives lost executors and lets later steps
read only the columns they need.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.session import checkpoint_dir


_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside remove their shuffle files when they end, not when the JVM next collects garbage."""
    before = spark.conf.get(_REMOVE_SHUFFLES, None)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before) if before else spark.conf.unset(_REMOVE_SHUFFLES)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under a new folder of the shared storage and return the written table."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/corpus/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_ROWS = Decimal(10) ** 19


def id_then_row(id_col: str, row: str) -> Column:
    """One number that orders rows by id, null last, and equal ids by row number; its minimum needs no sort."""
    last = F.coalesce(F.col(id_col), F.lit((1 << 63) - 1))
    return last.cast("decimal(19,0)") * F.lit(_ROWS) + F.col(row).cast("decimal(19,0)")


def row_of(first: Column | str) -> Column:
    """The row number that a value of ``id_then_row`` holds."""
    return F.pmod(F.col(first) if isinstance(first, str) else first, F.lit(_ROWS)).cast("long")
