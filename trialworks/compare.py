"""Run reference SQL on DuckDB over the same Parquet tables and compare with a Spark result."""

from __future__ import annotations

import math
import os
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    import duckdb
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            path = os.path.join(data_dir, name).replace("'", "''")
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if hasattr(value, "item"):
        return _normal(value.item(), digits)
    return value


def rows_of(frame: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    rows = [tuple(_normal(v, digits) for v in row) for row in frame.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def compare(spark_df: DataFrame, sql: str, data_dir: str, digits: int = 6) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when they agree)."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns {list(got.columns)} != {list(want.columns)}")
        return problems
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    a = Counter(rows_of(got, list(got.columns), digits))
    b = Counter(rows_of(want, list(want.columns), digits))
    missing = list((b - a).elements())
    extra = list((a - b).elements())
    if missing or extra:
        problems.append(f"{len(extra)} rows only in Spark, e.g. {extra[:2]}; "
                        f"{len(missing)} rows only in SQL, e.g. {missing[:2]}")
    return problems
