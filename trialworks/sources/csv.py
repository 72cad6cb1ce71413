"""Read CSV exports: header row, several missing-value tokens, cleaned column names, typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialworks.functions.text import clean_name_py, unique_names
from trialworks.sources.xlsx import as_schema, typed_columns

MISSING_TOKENS = ("", "NA")


def read_csv_export(spark: SparkSession, path: str, missing: Sequence[str] = MISSING_TOKENS,
                    schema: StructType | str | None = None) -> DataFrame:
    """Every column read as text, tokens in ``missing`` turned into NULL (Spark's ``nullValue``
    takes a single token), headers cleaned to unique snake_case, then each column cast to long or
    double where that keeps every value as written. With a ``schema`` (cleaned names and types)
    only its columns are returned, in its types."""
    # Fields may hold doubled quotes and line breaks; the header is read as a row, since repeated names would be renamed.
    lossless = spark.read.option("inferSchema", False).option("multiLine", True).option("quote", '"').option("escape", '"')
    header = lossless.option("header", False).csv(path).first()
    raw = lossless.option("header", True).csv(path)
    names = unique_names([clean_name_py(c or "") for c in header])
    tokens = list(missing)
    cleaned = raw.select(*[F.when(~F.trim(F.col(f"`{c}`")).isin(tokens), F.col(f"`{c}`")).alias(n)
                           for c, n in zip(raw.columns, names)])
    return cleaned.select(*typed_columns(cleaned, names, as_schema(schema)))
