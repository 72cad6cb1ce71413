"""Readers of the study's Parquet tables.

Each table lives at ``<data_dir>/<name>.parquet``. Readers select only the
columns a job needs, so Parquet column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUESTIONNAIRE = "questionnaire_responses"
ARMS = "arm_assignments"
DEMOGRAPHICS = "demographics"
APP_USAGE = "app_usage"
ABSENCES = "session_absences"
INTAKE = "intake_forms"
MANIFEST = "wave_manifest"
HEADERS = "sheet_headers"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
