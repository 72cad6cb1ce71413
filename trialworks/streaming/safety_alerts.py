"""Alerts for the clinical team from a stream of arriving submissions: answers that report thoughts of self-harm.

Every alert is written once, as its submission arrives. Exports repeat rows, so the stream remembers the submissions it
has raised an alert for; alerts are rare, and this state lies on disk (RocksDB) and in the checkpoint. The file sink's
commit log and the checkpoint make a restart continue where the last batch ended, without losing or repeating an alert.
The record per subject is an aggregate over the alerts written so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialworks.functions.text import normalize_email
from trialworks.streaming.wave_completion import SOURCE_SCHEMA

#: PHQ-9's item on thoughts of self-harm, and its answers from "several days" up.
ITEM, LEAST, MOST = "phq_09", 2, 4
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_ALERTS = "submission_id long, email string, answer int, received_at timestamp_ntz"


def alerts(submissions: DataFrame) -> DataFrame:
    """One row per distinct submission that calls for an alert, whatever its other answers."""
    raised = submissions.where(F.col(ITEM).between(LEAST, MOST))
    return raised.select("submission_id", normalize_email("email").alias("email"), F.col(ITEM).alias("answer"), "received_at") \
        .dropDuplicates(["submission_id"])


def start_safety_alerts(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1) -> StreamingQuery:
    """Start on the files now in ``source_dir`` that ``work_dir`` has not seen; the query ends after the last of them."""
    stream = spark.readStream.schema(SOURCE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return alerts(stream).writeStream.format("parquet").option("path", f"{work_dir}/alerts") \
            .option("checkpointLocation", f"{work_dir}/checkpoint").outputMode("append").trigger(availableNow=True).start()
    finally:
        spark.conf.set(_STATE_STORE, before) if before else spark.conf.unset(_STATE_STORE)


def alert_records(spark: SparkSession, work_dir: str) -> DataFrame:
    """The alerts written so far per subject; those without an e-mail share a record."""
    written = spark.read.schema(_ALERTS).parquet(f"{work_dir}/alerts")
    return written.groupBy("email").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.max("answer").alias("highest_answer"),
        F.min("received_at").cast("timestamp").alias("first_alert_at"), F.max("received_at").cast("timestamp").alias("last_alert_at"))
