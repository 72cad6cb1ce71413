"""Running count of distinct subjects with a complete submission per wave file, from a stream.

Questionnaire exports land as Parquet files in a folder. The stream scores
each row, keeps complete rows with a subject, labels them from the wave
manifest (a stream-static join) and de-duplicates (label, subject)
pairs in the state store. Each new pair is appended once to a Parquet sink
whose commit log, together with the query checkpoint, makes the output
exactly-once: a query stopped at any point and started again on the same
folders neither loses nor repeats a pair. The per-label counts are an
aggregate over the sink.

The de-duplication keeps one state entry per (file, subject) pair with no
watermark: repeats arrive months apart, and a watermark would forget a
subject and count it twice. State grows with subjects, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialworks.functions.scoring import INSTRUMENTS, score_scale
from trialworks.functions.text import normalize_email
from trialworks.plans.study import ITEM_COLUMNS

SOURCE_SCHEMA = T.StructType(
    [T.StructField("submission_id", T.LongType()), T.StructField("source_file", T.StringType()),
     T.StructField("received_at", T.TimestampNTZType()), T.StructField("email", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in ITEM_COLUMNS])


def completed_pairs(stream: DataFrame, manifest: DataFrame) -> DataFrame:
    """Distinct (label, subject) pairs of complete submissions in a stream of raw rows."""
    scored = stream.select(
        "source_file", normalize_email("email").alias("email"),
        *[score_scale(inst).alias(inst.name) for inst in INSTRUMENTS])
    complete = scored.filter(F.col("email").isNotNull() & F.col("phq").isNotNull()
                             & F.col("gad").isNotNull() & F.col("ucla").isNotNull())
    files = manifest.select("source_file", "label")
    labelled = complete.join(files, "source_file")
    return labelled.select("label", "email").dropDuplicates(["label", "email"])


def run_wave_completion(spark: SparkSession, source_dir: str, manifest: DataFrame, work_dir: str,
                        files_per_trigger: int = 1) -> None:
    """Process every file now in ``source_dir`` and stop; resumes from ``work_dir`` when restarted."""
    stream = (spark.readStream.schema(SOURCE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))
    query = (completed_pairs(stream, manifest).writeStream
             .format("parquet")
             .option("path", f"{work_dir}/pairs")
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def wave_completion_counts(spark: SparkSession, manifest: DataFrame, work_dir: str) -> DataFrame:
    """Per manifest label: its wave and the distinct subjects counted so far (0 when none)."""
    pairs_schema = "label string, email string"
    pairs = spark.read.schema(pairs_schema).parquet(f"{work_dir}/pairs")
    counts = pairs.groupBy("label").agg(F.count(F.lit(1)).alias("n_subjects"))
    labels = manifest.select("label", F.col("wave").cast("int").alias("wave")).distinct()
    return labels.join(counts, "label", "left").select(
        "label", "wave", F.coalesce(F.col("n_subjects"), F.lit(0)).cast("long").alias("n_subjects"))
