"""Stages of a corpus pipeline: each takes (spark, docs, data_dir) and keeps or packs the rows of ``docs``.

``docs`` has at least doc_id and text. Filters return the rows they keep with all their columns, whatever
else the table has. Classifiers learn from the ``labels`` table of ``data_dir`` and the labelled rows of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.llm import byte_pairs, exact_duplicates, near_duplicates, packing, quality, toxicity
from trialworks.llm.queries import GOOD_FROM, TOXIC_FROM, label_rows
from trialworks.llm.storage import staged

#: Ids that are few enough to send to every executor, some 100 MB.
BROADCAST_IDS = 2_000_000


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, label_rows(spark, data_dir, docs, "quality"))
    return docs.where(quality.quality_score("text", model) >= GOOD_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    model = toxicity.fit_toxicity(label_rows(spark, data_dir, docs, "toxic"))
    return docs.where(toxicity.toxicity_score("text", model) < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that are equal without white space, keep one."""
    return _without_copies(docs, lambda rows, row_id: exact_duplicates.duplicate_texts(rows, "text", row_id))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the least id."""
    return _without_copies(docs, lambda rows, row_id: near_duplicates.similar_texts(rows, "text", row_id))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's place in batches of like length, in tokens."""
    return packing.packed_batches(docs, byte_pairs.count_tokens(spark, "text", byte_pairs.read_ranks(spark)), "doc_id")


def _without_copies(docs: DataFrame, find: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Rows of ``docs`` that ``find`` keeps.

    Where ids are null or repeat, rows are numbered in the order of their ids first, so that each stands for itself."""
    row_id = "row_id"
    while row_id in docs.columns:
        row_id += "_"
    rows, ids = docs.agg(F.count("*"), F.countDistinct("doc_id")).first()
    if rows == ids:
        docs = docs.withColumn(row_id, F.col("doc_id"))
    else:
        docs = staged(docs.orderBy(F.asc_nulls_last("doc_id")).withColumn(row_id, F.monotonically_increasing_id()), "numbered")
    dropped = staged(find(docs, row_id).where(~F.col("kept")).select(F.col("doc_id").alias(row_id)), "dropped")
    # Whole texts are shuffled only where the dropped ids are too many to go to them.
    few = dropped.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(dropped) if few else dropped, row_id, "left_anti").select(*[c for c in docs.columns if c != row_id])
