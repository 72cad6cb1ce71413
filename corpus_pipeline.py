"""A training corpus from raw documents: bad and toxic texts go, then copies and near copies, and the rest is packed.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written and read again as the next one's
``docs``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialworks.llm import stages
from trialworks.llm.storage import staged
from trialworks.sources.tables import read_table

STAGES = [
    ("quality", stages.keep_good),
    ("toxicity", stages.drop_toxic),
    ("exact copies", stages.drop_copies),
    ("near copies", stages.drop_near_copies),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
