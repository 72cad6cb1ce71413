from pyspark.sql import functions as F

from trialworks.llm.repeated_passages import cut_repeated_passages
from trialworks.llm.storage import staged


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    table = staged(spark.range(1000).repartition(3, "id").groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert not _shuffle_files(spark) - before
    assert {tuple(r) for r in table.collect()} == {(k, 143 if k < 6 else 142) for k in range(7)}


def test_passages_are_found_without_leaving_shuffle_files(spark, table):
    docs = table([(i, " ".join(f"w{i % 5}-{j}" for j in range(30))) for i in range(20)], "doc_id long, text string")
    docs = staged(docs, "documents")
    before = _shuffle_files(spark)
    cut = cut_repeated_passages(docs, "text", "doc_id")
    assert not _shuffle_files(spark) - before
    assert {r.doc_id for r in cut.collect() if r.n_removed == 0} == set(range(5))
