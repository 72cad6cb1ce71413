"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.llm import byte_pairs, chat, exact_duplicates, language, near_duplicates, near_vectors, packing, page_text, quality, \
    repeated_passages, toxicity
from trialworks.llm.sampling import bounded_sample
from trialworks.sources.tables import read_table

#: Scores from which a text counts as toxic, and as good.
TOXIC_FROM, GOOD_FROM = 0.7, 0.5


def _id_remainder(doc_id: str, divisor: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def label_rows(spark: SparkSession, data_dir: str, docs: DataFrame, label: str, per_class: int = 4000) -> DataFrame:
    """(doc_id, text, label) of about ``per_class`` documents of each label to learn from; a third of the ids is held out.

    The sample is drawn from the labels alone. It is small at any size of ``docs``, so it goes to the texts."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", label]).where(_id_remainder("doc_id", 3) != 1)
    present = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    return docs.select("doc_id", "text").join(F.broadcast(bounded_sample(present, "doc_id", label, per_class)), "doc_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by word shingles with a Jaccard similarity of 0.8 or more."""
    return near_duplicates.similar_texts(read_table(spark, data_dir, "documents"), "text", "doc_id")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    text = page_text.main_text("html", page_text.fit_pages(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which of its exact copies stays."""
    return exact_duplicates.duplicate_texts(read_table(spark, data_dir, "documents"), "text", "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = toxicity.fit_toxicity(label_rows(spark, data_dir, docs, "toxic"))
    return docs.select("doc_id", (_id_remainder("doc_id", 3) == 1).alias("held_out"), toxicity.toxicity_score("text", model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in batches of like length, in tokens."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return packing.packed_batches(docs, byte_pairs.count_tokens(spark, "text", byte_pairs.read_ranks(spark)), "doc_id")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations without those that a longer one starts with, rendered as text."""
    return chat.render_conversations(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = _id_remainder("doc_id", 4) == 2
    model = language.fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.language_of("text", model).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    coded = docs.select("doc_id", byte_pairs.encode_and_decode(spark, "text", byte_pairs.read_ranks(spark)).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("coded.bytes", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.95 or more."""
    return near_vectors.similar_vectors(read_table(spark, data_dir, "embeddings"), "embedding", "vec_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = quality.fit_quality(docs, label_rows(spark, data_dir, docs, "quality"))
    return docs.select("doc_id", (_id_remainder("doc_id", 3) == 1).alias("held_out"), quality.quality_score("text", model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words or more that an earlier one holds."""
    cut = repeated_passages.cut_repeated_passages(read_table(spark, data_dir, "documents", ["doc_id", "text"]), "text", "doc_id")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
