"""Toxicity scores from character n-grams: a linear classifier over naive Bayes log-count ratios.

A text's features are the hashed character n-grams that occur in it. Each is scaled by the log ratio of how
often it occurs in toxic and in other texts, so that the linear weights start from what naive Bayes knows.
Only the n-grams that tell the labels apart best are kept, which keeps long texts from adding up noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.llm.logistic import fit_logistic, sigmoid
from trialworks.llm.sampling import bounded_sample
from trialworks.llm.storage import staged
from trialworks.llm.text_units import code_units, ngram_hashes, unit_blocks

ORDERS, BITS = (3, 5, 7), 20
#: Characters whose n-grams are sorted at once.
_BLOCK = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` has one value for each hashed n-gram, 0 for most."""
    weights: np.ndarray
    bias: float


def _units(text: Column | str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return code_units(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")))


def _present(units: np.ndarray, starts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, n-gram) of every wanted n-gram that occurs in a text, once each."""
    found = []
    for order in ORDERS:
        grams, owner = ngram_hashes(units, starts, order, BITS)
        hit = wanted[grams]
        found.append((owner[hit].astype(np.int64) << BITS) | grams[hit])
    both = np.unique(np.concatenate(found))
    return both >> BITS, both & ((1 << BITS) - 1)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every n-gram: how many of the task's toxic and other texts have it."""
    counts, every = np.zeros((2, 1 << BITS), np.int32), np.ones(1 << BITS, bool)
    for batch in batches:
        label = batch["label"].to_numpy(zero_copy_only=False)
        for row, units, starts in unit_blocks(batch["units"], _BLOCK):
            owner, grams = _present(units, starts, every)
            for kind in (0, 1):
                counts[kind] += np.bincount(grams[label[row + owner] == kind], minlength=1 << BITS).astype(np.int32)
    seen = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])], names=["gram", "clean", "toxic"])


def _feature_rows(wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, units, starts in unit_blocks(batch["units"], _BLOCK):
                owner, grams = _present(units, starts, wanted)
                ends = np.searchsorted(owner, np.arange(len(starts))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch["label"].slice(row, len(starts) - 1), pa.ListArray.from_arrays(pa.array(ends), pa.array(grams))],
                                                 names=["label", "grams"])
    return run


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", doc_id: str = "doc_id",
                 per_class: int = 4000, features: int = 2048, smoothing: float = 1.0, penalty: float = 1e-4) -> ToxicityModel:
    """Learn from about ``per_class`` texts of each label (1 toxic, 0 not), chosen by a hash of their id.

    Rows without a label are left out. Where a label has no texts, every score is 0.5 or less."""
    chosen = bounded_sample(labelled.select(doc_id, text, label), doc_id, label, per_class)
    sample = staged(chosen.select(F.col(label).cast("int").alias("label"), _units(text).alias("units")), "toxicity-sample")
    sizes = {r[0]: r[1] for r in sample.groupBy("label").count().collect()}
    clean_texts, toxic_texts = sizes.get(0, 0), sizes.get(1, 0)
    weights = np.zeros(1 << BITS, np.float32)
    if not clean_texts or not toxic_texts:
        return ToxicityModel(weights, -1.0)
    toxic = (F.col("toxic") + smoothing) / (toxic_texts + 2 * smoothing)
    clean = (F.col("clean") + smoothing) / (clean_texts + 2 * smoothing)
    pooled = (F.col("toxic") + F.col("clean") + 2 * smoothing) / (toxic_texts + clean_texts + 4 * smoothing)
    apart = (toxic - clean) / F.sqrt(pooled * (1 - pooled) + 1e-9)
    best = sample.mapInArrow(_count_texts, "gram long, clean int, toxic int").groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")) \
        .select("gram", F.log(toxic / clean).alias("ratio"), F.abs(apart).alias("apart")) \
        .orderBy(F.desc("apart"), "gram").limit(features).collect()
    grams, ratio = np.array([r["gram"] for r in best]), np.array([r["ratio"] for r in best], np.float32)
    column = np.full(1 << BITS, -1)
    column[grams] = np.arange(len(grams))
    rows = sample.mapInArrow(_feature_rows(column >= 0), "label int, grams array<long>").toArrow()
    labels = rows["label"].to_numpy()
    matrix = np.zeros((len(labels), len(grams)), np.float32)
    lists = rows["grams"].combine_chunks()
    where = np.repeat(np.arange(len(labels)), lists.value_lengths().to_numpy(zero_copy_only=False))
    matrix[where, column[lists.flatten().to_numpy()]] = 1
    fitted, bias = fit_logistic(matrix * ratio, labels, penalty)
    weights[grams] = fitted * ratio
    return ToxicityModel(weights, bias)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a whole text, higher for more toxic; a null or empty text scores what no n-gram at all says."""
    weights, bias = model.weights, model.bias
    used = weights != 0

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = np.full(len(column), bias)
        for row, units, starts in unit_blocks(column, _BLOCK):
            owner, grams = _present(units, starts, used)
            out[row:row + len(starts) - 1] += np.bincount(owner, weights[grams], len(starts) - 1)
        return pa.array(sigmoid(out))
    return score(_units(text))
