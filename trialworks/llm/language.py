"""Language of texts by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.llm.sampling import bounded_sample
from trialworks.llm.text_units import code_units, ngram_hashes, unit_blocks

ORDERS, BITS = (1, 2, 3), 16
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``log_odds`` has a row for each hashed n-gram and a column for each language."""
    languages: list[str]
    log_odds: np.ndarray
    prior: np.ndarray


def _units(text: Column | str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    letters = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+", " ")
    return code_units(F.concat(F.lit(" "), letters, F.lit(" ")))


def _grams(units: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts = [ngram_hashes(units, starts, order, BITS) for order in ORDERS]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _count_grams(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << BITS), np.int64)
        for batch in batches:
            spoken = batch["language"].to_numpy(zero_copy_only=False)
            for row, units, starts in unit_blocks(batch["units"]):
                grams, owner = _grams(units, starts)
                counts += np.bincount((spoken[row + owner].astype(np.int64) << BITS) | grams, minlength=counts.size).reshape(counts.shape)
        language, gram = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(gram), pa.array(counts[language, gram])], names=["language", "gram", "n"])
    return run


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang", doc_id: str = "doc_id",
                  per_language: int = 4000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language, chosen by a hash of their id.

    Rows without a language are left out; without any, the model knows none."""
    sample = bounded_sample(labelled.select(doc_id, text, language), doc_id, language, per_language)
    languages = sorted(r[0] for r in sample.select(language).distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0))
    index = F.array_position(F.array(*[F.lit(x) for x in languages]), F.col(language)) - 1
    counted = sample.select(index.cast("int").alias("language"), _units(text).alias("units")) \
        .mapInArrow(_count_grams(languages), "language long, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((1 << BITS, len(languages)), smoothing)
    counts[counted["gram"].to_numpy(), counted["language"].to_numpy()] += counted["n"].to_numpy()
    log_odds = np.log(counts / counts.sum(0))
    # What all languages share cancels out; without it, sums stay small and exact.
    return LanguageModel(languages, (log_odds - log_odds.mean(1, keepdims=True)).astype(np.float32), np.zeros(len(languages)))


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for a whole text.

    A text that is null or has no letters is ``und`` with score 0, and so is every text if the model knows no
    language. The score is the language's share when the evidence is averaged over the text's length to the power
    of a half, since neighbouring n-grams aren't independent. Ties go to the language that sorts first."""
    column = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    languages, log_odds, prior = model.languages, np.ascontiguousarray(model.log_odds.T), model.prior

    @F.arrow_udf("lang string, score double")
    def predict(units: pa.Array) -> pa.Array:
        best, share = np.zeros(len(units), np.int64), np.zeros(len(units))
        for row, block, starts in unit_blocks(units):
            n = len(starts) - 1
            grams, owner = _grams(block, starts)
            sums = np.stack([np.bincount(owner, odds[grams], n) for odds in log_odds], 1) + prior
            evidence = sums / np.sqrt(np.maximum(1, np.diff(starts)))[:, None]
            power = np.exp(evidence - evidence.max(1, keepdims=True))
            best[row:row + n] = sums.argmax(1)
            share[row:row + n] = power.max(1) / power.sum(1)
        return pa.StructArray.from_arrays([pa.array(np.array(languages, object)[best], pa.string()), pa.array(share)], names=["lang", "score"])
    return F.when(F.coalesce(column, F.lit("")).rlike(r"\p{L}"), predict(_units(column))).otherwise(unknown)
