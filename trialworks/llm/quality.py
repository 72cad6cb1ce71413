"""Quality scores: random-indexing word vectors pooled per text, and a two-layer network.

Every word has a fixed random index vector with a few entries of 1 or -1. A word's vector is the sum of the
index vectors of its neighbours over the whole corpus, so words used alike get like vectors. Words are hashed
to a fixed number of rows. A text is described by the mean and the spread of its words' vectors and by
how alike neighbours are, and a small network turns that into a probability, which a temperature fitted on texts set aside calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.llm.logistic import sigmoid
from trialworks.llm.sampling import bounded_sample
from trialworks.llm.text_units import code_units, unit_blocks

WORD_BITS, DIMENSIONS, ENTRIES, WINDOW = 13, 32, 4, 2
POOLED = 2 * DIMENSIONS + 2
_LETTER, _SPACE = 1, 0


def _kinds() -> np.ndarray:
    """Kind of each code unit: white space, letter or digit, and one kind for every other sign."""
    return np.array([_SPACE if chr(c).isspace() else _LETTER if chr(c).isalnum() else 2 for c in range(1 << 16)], np.uint8)


def _words(units: np.ndarray, starts: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed row of every word, and its text. A word is a run of letters and digits, or a run of other signs."""
    if not len(units):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    kind = kinds[units]
    new = np.r_[True, kind[1:] != kind[:-1]]
    new[starts[:-1][starts[:-1] < len(units)]] = True
    first = np.flatnonzero(new)
    place = (np.arange(len(units)) - np.repeat(first, np.diff(np.r_[first, len(units)]))).astype(np.uint32)
    signs = (units.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    signs = (signs ^ (signs >> np.uint32(15))) * (place * np.uint32(0x85EBCA76) + np.uint32(0xC2B2AE3D))
    word = np.add.reduceat(signs, first, dtype=np.uint32) * np.uint32(0x27D4EB2F)
    kept = kind[first] != _SPACE
    return (word[kept] >> np.uint32(32 - WORD_BITS)).astype(np.int64), np.searchsorted(starts, first[kept], "right") - 1


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of every word's index vector."""
    random = np.random.default_rng(5)
    return random.integers(0, DIMENSIONS, (1 << WORD_BITS, ENTRIES)), random.choice([-1.0, 1.0], (1 << WORD_BITS, ENTRIES))


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's share of every word's vector."""
    kinds, (places, signs) = _kinds(), _index_vectors()
    total = np.zeros((1 << WORD_BITS) * DIMENSIONS)
    for batch in batches:
        for _, units, starts in unit_blocks(batch["units"]):
            word, owner = _words(units, starts, kinds)
            for gap in range(1, WINDOW + 1):
                near = owner[gap:] == owner[:-gap]
                left, right = word[:-gap][near], word[gap:][near]
                for a, b in ((left, right), (right, left)):
                    for entry in range(ENTRIES):
                        total += np.bincount(a * DIMENSIONS + places[b, entry], signs[b, entry], len(total))
    total = total.reshape(-1, DIMENSIONS).astype(np.int64)
    seen = np.flatnonzero(total.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *[pa.array(total[seen, d]) for d in range(DIMENSIONS)]],
                                     names=["word", *[f"d{d}" for d in range(DIMENSIONS)]])


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """One vector of length 1 for each hashed word, from the neighbours it has in all texts of ``docs``."""
    names = [f"d{d}" for d in range(DIMENSIONS)]
    schema = "word long, " + ", ".join(f"{n} long" for n in names)
    summed = docs.select(code_units(F.col(text)).alias("units")).mapInArrow(_sum_contexts, schema) \
        .groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    vectors = np.zeros((1 << WORD_BITS, DIMENSIONS), np.float32)
    if summed.num_rows:
        vectors[summed["word"].to_numpy()] = np.stack([summed[n].to_numpy() for n in names], 1)
    # Most words stand near the same frequent ones; without what all have in common, their vectors tell them apart.
    used = vectors.any(1)
    vectors[used] = _unit(vectors[used])
    vectors[used] = _unit(vectors[used] - vectors[used].mean(0)) if used.any() else 0
    return vectors


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))


def _pool(vectors: np.ndarray, kinds: np.ndarray, units: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each text: mean and standard deviation of its word vectors, how alike neighbours are, and the log of its words."""
    n = len(starts) - 1
    word, owner = _words(units, starts, kinds)
    out = np.zeros((n, POOLED), np.float32)
    if len(word):
        count = np.bincount(owner, minlength=n)
        full = np.flatnonzero(count)
        first = np.searchsorted(owner, full)
        chosen, number = vectors[word], count[full][:, None]
        mean = np.add.reduceat(chosen, first) / number
        square = np.add.reduceat(chosen * chosen, first) / number
        alike = np.where(owner[1:] == owner[:-1], np.einsum("ij,ij->i", chosen[1:], chosen[:-1]), 0)
        same = np.bincount(owner[1:], alike, n)[full][:, None] / np.maximum(1, number - 1)
        out[full] = np.hstack([mean, np.sqrt(np.maximum(0, square - mean * mean)), same, np.log1p(number) / 5])
    return out


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, scaling of the pooled features, the network's two layers and the temperature."""
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum(0, (pooled - self.centre) / self.scale @ w1 + b1) @ w2 + b2


def _fit_network(x: np.ndarray, y: np.ndarray, hidden: int, steps: int = 600, rate: float = 0.01) -> tuple:
    """Two layers trained on the whole sample at each step; both labels weigh the same in total."""
    random = np.random.default_rng(3)
    parts = [random.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, np.sqrt(2 / hidden), hidden), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    balance = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    for step in range(1, steps + 1):
        inner = np.maximum(0, x @ parts[0] + parts[1])
        error = (sigmoid(inner @ parts[2] + parts[3]) - y) * balance
        back = np.outer(error, parts[2]) * (inner > 0)
        for i, gradient in enumerate((x.T @ back + 1e-4 * parts[0], back.sum(0), inner.T @ error + 1e-4 * parts[2], error.sum(keepdims=True))):
            first[i] = 0.9 * first[i] + 0.1 * gradient
            second[i] = 0.999 * second[i] + 0.001 * gradient ** 2
            parts[i] = parts[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return parts[0], parts[1], parts[2], float(parts[3][0])


def fit_quality(docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "quality", doc_id: str = "doc_id",
                per_class: int = 4000, hidden: int = 16) -> QualityModel:
    """Word vectors from all of ``docs``, and a network from about ``per_class`` labelled texts of each label (1 good, 0 bad).

    A fifth of the sample is set aside to fit the temperature. Where a label has no texts, every score is 0.5."""
    vectors, kinds = word_vectors(docs, text), _kinds()

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, units, starts in unit_blocks(batch["units"]):
                pooled = _pool(vectors, kinds, units, starts)
                yield pa.RecordBatch.from_arrays([batch["label"].slice(row, len(pooled)), pa.array([p.tobytes() for p in pooled], pa.binary())],
                                                 names=["label", "pooled"])

    chosen = bounded_sample(labelled.select(doc_id, text, label), doc_id, label, per_class)
    rows = chosen.orderBy(F.xxhash64(doc_id)).select(F.col(label).cast("int").alias("label"), code_units(F.col(text)).alias("units")) \
        .mapInArrow(pool, "label int, pooled binary").toArrow()
    y = rows["label"].to_numpy()
    x = np.array([np.frombuffer(p, np.float32) for p in rows["pooled"].to_pylist()]).reshape(len(y), POOLED)
    if len(np.unique(y)) < 2:
        return QualityModel(vectors, np.zeros(POOLED), np.ones(POOLED), (np.zeros((POOLED, 1)), np.zeros(1), np.zeros(1), 0.0), 1.0)
    aside = np.arange(len(y)) % 5 == 4
    centre, scale = x.mean(0), x.std(0) + 1e-3
    layers = _fit_network((x[~aside] - centre) / scale, y[~aside], hidden)
    model = QualityModel(vectors, centre, scale, layers, 1.0)
    logits, truth = model.logits(x[aside]), y[aside]
    temperatures = np.geomspace(0.25, 16, 49)
    loss = [-np.log(np.clip(np.where(truth == 1, p := sigmoid(logits / t), 1 - p), 1e-9, 1)).mean() if len(truth) else 0 for t in temperatures]
    return QualityModel(vectors, centre, scale, layers, float(temperatures[int(np.argmin(loss))]))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a whole text is good; a null or empty text is scored as one without words."""
    column = F.col(text) if isinstance(text, str) else text
    kinds = _kinds()

    @F.arrow_udf("double")
    def score(units: pa.Array) -> pa.Array:
        out = np.empty(len(units))
        for row, block, starts in unit_blocks(units):
            out[row:row + len(starts) - 1] = model.logits(_pool(model.vectors, kinds, block, starts)) / model.temperature
        return pa.array(sigmoid(out))
    return score(code_units(column))
