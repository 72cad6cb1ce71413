"""Embeddings linked where their cosine reaches a threshold.

Random hyperplanes give each vector a row of signs; a table keeps some of them as the key of a bucket. Similar
vectors share the bucket of at least one table with a probability that sets the number of tables. Inside a bucket
every pair's cosine is computed in double precision, in cells of bounded size. A pair counts only in the first
table where it meets, so links are counted once without a list of pairs, and components follow from a few links
per vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialworks.llm.components import connected_components, local_roots
from trialworks.llm.pair_cells import deal_cells, map_cells
from trialworks.llm.storage import id_then_row, row_of, staged
from trialworks.llm.text_units import binary_parts

BLOCK_ROWS = 2048


def hash_tables(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Signs per table and number of tables.

    Signs grow with the logarithm of the number of vectors, so that buckets of unrelated vectors stay small."""
    signs = min(30, max(8, round(math.log2(max(2, vectors)))))
    same = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, math.ceil(math.log(1 - recall) / math.log(1 - same))


def _sign_keys(signs: int, tables: int):
    """For each vector: itself at length 1 in double precision, and its key in every table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            lists = batch["vector"]
            flat, sizes = lists.flatten().to_numpy(zero_copy_only=False).astype(float), lists.value_lengths().to_numpy(zero_copy_only=False)
            starts = np.r_[0, np.cumsum(sizes)]
            for size in np.unique(sizes):
                if size not in planes:
                    planes[size] = np.random.default_rng(int(size)).standard_normal((size, signs * tables))
                own = np.flatnonzero(sizes == size)
                x = flat[starts[own][:, None] + np.arange(size)]
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                bits = (x @ planes[size] > 0).reshape(len(own), tables, signs)
                keys = (bits * (1 << np.arange(signs))).sum(2).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(own)), pa.array([v.tobytes() for v in x], pa.binary()),
                                                  pa.array([k.tobytes() for k in keys], pa.binary()), pa.array(keys.tolist(), pa.list_(pa.int32())),
                                                  pa.array(np.full(len(own), size, np.int32))], names=["row", "unit", "keys", "key", "size"])
    return run


def _compare(cosine: float, tables: int):
    """For each vector of a cell: how many others it links to, and one vector that it is joined with."""
    def work(table: pa.Table, starts: np.ndarray) -> pa.Table:
        row, side, place = (table[c].to_numpy() for c in ("row", "side", "place"))
        flat, begins = binary_parts(table["unit"].chunk(0), np.float64)
        keys = binary_parts(table["keys"].chunk(0), np.int32)[0].reshape(-1, tables)
        count, to = np.zeros(len(row), np.int64), row.copy()
        for s, e in zip(starts[:-1], starts[1:]):
            if e - s < 2:
                continue
            x = flat[begins[s]:begins[e]].reshape(e - s, -1)
            cut = int(np.searchsorted(side[s:e], 1))
            left, right = (x, x) if cut == e - s else (x[:cut], x[cut:])
            a, b = np.nonzero(left @ right.T >= cosine)
            if cut < e - s:
                b += cut
            else:
                a, b = a[a < b], b[a < b]
            if len(a):
                # Keys are compared a table at a time; most pairs have met in an earlier one.
                first = np.ones(len(a), bool)
                for t in range(place[s]):
                    first &= keys[s + a, t] != keys[s + b, t]
                count[s:e] += np.bincount(np.r_[a[first], b[first]], minlength=e - s)
                to[s:e] = row[s + local_roots(e - s, a, b)]
        some = np.flatnonzero((count > 0) | (to != row))
        return pa.table({"row": row[some], "n": count[some], "to": to[some]})
    return work


def similar_vectors(vectors: DataFrame, vector: str, vec_id: str, cosine: float = 0.95, recall: float = 0.995) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors found with a cosine of ``cosine`` or more; a pair at the threshold is found with
    probability ``recall``, closer pairs more surely. ``component_id`` is the least vec_id reachable over links, and
    ``kept`` is true where that is the row's own. Vectors that are null, empty or zero, or hold a null or non-finite
    component, link with nothing, and vectors of different length do not link. Null and repeated ids keep a row each;
    of repeated ids only one is kept. An empty table gives an empty result."""
    numbered = staged(vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
                      .withColumn("row", F.monotonically_increasing_id()), "vectors")
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound = numbered.where(finite & F.exists("vector", lambda v: v != 0))
    signs, tables = hash_tables(numbered.count(), cosine, recall)
    signed = staged(sound.select("row", "vector").mapInArrow(
        _sign_keys(signs, tables), "row long, unit binary, keys binary, key array<int>, size int"), "signs")
    placed = signed.select("row", "size", F.posexplode("key").alias("place", "sign")) \
        .select("row", "place", F.xxhash64("size", "place", "sign").alias("bucket"))
    shared = placed.groupBy("bucket").count().where("count > 1").select("bucket", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    dealt = deal_cells(placed.join(shared, "bucket"), "bucket", "row", "blocks").join(signed.select("row", "unit", "keys"), "row") \
        .select("row", "cell", "side", "place", "unit", "keys")
    found = staged(map_cells(dealt, _compare(cosine, tables), "row long, n long, to long"), "vector-links")
    joined = connected_components(found.select(F.col("row").alias("a"), F.col("to").alias("b"))).withColumnRenamed("node", "row")
    linked = numbered.select("id", "row").join(found.groupBy("row").agg(F.sum("n").alias("n")), "row", "left").join(joined, "row", "left") \
        .withColumn("component", F.coalesce("component", "row"))
    firsts = linked.groupBy("component").agg(F.min("id").alias("component_id"), row_of(F.min(id_then_row("id", "row"))).alias("first_row"))
    return linked.join(firsts, "component").select(
        F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), "component_id", (F.col("row") == F.col("first_row")).alias("kept"))
