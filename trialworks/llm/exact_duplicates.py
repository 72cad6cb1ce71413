"""Exact duplicates of texts, found through an extendible-hash index on shared files.

Texts are equal when they are identical after white space is deleted. A directory over the leading bits of a text's
hash key names its bucket: it starts with one bucket and doubles while a bucket is overfull, which then splits on the
next bit. Every bucket is a range of keys. Its texts are sent to the task that owns it, which compares the bytes of
those with equal keys and chains different texts as entries of their own. A bucket that no bit can split, since one
text fills it, is shared by several tasks, whose entries are merged afterwards. The index holds one entry for each
distinct text, and every text finds its entry by bucket, key and digest. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.llm.storage import staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Most leading bits of a key that the directory tells apart, so that it stays small enough for every task.
MOST_BITS = 20


def grow_directory(counts: dict[int, int], bits: int, capacity: int) -> list[int]:
    """Bucket of every directory slot, for entries counted by the leading ``bits`` bits of their key.

    A bucket is named by its first slot at full depth. One that is overfull splits, and the directory doubles
    where the bucket is already as deep as the directory; a bucket as deep as the counts stays as it is."""
    depth, directory, local = 0, [0], {0: 0}
    held = {0: sum(counts.values())}
    while full := [b for b in held if held[b] > capacity and local[b] < bits]:
        for bucket in full:
            if local[bucket] == depth:
                depth += 1
                directory = [b for b in directory for _ in range(2)]
            local[bucket] += 1
            size = 1 << (bits - local[bucket])
            upper = bucket + size
            local[upper] = local[bucket]
            held[upper] = sum(counts.get(slot, 0) for slot in range(upper, upper + size))
            held[bucket] -= held[upper]
            width = 1 << (bits - depth)
            for slot in range(upper // width, (upper + size) // width):
                directory[slot] = upper
    return directory


def _directory(keys: DataFrame, capacity: int) -> tuple[int, DataFrame]:
    """Depth of the directory for a table of keys, and its slots with their bucket and the tasks that share it."""
    bits = min(MOST_BITS, (keys.count() // capacity).bit_length() + 3)
    counts = {r["slot"]: r["count"] for r in keys.groupBy(_slot(bits).alias("slot")).count().collect()}
    directory = grow_directory(counts, bits, capacity)
    depth = (len(directory) - 1).bit_length()
    held = dict.fromkeys(directory, 0)
    for slot, count in counts.items():
        held[directory[slot >> (bits - depth)]] += count
    slots = json.dumps([[bucket, 1 + held[bucket] // (capacity + 1)] for bucket in directory])
    table = keys.sparkSession.range(1).select(F.posexplode(F.from_json(F.lit(slots), "array<array<int>>")).alias("slot", "place"))
    return depth, staged(table.select("slot", F.col("place")[0].alias("bucket"), F.col("place")[1].alias("shares")), "directory")


def _slot(bits: int) -> Column:
    """The leading bits of the key."""
    return F.shiftrightunsigned("key", 64 - bits).cast("int") if bits else F.lit(0)


def duplicate_texts(docs: DataFrame, text: str, doc_id: str, capacity: int = 5_000) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the most characters in the original text stays, then the least doc_id (null
    last), then one of the rows that repeat that id. A null text counts as empty, and empty texts equal each
    other. ``text_sha256`` is the hash of the text without white space. ``capacity`` is the number of texts that a
    bucket of the index may hold before it splits. An empty table gives an empty result."""
    original = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.char_length(original).alias("n"),
                       F.regexp_replace(original, WHITE_SPACE, "").alias("bytes")) \
        .withColumn("key", F.xxhash64("bytes"))
    # More characters first, then the lower id: one number, so that its maximum needs no sort.
    order = F.col("n").cast("decimal(10,0)") * F.lit(Decimal(10) ** 20) \
        - F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("decimal(19,0)")
    keys = staged(rows.select("doc_id", "key", F.sha2("bytes", 256).alias("text_sha256"), order.alias("rank"),
                              F.monotonically_increasing_id().alias("row")), "keys")
    depth, directory = _directory(keys, capacity)

    def placed(df: DataFrame) -> DataFrame:
        return df.withColumn("slot", _slot(depth)).join(F.broadcast(directory), "slot").drop("slot")

    texts = placed(rows).withColumn("share", F.pmod(F.xxhash64("doc_id"), "shares")).repartition("bucket", "share")
    return _look_up(placed(keys), _index(texts.withColumn("rank", order)))


def _index(texts: DataFrame) -> DataFrame:
    """The entries of every bucket, from texts that lie with the tasks that own or share it."""
    entries = texts.groupBy("bucket", "share", "key", "bytes").agg(F.max("rank").alias("best"), F.count("*").alias("n")) \
        .select("bucket", "key", F.sha2("bytes", 256).alias("text_sha256"), "best", "n")
    return staged(entries.repartition("bucket").groupBy("bucket", "key", "text_sha256")
                  .agg(F.max("best").alias("best"), F.sum("n").alias("group_size")), "index")


def _look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Each row with its entry, searched in the row's bucket only."""
    entry = ["bucket", "key", "text_sha256"]
    found = rows.join(index, entry)
    stays = found.where("rank = best").groupBy(*entry).agg(F.min("row").alias("stays"), F.min("doc_id").alias("keep_id"))
    return rows.join(index.join(stays, entry), entry) \
        .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("stays")).alias("kept"), "text_sha256")
