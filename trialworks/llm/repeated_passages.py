"""Passages that an earlier document already holds, found by windows of consecutive words and cut out of texts.

Most windows of a corpus occur once, so two passes keep them out of the shuffle:

1. A count-min sketch of all windows. Every task sketches its own texts, the sketches are added up segment by
   segment, and the cells that count two or more stay as bitmaps. Collisions only overestimate, so a repeated window
   is never missed.
2. Only windows estimated as repeated are grouped exactly. A task settles first what its own texts repeat among each
   other and sends each window once, for its first document, so even a passage of a third of all documents reaches
   the task of its window in as many rows as there were blocks of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.llm.shingles import HashTables, mix
from trialworks.llm.storage import shuffles_removed, staged
from trialworks.llm.text_units import binary_parts

#: Bytes of text hashed at once, windows that a task settles at once, cells of a segment of the sketch.
BLOCK_BYTES, BLOCK_WINDOWS, SEGMENT = 1 << 20, 1 << 21, 1 << 20
ROWS = 2
#: Runs of repeated windows that are few enough to send to every executor, about 50 MB.
BROADCAST_RUNS = 2_000_000


def window_hashes(data: np.ndarray, starts: np.ndarray, words: int, tables: HashTables) -> tuple[np.ndarray, ...]:
    """Hash of 64 bits, another of 31, text and place (from 0) of every run of ``words`` words inside a text.

    ``data`` holds the texts in UTF-8, ``starts`` where each starts and the end of the last."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    begins = np.zeros(len(data) + 1, bool)
    begins[starts] = True
    first = np.flatnonzero(~space & (begins[:-1] | np.r_[True, space[:-1]]))
    last = np.flatnonzero(~space & (begins[1:] | np.r_[space[1:], True]))
    if len(first) < words:
        return np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
    power, inverse = tables.powers(len(data))
    total = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], dtype=np.uint64)]
    word = mix((total[last + 1] - total[first]) * inverse[first])
    hashes, more = (mix((total[words:] - total[:-words]) * inverse[:len(word) - words + 1]) for total in (
        np.r_[np.uint64(0), np.cumsum(w * power[:len(word)], dtype=np.uint64)] for w in (word, mix(word + np.uint64(1)))))
    owner = np.searchsorted(starts, first, "right") - 1
    place = np.arange(len(first)) - np.searchsorted(owner, owner)
    whole = owner[words - 1:] == owner[:len(hashes)]
    return hashes[whole], (more[whole] >> np.uint64(33)).astype(np.int32), owner[:len(hashes)][whole], place[:len(hashes)][whole]


def _windows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(hash, other hash, doc, place) of the windows of a few texts at a time."""
    tables = HashTables()
    for batch in batches:
        docs = batch["doc"].to_numpy()
        data, starts = binary_parts(batch["text"].cast(pa.large_string()).cast(pa.large_binary()), np.uint8)
        row = 0
        while row < len(docs):
            end = min(len(docs), max(row + 1, int(np.searchsorted(starts, starts[row] + BLOCK_BYTES, "right")) - 1))
            hashes, more, owner, place = window_hashes(data[starts[row]:starts[end]], starts[row:end + 1] - starts[row], words, tables)
            yield hashes, more, docs[row + owner], place
            row = end


def _gathered(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The same arrays in blocks of BLOCK_WINDOWS or a little more."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= BLOCK_WINDOWS:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell that each window counts in, in one row of the sketch."""
    return (hashes if row == 0 else mix(hashes + np.uint64(row))) >> np.uint64(64 - bits)


def pack_places(places: np.ndarray) -> bytes:
    """Sorted places as a byte for each step; 255 stands for 255 cells without a place."""
    steps = np.diff(places, prepend=0)
    ends = np.cumsum(steps // 255 + 1)
    out = np.full(ends[-1] if len(ends) else 0, 255, np.uint8)
    out[ends - 1] = steps % 255
    return out.tobytes()


def unpack_places(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def _sketch(words: int, bits: int):
    """A task's own sketch: for each segment the cells that its windows count in, those counted more often twice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, in _gathered(part[:1] for part in _windows(batches, words)):
            segments, packed = [], []
            for row in range(ROWS):
                cells = np.sort(_cells(hashes, row, bits)).astype(np.int64)
                third = np.r_[False, False, cells[2:] == cells[:-2]][:len(cells)]
                cells = cells[~third]
                cuts = np.searchsorted(cells, np.arange(0, (1 << bits) + 1, SEGMENT))
                for s in np.flatnonzero(np.diff(cuts)):
                    segments.append((row << bits) // SEGMENT + s)
                    packed.append(pack_places(cells[cuts[s]:cuts[s + 1]] - s * SEGMENT))
            yield pa.RecordBatch.from_arrays([pa.array(segments, pa.int32()), pa.array(packed, pa.binary())], names=["segment", "places"])
    return run


def _add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bitmap of the cells of one segment that all tasks together counted twice or more."""
    once, twice = np.zeros(SEGMENT, bool), np.zeros(SEGMENT, bool)
    for batch in batches:
        for packed in batch["places"]:
            places = unpack_places(packed.as_py())
            twice[places[once[places]]] = True
            twice[places[1:][places[1:] == places[:-1]]] = True
            once[places] = True
    if twice.any():
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())],
                                         names=["segment", "cells"])


def _first_in_block(words: int, bits: int, sketch):
    """Windows estimated as repeated: a row for each one's first document of the block, and those settled in the block.

    A settled run of windows has ``more`` -1: a document with a smaller id in the same block holds them too."""
    def repeated(part: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        often = np.ones(len(part[0]), bool)
        for row in range(ROWS):
            cell = _cells(part[0], row, bits).astype(np.int64)
            often &= (sketch.value[row][cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
        return tuple(values[often] for values in part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, more, doc, place in _gathered(map(repeated, _windows(batches, words))):
            order = np.lexsort((place, doc, more, hashes))
            hashes, more, doc, place = hashes[order], more[order], doc[order], place[order]
            new = np.r_[True, (hashes[1:] != hashes[:-1]) | (more[1:] != more[:-1])][:len(hashes)]
            first = np.flatnonzero(new)
            late = doc > doc[first][np.cumsum(new) - 1]
            # Of settled windows, runs are enough; they sort by document and place.
            order = np.lexsort((place[late], doc[late]))
            run_doc, run_place, run_length = _runs(doc[late][order], place[late][order], np.ones(len(order), np.int64))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.r_[hashes[first].view(np.int64), run_doc]), pa.array(np.r_[more[first], np.full(len(run_doc), -1, np.int32)]),
                pa.array(np.r_[doc[first], run_doc]), pa.array(np.r_[place[first], run_place].astype(np.int32)),
                pa.array(np.r_[np.ones(len(first), np.int32), run_length.astype(np.int32)])], names=["key", "more", "doc", "place", "length"])
    return run


def _runs(doc: np.ndarray, place: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring or overlapping runs of one document; the input is sorted by document and place."""
    if not len(doc):
        return doc, place, length
    ends = place + length
    # Documents are laid one after the other, so one running maximum of the ends serves all.
    number = np.cumsum(np.r_[False, doc[1:] != doc[:-1]])
    offset = number * (int(ends.max()) + 2)
    reach = np.maximum.accumulate(ends + offset)
    start = np.flatnonzero(np.r_[True, (place + offset)[1:] > reach[:-1]])
    return doc[start], place[start], reach[np.r_[start[1:], len(doc)] - 1] - offset[start] - place[start]


def _later_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by window and document: those whose document is not the window's first, and all settled runs."""
    held = (None, None, None)
    for batch in batches:
        if not batch.num_rows:
            continue
        key, more, doc, place, length = (batch[c].to_numpy() for c in ("key", "more", "doc", "place", "length"))
        new = np.r_[(key[0], more[0]) != held[:2], (key[1:] != key[:-1]) | (more[1:] != more[:-1])]
        start = np.flatnonzero(np.r_[True, new[1:]])
        first = doc[start]
        if not new[0]:
            first[0] = held[2]
        group = np.cumsum(np.r_[True, new[1:]]) - 1
        held = key[-1], more[-1], first[-1]
        gone = (more < 0) | (doc > first[group])
        order = np.lexsort((place[gone], doc[gone]))
        out = _runs(doc[gone][order], place[gone][order], length[gone][order].astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(out[0]), pa.array(out[1].astype(np.int32)), pa.array(out[2].astype(np.int32))],
                                         names=["doc", "place", "length"])


def _cut(words: int):
    """Count the words of texts and leave out those that the given runs of windows cover."""
    @F.arrow_udf("n_words long, n_removed long, text string")
    def cut(text: pa.Array, runs: pa.Array) -> pa.Array:
        tables, n_words, n_removed, kept = HashTables(), [], [], []
        for value, own in zip(text.cast(pa.large_string()).cast(pa.large_binary()), runs):
            parts = value.as_py().split()
            n_words.append(len(parts))
            if own.is_valid and len(own):
                data = np.frombuffer(value.as_py(), np.uint8)
                hashes = window_hashes(data, np.array([0, len(data)]), words, tables)[0]
                gone = np.zeros(len(hashes), bool)
                for run in own.as_py():
                    gone[run["place"]:run["place"] + run["length"]] = True
                # A run names the first place of a window in its text; the text may repeat the window.
                change = np.zeros(len(parts) + 1, np.int64)
                places = np.flatnonzero(np.isin(hashes, hashes[gone]))
                change[places] += 1
                change[places + words] -= 1
                covered = np.cumsum(change)[:-1] > 0
                parts = [w for w, c in zip(parts, covered) if not c]
            n_removed.append(n_words[-1] - len(parts))
            kept.append(b" ".join(parts))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                           pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "text"])
    return cut


def sketch_bits(text_bytes: int, most: int) -> int:
    """Cells of a row of the sketch, as a power of two: two to four for each word, up to 2**``most``."""
    return min(most, max(20, (max(1, text_bytes) // 3).bit_length()))


def cut_repeated_passages(docs: DataFrame, text: Column | str, doc_id: str, words: int = 13, most_bits: int = 28) -> DataFrame:
    """One row per row of ``docs`` without the passages of ``words`` words or more that a smaller id holds too.

    Words are what white space (space, tab to carriage return) separates, unchanged. A word goes if a window of
    ``words`` words covers it that also occurs in a row with a smaller ``doc_id``; windows are those of the original
    texts. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the words that stay, joined by a space).

    A null text counts as empty; a text with fewer words than a window stays whole. Ids count in ascending order, null
    last, and rows that share an id in the order of their texts. An empty table gives an empty result. The
    sketch grows with the corpus up to 2**``most_bits`` cells a row, which every task holds as bits (64 MB for 28, enough
    for a hundred million words); a larger corpus sends more windows to the exact grouping, with the same result."""
    spark = docs.sparkSession
    text = F.col(text) if isinstance(text, str) else text
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    with shuffles_removed(spark):
        size = texts.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("rows"), F.countDistinct("id").alias("ids")).first()
        if size.rows == size.ids:
            texts = texts.withColumn("doc", F.col("id").cast("long"))
        else:
            texts = staged(texts.orderBy(F.asc_nulls_last("id"), "text").withColumn("doc", F.monotonically_increasing_id()), "numbered")
        bits = sketch_bits(size.bytes or 0, most_bits)
        read = texts.select("doc", "text")
        counted = read.mapInArrow(_sketch(words, bits), "segment int, places binary").groupBy("segment") \
            .applyInArrow(_add_up, "segment int, cells binary")
        often = np.zeros(ROWS << (bits - 3), np.uint8)
        for part in counted.collect():
            at = part.segment * (SEGMENT // 8)
            often[at:at + SEGMENT // 8] = np.frombuffer(part.cells, np.uint8)
        sketch = spark.sparkContext.broadcast(often.reshape(ROWS, -1))
        windows = read.mapInArrow(_first_in_block(words, bits, sketch), "key long, more int, doc long, place int, length int")
        gone = windows.repartition("key").sortWithinPartitions("key", "more", "doc").mapInArrow(_later_documents, "doc long, place int, length int")
        runs = staged(gone.groupBy("doc").agg(F.collect_list(F.struct("place", "length")).alias("runs"), F.count("*").alias("n")), "repeated-runs")
        few = (runs.agg(F.sum("n")).first()[0] or 0) <= BROADCAST_RUNS
    runs = runs.drop("n")
    cut = _cut(words)("text", "runs")
    return texts.join(F.broadcast(runs) if few else runs, "doc", "left").select("id", cut.alias("cut")) \
        .select(F.col("id").alias(doc_id), "cut.n_words", "cut.n_removed", "cut.text")
