"""Byte-level BPE encoding and decoding in numpy, from a file of token ranks.

A text is split by a pattern and each distinct piece is encoded once. Pieces of like length share a padded
matrix with a row per piece. Every round, each row merges its leftmost pair of least rank; the new
neighbours' ranks are looked up in a hash table of pairs. Rows that are done leave the matrix, and its columns
are compacted when half of them are empty.

Where only the number of tokens is asked for, numpy finds the pieces of many texts at once from the kinds of their
characters and Arrow numbers the distinct ones, so that Python handles no piece more than once in a run of texts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from trialworks.llm.text_units import binary_parts

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: What ``SPLIT`` takes from the letters after an apostrophe.
_ENDINGS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)")
#: Kinds of characters that ``SPLIT`` tells apart, beside 0 for all others, and the ends of texts.
_LETTER, _NUMBER, _SPACE, _EDGE = 1, 2, 3, 4
_NONE = np.int32(np.iinfo(np.int32).max)
_CELLS, _CACHE = 1 << 20, 1 << 19
#: Bytes of the longest piece whose number of tokens is remembered.
_REMEMBERED = 64


class PairTable:
    """Open-addressed hash table from a pair of token ids to the id of the token they form."""

    def __init__(self, tokens: dict[bytes, int]):
        pairs = [(tokens[t[:i]] << 32 | tokens[t[i:]], rank) for t, rank in tokens.items() for i in range(1, len(t))
                 if t[:i] in tokens and t[i:] in tokens]
        keys, values = np.array(pairs, np.int64).reshape(-1, 2).T
        self.bits = max(4, (4 * len(keys)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, _NONE, np.int32)
        self.probes, slot = 0, self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the joined token, or the largest int where the pair forms none."""
        keys = left.astype(np.int64) << 32 | right
        slot, out = self._slot(keys), np.full(keys.shape, _NONE, np.int32)
        open_ = np.arange(len(keys))
        for _ in range(self.probes):
            there = self.keys[slot]
            hit = there == keys
            out[open_[hit]] = self.values[slot[hit]]
            more = ~hit & (there != -1)
            if not more.any():
                break
            open_, keys, slot = open_[more], keys[more], (slot[more] + 1) & ((1 << self.bits) - 1)
        return out


def merge_pieces(ids: np.ndarray, lengths: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all rows of ``ids`` end to end, and how many each has; the padded rows hold ``lengths`` byte tokens."""
    n, width = ids.shape
    done, counted = np.zeros((n, width), np.int32), np.zeros((n, width), bool)
    ids, live, row = ids.copy(), np.arange(width) < lengths[:, None], np.arange(n)
    after, before = np.tile(np.arange(1, width + 1), (n, 1)), np.tile(np.arange(-1, width - 1), (n, 1))
    ranks = np.full((n, width), _NONE, np.int32)
    if width > 1:
        paired = live[:, 1:]
        ranks[:, :-1][paired] = table.find(ids[:, :-1][paired], ids[:, 1:][paired])
    merged = 0
    while len(row):
        at = ranks.argmin(1)
        every = np.arange(len(row))
        low = ranks[every, at]
        stop = low == _NONE
        if stop.any():
            done[row[stop], :ids.shape[1]], counted[row[stop], :ids.shape[1]] = ids[stop], live[stop]
            ids, live, row, after, before, ranks, at, low = (x[~stop] for x in (ids, live, row, after, before, ranks, at, low))
            every = np.arange(len(row))
            if not len(row):
                break
        gone = after[every, at]
        ids[every, at], live[every, gone], ranks[every, gone] = low, False, _NONE
        following, width = after[every, gone], ids.shape[1]
        after[every, at] = following
        ranks[every, at] = _NONE
        has = (following < width) & live[every, np.minimum(following, width - 1)]
        r, a, f = every[has], at[has], following[has]
        before[r, f] = a
        ranks[r, a] = table.find(ids[r, a], ids[r, f])
        previous = before[every, at]
        r, a, p = every[previous >= 0], at[previous >= 0], previous[previous >= 0]
        ranks[r, p] = table.find(ids[r, p], ids[r, a])
        merged += 1
        if width > 8 and merged * 2 > width and (most := int(live.sum(1).max())) * 2 <= width:
            order = np.argsort(~live, axis=1, kind="stable")[:, :most]
            ids, ranks, live = (np.take_along_axis(x, order, 1) for x in (ids, ranks, live))
            after, before = np.tile(np.arange(1, most + 1), (len(row), 1)), np.tile(np.arange(-1, most - 1), (len(row), 1))
            merged = 0
    return done[counted], counted.sum(1)


@cache
def _kinds() -> np.ndarray:
    """The kind of every character."""
    every, kinds = np.arange(0x110000, dtype=np.uint32).tobytes().decode("utf-32", "surrogatepass"), np.zeros(0x110000, np.uint8)
    for kind, run in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for found in regex.finditer(run, every):
            kinds[found.start():found.end()] = kind
    return kinds


def piece_starts(joined: str, edges: np.ndarray) -> np.ndarray:
    """Where the pieces of ``SPLIT`` start in texts that are joined by one character each.

    ``edges`` are the places of these characters, with one before the first text and one after the last; each is a piece too."""
    units = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kinds = _kinds()[units]
    kinds[edges] = _EDGE
    space, starts = kinds == _SPACE, np.ones(len(units), bool)
    # A run of one kind is a piece, with the space before it; of longer white space only the last character is left to what follows.
    starts[1:] = (kinds[1:] != kinds[:-1]) & (space[1:] | (units[:-1] != ord(" ")))
    starts[:-1] |= space[:-1] & (kinds[1:] < _SPACE)
    starts[edges] = True
    for found in _ENDINGS.finditer(joined):
        start, end = found.span()
        if starts[start]:
            starts[start + 1:end], starts[end] = False, True
    return np.flatnonzero(starts)


@dataclass
class BytePairs:
    """A vocabulary: the bytes of every token, in the order of their rank."""
    tokens: list[bytes]

    def __post_init__(self):
        self.known: dict[str, int] | None = None

    def _prepare(self) -> None:
        self.ranks = {t: i for i, t in enumerate(self.tokens) if t}
        self.table, self.pattern = PairTable(self.ranks), regex.compile(SPLIT)
        self.sizes = dict.fromkeys(self.ranks, 1)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self._forget()

    def _forget(self) -> None:
        """Drop the codes of the pieces met so far: ``known`` numbers them, ``ids`` holds them end to end."""
        self.known, self.ids, self.ends = {}, np.empty(0, np.int32), np.zeros(1, np.int64)

    def _merged(self, raw: list[bytes], split: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Encode the pieces of ``raw`` at the places ``split``: places of like length, their token ids end to end, how many each has."""
        widths = np.fromiter((len(raw[i]) for i in split), np.int64, len(split))
        split, widths = split[order := np.argsort(widths, kind="stable")], widths[order]
        start = 0
        while start < len(split):
            # A matrix holds pieces of up to a quarter more bytes than its shortest, within a bounded number of cells.
            end = int(np.searchsorted(widths, widths[start] * 5 // 4 + 1, "right"))
            end = max(start + 1, min(end, start + _CELLS // int(widths[end - 1])))
            part, lengths = split[start:end], widths[start:end]
            ids = np.zeros((len(part), lengths[-1]), np.int32)
            ids[np.arange(lengths[-1]) < lengths[:, None]] = self.of_byte[np.frombuffer(b"".join([raw[i] for i in part]), np.uint8)]
            yield part, *merge_pieces(ids, lengths, self.table)
            start = end

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces not met before; a piece that is a token is that token."""
        raw = [piece.encode() for piece in pieces]
        whole = np.fromiter((self.ranks.get(r, -1) for r in raw), np.int64, len(raw))
        sizes, coded = np.ones(len(raw), np.int64), []
        for part, tokens, count in self._merged(raw, np.flatnonzero(whole < 0)):
            sizes[part] = count
            coded.append((part, tokens))
        ends = np.cumsum(sizes)
        flat = np.zeros(ends[-1], np.int32)
        flat[ends[whole >= 0] - 1] = whole[whole >= 0]
        for part, tokens in coded:
            count = sizes[part]
            flat[np.repeat(ends[part] - np.cumsum(count), count) + np.arange(len(tokens))] = tokens
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.ids = np.concatenate([self.ids, flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and where each text's ids start, with the end of the last."""
        if self.known is None:
            self._prepare()
        if len(self.known) > _CACHE:
            self._forget()
        pieces = [self.pattern.findall(t) for t in texts]
        flat = list(chain.from_iterable(pieces))
        if new := list(set(flat).difference(self.known)):
            self._learn(new)
        piece = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        starts, sizes = self.ends[piece], self.ends[piece + 1] - self.ends[piece]
        total = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.repeat(starts - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[np.cumsum([0, *map(len, pieces)])]

    def count(self, texts: list[str]) -> list[int]:
        """How many token ids each text has."""
        if self.known is None:
            self._prepare()
        if len(self.sizes) > _CACHE:
            self.sizes = dict.fromkeys(self.ranks, 1)
        joined, edges = "\n".join(["", *texts, ""]), np.cumsum([0, *(len(t) + 1 for t in texts)])
        starts, raw = piece_starts(joined, edges), joined.encode()
        # Bytes from 0x80 to 0xBF continue a character.
        places = starts if len(raw) == len(joined) else np.flatnonzero(np.frombuffer(raw, np.int8) >= -64)[starts]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(places), [None, pa.py_buffer(np.r_[places, len(raw)]), pa.py_buffer(raw)]) \
            .dictionary_encode()
        # Arrow's own conversion to numpy would load pandas into every worker.
        values, ends = binary_parts(pieces.dictionary, np.uint8)
        held, numbers = values.tobytes(), np.frombuffer(pieces.indices.buffers()[1], np.int32, len(pieces))
        distinct = [held[a:b] for a, b in pairwise(ends.tolist())]
        sizes = np.fromiter(map(self.sizes.get, distinct, repeat(0)), np.int64, len(distinct))
        for part, _, count in self._merged(distinct, np.flatnonzero(sizes == 0)):
            sizes[part] = count
            self.sizes.update((distinct[i], n) for i, n in zip(part.tolist(), count.tolist()) if len(distinct[i]) <= _REMEMBERED)
        total = np.r_[0, np.cumsum(sizes[numbers])]
        return (total[np.searchsorted(starts, edges[1:])] - total[np.searchsorted(starts, edges[:-1] + 1)]).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _runs(texts: list[str]) -> Iterator[list[str]]:
    """Runs of whole texts of a bounded size together, or one longer text."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > _CELLS:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def read_ranks(spark: SparkSession, path: str | None = None) -> BytePairs:
    """The vocabulary of a rank file: a line for each token, its bytes in base64 and its rank.

    ``path`` may be anything that Spark reads; by default it is the multilingual file in the folder that the
    environment variable TOKENIZER_DIR names."""
    path = path or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    lines = [r[0].split() for r in spark.read.text(path).collect() if r[0].strip()]
    tokens = [b""] * (max(int(rank) for _, rank in lines) + 1)
    for token, rank in lines:
        tokens[int(rank)] = base64.b64decode(token)
    return BytePairs(tokens)


def _ship(spark: SparkSession, vocabulary: BytePairs) -> Callable[[], BytePairs]:
    """A function that gives tasks the vocabulary; a Python worker keeps it, with the pieces it has met, between tasks."""
    shared = spark.sparkContext.broadcast({"tokens": vocabulary.tokens})

    def get() -> BytePairs:
        held = shared.value
        if "coder" not in held:
            held["coder"] = BytePairs(held["tokens"])
        return held["coder"]
    return get


def _encoded(coder: BytePairs, texts: pa.Array) -> pa.Array:
    ids, sizes = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
    for run in _runs(texts.to_pylist()):
        coded, starts = coder.encode(run)
        ids.append(coded)
        sizes.append(np.diff(starts))
    ends = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))


def _decoded(coder: BytePairs, lists: pa.Array) -> pa.Array:
    ids, ends = lists.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    return pa.array([coder.decode(ids[a:b].tolist()) for a, b in zip(np.r_[0, ends[:-1]].astype(int), ends)], pa.binary())


def encode_texts(spark: SparkSession, text: Column | str, vocabulary: BytePairs) -> Column:
    """Token ids of a whole text, without special tokens; a null or empty text has none."""
    coder = _ship(spark, vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(coder(), texts)
    return encode(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def encode_and_decode(spark: SparkSession, text: Column | str, vocabulary: BytePairs) -> Column:
    """``ids`` as ``encode_texts`` gives them and the ``bytes`` that they decode to, with one encoding of the text."""
    coder = _ship(spark, vocabulary)

    @F.arrow_udf("ids array<int>, bytes binary")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(coder(), texts)
        return pa.StructArray.from_arrays([ids, _decoded(coder(), ids)], ["ids", "bytes"])
    return both(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def count_tokens(spark: SparkSession, text: Column | str, vocabulary: BytePairs) -> Column:
    """How many token ids ``encode_texts`` gives for a whole text."""
    coder = _ship(spark, vocabulary)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([n for run in _runs(texts.to_pylist()) for n in coder().count(run)], pa.int64())
    return count(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def decode_tokens(spark: SparkSession, ids: Column | str, vocabulary: BytePairs) -> Column:
    """The bytes that token ids stand for; null counts as no ids."""
    coder = _ship(spark, vocabulary)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return _decoded(coder(), lists)
    return decode(F.col(ids) if isinstance(ids, str) else ids)
