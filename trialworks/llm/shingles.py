"""Word shingles of whole texts, hashed in numpy, with their MinHash signature."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from trialworks.llm.text_units import unit_blocks

COORDINATES = 64
_BASE = 0x2545F4914F6CDD1D


class HashTables:
    """What hashing needs for every text: made once for a task."""

    def __init__(self):
        self.space = np.zeros(1 << 16, bool)
        self.space[[c for c in range(1 << 16) if chr(c).isspace()]] = True
        draw = np.random.default_rng(11).integers(0, 1 << 32, (2, COORDINATES), np.uint32)
        self.factors, self.shifts = draw[0] | np.uint32(1), draw[1]
        self._powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """_BASE to the powers 0 to n at least and their inverses, modulo 2**64."""
        if len(self._powers[0]) <= n:
            def series(base: int) -> np.ndarray:
                factors = np.full(2 * n + 1, base, np.uint64)
                factors[0] = 1
                return np.multiply.accumulate(factors)
            self._powers = series(_BASE), series(pow(_BASE, -1, 1 << 64))
        return self._powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(units: np.ndarray, starts: np.ndarray, words: int, tables: HashTables) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 32-bit hashes of each text's shingles of ``words`` words, and the index of their text; sorted by both.

    A text with fewer words has one shingle of all of them."""
    space = tables.space[units]
    before = np.r_[True, space[:-1]]
    before[starts[:-1][starts[:-1] < len(units)]] = True
    after = np.r_[before[1:] | space[1:], True] if len(units) else np.empty(0, bool)
    inner = starts[1:-1]
    after[inner[(inner > 0) & (inner <= len(units))] - 1] = True
    first, last = np.flatnonzero(~space & before), np.flatnonzero(~space & after)
    if not len(first):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    power, inverse = tables.powers(len(units))
    total = np.cumsum((units.astype(np.uint64) + np.uint64(1)) * power[:len(units)], dtype=np.uint64)
    word = mix((total[last] - np.where(first > 0, total[first - 1], np.uint64(0))) * inverse[first])
    owner = np.searchsorted(starts, first, "right") - 1
    padded, owners = np.r_[word, np.zeros(words, np.uint64)], np.r_[owner, np.full(words, -1)]
    shingle = np.zeros(len(word), np.uint64)
    for j in range(words):
        shingle = shingle * np.uint64(_BASE) + np.where(owners[j:len(word) + j] == owner, padded[j:len(word) + j], np.uint64(0))
    whole = owners[words - 1:len(word) + words - 1] == owner
    leads = np.r_[True, owner[1:] != owner[:-1]]
    keep = whole | leads
    both = np.unique((owner[keep].astype(np.uint64) << np.uint64(32)) | (mix(shingle[keep]) >> np.uint64(32)))
    return both.astype(np.uint32), (both >> np.uint64(32)).astype(np.int64)


def least_hashes(tokens: np.ndarray, begins: np.ndarray, tables: HashTables) -> np.ndarray:
    """A row of COORDINATES 32-bit MinHash values for each non-empty set; ``begins`` has the start of each."""
    return np.stack([np.minimum.reduceat(tokens * tables.factors[i] + tables.shifts[i], begins) for i in range(COORDINATES)], 1)


def child_nodes(paths: np.ndarray, values: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Nodes below ``paths`` for sets with the MinHash ``values``, and the index of the path that each comes from.

    A path samples a ``share`` of the coordinates; the set's value at each of them names a child."""
    keys = mix(paths[:, None] + np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    row, coordinate = np.nonzero(keys < np.uint64(int((1 << 64) * share) - 1))
    return mix(keys[row, coordinate] ^ (values[row, coordinate].astype(np.uint64) + np.uint64(1))).view(np.int64), row


def shingle_rows(words: int, runs: int, share: float):
    """A map over (id, units): each text's id, set key, number of shingles, first nodes, signature and shingle hashes.

    The first nodes, below the roots 0 to ``runs`` - 1, are named by whole MinHash values, so unrelated texts hardly ever
    share one; the signature keeps 16 bits of each value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = HashTables()
        for batch in batches:
            for row, units, starts in unit_blocks(batch["units"]):
                n = len(starts) - 1
                tokens, owner = shingle_sets(units, starts, words, tables)
                ends = np.searchsorted(owner, np.arange(n + 1))
                sizes = np.diff(ends)
                full = np.flatnonzero(sizes)
                signature, nodes = np.zeros((n, COORDINATES), np.uint16), [()] * n
                if len(full):
                    least = least_hashes(tokens, ends[full], tables)
                    signature[full] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
                    node, root = child_nodes(np.tile(np.arange(runs, dtype=np.uint64), len(full)), np.repeat(least, runs, 0), share)
                    cuts = np.searchsorted(root, np.arange(len(full) + 1) * runs)
                    for i, a, b in zip(full, cuts[:-1], cuts[1:]):
                        nodes[i] = node[a:b]
                sets = [tokens[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, n), pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array(sizes.astype(np.int32)), pa.array(nodes, pa.list_(pa.int64())), pa.array([s.tobytes() for s in signature], pa.binary()), pa.array(sets, pa.binary())],
                    names=["id", "set_key", "n_shingles", "nodes", "signature", "shingles"])
    return run
