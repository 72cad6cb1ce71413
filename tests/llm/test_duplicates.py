"""Exact and near duplicates of texts and vectors against brute force. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialworks.llm import components, near_duplicates
from trialworks.llm.components import connected_components
from trialworks.llm.exact_duplicates import _directory, _index, _look_up, duplicate_texts, grow_directory
from trialworks.llm.near_duplicates import similar_texts
from trialworks.llm.near_vectors import similar_vectors

ODD = [None, "", " \n", "one", "one", "one two", "a b c d e", "a  b\tc d e", "word " * 30_000]


def _documents(seed: int = 1) -> list[tuple]:
    """Random texts, copies with a few words changed, and odd ones; ids repeat and one is null."""
    pick = random.Random(seed)
    texts = [[pick.choice("abcdefghijklmnop") * pick.randint(1, 4) for _ in range(pick.randint(5, 90))] for _ in range(40)]
    for base in texts[:12]:
        for _ in range(6):
            copy = list(base)
            for _ in range(pick.randint(0, 3)):
                copy[pick.randrange(len(copy))] = f"new{pick.randint(0, 99)}"
            texts.append(copy)
    rows = [(i, t) for i, t in enumerate([*map(" ".join, texts), *ODD], 10)]
    return [*rows, (10, rows[0][1]), (None, rows[1][1])]


def _shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _brute_force(docs: list[tuple]) -> list[tuple]:
    """(doc_id, n_links, group_id) by comparing every pair."""
    sets = [_shingles(t) for _, t in docs]
    similar = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    out = []
    for i, (doc_id, _) in enumerate(docs):
        seen, todo = {i}, [i]
        while todo:
            new = set(similar[todo.pop()]) - seen
            seen |= new
            todo += new
        out.append((doc_id, len(similar[i]), min((docs[j][0] for j in seen if docs[j][0] is not None), default=None)))
    return sorted(out, key=str)


@pytest.mark.parametrize("small_node, block_rows", [(128, 2048), (2, 3)])
def test_near_duplicates_match_brute_force(table, monkeypatch, small_node, block_rows):
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", small_node)
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    docs = _documents()
    found = similar_texts(table([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, row int, component string"), "text", "doc_id").collect()
    assert sorted(((r.doc_id, r.n_links, r.group_id) for r in found), key=str) == _brute_force(docs)
    groups = {r.group_id for r in found if r.n_links}
    assert sorted(r.group_id for r in found if r.kept and r.n_links) == sorted(groups)


def test_near_duplicates_of_an_empty_table(table):
    assert similar_texts(table([], "doc_id long, text string"), "text", "doc_id").collect() == []


def test_exact_duplicates_match_brute_force(table):
    docs = _documents(2)
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in docs]
    found = duplicate_texts(table([(i, t, "x") for i, t in docs], "doc_id long, text string, key string"), "text", "doc_id", capacity=5).collect()
    want = []
    for (doc_id, _), text in zip(docs, bare):
        same = [docs[j] for j, other in enumerate(bare) if other == text]
        keep = min(same, key=lambda d: (-len(d[1] or ""), d[0] is None, d[0] or 0))[0]
        want.append((doc_id, keep, len(same), hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == sorted(want, key=str)
    assert sum(r.kept for r in found) == len(set(bare))
    assert duplicate_texts(table([], "doc_id long, text string"), "text", "doc_id").collect() == []


def test_a_text_finds_its_entry_in_its_own_bucket_only(table):
    rows = table([(1, 5, "a", 1, 0, 0), (2, -5, "b", 1, 4, 1)], "doc_id long, key long, text_sha256 string, rank long, bucket int, row long")
    index = table([(5, "a", 1, 1, 0), (-5, "b", 1, 1, 0)], "key long, text_sha256 string, best long, group_size long, bucket int")
    assert [r.doc_id for r in _look_up(rows, index).collect()] == [1]


def test_an_index_chains_texts_of_one_key_and_merges_shares(table):
    texts = table([(0, 0, 5, "a", 3), (0, 1, 5, "a", 4), (0, 1, 5, "b", 1), (1, 0, 9, "a", 1)],
                  "bucket int, share int, key long, bytes string, rank long")
    digest = {hashlib.sha256(t.encode()).hexdigest(): t for t in "ab"}
    entries = [(r.bucket, r.key, digest[r.text_sha256], r.best, r.group_size) for r in _index(texts).collect()]
    assert sorted(entries) == [(0, 5, "a", 4, 2), (0, 5, "b", 1, 1), (1, 9, "a", 1, 1)]


def test_one_text_in_most_rows_is_shared_by_several_tasks(table):
    docs = table([(i, "same text" if i % 3 else f"text {i}") for i in range(90)], "doc_id long, text string")
    keys = docs.select(F.xxhash64("text").alias("key"))
    depth, directory = _directory(keys, 10)
    slots = directory.collect()
    assert len(slots) == 1 << depth and max(r.shares for r in slots) >= 6
    found = duplicate_texts(docs, "text", "doc_id", capacity=10).collect()
    assert {(r.keep_id, r.group_size) for r in found if r.doc_id % 3} == {(1, 60)}
    assert sum(r.kept for r in found) == 31


def test_a_directory_splits_overfull_buckets_only():
    counts = {0: 9, 1: 1, 4: 2, 7: 2}
    assert grow_directory(counts, 3, 100) == [0]
    directory = grow_directory(counts, 3, 9)
    assert [sum(counts.get(i, 0) for i in range(8) if directory[i * len(directory) // 8] == b) for b in sorted(set(directory))] == [9, 1, 4] \
        or max(sum(counts.get(i, 0) for i in range(8) if directory[i * len(directory) // 8] == b) for b in set(directory)) <= 9


def test_components_of_chains_and_stars(table):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(70, 70)]
    labels = {}
    for r in connected_components(table(edges, "a long, b long")).collect():
        labels.setdefault(r.component, set()).add(r.node)
    assert sorted(map(len, labels.values())) == [35, 61]


def test_a_large_star_is_joined_in_one_round(table, monkeypatch):
    written = []
    monkeypatch.setattr(components, "staged", lambda df, name, f=components.staged: written.append(name) or f(df, name))
    found = connected_components(table([(500, i) for i in range(1000) if i != 500], "a long, b long")).collect()
    assert len(found) == 1000 and len({r.component for r in found}) == 1
    assert written.count("hooks") == 1


def test_similar_vectors_match_brute_force(table):
    pick = np.random.default_rng(3)
    base = pick.standard_normal((60, 16))
    close = base[:15].repeat(4, 0) + 0.05 * pick.standard_normal((60, 16))
    vectors = [*map(list, np.concatenate([base, close]).tolist()), [0.0] * 16, None, [], [float("nan")] * 16, [None] * 16, [1.0, 0.0], [2.0, 0.0]]
    found = {r.vec_id: r for r in similar_vectors(table(list(enumerate(vectors)), "vec_id long, v array<double>"), "v", "vec_id").collect()}
    unit = np.concatenate([base, close])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    assert len(found) == len(vectors)
    assert all(found[i].n_links <= n for i, n in enumerate(links))
    assert sum(found[i].n_links for i in range(120)) >= 0.97 * links.sum()
    assert [found[i].n_links for i in range(120, 127)] == [0, 0, 0, 0, 0, 1, 1]
    assert found[126].component_id == 125 and found[125].kept and not found[126].kept
    assert similar_vectors(table([], "vec_id long, v array<double>"), "v", "vec_id").collect() == []


def test_a_passage_in_all_texts_does_not_group_them(table, monkeypatch):
    """Texts that share two fifths of their words are compared with few others, not all with all."""
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 16)
    passage = [f"common{i}" for i in range(60)]
    docs = [(i, " ".join(passage + [f"own{i}-{j}" for j in range(40)])) for i in range(300)]
    docs += [(1000 + i, docs[i][1] + " end") for i in range(20)]
    proposed = []
    monkeypatch.setattr(near_duplicates, "_propose_groups", lambda *a, f=near_duplicates._propose_groups: proposed.append(f(*a)) or proposed[0])
    found = similar_texts(table(docs, "doc_id long, text string"), "text", "doc_id").collect()
    assert sorted((r.doc_id, r.group_id) for r in found if r.n_links) == sorted((i, i % 1000) for d in range(20) for i in (d, 1000 + d))
    sizes = connected_components(proposed[0]).groupBy("component").count().agg({"count": "max"}).first()[0]
    assert sizes <= 10
