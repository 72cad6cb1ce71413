"""Removal of repeated passages against a brute-force version. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from trialworks.llm import repeated_passages
from trialworks.llm.repeated_passages import cut_repeated_passages, pack_places, unpack_places


def _brute_force(docs: list[tuple], words: int) -> list[tuple]:
    split = {i: (t or "").encode().split() for i, t in docs}
    first = {}
    for i in sorted(split):
        for p in range(len(split[i]) - words + 1):
            first.setdefault(tuple(split[i][p:p + words]), i)
    out = []
    for i, parts in split.items():
        gone = {q for p in range(len(parts) - words + 1) if first[tuple(parts[p:p + words])] < i for q in range(p, p + words)}
        out.append((i, len(parts), len(gone), b" ".join(w for q, w in enumerate(parts) if q not in gone).decode()))
    return sorted(out)


def _documents(n: int = 120) -> list[tuple]:
    """Texts that share passages, repeat their own, or are odd."""
    pick = random.Random(5)
    word = lambda: pick.choice(["ab", "ção", "x.", "é", "the", "1", " ", "日本"]) + str(pick.randint(0, 30))
    passages = [[word() for _ in range(length)] for length in (4, 5, 6, 9, 30)]
    texts = [None, "", " \n\t", "one", "a b c d", "same " * 5000, "same " * 40, "\x0bsame\x0c" * 7]
    for _ in range(n):
        parts = [word() for _ in range(pick.randint(0, 12))]
        for _ in range(pick.randint(0, 4)):
            parts += pick.choice(passages) + [word() for _ in range(pick.randint(0, 5))]
        texts.append(pick.choice([" ", "\n", " \t "]).join(parts))
    pick.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("block_windows", [1 << 22, 1])
def test_repeated_passages_match_brute_force(table, monkeypatch, block_windows):
    monkeypatch.setattr(repeated_passages, "BLOCK_WINDOWS", block_windows)
    docs = _documents()
    rows = table([(i, t, 7, "x") for i, t in docs], "doc_id long, text string, doc int, runs string")
    found = cut_repeated_passages(rows, "text", "doc_id", words=5)
    assert sorted(map(tuple, found.collect())) == _brute_force(docs, 5)


def test_only_windows_estimated_as_repeated_are_grouped(table):
    """Texts without a common window leave nothing to group, whatever their number."""
    docs = [(i, " ".join(f"{i}-{j}" for j in range(40))) for i in range(50)]
    found = cut_repeated_passages(table(docs, "doc_id long, text string"), "text", "doc_id").collect()
    assert all(r.n_removed == 0 and r.n_words == 40 for r in found)


def test_rows_that_share_an_id_count_in_the_order_of_their_texts(table):
    passage = " ".join(map(str, range(20)))
    docs = [(None, passage), (3, f"b {passage}"), (3, f"a {passage}"), (None, None)]
    found = {(r.doc_id, r.text) for r in cut_repeated_passages(table(docs, "doc_id long, text string"), "text", "doc_id").collect()}
    assert found == {(3, f"a {passage}"), (3, "b"), (None, "")}


def test_an_empty_table_has_no_passages(table):
    assert cut_repeated_passages(table([], "doc_id long, text string"), "text", "doc_id").collect() == []


def test_places_survive_packing():
    for places in ([], [0], [0, 0, 1], [254, 255, 256, 5000, 5000, 1 << 19]):
        assert unpack_places(pack_places(np.array(places, np.int64))).tolist() == places
