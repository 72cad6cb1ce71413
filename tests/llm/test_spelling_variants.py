"""Spelling variants against a brute-force version. All words are made up for the tests."""

import random
from collections import Counter

import pytest

from trialworks.llm.spelling_variants import near_words, spelling_variants, text_words


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _brute_force(counts: Counter, letters: int, least: int, ratio: int) -> list[tuple]:
    n = {w: c for w, c in counts.items() if w is not None and len(w) >= letters and c >= least}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(rows)


def _words(seed: int) -> Counter:
    """Common words, their slips of up to three edits, and words over two letters that are nearly all near each other."""
    pick = random.Random(seed)
    letters = "abcdeéÿß"
    counts = Counter({"".join(pick.choice("ab") for _ in range(pick.randint(4, 7))): pick.randint(1, 40) for _ in range(60)})
    for _ in range(12):
        word, n = [pick.choice(letters) for _ in range(pick.randint(4, 11))], 900
        for _ in range(3):
            counts["".join(word)] += n
            for _ in range(4):
                slip = list(word)
                i = pick.randrange(len(slip))
                slip[i:i + pick.randint(0, 1)] = pick.choice(["", pick.choice(letters)])
                counts["".join(slip)] += n // pick.randint(3, 9)
            word, n = slip, n // 8
    counts[None] = 50
    return counts


@pytest.mark.parametrize("seed", [1, 2])
def test_spelling_variants_match_brute_force(table, seed):
    counts = _words(seed)
    rows = table([(w, 1) for w, c in counts.items() for _ in range(c)], "word string, n int")
    found = spelling_variants(rows, min_letters=4, min_count=3, ratio=4).collect()
    want = _brute_force(counts, 4, 3, 4)
    assert sorted(map(tuple, found)) == want
    assert any(r[2] not in (r[0], r[1]) for r in want), "no word follows two forms"


@pytest.mark.parametrize("symbols", [1, 2, 30])
def test_near_words_do_not_depend_on_the_alphabet(table, symbols):
    words = [w for w in _words(3) if w]
    found = near_words(table([(w, 1) for w in words], "word string, n long"), symbols).select("word", "near").collect()
    assert sorted(map(tuple, found)) == sorted((a, b) for a in words for b in words if _one_edit(a, b))


def test_words_are_runs_of_letters_and_only_ascii_capitals_become_small(table):
    docs = [(1, "Été, ÉTÉ x2y!"), (2, None), (3, ""), (4, "日本 a-b")]
    found = text_words(table(docs, "doc_id long, text string"), "text", "doc_id").collect()
    assert sorted(map(tuple, found)) == [(1, "x"), (1, "y"), (1, "ÉtÉ"), (1, "Été"), (4, "a"), (4, "b")]


def test_no_words_have_no_variants(table):
    assert spelling_variants(table([], "word string")).collect() == []
    assert spelling_variants(table([(None,)] * 9 + [("ab",)] * 9, "word string")).collect() == []
