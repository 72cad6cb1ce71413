"""Groups of words that differ by a typing slip: each rare word points to a near word that is much more common.

Near words are found through a reduced alphabet. Every letter is hashed to one of a few symbols, so a word becomes a
short string over a small alphabet, and everything one edit away from that string can be listed: a few dozen strings
instead of thousands. Two words one edit apart have reduced forms at most one edit apart, so joining these lists with the
reduced vocabulary misses none; the words themselves are then compared.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.llm.shingles import mix
from trialworks.llm.storage import staged

WORD = "[A-Za-zÀ-ÿ]+"
_BASE = 0x2545F4914F6CDD1D


def text_words(docs: DataFrame, text: Column | str, doc_id: str) -> DataFrame:
    """(``doc_id``, word) for every run of letters from A to ÿ in a text; only A to Z become small letters. Null has none."""
    text = F.col(text) if isinstance(text, str) else text
    small = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(doc_id, F.explode(F.regexp_extract_all(small, F.lit(WORD), 0)).alias("word"))


def alphabet_size(words: int, letters: int) -> int:
    """Symbols that let a vocabulary of ``words`` spread out: few words of more than ``letters`` letters share a reduced form."""
    return max(4, math.ceil(words ** (1 / (letters + 1))))


def _neighbourhood(symbols: int):
    """Hash of a word's reduced form, and those of all strings one edit from it that do not hash lower.

    Of two reduced forms, the one that hashes lower lists the other, so each pair of words is found once."""
    base, inverse = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64))

    @F.arrow_udf("reduced long, edits array<long>")
    def neighbourhood(word: pa.Array) -> pa.Array:
        words = word.to_pylist()
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        symbol = mix(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)) % np.uint64(symbols) + np.uint64(1)
        owner = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(symbol)) - (ends - sizes)[owner]
        power = np.full(int(sizes.max()) + 1, base, np.uint64)
        power[0] = 1
        power = np.multiply.accumulate(power)
        term = symbol * power[place]
        total = np.r_[np.uint64(0), np.cumsum(term, dtype=np.uint64)]
        own = total[ends] - total[ends - sizes]
        before = total[:-1] - total[ends - sizes][owner]
        after = own[owner] - before
        same = np.r_[False, symbol[1:] == symbol[:-1]] & (place > 0)
        # Each string once: in a run of equal symbols only the first goes, and a new symbol never comes before its like.
        hashes, owners = [own, (before + inverse * (after - term))[~same]], [np.arange(len(words)), owner[~same]]
        for new in np.arange(1, symbols + 1, dtype=np.uint64):
            other = symbol != new
            hashes += [(own[owner] + (new - symbol) * power[place])[other], (before + new * power[place] + base * after)[other],
                       own + new * power[sizes]]
            owners += [owner[other], owner[other], np.arange(len(words))]
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        kept = hashes >= own[owners]
        hashes, owners = hashes[kept], owners[kept]
        order = np.argsort(owners, kind="stable")
        starts = np.searchsorted(owners[order], np.arange(len(words) + 1)).astype(np.int32)
        edits = pa.ListArray.from_arrays(pa.array(starts), pa.array(hashes[order].view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(own.view(np.int64)), edits], ["reduced", "edits"])
    return neighbourhood


def near_words(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """(word, n, near, near_n) for every two words of ``vocabulary`` (word, n; distinct) one edit apart, both ways round.

    An edit inserts, deletes or replaces one code point."""
    listed = staged(vocabulary.select("word", "n", _neighbourhood(symbols)("word").alias("own")).select("word", "n", "own.*"), "reduced-words")
    edits = listed.select("word", "n", "reduced", F.explode("edits").alias("edit"))
    others = listed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("reduced").alias("edit"))
    once = (F.col("edit") != F.col("reduced")) | (F.col("word") < F.col("near"))
    pairs = edits.join(others, "edit").where(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n")
    pairs = staged(pairs, "near-words")
    return pairs.unionAll(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """(word, root) after at most ``steps`` forms; every round doubles how far a word has followed them."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = staged(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")), "roots")
    return roots


def spelling_variants(words: DataFrame, word: str = "word", min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per distinct word of at least ``min_letters`` code points and ``min_count`` rows of ``words``.

    - ``form``: its near word (one inserted, deleted or replaced code point) with the most rows, if those are at least
      ``ratio`` (above 1) times its own; of equally common ones the first in code-point order; else null,
    - ``root``: where following forms from the word ends; the word itself if it has none,
    - ``n``, ``n_near``, ``form_n``: rows of the word, its near words, rows of its form.

    Null words do not count. An empty table gives an empty result."""
    counted = words.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    vocabulary = staged(counted.where((F.col("n") >= min_count) & (F.char_length("word") >= min_letters)), "vocabulary")
    size = vocabulary.agg(F.count("*").alias("words"), F.max("n").alias("most")).first()
    near = near_words(vocabulary, alphabet_size(size.words, min_letters))
    best = near.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    common = -F.col("best.n") >= ratio * F.col("n")
    best = staged(best.select("word", "n_near", F.when(common, F.col("best.word")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n")), "forms")
    # A form has at least ``ratio`` times the rows of its word, so the most common word bounds how many follow each other.
    steps = math.ceil(math.log((size.most or 1) / min_count + 1, ratio))
    roots = _roots(best.where("form IS NOT NULL"), steps)
    return vocabulary.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
