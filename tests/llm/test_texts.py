"""Classifiers, tokens, pages, chats and packing on small rows. All texts, pages and chat turns are made up for the tests."""

import base64
import os
import random
import time

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from trialworks.llm import stages
from trialworks.llm.byte_pairs import SPLIT, BytePairs, count_tokens, decode_tokens, encode_texts, piece_starts, read_ranks
from trialworks.llm.chat import render_conversations
from trialworks.llm.language import fit_languages, language_of
from trialworks.llm.packing import optimal_boundaries, packed_batches
from trialworks.llm.page_text import fit_pages, longest_blocks, main_text
from trialworks.llm.page_tree import PageTree
from trialworks.llm.quality import fit_quality, quality_score
from trialworks.llm.queries import packed_documents
from trialworks.llm.toxicity import fit_toxicity, toxicity_score

ODD = [None, "", "7 !?", "x" * 200_000]


def _sentences(seed: int, words: list[str], n: int) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choices(words, k=pick.randint(8, 60))) for _ in range(n)]


PLAIN = "the river runs past green hills while people walk home and talk of rain bread music or work".split()


def test_toxicity_on_held_out_texts(table):
    texts = _sentences(1, PLAIN, 300)
    rows = [(i, t + " you blithering nitwit" * (i % 4 == 0), int(i % 4 == 0)) for i, t in enumerate(texts)]
    learnt = table(rows[:200], "doc_id long, text string, toxic int")
    model = fit_toxicity(learnt)
    scored = table([*rows[200:], *[(None, t, None) for t in ODD]], "doc_id long, text string, toxic int") \
        .select("toxic", toxicity_score("text", model).alias("score")).collect()
    assert all((r.score >= 0.7) == bool(r.toxic) for r in scored if r.toxic is not None)
    assert all(0 <= r.score < 0.7 for r in scored if r.toxic is None)
    nothing = fit_toxicity(learnt.where("false"))
    assert learnt.select(toxicity_score("text", nothing).alias("s")).where("s >= 0.7").count() == 0


def test_quality_on_held_out_texts(table):
    rows = [(i, t if i % 3 else t.upper().replace(" ", "!! "), int(i % 3 > 0)) for i, t in enumerate(_sentences(2, PLAIN, 300))]
    docs = table(rows, "doc_id long, text string, quality int")
    model = fit_quality(docs, docs.where("doc_id < 200"))
    scored = docs.where("doc_id >= 200").select("quality", quality_score("text", model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.95
    odd = table([(t,) for t in ODD], "text string").select(quality_score("text", model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    assert {r[0] for r in docs.select(quality_score("text", fit_quality(docs.where("false"), docs.where("false")))).collect()} == {0.5}


def test_languages_on_held_out_texts(table):
    german = "der fluss fließt an grünen hügeln vorbei und die leute gehen nach hause über brot musik oder arbeit".split()
    rows = [(i, t, lang) for lang, words in (("en", PLAIN), ("de", german)) for i, t in enumerate(_sentences(3, words, 60))]
    docs = table(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 40"))
    found = docs.where("doc_id >= 40").select("lang", language_of("text", model).alias("p")).collect()
    assert all(r.p.lang == r.lang and r.p.score > 0.5 for r in found)
    odd = table([(t,) for t in ODD], "text string").select("text", language_of("text", model).alias("p")).collect()
    assert {r.text[:1] if r.text else r.text: r.p.lang for r in odd if r.p.lang == "und"} == {None: "und", "": "und", "7": "und"}
    assert docs.select(language_of("text", fit_languages(docs.where("false"))).alias("p")).where("p.lang <> 'und'").count() == 0


def test_tokens_equal_the_common_encoder_and_decode_back(spark, table):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    common = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(4)
    parts = ["a", "the", " ", "  ", "\n", "\t", "\x85", " ", "é", "ß", "中", "🙂", "́", "1", "½", "'s", "%%%", "\x00", "<|endoftext|>", "ing"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(400)] + ["ab" * 5000, " " * 3000, "", None]
    vocabulary = read_ranks(spark)
    coded = table([(t,) for t in texts], "text string").select("text", encode_texts(spark, "text", vocabulary).alias("ids"))
    counted = coded.select(F.size("ids").alias("n"), count_tokens(spark, "text", vocabulary).alias("counted")).collect()
    assert all(r.n == r.counted for r in counted)
    for r in coded.select("text", "ids", decode_tokens(spark, "ids", vocabulary).alias("bytes")).collect():
        assert r.ids == common.encode_ordinary(r.text or "")
        assert bytes(r.bytes) == (r.text or "").encode()


def test_pieces_found_in_numpy_are_those_of_the_pattern():
    pick = random.Random(6)
    parts = ["'", "'s", "'re", "'ll", "'D", "l", "e", "s", " ", " ", "\n", "\u2003", "\x1c", "é", "\u0301", "中", "🙂", "7", "½", ",", "\x00"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(20_000)]
    joined, edges = "\n".join(["", *texts, ""]), np.cumsum([0, *(len(t) + 1 for t in texts)])
    starts = piece_starts(joined, edges).tolist()
    found = [joined[a:b] for a, b in zip(starts, [*starts[1:], len(joined)])]
    assert found == ["\n", *(piece for t in texts for piece in [*regex.findall(SPLIT, t), "\n"])]


def test_counting_tokens_takes_much_less_time_than_encoding(spark):
    pick = random.Random(7)
    words = ["".join(pick.choices("aeionrst", k=pick.randint(2, 9))) for _ in range(60_000)]
    texts, tokens = _sentences(8, words, 40_000), read_ranks(spark).tokens

    def seconds(work: str) -> float:
        coder = BytePairs(tokens)
        getattr(coder, work)(["warm 'up"])
        start = time.process_time()
        getattr(coder, work)(texts)
        return time.process_time() - start
    assert min(seconds("count") for _ in range(3)) * 1.5 < min(seconds("encode") for _ in range(3))


def test_main_text_of_pages(table):
    texts = _sentences(5, PLAIN, 60)
    page = "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>" \
           "<div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>{}<p>Short.</p></article><footer>&copy; us</footer>"
    rows = [(i, page.format(t)) for i, t in enumerate(texts)]
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='tex'>x=2</annotation></semantics></math>"
    rows.append((97, page.format(f"{texts[0]} so {formula} holds")))
    pages = table([*rows, (None, None), (98, ""), (99, "<p")], "page_id long, html string")
    model = fit_pages(pages)
    found = {r.page_id: r.text for r in pages.select("page_id", main_text("html", model).alias("text")).collect()}
    assert all(found[i] == f"A & B\n{t}\nShort." for i, t in enumerate(texts))
    assert found[97] == f"A & B\n{texts[0]} so x=2 holds\nShort."
    assert found[None] == found[98] == ""
    assert fit_pages(pages.where("false")) is None


@pytest.mark.parametrize("html, blocks", [
    ("<title>t</title><p>One<p>Two", ["One", "Two"]),
    ("<head><title>t</title><meta charset=utf-8><article><p>One</article>", ["One"]),
    ("<head><style>p {}</style>Bare text <b>too</b>", ["Bare text too"]),
    ("<body><i><p>One</i> two.</p>", ["One two."]),
    ("<table><tr><td>a<td>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
    ("<ul><li>a<ul><li>b</ul>c<li>d</ul>", ["a", "b", "c", "d"]),
    ("<p>a<button>x</button> b</section></p></b>c", ["a b", "c"])])
def test_omitted_and_badly_nested_tags(html, blocks):
    assert [text for _, text in PageTree(html).blocks] == blocks


@pytest.mark.parametrize("tag", ["<i>x", "<div>x", "<a>x", "<button>", "<td>x", "<section></div>"])
def test_work_grows_with_the_page_however_tags_are_nested(tag):
    def seconds(copies: int) -> float:
        start = time.process_time()
        PageTree(tag * copies)
        return time.process_time() - start
    assert seconds(80_000) < 40 * max(seconds(8_000), 0.01)


def test_pages_are_learnt_from_whole_blocks(table):
    block = " ".join(_sentences(9, PLAIN, 100))
    assert len(block) > 10_000
    assert longest_blocks(table([(f"<p>Short.<p>{block}",)], "html string"), "html").first().text == block


def test_conversations_that_others_start_with_are_dropped(table):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), (None, None)]
    rows = [(c, i, *turns[i]) for c, n in ((1, 1), (2, 4), (3, 2), (4, 4)) for i in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "other"), (None, 0, "user", "lost"), (6, None, "user", "x"), (6, None, "user", "x")]
    rows += [(7, i, "user", str(i)) for i in range(600)]
    found = {(r.conv_id, r.part): r for r in render_conversations(table([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, part int")).collect()}
    assert sorted(found) == [(2, 0), (5, 0), (6, 0), (7, 0), (7, 1), (7, 2)]
    assert found[2, 0].n_copies == 2 and found[6, 0].n_turns == 2
    assert found[2, 0].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert "".join(found[7, p].text for p in range(3)).count("<|im_start|>") == 600


def test_boundaries_have_the_least_padding():
    lengths, counts = np.array([1, 2, 5, 6, 20]), np.array([9, 1, 4, 4, 1])
    from itertools import combinations
    def padded(ends):
        return sum(n * min(e for e in ends if e >= size) for size, n in zip(lengths, counts))
    best = min(padded((*c, 20)) for k in range(3) for c in combinations(lengths[:-1].tolist(), k))
    assert padded(optimal_boundaries(lengths, counts, 3).tolist()) == best


@pytest.mark.parametrize("run_rows", [100_000, 7])
def test_batches_keep_to_the_budget(table, monkeypatch, run_rows):
    monkeypatch.setattr("trialworks.llm.packing.RUN_ROWS", run_rows)
    pick = random.Random(6)
    rows = [(i, pick.randint(0, 90)) for i in range(300)] + [(300, 5000), (None, None), (7, 3)]
    packed = packed_batches(table(rows, "doc_id long, n long"), F.col("n"), "doc_id", token_budget=500, buckets=4).toPandas()
    assert len(packed) == len(rows) and (packed.padded_length >= packed.n_tokens).all()
    assert not packed.duplicated(["batch_id", "slot"]).any()
    batches = packed.groupby("batch_id").agg(n=("slot", "size"), size=("padded_length", "max"), sizes=("padded_length", "nunique"))
    assert (batches.sizes == 1).all() and ((batches.n * batches["size"] <= 500) | (batches.n == 1)).all()
    assert packed_batches(table([], "doc_id long, n long"), F.col("n"), "doc_id").count() == 0


def test_documents_are_packed_by_their_tokens(spark, table, tmp_path):
    pick = random.Random(7)
    unspaced = ["".join(pick.choices("0123456789abcdef+/=中文字", k=k)) for k in (40, 3_000, 90_000)]
    texts = [*unspaced, *(t + "!?" for t in _sentences(8, PLAIN, 40)), "", None]
    docs = table(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    ids = docs.select("doc_id", F.size(encode_texts(spark, "text", read_ranks(spark))))
    tokens = {r[0]: r[1] for r in ids.collect()}
    assert tokens[2] > 30_000
    for packed in (packed_documents(spark, str(tmp_path)), stages.pack(spark, docs, str(tmp_path))):
        rows = packed.collect()
        assert {r.doc_id: r.n_tokens for r in rows} == tokens
        assert all(r.padded_length >= tokens[r.doc_id] for r in rows)
