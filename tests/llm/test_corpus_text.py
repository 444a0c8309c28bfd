"""Text operators on made-up rows: measures, personal data, pages, benchmark items and tokens."""

from __future__ import annotations

import os
import random
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from ecoscope.llm import bpe, contamination, html_text, personal_data, quality_rules


def test_quality_measures(spark):
    run = "a b c d e"
    rows = [
        (1, f"{run} x {run} y", 15),
        (2, "the the the the the the the", 15),
        (3, "One line #1\nOne line #1\n \n\nlast | one", 15),
        (4, None, 15),
        (5, "", 15),
        (6, "  \t", 15),
        (7, "a b c d e a b c d e", 15),
    ]
    frame = spark.createDataFrame(rows, "doc_id int, text string, n_words int")
    got = {r.doc_id: r for r in quality_rules.judged(frame).collect()}
    assert [(got[i].n_words, got[i].n_repeat_words) for i in (1, 2, 7)] == [(12, 10), (7, 7), (10, 10)]
    assert (got[3].n_lines, got[3].n_dup_lines, got[3].n_symbols, got[3].word_chars) == (3, 1, 3, 26)
    for i in (4, 5, 6):
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].kept) == (0, 0, 0, False)


def test_texts_without_function_words_are_not_kept(spark):
    nouns = [f"noun{'abcdefghijklmnopqrstuvwxyz'[i]}" for i in range(26)]
    prose = [w for noun in nouns for w in ("the", noun)]
    rows = [(1, " | ".join(nouns)), (2, " ".join(nouns)), (3, " ".join(prose)), (4, " ".join(nouns[:10]))]
    got = {r.doc_id: r.kept for r in quality_rules.judged(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: False, 2: False, 3: True, 4: True}


def test_personal_data_spans(spark):
    # Made-up addresses and numbers; the card and account numbers only pass their checks.
    rows = [
        (1, "é mail a.b+c@d-e.org, x@y", "email:7:20"),
        (2, "1.2.3.4 and 256.1.1.1 and 01.02.03.255", "ip:0:7,ip:26:38"),
        (3, "4111 1111-1111 1111, 4111111111111112", "card:0:19"),
        (4, "+1 (499) 555-6503 +12 34", "phone:0:17"),
        (5, "GB82 WEST 1234 5698 7654 32 GB83 WEST 1234 5698 7654 32", "iban:0:27"),
        (6, None, ""),
        (7, "", ""),
    ]
    frame = spark.createDataFrame([r[:2] for r in rows], "doc_id int, text string")
    got = personal_data.personal_data(frame).select("doc_id", personal_data.written(F.col("spans")).alias("w"))
    assert {r.doc_id: r.w for r in got.collect()} == {i: w for i, _, w in rows}


def test_context_words_raise_the_score(spark):
    frame = spark.createDataFrame([("Call +1 499 555 6503",), ("Take +1 499 555 6503",)], "text string")
    near, far = (r.spans[0].score for r in personal_data.personal_data(frame).collect())
    assert near > far


def test_local_phone_numbers_need_a_word_nearby(spark):
    # Made-up numbers.
    texts = ["Call 030 1234567 now", "Part 030 1234567 now", "Call me on 01-02-2026", "tel. 0301234567890123457"]
    found = personal_data.personal_data(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [r.w for r in found.select(personal_data.written(F.col("spans")).alias("w")).collect()] == ["local_phone:5:16", "", "", ""]


def test_page_parts_by_name_and_attribute():
    text = "<article class='overflow-hidden' style='overflow: hidden'><p>story</p>{}</article>"
    for gone in ("<p hidden>x</p>", "<p aria-hidden=true>x</p>", "<p style='display: none'>x</p>", "<div class=post-comments>x</div>", "<div class=main-menu>x</div>", "<div id=page-footer>x</div>"):
        assert html_text.main_text(text.format(gone)) == "story"
    for kept in ("<p class=comment-text>x</p>", "<div title='hidden menu'>x</div>"):
        assert html_text.main_text(text.format(kept)) == "story\nx"


def test_unclosed_markup_takes_linear_time():
    begin = time.perf_counter()
    assert html_text.main_text("<p>a</p>" + "<a " * 200_000).startswith("a\n<a <a")
    assert html_text.main_text("<p>a</p>b<!-- <a " + "<a " * 200_000) == "a\nb"
    assert html_text.main_text("<p>a</p><script>x > y <a " + "<a " * 200_000) == "a"
    assert time.perf_counter() - begin < 20


def test_copies_with_lines_of_their_own_keep_their_article(spark):
    # Made-up pages: nearly all addresses of the host show one article, each with its own date.
    page = "<div class=box>Join us</div><main><p class=date>day {}</p><p>{}</p><div class=tip>Read on</div></main>"
    texts = ["the story that many addresses show"] * 200 + [f"another story, number {i}" for i in range(12)]
    rows = [(i, "http://a.org/x", page.format(i, text)) for i, text in enumerate(texts)]
    got = html_text.page_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.main_text for r in got} == {i: f"day {i}\n{text}" for i, text in enumerate(texts)}


def test_page_text():
    page = (
        '<title>t</title><nav><a>menu</a></nav><div class="cookie-notice">ok?</div><article><h1>A &amp; B</h1>'
        '<p>one\n  <b>two</b>three<p>four<script>"</p>"</script><section class="comments"><p>hi</p></section>'
        "<form>name</form></article><footer>f</footer>"
    )
    assert html_text.main_text(page) == "A & B\none twothree\nfour"
    assert html_text.main_text("<div>x < y<br>z</div>tail") == "x < y z\ntail"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p>") == ""


def test_site_repeats_are_removed(spark):
    rows = [(i, "http://a.org/x", f"<div class=box>Join us</div><div class=t>Text {i}</div>") for i in range(20)]
    rows += [(90, None, "<div class=box>Join us</div>"), (91, "http://b.org", None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.main_text for r in html_text.page_texts(pages).collect()}
    assert got == {**{i: f"Text {i}" for i in range(20)}, 90: "Join us", 91: ""}


def test_articles_with_many_copies_stay(spark):
    # Made-up pages: most addresses of the host show one article.
    page = "<div class=box>Join us</div><main><p>{}</p></main>"
    texts = ["The same story"] * 200 + [f"Story {i}" for i in range(12)]
    rows = [(i, "http://a.org/x", page.format(text)) for i, text in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.main_text for r in html_text.page_texts(pages).collect()}
    assert got == dict(enumerate(texts))
    bare = pages.withColumn("html", F.regexp_replace("html", "main", "div"))
    assert {r.page_id: r.main_text for r in html_text.page_texts(bare).collect()} == got


def edits(pattern, text):
    """Least edit distance between ``pattern`` and any part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(300):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (12, 30))
        hit = contamination.distance(pattern, text, len(pattern))
        assert hit is not None and hit[0] == edits(pattern, text)


def test_benchmark_items_are_found_within_their_budget(spark, monkeypatch):
    rng = random.Random(3)
    letters = "abcdefgh "
    items = [(i, "".join(rng.choice(letters) for _ in range(150))) for i in range(6)] + [(9, None), (10, ""), (None, "abc")]
    near = list(items[1][1])
    for at in (5, 40, 77, 120):
        near[at] = "x"
    far = [c if i % 6 else "x" for i, c in enumerate(items[2][1])]
    docs = [(1, f"Intro\n{items[0][1].upper()} end"), (2, "q " + "".join(near)), (3, "".join(far)), (4, None), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.distance for r in contamination.contaminated(frame, benchmark).collect()}
    assert set(got) == {(1, 0), (2, 1)} and got[1, 0] == 0 and 0 < got[2, 1] <= 4
    assert contamination.contaminated(frame, benchmark.limit(0)).count() == 0
    monkeypatch.setattr(contamination, "ITEMS_PER_PASS", 1)
    assert {(r.doc_id, r.item_id): r.distance for r in contamination.contaminated(frame, benchmark).collect()} == got


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer(bpe.read())


def test_tokens_equal_the_library(tokenizer):
    library = Library.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(4)
    texts = ["", "It's 12 o'clock!!", "ΣΑΣ é \x85 ½", "<|endoftext|>x", "漢字😀", "a" * 4000, "then" * 900]
    texts += ["".join(rng.choice("abcde é!?1 \n") for _ in range(200)) for _ in range(200)]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        assert tokenizer.encode(text).tolist() == want
        assert tokenizer.decode(want) == library.decode(want, skip_special_tokens=False)


def test_stream_emits_what_one_run_gives(tokenizer):
    rng = random.Random(6)
    for _ in range(10):
        data = "".join(rng.choice("etaoinshr") for _ in range(5 * tokenizer.lookahead)).encode()
        whole = tokenizer.merged([*(tokenizer.inner[b] for b in data[:-1]), tokenizer.last[data[-1]]])
        assert list(tokenizer.stream(data)) == whole


def test_token_columns(spark):
    frame = spark.createDataFrame([(1, "Hello world", 5), (2, None, 5), (3, "", 5)], "doc_id int, text string, decoded int")
    content = bpe.read()
    coded = bpe.encode(frame, content)
    assert coded.select("decoded").collect() == bpe.decode(coded, content).select("decoded").collect()
    got = {r.doc_id: r for r in coded.collect()}
    assert got[1].decoded == "hello</w> world</w>" and len(got[1].token_ids) == 2
    assert got[2].token_ids == got[3].token_ids == [] and got[2].decoded == got[3].decoded == ""
