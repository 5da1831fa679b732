"""Tokens, page text, quality and language of small made-up texts."""

from __future__ import annotations

import collections
import math
import os
import random
import re

from pyspark.sql import functions as F
from tokenizers import Tokenizer as Reference

from runnel.llm import bpe, language_id, main_text, quality_classifier, quality_rules

DOCS = "doc_id long, text string, lang string, score string"
ODD = [None, "", "  \n ", "one", "a b c a b c a b c", "x " * 3000, "#*$ %&|\nsame line\nsame line\n\n", "Ωmega Σ ΣΑΣ don't I'LL 12 ½",
       "a\x1cb\x85c\u3000d", "<|endoftext|>Hi<|startoftext|> <|ENDOFTEXT|>", "日本語 🎉🎉 é é"]


def test_tokens_equal_the_reference_library(spark):
    reference = Reference.from_file(bpe.default_vocabulary())
    reference.no_truncation()
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(ODD + ODD[:2])], DOCS)
    encoded = bpe.encode_texts(docs, bpe.default_vocabulary())
    rows = {r.doc_id: r for r in encoded.collect()}
    digests = {r.doc_id: r for r in bpe.token_digests(docs, bpe.default_vocabulary()).collect()}
    assert len(rows) == len(digests) == len(ODD) + 2
    own = bpe.Tokenizer(open(bpe.default_vocabulary(), encoding="utf-8").read())
    for i, row in rows.items():
        want = reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == want and digests[i].n_tokens == len(want)
        assert own.decode(want) == reference.decode(want, skip_special_tokens=False)
    assert bpe.decode_ids(encoded.filter("doc_id = 3"), bpe.default_vocabulary()).first().text == "one"
    assert bpe.token_digests(docs.limit(0), bpe.default_vocabulary()).count() == 0


def test_page_text_keeps_the_article_only(spark):
    # Made-up pages: one marks its article, one doesn't.
    marked = ("<html><head><title>t</title><style>p{}</style></head><body><nav><a>menu</a></nav><div class='ad'>buy</div>"
              "<article><header><h1>Title &amp; more</h1></header><p>Short.<p>Second\n  <b>bold</b> text<script>x('</p>')</script></p>"
              "<div id='comments'><p>nice</p></div></article><footer>foot</footer></body></html>")
    long = "word " * 30
    plain = f"<div class=menu><a>a</a></div><div><p>{long}</p><p>ok</p><p>{long}</p></div><form>name</form><div><a href=x>link</a></div>"
    assert main_text.main_text(marked) == "Title & more\n\nShort.\n\nSecond bold text"
    assert main_text.main_text(plain) == f"{long.strip()}\n\nok\n\n{long.strip()}"
    pages = spark.createDataFrame([(1, marked, "old"), (2, None, "old"), (3, "", None), (4, "<p>unclosed <b", None)],
                                  "page_id long, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_text(pages).collect()}
    assert found == {1: ("Title & more\n\nShort.\n\nSecond bold text", 38), 2: ("", 0), 3: ("", 0), 4: ("unclosed <b", 11)}


def test_page_text_without_a_marked_article_is_whole():
    # Made-up pages: a short title and byline come before the text, and links lie between its paragraphs.
    long = ("word " * 30).strip()
    parts = ["A title", "By Jane", "4 March", long, "More on this", "See also", long]
    page = ("<ul><li><a>Home</a></li><li><a>News</a></li><li><a>Mail</a></li></ul><h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>"
            "<h2><a href=x>{}</a></h2><p><a href=y>{}</a></p><p>{}</p><p><a>next page</a></p>").format(*parts)
    assert main_text.main_text("<div class=menu>m</div>" + page.split("</ul>")[1]) == "\n\n".join(parts)
    linked = f"<form>f</form><h1><a href=x>Title</a></h1><p><a href=y>Jane</a></p><p>4 March</p><p>x</p><p>y</p><p>{long}</p>"
    assert main_text.main_text(linked) == f"Title\n\nJane\n\n4 March\n\nx\n\ny\n\n{long}"
    assert main_text.main_text(page) == "\n\n".join(parts)


def test_surges_bound_the_text_of_marked_articles_too():
    # A made-up page: a teaser is an article of its own, far from the text.
    long = "word " * 30
    page = f"<article>Teaser</article><p>a</p><p>b</p><p>c</p><article><h1>Title</h1><p>By</p><p>x</p><p>{long}</p><p>End</p></article>"
    assert main_text.main_text(page) == f"Title\n\nBy\n\nx\n\n{long.strip()}\n\nEnd"


def test_headers_with_class_names_keep_the_title():
    # Made-up pages in the layout of common blogs.
    for name in ("post-header", "article-header", "page-header", "header"):
        page = f"<div class=header>Site</div><article><header class='{name}'><h1>Title</h1></header><div class=header-menu>m</div><p>Text</p></article>"
        assert main_text.main_text(page) == "Title\n\nText"


def test_odd_markup_and_names_lose_no_text():
    # Made-up pages.
    article = "<article><h1>T</h1>{}</article>".format
    assert main_text.main_text(article("<p data=it's>One</p><p title=\"a>b\" x='c>'>Two's</p><p a='>Three</p>")) == "T\n\nOne\n\nTwo's\n\nThree"
    for name in ("related-work", "share-price", "search-algorithms"):
        assert main_text.main_text(article(f"<section class={name}><p>Text</p></section>")) == "T\n\nText"
    for name in ("commentlist", "comment-list", "ad", "ad-slot-3", "share-buttons", "related-posts", "comments"):
        assert main_text.main_text(article(f"<p>Text</p><ol class='x {name}'><li>No</li></ol>")) == "T\n\nText"


def test_plain_menus_and_footers_are_left_out():
    # A made-up page without any sign of its parts.
    long = ("word " * 30).strip()
    page = f"<div>Home</div><div>News</div><div>Mail</div><h1>Title</h1><p>By Jane</p><p>{long}</p><p>Short</p><p>{long}</p><div class=ad>Buy</div><p>End</p><div>© 2024 Example</div><div>Terms</div>"
    assert main_text.main_text(page) == f"Title\n\nBy Jane\n\n{long}\n\nShort\n\n{long}\n\nEnd"


def _brute_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = collections.Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rule_counts_equal_brute_force(spark):
    dice = random.Random(1)
    texts = ODD + [" ".join(dice.choice("abcde") for _ in range(dice.randint(1, 80))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)], DOCS)
    trusted = spark.createDataFrame([(12,), (12,), (None,)], "doc_id long")
    for row in quality_rules.judge_documents(docs, trusted).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == _brute_counts(row.text)
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert not (row.base_failed and row.kept)
    assert quality_rules.judge_documents(docs.limit(0), trusted).count() == 0


def test_every_trusted_document_is_counted(spark):
    # One word each, so that a bucket's counts are known.
    docs = spark.range(30_000).selectExpr("id as doc_id", "if(id % 7 = 0, 'a', 'b') as text")
    trusted = docs.filter("doc_id % 3 = 0 or text = 'b'").select("doc_id")
    n, good, good_a = 30_000, trusted.count(), docs.filter("doc_id % 21 = 0").count()
    share = lambda count, total: (count + 1) / (total + quality_rules.BUCKETS)
    want = math.log(share(good_a, good)) - math.log(share(docs.filter("text = 'a'").count(), n))
    place = docs.limit(1).select(F.pmod(F.xxhash64(F.lit("a")), F.lit(quality_rules.BUCKETS))).first()[0]
    for options in ({}, {"ids_at_once": 9_000}):
        assert abs(quality_rules.bucket_ratios(docs, trusted, **options).first().ratios[place] - want) < 1e-9


def test_quality_and_language_on_held_out_texts(spark):
    dice = random.Random(3)
    vocabulary = {"en": "the and with house water think this".split(), "de": "der und mit haus wasser denken dieses".split()}
    rows = []
    for i in range(400):
        lang = dice.choice(["en", "de"])
        words = [dice.choice(vocabulary[lang]) for _ in range(30)]
        rows.append((i, " ".join(w + ("***" if i % 3 == 0 else "") for w in words), lang, None))
    docs = spark.createDataFrame([*rows, (400, None, "en", None), (401, "12 34", None, None), (401, "12 34", None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(400)] + [(5, None)], "doc_id long, quality int")
    scores = quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs, labels)).collect()
    assert len(scores) == 403 and all(0 <= r.score <= 1 for r in scores)
    assert all(r.predicted == int(r.doc_id % 3 != 0) for r in scores if r.doc_id < 400)
    nothing = quality_classifier.fit_quality(docs, labels.limit(0))
    assert quality_classifier.score_quality(docs, nothing).filter("score = 0.5").count() == 403

    models = language_id.fit_languages(docs)
    found = language_id.identify_languages(docs, models).collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 400)
    assert {r.lang_pred for r in found if r.doc_id >= 400} == {"und"}
    unlearned = language_id.identify_languages(docs, language_id.fit_languages(docs.withColumn("lang", F.lit(None).cast("string"))))
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}


def test_vocabulary_folder_comes_from_the_environment():
    assert bpe.default_vocabulary().startswith(os.environ["TOKENIZER_DIR"])
