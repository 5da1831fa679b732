"""URL verdicts, source mixes, archives, near duplicates and vector links on small made-up rows."""

from __future__ import annotations

import random

import numpy as np

from pyspark.sql import functions as F

import corpus_pipeline
from runnel.llm import archives, language_id, minhash, mixing, quality_rules, url_templates, vector_links
from runnel.llm.components import connected_components


def test_rules_decide_first_and_templates_otherwise(spark):
    urls = ["http://WWW.Example.org/es/1?x", "https://a.example.org/en/12", "http://org/", "http://b.com/de/5#t", "http://b.com",
            "no scheme", None, "x://h?q/a", "http://notexample.org/es/"]
    # One host where most labelled urls are blocked: its other pages follow.
    urls += [f"http://bad.com/de/{i}" for i in range(40)] + ["http://bad.com/it/7"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in url_templates.filter_urls(pages).collect()}
    assert len(rows) == len(urls)
    found = [(rows[i].host, rows[i].path, rows[i]["rule"], rows[i].verdict) for i in range(4)]
    assert found == [("www.example.org", "/es/1", "example.org/es/", "block"), ("a.example.org", "/en/12", "example.org/en/1", "block"),
                     ("org", "/", "org/", "allow"), ("b.com", "/de/5", "com/de/", "block")]
    assert [(rows[i].host, rows[i].path) for i in (4, 5, 6, 7)] == [("b.com", ""), ("", ""), ("", ""), ("h", "")]
    assert rows[8]["rule"] == "org/"
    assert rows[len(urls) - 1]["rule"] is None and rows[len(urls) - 1].verdict == "block"
    assert url_templates.filter_urls(pages.limit(0)).count() == 0


CLASHES = ["score", "predicted", "kept", "ratios", "measured", "found", "shapes", "document", "size", "taken", "place", "shard", "source_size",
           "target", "n_words", "group_id", "bands", "digest", "template", "held_out", "n_tokens", "good", "grams", "copies"]


def test_columns_with_clashing_names_stay_as_they_are(spark, scratch_dir):
    dice = random.Random(6)
    good, bad = "the house and water think with this people".split(), "zx## qq$$ %%kk &&vv **ww".split()
    rows = [(i, " ".join(dice.choices(good if i % 2 else bad, k=80)), "en", "web", *[f"{c} {i}" for c in CLASHES]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHES))
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    own = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == docs.columns and (found := kept.collect()), name
        assert all(r == own[r.doc_id] for r in found), name
    assert corpus_pipeline.token_ids(spark, docs, scratch_dir).count() == 200
    languages = language_id.identify_languages(docs, language_id.fit_languages(docs))
    judged = quality_rules.judge_documents(docs, docs.select("doc_id"))
    urls = url_templates.filter_urls(docs.withColumn("url", F.lit("http://a/b")))
    assert languages.filter("found != 'found ' || doc_id").count() == judged.filter("ratios != 'ratios ' || doc_id").count() == 0
    assert urls.filter("shapes = 'shapes ' || doc_id").count() == 200


def test_mix_reaches_its_targets(spark):
    dice = random.Random(2)
    rows = [(i, "w " * dice.randint(0, 60), dice.choice(["a", "b", "b", "b", None])) for i in range(600)] + [(600, None, "c"), (601, "x", "z")]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs)
    found = mix.collect()
    assert len(found) == len(rows) + 1 and sorted(found) == sorted(mixing.mix_sources(docs).collect())
    assert all(0 <= r.taken <= 3 * r["size"] for r in found)
    source = {i: s for i, _, s in rows}
    for name in {"a", "b", "c", "z", None}:
        own = [r for r in found if source[r.doc_id] == name]
        assert own[0].target <= 3 * own[0].source_size and own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3
    total = sum(r["size"] for r in found)
    assert abs(sum({source[r.doc_id]: r.target for r in found}.values()) - total) < 1e-6 * total
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixed_documents_need_no_id(spark):
    rows = [(None if i % 2 else i, f"t{i} " + "w " * 9, "a" if i < 100 else "b") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    target = {r.source: r.target for r in mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()}
    found = [tuple(r) for r in corpus_pipeline.mixed_sources(spark, docs, "").collect()]
    assert set(found) <= set(rows) and any(i is None for i, _, _ in found)
    for source, words in target.items():
        assert abs(10 * sum(s == source for _, _, s in found) - words) <= 10


def test_archives_survive_the_conversion(spark, scratch_dir):
    # Made-up archives of both versions; a payload holds what looks like record borders.
    long = b"\r\n\r\nWARC/1.0\r\n" * 100
    body = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n" + long
    one = (b"filedesc://a 0.0.0.0 20240101000000 text/plain 9\n1 0 pages\nhttp://h/a b 1.2.3.4 20240304050607 text/html "
           + str(len(body)).encode() + b"\n" + body + b"\nhttp://h/2 1.2.3.4 20240304050607 text/html 5\nsmall\n")
    two = b"filedesc://b 0 0 text/plain 10\n2 0 pages\n\nhttp://h/a 1.2.3.4 20240304050607 text/html 200 - - 0 f %d\n" % len(long) + long
    rows = spark.createDataFrame([(1, one), (2, two), (3, None), (4, b"")], "key long, content binary")
    found = {(r.key, r.uri): r for r in archives.convert_archives(rows, scratch_dir + "/warc").collect()}
    assert set(found) == {(1, "http://h/a b"), (1, "http://h/2"), (2, "http://h/a")}
    first, small, last = found[1, "http://h/a b"], found[1, "http://h/2"], found[2, "http://h/a"]
    assert (first.record_type, first.refers_to, first.payload_bytes) == ("revisit", 2, len(long))
    assert (last.record_type, bytes(last.payload), last.date) == ("response", long, "2024-03-04T05:06:07Z")
    assert first.payload_digest == last.payload_digest and bytes(small.payload) == b"small"


def test_near_copies_form_groups(spark):
    dice = random.Random(4)
    base = [[f"w{dice.randint(0, 9999)}" for _ in range(200)] for _ in range(3)]
    edited = [*base[0][:100], "changed", *base[0][101:]]
    texts = [" ".join(base[0]), " ".join(edited), " ".join(base[0]), " ".join(base[1]), "\n".join(base[1]), " ".join(base[2]), None, "", "a b"]
    docs = spark.createDataFrame([(10 + i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x"), (15, texts[5], "x")],
                                 "doc_id long, text string, kept string")
    found = minhash.near_duplicates(docs).collect()
    groups = {r.doc_id: r.group_id for r in found}
    assert len(found) == 11
    assert groups == {10: 10, 11: 10, 12: 10, 13: 13, 14: 13, 15: 15, 16: 16, 17: 17, 18: 18, None: None}
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_groups_of_edited_copies_equal_brute_force(spark):
    # Copies of one made-up text, each edited on its own, so that many pairs lie near the threshold.
    dice = random.Random(8)
    base = [f"w{dice.randint(0, 9999)}" for _ in range(200)]
    texts = [" ".join(f"x{dice.randint(0, 10 ** 9)}" if dice.random() < 0.035 else w for w in base) for _ in range(700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rarity = minhash.shingle_rarity(docs)
    sets = [(hashes, minhash.weights(hashes, counts, rarity)) for hashes, counts in map(minhash.shingles, texts)]
    keys, packed = np.stack([minhash.bands(*s) for s in sets]), [minhash._pack(*s) for s in sets]
    groups = np.arange(len(texts))
    for i in range(len(texts)):
        for j in np.flatnonzero((keys[i] == keys[:i]).any(axis=1)):
            if groups[i] != groups[j] and minhash.similarity(packed[i], packed[j]) >= 0.8:
                groups[np.isin(groups, [groups[i], groups[j]])] = min(groups[i], groups[j])
    found = {r.doc_id: r.group_id for r in minhash.near_duplicates(docs).collect()}
    assert found == dict(enumerate(groups.tolist()))


def test_vector_links_equal_brute_force(spark):
    dice = np.random.default_rng(6)
    centres = dice.normal(size=(20, 16))
    vectors = centres[dice.integers(0, 20, 300)] + dice.normal(scale=0.1, size=(300, 16))
    vectors[50:60] = vectors[40]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, [None] * 16, 1), (304, rows[0][1], None), (305, [1.0], 1), (306, [], 1)]
    odd += [(310 + i, [x, 2.0, 1.0], 1) for i, x in enumerate([3.0, 6.0, 3.0])] + [(320, [2.0], 1)]  # other lengths
    found = {r.vec_id: r for r in vector_links.link_vectors(
        spark.createDataFrame([(*r, 0, 0) for r in rows + odd], "vec_id long, embedding array<double>, label int, n_links int, cell int")).collect()}
    scaled = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (scaled @ scaled.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    reach = linked
    for _ in range(9):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    for i in range(300):
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum() - 1, reach[i].argmax())
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in (300, 301, 302, 303, 304, 306, 311))
    assert [(i, found[i].n_links, found[i].component_id) for i in (305, 310, 312, 320)] == [(305, 1, 305), (310, 1, 310), (312, 1, 310), (320, 1, 305)]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}
