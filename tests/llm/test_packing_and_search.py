"""Packed sequences, ranked search and hard negatives against plain Python on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import tokenizers
from pyspark.sql import functions as F

from runnel.llm import hard_negatives, packing, ranked_search


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# -- packing -----------------------------------------------------------------------------

def places(packed) -> dict:
    """Sequence id -> its rows in order, after checking that offsets are gapless from 0."""
    sequences: dict = {}
    for row in packed.collect():
        sequences.setdefault(row.sequence_id, []).append(row)
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        at = 0
        for row in rows:
            assert row.offset == at
            at += row.length
    return sequences


def test_items_fill_sequences_over_several_levels(spark):
    dice = random.Random(4)
    lengths = [dice.randint(1, 60) for _ in range(3000)] + [100] * 5
    rows = [(i if i % 3 else None, n, -1) for i, n in enumerate(lengths)]
    items = spark.createDataFrame(rows, "id long, length long, offset int")
    sequences = places(packing.pack_items(items, 100, node_items=200, fan_in=3))
    assert sorted(r.length for rows in sequences.values() for r in rows) == sorted(lengths)
    assert max(sum(r.length for r in rows) for rows in sequences.values()) <= 100
    assert len(sequences) <= 1.01 * sum(lengths) / 100


def test_levels_join_half_empty_sequences(spark):
    # The eight nodes have about ten items each; alone, most would need a second sequence.
    items = spark.createDataFrame([(i, 10) for i in range(80)], "id long, length long")
    assert len(places(packing.pack_items(items, 100, node_items=10, fan_in=2))) <= 10


def test_best_fit_takes_the_fullest_bin_with_room():
    lengths = np.array([90, 60, 60, 40, 30, 10, 10])
    first, offset = packing.best_fit(lengths, 100)
    assert first.tolist() == [0, 1, 2, 2, 1, 1, 0] and offset.tolist() == [0, 0, 0, 60, 60, 90, 90]


def test_ids_equal_those_of_whole_texts(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_CHARACTERS", 40)
    library = tokenizers.Tokenizer.from_file(vocabulary())
    encoder = packing.WordEncoder(vocabulary())
    texts = ["", " ", "It's a\u0301 test,\n\nof  words", "a\x1cb \x85 c\u3000d\te \u0301f", "x<|endoftext|>y <|endoftext |> don't",
             "ΣΑΣ ΌΣΟΣ, İstanbul's 1234", "long" * 5000, "a, b. c., d_, (e), \u0958 \u0958a x", "e\n\u0301 \ud55c\u1100\u1161 ?!..."]
    for text in texts + texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_only_long_documents_are_cut(spark):
    texts = ["one two three", "", None, "word " * 500, "one two three", "é" * 40]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    pieces = packing.cut_documents(docs, vocabulary(), 64).collect()
    whole = {}
    for row in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.length == len(ids) and row.start == len(whole.get(row.doc_id, [])) == 64 * row.piece
        whole[row.doc_id] = whole.get(row.doc_id, []) + ids
    assert whole[1] == whole[2] == [0] and whole[0] == whole[4] and len(whole[3]) == 501
    assert all(ids[-1] == 0 for ids in whole.values())
    sequences = packing.token_sequences(docs, vocabulary(), 64).collect()
    assert sum(r.length for r in sequences) == sum(map(len, whole.values()))
    assert sorted(i for r in sequences for i in np.frombuffer(r.ids, "<u4")) == sorted(i for ids in whole.values() for i in ids)
    assert all(r.length == len(r.ids) // 4 <= 64 for r in sequences)
    assert packing.token_sequences(docs.limit(0), vocabulary(), 64).count() == 0


# -- ranked search -----------------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_documents(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc_id, counts in held:
            m = 10 + 90 * counts.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in set(terms(text)) if counts[t])
            if score > 0:
                scored.append((-score, -1 if doc_id is None else doc_id))
        out += [(item, rank, None if d < 0 else d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return out


def key(row):
    return tuple((x is None, x) for x in row)


def test_search_finds_the_best_documents(spark):
    dice = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["É", "STRASSE", "straße", "x-y", "ß", "İ"]
    weights = [1 / (1 + i) for i in range(len(words))]
    docs = [(i, " ".join(dice.choices(words, weights, k=dice.choice([1, 5, 30, 80])))) for i in range(1500)]
    docs += [docs[0], (None, docs[1][1]), (5000, None), (5001, ""), (5002, "?!"), (5003, "w3 " * 30_000), (5004, docs[1][1])]
    items = [(i, " ".join(dice.choices(words, k=12))) for i in range(12)] + [(50, None), (51, "unknown"), (None, "W1 w1 w2"), (3, "w7")]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, item int")
    index = ranked_search.index_documents(table, segment_postings=3000).checkpoint()
    assert index.count() > 5
    found = [tuple(r) for r in ranked_search.search_index(index, asked, 10, items_per_block=5).collect()]
    assert sorted(found, key=key) == sorted(best_documents(docs, items, 10), key=key)
    assert ranked_search.search_index(index, asked.limit(0)).count() == 0
    assert ranked_search.search_index(ranked_search.index_documents(table.limit(0)), asked).count() == 0


def test_a_stored_index_has_a_file_per_segment(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"a b{i} c{i}") for i in range(100)], "doc_id long, text string").coalesce(1)
    index = ranked_search.store_index(ranked_search.index_documents(docs, segment_postings=30), f"{tmp_path}/index")
    assert index.count() == len(index.inputFiles()) == 10
    assert index.agg(F.sum("n_docs")).first()[0] == 100


# -- hard negatives ----------------------------------------------------------------------

def expected_negatives(rows, is_anchor):
    good = [(i, lab, [math.floor(256 * x) for x in v]) for i, v, lab in rows
            if None not in (i, lab) and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in good:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, lab) for i, lab, v in good if len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fits = [(s, i) for s, i, lab in scored if lab != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark):
    dice = np.random.default_rng(3)
    centres = dice.normal(size=(4, 12))
    rows = [(i, (centres[i % 4] + dice.normal(size=12)).tolist(), int(dice.integers(3))) for i in range(400)]
    rows += [(1000 + i, rows[5][1], i % 2) for i in range(30)]  # copies: ties by id
    rows += [(2000, None, 1), (2001, [], 1), (2002, [None] * 12, 1), (2003, [math.nan] * 12, 1), (2004, [math.inf] * 12, 1),
             (2005, [0.0] * 12, 1), (None, [1.0] * 12, 1), (2006, [1.0] * 12, None)]
    rows += [(3000 + i, dice.normal(size=70).tolist(), i % 2) for i in range(30)]  # another length, over 64
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, score int")
    rows = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    found = hard_negatives.mine_hard_negatives(vectors.repartition(4), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected_negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_scores_lie_in_their_intervals():
    dice = np.random.default_rng(1)
    anchors, vectors = dice.integers(-200, 200, (20, 64)).astype(float), dice.integers(-200, 200, (500, 64)).astype(float)
    middle, width = hard_negatives.Anchors(anchors).intervals(slice(0, 20), *hard_negatives.encode(vectors))
    scores = anchors @ vectors.T
    assert (np.abs(middle - scores) <= width).all()
    lengths = np.linalg.norm(anchors, axis=1)[:, None] * np.linalg.norm(vectors, axis=1)
    assert (width / lengths).mean() < 0.25


def test_new_rows_are_ranked_only_within_their_slots(monkeypatch):
    best = hard_negatives.Best(2000, 3)
    best.add(np.repeat(np.arange(2000), 3), np.tile([5, 7, 6], 2000), np.arange(6000))
    sizes, lexsort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: sizes.append(len(keys[0])) or lexsort(keys))
    best.add(np.array([4, 4, 9]), np.array([6, 9, 1]), np.array([1, 7000, 7001]))
    assert sizes == [3 + 2 + 3 + 1]
    assert [x.tolist() for x in best.rows(np.array([4, 9]))] == [[4] * 3 + [9] * 3, [9, 7, 6, 7, 6, 5], [7000, 13, 1, 28, 29, 27]]
