"""Ranked lexical search over an inverted index, with range-maximum tables.

The index holds segments of documents: per term a posting list of documents and counts. A search gives
each posting its impact on the score, and each list a sparse table that finds the largest impact in any
range at once. The sum of these maxima bounds the score of every document in an interval. Intervals are
taken best first; one is split at the document with its largest impact, short ones are scored in full,
and the search ends when no interval left can reach the k best found so far. Scores are integers, so results
are exact and equal on every run.

Each task searches its segments for all items of a block and hands on k documents an item.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import ship_package
from runnel.operators.topk import top_k
from runnel.session import run_folder
from runnel.sources.tables import read_table

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z is lower-cased.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FOLDED = bytes(b if b > 0x7F else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(0x100))

NO_ID = -(1 << 63)  # stands for a null doc_id, which thus comes first among equals
SEGMENT_POSTINGS = 1_000_000
SHORT_INTERVAL = 256
ITEMS_PER_BLOCK = 5_000

SEGMENT = ("n_docs long, n_terms long, doc_ids array<long>, lengths array<long>, terms array<string>, sizes array<int>, "
           "documents array<int>, counts array<int>")


class Numbering(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


def terms_of(text: Column) -> Column:
    """The distinct terms of a text; none for a null text."""
    folded = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_distinct(F.filter(F.split(folded, SEPARATORS), lambda term: term != ""))


def index_documents(docs: DataFrame, segment_postings: int = SEGMENT_POSTINGS) -> DataFrame:
    """An inverted index of ``docs`` (doc_id, text): one row per segment of about ``segment_postings`` postings.

    Whole texts are indexed, with every term. Texts without a term, null ones too, aren't in the index.
    """
    ship_package(docs.sparkSession)

    def segment(numbering: Numbering, rows: list[tuple]) -> pd.DataFrame:
        names = b"\n".join(numbering).decode("utf-8").split("\n")
        order = sorted(range(len(names)), key=names.__getitem__)
        place = np.empty(len(names), np.int32)
        place[order] = np.arange(len(names), dtype=np.int32)
        ids, lengths, found, counts = zip(*rows)
        terms = place[np.concatenate(found)]
        documents = np.repeat(np.arange(len(rows), dtype=np.int32), [len(f) for f in found])
        by_term = np.argsort(terms, kind="stable")
        return pd.DataFrame({
            "n_docs": [len(rows)], "n_terms": [sum(lengths)], "doc_ids": [np.array(ids, np.int64)],
            "lengths": [np.array(lengths, np.int64)], "terms": [[names[i] for i in order]],
            "sizes": [np.bincount(terms, minlength=len(names)).astype(np.int32)],
            "documents": [documents[by_term]], "counts": [np.concatenate(counts).astype(np.int32)[by_term]]})

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbering, rows, postings = Numbering(), [], 0
        for batch in batches:
            for doc_id, text in zip(batch["id"].tolist(), batch["text"]):
                words = text.encode("utf-8").translate(FOLDED).split()
                if not words:
                    continue
                numbers = np.fromiter(map(numbering.__getitem__, words), np.int32, len(words))
                found, counts = np.unique(numbers, return_counts=True)
                rows.append((doc_id, len(words), found, counts))
                postings += len(found)
                if postings >= segment_postings:
                    yield segment(numbering, rows)
                    numbering, rows, postings = Numbering(), [], 0
        if rows:
            yield segment(numbering, rows)

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(build, SEGMENT)


def store_index(index: DataFrame, folder: str) -> DataFrame:
    """Write an index to ``folder`` and read it back.

    A segment is one large row. Parquet writers hold a hundred rows before they look at their size, and readers
    load what was written together, so each segment gets a file of its own.
    """
    index.write.option("maxRecordsPerFile", 1).parquet(folder)
    return index.sparkSession.read.schema(SEGMENT).parquet(folder)


class SegmentSearch:
    """The posting lists of one segment for the terms in question, with their impacts and range maxima."""

    def __init__(self, segment, terms: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int):
        names, self.doc_ids = np.asarray(segment.terms, object), np.asarray(segment.doc_ids)
        at = np.minimum(np.searchsorted(names, terms), len(names) - 1)
        here = names[at] == terms
        ends = np.cumsum(segment.sizes, dtype=np.int64)
        sizes = np.where(here, np.asarray(segment.sizes)[at], 0)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        source = np.repeat(ends[at] - np.asarray(segment.sizes)[at] - self.starts, sizes) + np.arange(self.ends[-1])
        self.documents = np.asarray(segment.documents)[source].astype(np.int64)
        count = np.asarray(segment.counts)[source].astype(np.int64)
        length_part = 10 + 90 * np.asarray(segment.lengths) * n_docs // n_terms
        self.impacts = (np.repeat(weights, sizes)
                        * (1_000_000_000 * count // (1000 * count + 8 * length_part[self.documents])))
        # Documents numbered through all lists, so that one search finds a document in many of them.
        self.width = len(self.doc_ids)
        self.keys = np.repeat(np.arange(len(terms)), sizes) * self.width + self.documents
        # tables[k][i] is the place of the largest impact among the 2**k postings from i on. A range
        # never leaves its list, so one table serves all lists.
        self.tables = [np.arange(len(source), dtype=np.int32)]
        for k in range(int(sizes.max(initial=1)).bit_length() - 1):
            left, right = self.tables[k][:-(1 << k)], self.tables[k][1 << k:]
            self.tables.append(np.where(self.impacts[left] >= self.impacts[right], left, right))
        self.logs = np.frexp(np.arange(int(sizes.max(initial=1)) + 1))[1] - 1

    def highest(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The places of the largest impacts in the ranges first to last (not empty, last excluded)."""
        best = np.empty(len(first), np.int64)
        logs = self.logs[last - first]
        for k in np.unique(logs):
            own = logs == k
            left, right = self.tables[k][first[own]], self.tables[k][last[own] - (1 << k)]
            best[own] = np.where(self.impacts[left] >= self.impacts[right], left, right)
        return best

    def search(self, lists: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Update ``best``, a heap of the k best (score, -doc_id), with this segment's documents."""
        lists = lists[self.ends[lists] > self.starts[lists]]
        intervals: list[tuple] = []

        def add(low: int, high: int, lists: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
            left = last > first
            lists, first, last = lists[left], first[left], last[left]
            if len(lists):
                tops = self.highest(first, last)
                impacts = self.impacts[tops]
                top = int(self.documents[tops[impacts.argmax()]])
                heapq.heappush(intervals, (-int(impacts.sum()), low, high, top, lists, first, last))

        add(0, self.width, lists, self.starts[lists], self.ends[lists])
        while intervals:
            bound, low, high, top, lists, first, last = heapq.heappop(intervals)
            if -bound < (best[0][0] if len(best) == k else 1):
                return
            if high - low <= SHORT_INTERVAL:
                self._score(low, high, first, last, best, k)
                continue
            keys = lists * self.width + top
            at = np.searchsorted(self.keys, keys)
            after = at + (self.keys[np.minimum(at, len(self.keys) - 1)] == keys)
            self._score(top, top + 1, at, after, best, k)
            add(low, top, lists, first, at)
            add(top + 1, high, lists, after, last)

    def _score(self, low: int, high: int, first: np.ndarray, last: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Score every document from ``low`` to ``high`` in full."""
        scores = np.zeros(high - low, np.int64)
        for start, end in zip(first.tolist(), last.tolist()):
            scores[self.documents[start:end] - low] += self.impacts[start:end]
        good = np.nonzero(scores >= (best[0][0] if len(best) == k else 1))[0]
        ids, scores = self.doc_ids[low + good], scores[good]
        for i in np.lexsort([ids, -scores])[:k].tolist():
            found = (int(scores[i]), -int(ids[i]))
            if len(best) < k:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)


def search_index(index: DataFrame, items: DataFrame, k: int = 10, items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """The ``k`` best documents of ``index`` for each row of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Only scores above 0 count, and equal ones rank by doc_id. Every row is an item of its own, so repeated
    rows have repeated results. Items without a known term have none. Repeated documents rank side by side.
    About ``items_per_block`` items with their weighted terms are broadcast at a time.
    """
    spark = index.sparkSession
    ship_package(spark)
    totals = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = totals[0] or 0, totals[1] or 1

    wanted = items.select("item_id", terms_of(F.col("text")).alias("terms"), F.monotonically_increasing_id().alias("item")).checkpoint()
    asked = wanted.select("item", F.explode("terms").alias("term"))
    held = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("list")).select(F.col("list.terms").alias("term"), "list.sizes")
    weight = F.floor(1000 * F.log((F.lit(2.0 * n_docs + 2)) / (2 * F.sum("sizes") + 1)))
    weights = held.join(asked.select("term").distinct(), "term").groupBy("term").agg(weight.alias("weight"))
    weighted = asked.join(weights, "term").groupBy("item").agg(
        F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")).checkpoint()

    found = spark.createDataFrame([], "item long, doc_id long, score long")
    blocks = math.ceil(weighted.count() / items_per_block)
    for block in range(blocks):
        rows = weighted.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toPandas()
        if len(rows):
            found = found.unionByName(_search_block(index, rows, k, n_docs, n_terms))
    ranked = top_k(found, ["item"], [F.desc("score"), F.asc("doc_id")], k, "doc_id")
    return ranked.join(wanted.select("item", "item_id"), "item").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def _search_block(index: DataFrame, items: pd.DataFrame, k: int, n_docs: int, n_terms: int) -> DataFrame:
    weight_of = {term: weight for row in items.itertuples() for term, weight in zip(row.terms, row.weights)}
    terms = np.array(sorted(weight_of), object)
    weights = np.array([weight_of[term] for term in terms], np.int64)
    lists = [np.searchsorted(terms, np.sort(np.asarray(row, object))) for row in items["terms"]]
    shared = index.sparkSession.sparkContext.broadcast((terms, weights, items["item"].tolist(), lists))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, weights, items, lists = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        for batch in batches:
            for segment in batch.itertuples():
                held = SegmentSearch(segment, terms, weights, n_docs, n_terms)
                for own, heap in zip(lists, best):
                    held.search(own, heap, k)
        rows = [(item, -doc_id, score) for item, heap in zip(items, best) for score, doc_id in heap]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"]).astype("int64")

    return index.mapInPandas(search, "item long, doc_id long, score long")


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = store_index(index_documents(read_table(spark, base, "documents")), run_folder(spark, "search-index"))
    return search_index(index, read_table(spark, base, "benchmark"))
