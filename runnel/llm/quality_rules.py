"""Quality rules on whole texts, and a hashed n-gram log-likelihood ratio for the rest.

A text fails the base rules if it is short or mostly repeats itself. What passes is scored
against two multinomials over hashed word n-grams: one counted on trusted documents, one on
the whole corpus. The mean log ratio per n-gram says how much more the text reads like the
trusted documents than like the corpus, and one fixed threshold decides for every document.

Everything is built-in expressions: each text is split once, and its n-grams never leave its row
except as counts per hash bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import bind, free_name, words_of
from runnel.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
BUCKETS = 1 << 14


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _after(items: Column, n: int) -> Column:
    """``items`` without the first ``n``."""
    return F.slice(items, n + 1, F.greatest(F.size(items) - n, F.lit(0)))


def _pairs(hashes: Column) -> Column:
    """One hash for each two neighbouring words."""
    return F.zip_with(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), _after(hashes, 1),
                      lambda a, b: F.xxhash64(a, b))


def repeated_window_words(hashes: Column) -> Column:
    """How many words lie in a window of three words that occurs at least twice."""
    triples = F.zip_with(F.slice(_pairs(hashes), 1, F.greatest(F.size(hashes) - 2, F.lit(0))), _after(hashes, 2),
                         lambda a, b: F.xxhash64(a, b))

    def covered(places: Column) -> Column:
        # Windows start at these places, in order; each covers three words or as many as the next leaves it.
        return F.aggregate(F.zip_with(places, _after(places, 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))),
                           F.lit(0), lambda total, n: total + n)

    def places_of_repeats(windows: Column) -> Column:
        # Equal windows are neighbours once sorted.
        sorted_windows = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(sorted_windows, lambda s: bind(
            F.zip_with(s, _after(s, 1), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))),
            lambda as_next: F.sort_array(F.transform(F.filter(
                F.zip_with(s, F.zip_with(as_next, F.concat(F.array(F.lit(False)), as_next), lambda a, b: a | b),
                           lambda w, twice: F.struct(w["i"].alias("i"), twice.alias("twice"))),
                lambda x: x["twice"] & x["i"].isNotNull()), lambda x: x["i"]))))

    return bind(triples, lambda windows: F.when(
        F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        bind(places_of_repeats(windows), covered)))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return bind(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def ngram_buckets(hashes: Column) -> Column:
    """Buckets of all single words and word pairs."""
    bucket = lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")
    return F.concat(F.transform(hashes, bucket), F.transform(_pairs(hashes), bucket))


def bucket_ratios(docs: DataFrame, trusted: DataFrame, smoothing: float = 1.0, ids_at_once: int = 1_000_000) -> DataFrame:
    """One row with ``ratios``: by bucket, the log ratio of its share among the trusted documents
    (those whose doc_id is in ``trusted``) to its share in all of ``docs``.

    Both counts cover every text; only ``BUCKETS`` sums per task are shuffled. The trusted ids are
    broadcast, about ``ids_at_once`` of them in each pass over the documents.
    """
    trusted = trusted.filter("doc_id is not null").select("doc_id").distinct()
    passes = max(1, -(-trusted.count() // ids_at_once))
    counts = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"), F.lit(0).alias("raw"), F.lit(0).alias("target"))
    for n in range(passes):
        chosen = trusted.filter(F.pmod(F.xxhash64("doc_id"), F.lit(passes)) == n).withColumn("is_trusted", F.lit(1))
        # The first pass counts the whole corpus too.
        marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "inner" if n else "left")
        grams = marked.select("is_trusted", F.explode(bind(word_hashes(words_of(F.col("text"))), ngram_buckets)).alias("bucket"))
        found = grams.groupBy("bucket").agg(F.lit(0).alias("raw") if n else F.count("*").alias("raw"), F.count("is_trusted").alias("target"))
        # One pass ends before the next begins, so that only its ids are held.
        counts = counts.unionByName(found.checkpoint() if passes > 1 else found)
    counts = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    table = counts.agg(F.sort_array(F.collect_list(F.struct("bucket", "target", "raw"))).alias("b"),
                       F.sum("target").alias("targets"), F.sum("raw").alias("raws"))
    share = lambda n, total: (n + F.lit(smoothing)) / (total + F.lit(smoothing * BUCKETS))
    ratio = lambda b: F.log(share(b["target"], F.col("targets"))) - F.log(share(b["raw"], F.col("raws")))
    return table.select(F.when(F.col("targets") > 0, F.transform("b", ratio)).otherwise(
        F.transform("b", lambda b: F.lit(0.0))).alias("ratios"))


def judge_documents(docs: DataFrame, trusted: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                    min_ratio: float = -0.08, smoothing: float = 1.0) -> DataFrame:
    """Add to every document n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, log_ratio and kept.

    ``trusted`` holds the doc_ids of documents known to be good; without any, all ratios are 0.
    A null text counts as empty, has no words and fails. Repeated rows are judged alike. Input
    columns of the same names are replaced.
    """
    ratios = bucket_ratios(docs, trusted, smoothing).checkpoint().scalar()
    held, measured = free_name(docs, "ratios"), free_name(docs, "measured")
    text = F.coalesce(F.col("text"), F.lit(""))

    def measure(words: Column) -> Column:
        return bind(word_hashes(words), lambda hashes: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
            repeated_window_words(hashes).cast("long").alias("n_repeat_words"),
            bind(ngram_buckets(hashes), lambda buckets: F.aggregate(
                buckets, F.lit(0.0), lambda total, b: total + F.get(F.col(held), b))
                / F.nullif(F.size(buckets), F.lit(0))).alias("log_ratio")))

    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "log_ratio", "kept"]
    kept = [F.col(c) for c in docs.columns if c.lower() not in added]

    def judge(m: Column) -> Column:
        # In one struct with the counts: a filter on the verdict then measures each text once, not once per count.
        failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
        counts = [m[name].alias(name) for name in ("n_words", "word_chars", "n_repeat_words", "log_ratio")]
        return F.struct(*counts, failed.alias("base_failed"),
                        (~failed & (F.coalesce(m["log_ratio"], F.lit(0.0)) >= min_ratio)).alias("kept"))

    return (docs.select(*kept, ratios.alias(held))
            .select(*kept, bind(bind(words_of(F.col("text")), measure), judge).alias(measured),
                    (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                    repeated_lines(text).cast("long").alias("n_dup_lines"))
            .select(*kept, f"{measured}.*", "n_symbols", "n_dup_lines").select(*kept, *added))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents that are labelled good."""
    return labels.filter("quality = 1").select("doc_id").distinct()


def document_rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The rule counts of every document and whether it stays."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return judge_documents(docs, trusted_documents(read_table(spark, base, "labels"))).drop("text")
