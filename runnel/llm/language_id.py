"""Language identification with character models.

Each language has an interpolated Kneser-Ney model over the letters of words. The models share
one sorted array of hashed n-grams per order, with a column of discounted probabilities and one
of back-off weights per language. A text gets the language with the lowest cross-entropy per
letter; a limit learned for each language tells which texts fit none of them.

No n-gram crosses a word, so a word's score depends on the word alone and is computed once per
worker. The models are fitted on at most ``max_docs`` texts per language, chosen by hash.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import free_name, is_held_out, sampled, ship_package, words_of
from runnel.sources.tables import read_table

ORDER = 4
START, END = "\x02", "\x03"
UNKNOWN = "und"
CACHE_WORDS = 400_000


def letters(word: str) -> str:
    """The letters of a word in lower case, composed; marks and punctuation go."""
    return "".join(c for c in unicodedata.normalize("NFC", word.lower()) if c.isalpha())


def _encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each between start and end signs, and where each word starts."""
    text = "".join(f"{START}{w}{END}" for w in words)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64), np.cumsum(lengths) - lengths


def _hashes(codes: np.ndarray, depth: np.ndarray) -> list[np.ndarray]:
    """For n = 0 to ORDER, the hash of the n characters up to each position (cut at the word's start)."""
    out, total = [np.zeros(len(codes), np.uint64)], np.zeros(len(codes), np.uint64)
    power = np.uint64(1)
    for n in range(ORDER):
        shifted = np.concatenate([np.zeros(n, np.uint64), codes])[:len(codes)]
        total = total + np.where(depth >= n, (shifted + np.uint64(1)) * power, np.uint64(0))
        power = np.uint64((int(power) * 0x9E3779B97F4A7C15) % 2 ** 64)
        mixed = total * np.uint64(0xD6E8FEB86659FD93)
        out.append(mixed ^ (mixed >> np.uint64(32)))
    return out


def _depths(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    marks = np.zeros(len(codes), np.int64)
    marks[starts] = starts
    return np.arange(len(codes)) - np.maximum.accumulate(marks)


@dataclass
class LanguageModels:
    """Per order n: sorted ``grams`` with a ``shares`` row per n-gram, sorted ``contexts`` with a
    ``backoffs`` row each; one column per language. ``limits`` are the highest cross-entropies
    that still fit, ``sharpness`` turns differences of cross-entropies into probabilities."""

    languages: list[str]
    grams: list[np.ndarray]
    shares: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    floor: float
    limits: np.ndarray
    sharpness: float = 10.0

    def word_costs(self, words: list[str]) -> np.ndarray:
        """Summed negative log2 probability of each word's characters and end, by language."""
        codes, starts = _encode(words)
        depth = _depths(codes, starts)
        hashes = _hashes(codes, depth)
        previous = [np.concatenate([np.zeros(1, np.uint64), h[:-1]]) for h in hashes]
        chance = np.full((len(codes), len(self.languages)), self.floor)
        for n in range(1, ORDER + 1):
            longer = depth >= n - 1  # a shorter context has been settled by the order below
            at, known = _find(self.contexts[n], previous[n - 1])
            chance = np.where((known & longer)[:, None], self.backoffs[n][at] * chance, chance)
            at, known = _find(self.grams[n], hashes[n])
            chance += np.where((known & longer)[:, None], self.shares[n][at], 0.0)
        costs = -np.log2(chance)
        costs[starts] = 0
        return np.add.reduceat(costs, starts, axis=0)


def _find(sorted_hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_hashes, wanted), len(sorted_hashes) - 1)
    return at, sorted_hashes[at] == wanted


def fit_models(counts: pd.DataFrame, discount: float = 0.75) -> LanguageModels:
    """Kneser-Ney models from rows of (lang, word, n)."""
    languages = sorted(counts["lang"].unique())
    grams, shares, contexts, backoffs = ([None] for _ in range(4))
    tables = []
    for lang in languages:
        own = counts[counts["lang"] == lang].groupby("word")["n"].sum()
        codes, starts = _encode(list(own.index))
        depth = _depths(codes, starts)
        hashes, times = _hashes(codes, depth), np.repeat(own.to_numpy(float), np.diff([*starts, len(codes)]))
        tables.append(_language_tables(codes, depth, hashes, times, discount))
    for n in range(1, ORDER + 1):
        for keys, values, part in ((grams, shares, 0), (contexts, backoffs, 1)):
            every = np.unique(np.concatenate([t[n][part][0] for t in tables]))
            table = np.full((len(every), len(languages)), float(part))  # unseen contexts back off fully
            for k, t in enumerate(tables):
                table[np.searchsorted(every, t[n][part][0]), k] = t[n][part][1]
            keys.append(every)
            values.append(table)
    return LanguageModels(languages, grams, shares, contexts, backoffs, 1 / 5000, np.full(len(languages), np.inf))


def _language_tables(codes, depth, hashes, times, discount) -> dict:
    """By order: (n-gram hashes, discounted shares) and (context hashes, back-off weights)."""
    tables, heads = {}, [np.concatenate([np.zeros(1, np.uint64), h[:-1]]) for h in hashes]
    for n in range(ORDER, 0, -1):
        # The highest order, and n-grams at a word's start, count occurrences; the others count
        # the different characters seen before them.
        full = (depth >= n - 1) & (depth > 0)
        gram, head = hashes[n][full], heads[n - 1][full]
        keys, first, inverse = np.unique(gram, return_index=True, return_inverse=True)
        count = np.bincount(inverse, times[full], len(keys))
        if n < ORDER:
            inner = full & (depth >= n)
            pairs = np.unique(np.stack([hashes[n][inner], hashes[n + 1][inner]]), axis=1)[0]
            before = np.zeros(len(keys))
            np.add.at(before, np.searchsorted(keys, pairs), 1)
            count = np.where(before > 0, before, count)
        context, at = np.unique(head[first], return_inverse=True)
        total, kinds = np.bincount(at, count), np.bincount(at)
        less = np.minimum(discount, count)
        tables[n] = ((keys, (count - less) / total[at]), (context, np.bincount(at, less) / total))
        assert len(kinds) == len(context)
    return tables


def fit_languages(docs: DataFrame, max_docs: int = 500) -> LanguageModels:
    """Learn every non-null ``lang`` from texts outside the held-out fold."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out(F.col("doc_id")))
    sizes = known.groupBy("lang").agg(F.count("*").alias("n_docs"))
    share = F.lit(float(max_docs)) / F.col("n_docs")
    # One row per language, of which the models hold a column each.
    chosen = sampled(known.select("doc_id", "lang", "text").join(F.broadcast(sizes), "lang"), F.col("doc_id"), share)
    words = (chosen.select("lang", "doc_id", F.explode(words_of(F.lower("text"))).alias("word"))
             .withColumn("checks", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0)
             .groupBy("lang", "checks", "word").agg(F.count("*").alias("n")).toPandas())
    words["word"] = words["word"].map(letters)
    words = words[words["word"] != ""]
    if words.empty:
        return LanguageModels([], [], [], [], [], 1.0, np.zeros(0))
    fitted = words[~words["checks"]]
    models = fit_models(fitted if set(fitted["lang"]) == set(words["lang"]) else words)
    _calibrate(models, words[words["checks"]] if words["checks"].any() else words)
    return models


def _calibrate(models: LanguageModels, words: pd.DataFrame, group: int = 50) -> None:
    """Learn, on groups of words that the models have not seen, which cross-entropies are usual."""
    for k, lang in enumerate(models.languages):
        own = words[words["lang"] == lang]
        if own.empty:
            continue
        own = own.sample(frac=1, random_state=1)
        costs = models.word_costs(list(own["word"]))[:, k] * own["n"]
        lengths = (own["word"].str.len() + 1) * own["n"]
        part = np.arange(len(own)) // group
        rates = np.bincount(part, costs) / np.bincount(part, lengths)
        models.limits[k] = rates.mean() + 4 * rates.std() + 0.5


class Scorer:
    """Word costs kept between batches; the store starts anew when it is full."""

    def __init__(self, models: LanguageModels):
        self.models, self.places = models, {}
        self.costs = np.zeros((0, len(models.languages) + 1), np.float32)

    def __call__(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        """Language, probability and fit of each text."""
        if not self.models.languages:
            return [(UNKNOWN, 0.0, False)] * len(texts)
        out, group, size = [], [], 0
        for text in texts:  # new words are scored for many texts at a time
            group.append(text.lower().split())
            size += len(group[-1])
            if size >= CACHE_WORDS // 4:
                out += self._judge(group)
                group, size = [], 0
        return out + self._judge(group)

    def _judge(self, group: list[list[str]]) -> list[tuple[str, float, bool]]:
        self._learn({w for words in group for w in words})
        places, out = self.places, []
        for words in group:
            total = self.costs[[places[w] for w in words]].sum(axis=0, dtype=np.float64) if words else np.zeros(1)
            if total[-1] == 0:
                out.append((UNKNOWN, 0.0, False))
                continue
            rates = total[:-1] / total[-1]
            best = int(rates.argmin())
            # Longer texts give surer answers, up to a hundred letters.
            odds = np.exp2(-(rates - rates[best]) * min(total[-1], 100.0) / self.models.sharpness)
            out.append((self.models.languages[best], float(odds[best] / odds.sum()),
                        bool(rates[best] <= self.models.limits[best])))
        return out

    def _learn(self, words: set[str]) -> None:
        missing = [w for w in words if w not in self.places]
        if len(self.places) + len(missing) > CACHE_WORDS:
            self.places, self.costs, missing = {}, self.costs[:0], list(words)
        if not missing:
            return
        spelled = [letters(w) for w in missing]
        sizes = np.array([len(w) + 1 if w else 0 for w in spelled])
        costs = np.where(sizes[:, None] > 0, self.models.word_costs(spelled), 0)
        first = len(self.places)
        self.costs = np.concatenate([self.costs, np.column_stack([costs, sizes]).astype(np.float32)])
        self.places.update(zip(missing, range(first, first + len(missing))))


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``lang_fits`` (false where the text fits no learned language).

    A null text, or one without a letter, is ``und`` with score 0, as is every text if nothing was
    learned. Ties go to the first language by name.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(Scorer(models))

    @F.pandas_udf("lang_pred string, score double, lang_fits boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value(list(texts)), columns=["lang_pred", "score", "lang_fits"])

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "lang_fits")]
    found = free_name(docs, "found")
    return docs.select(*kept, identify(F.coalesce("text", F.lit(""))).alias(found)).select(*kept, f"{found}.*")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
