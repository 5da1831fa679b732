"""Near-duplicate documents by consistent weighted sampling.

A text is the weighted set of its shingles of five words, weighted by how often they occur in it
and by a damped inverse document frequency. Improved consistent weighted sampling draws samples
that two texts share with a probability equal to their weighted Jaccard similarity. Samples are
banded; texts that share a band are candidates, and the exact similarity decides.

Copies of one text are compared once. Within a bucket every text is first compared with a few
leaders: the texts that come first or last in several hashed orders of all ids. The same texts lead
most buckets of a group, so few pairs join most of a group of thousands. Texts that share a bucket
but no group after that are then all compared with each other, in blocks that are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import ship_package
from runnel.llm.components import connected_components
from runnel.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, ROWS = 16, 4
SAMPLES = BANDS * ROWS
FREQUENCY_BITS = 16
DAMPING = 0.1
ORDERS = 3
MAX_BROADCAST_IDS = 500_000
STEP = 2048  # shingles that are sampled at once
BLOCK_TEXTS, BLOCK_CHARS = 512, 1 << 23

_random = np.random.default_rng(20240304)
_POWERS = np.cumprod(np.full(4096, 0x100000001B3, np.uint64), dtype=np.uint64)
_PLACES = _random.integers(1, 2 ** 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_SEEDS = _random.integers(1, 2 ** 63, SAMPLES, np.uint64) | np.uint64(1)
# Draws of the sampling's random variables; a shingle's hash chooses one for each sample.
_DRAW_BITS = 14
_R = _random.gamma(2.0, 1.0, 1 << _DRAW_BITS).astype(np.float32) + np.float32(1e-6)
_LOG_C = np.log(_random.gamma(2.0, 1.0, 1 << _DRAW_BITS)).astype(np.float32)
_BETA = _random.random(1 << _DRAW_BITS).astype(np.float32)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the text's shingles and how often each occurs.

    A text of fewer than five words is one shingle; one without words has none. Words end at ASCII
    white space.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]])) if len(data) else np.zeros(0, np.int64)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = starts[0]
    place = np.arange(first, len(data)) - np.repeat(starts, np.diff([*starts, len(data)]))
    values = np.where(inside[first:], (data[first:].astype(np.uint64) + np.uint64(1)) * _POWERS[place & 4095], np.uint64(0))
    words = _mix(np.add.reduceat(values, starts - first))
    n = min(len(words), SHINGLE_WORDS)
    count = len(words) - n + 1
    return np.unique(_mix(sum(words[j:j + count] * _PLACES[j] for j in range(n))), return_counts=True)


def weights(hashes: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Shingle weights: damped counts times the rarity of the shingle's bucket."""
    return ((1 + np.log(counts)) * rarity[hashes >> np.uint64(64 - FREQUENCY_BITS)]).astype(np.float32)


def bands(hashes: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One key per band of samples."""
    lowest, sample = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    for start in range(0, len(hashes), STEP):
        part, log_weight = hashes[start:start + STEP], np.log(weight[start:start + STEP])[:, None]
        draw = ((part[:, None] * _SEEDS) >> np.uint64(64 - _DRAW_BITS)).astype(np.int32)
        r, beta = _R[draw], _BETA[draw]
        t = np.floor(log_weight / r + beta)
        value = _LOG_C[draw] - r * (t - beta + 1)
        at = value.argmin(axis=0)
        value, t = value[at, np.arange(SAMPLES)], t[at, np.arange(SAMPLES)]
        better = value < lowest
        lowest = np.where(better, value, lowest)
        sample = np.where(better, _mix(part[at] + t.astype(np.int64).astype(np.uint64)), sample)
    keys = (sample.reshape(BANDS, ROWS) * _SEEDS[:ROWS]).sum(axis=1, dtype=np.uint64)
    return _mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two packed sets."""
    (hashes_a, weights_a), (hashes_b, weights_b) = _unpack(a), _unpack(b)
    _, in_a, in_b = np.intersect1d(hashes_a, hashes_b, assume_unique=True, return_indices=True)
    common = np.minimum(weights_a[in_a], weights_b[in_b]).sum(dtype=np.float64)
    return common / (weights_a.sum(dtype=np.float64) + weights_b.sum(dtype=np.float64) - common)


def _pack(hashes: np.ndarray, weight: np.ndarray) -> bytes:
    short, at = np.unique((hashes >> np.uint64(32)).astype(np.uint32), return_index=True)
    return short.tobytes() + weight[at].tobytes()


def _unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    half = len(data) // 2
    return np.frombuffer(data[:half], np.uint32), np.frombuffer(data[half:], np.float32)


def joined_groups(sets: list[bytes], groups: np.ndarray, unmet: np.ndarray, threshold: float) -> list[tuple]:
    """Pairs of groups that similar texts join, enough of them to connect all that belong together.

    ``unmet`` marks the pairs of texts to compare, in both directions. The text with the most pairs
    left goes first and meets all its partners at once; pairs whose groups are joined by then are done.
    """
    unpacked = [_unpack(data) for data in sets]
    _, places = np.unique(np.concatenate([hashes for hashes, _ in unpacked]), return_inverse=True)
    places = np.split(places, np.cumsum([len(hashes) for hashes, _ in unpacked])[:-1])
    totals = np.array([weight.sum(dtype=np.float64) for _, weight in unpacked])
    own = np.zeros(1 + max(place.max() for place in places), np.float32)
    unmet, names, found = unmet.copy(), groups.copy(), []
    left = unmet.sum(axis=1)
    while left.any():
        x = left.argmax()
        # The common weight is at most the smaller total.
        near = np.minimum(totals, totals[x]) >= (threshold - 1e-6) * np.maximum(totals, totals[x])
        others = np.flatnonzero(unmet[x] & near & (names != names[x]))
        left -= unmet[x]
        left[x] = 0
        unmet[x] = unmet[:, x] = False
        if not len(others):
            continue
        own[places[x]] = unpacked[x][1]
        starts = np.cumsum([0, *[len(places[y]) for y in others[:-1]]])
        shared = np.minimum(own[np.concatenate([places[y] for y in others])], np.concatenate([unpacked[y][1] for y in others]))
        common = np.add.reduceat(shared, starts, dtype=np.float64)
        own[places[x]] = 0
        for name in set(names[others[common / (totals[x] + totals[others] - common) >= threshold]]):
            found.append((names[x], name))
            names[names == name] = names[x]
    return found


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """By hash bucket, 1 for shingles of few documents, less for those of many.

    Every document is counted. A bucket's usual load, the median, is taken off, so that only
    shingles that are frequent by themselves lose weight, at any size of the corpus.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(shingles(text)[0] >> np.uint64(64 - FREQUENCY_BITS), minlength=len(total))
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    # At most one row per bucket, whatever the size of the corpus.
    counts = (docs.select("text").mapInPandas(count, "bucket int, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    frequency = np.zeros(1 << FREQUENCY_BITS)
    frequency[counts["bucket"]] = counts["n"]
    frequency = np.maximum(frequency - np.median(frequency), 1)
    return (1 - DAMPING * np.log(frequency) / np.log(max(docs.count(), frequency.max(), 2))).astype(np.float32)


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per row of ``docs``: doc_id, group_id (the smallest doc_id its links lead to) and kept.

    ``kept`` marks the document that stays of each group, the one that names it. Texts without
    words, null ones included, are linked with nothing, and so are rows without a doc_id, which
    have no group and are kept. Rows that share a doc_id are one document.
    """
    ship_package(docs.sparkSession)
    usable = docs.filter("doc_id is not null").select("doc_id", "text").filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    rarity = docs.sparkSession.sparkContext.broadcast(shingle_rarity(usable))

    @F.pandas_udf("array<long>")
    def sketch(texts: pd.Series) -> pd.Series:
        def keys(text: str) -> np.ndarray:
            hashes, counts = shingles(text)
            return bands(hashes, weights(hashes, counts, rarity.value))
        return texts.map(keys)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        def pack(text: str) -> bytes:
            hashes, counts = shingles(text)
            return _pack(hashes, weights(hashes, counts, rarity.value))
        return texts.map(pack)

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(x, y) for x, y in zip(a, b)], dtype=float)

    sketches = usable.select("doc_id", F.md5("text").alias("digest"), F.length("text").alias("chars"),
                             sketch("text").alias("bands")).checkpoint()
    classes = sketches.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("chars").alias("chars"),
                                             F.first("bands").alias("bands"))
    copies = (sketches.select("doc_id", "digest").join(classes.select("digest", "first_id"), "digest")
              .filter("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))

    members = classes.select(F.col("first_id").alias("a"), F.explode("bands").alias("band"))
    place = lambda order: F.struct(F.xxhash64("a", F.lit(order)).alias("place"), F.col("a").alias("id"))
    ends = [(f"{end}{order}", pick(place(order))) for order in range(ORDERS) for end, pick in (("first", F.min), ("last", F.max))]
    leaders = (members.groupBy("band").agg(F.count("*").alias("n"), *[chosen.alias(name) for name, chosen in ends]).filter("n > 1")
               .select("band", "n", F.array_distinct(F.array(*[F.col(name)["id"] for name, _ in ends])).alias("leaders")).checkpoint())
    pairs = (members.join(leaders, "band").select("a", F.explode("leaders").alias("b")).filter("a <> b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint())

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    if ids.count() <= MAX_BROADCAST_IDS:  # else the texts are shuffled to their ids
        ids = F.broadcast(ids)
    sets = usable.join(ids, "doc_id").select("doc_id", F.md5("text").alias("digest"), packed("text").alias("items")).checkpoint()
    links = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("items").alias("items_a")), "a")
             .join(sets.select(F.col("doc_id").alias("b"), F.col("items").alias("items_b")), "b")
             .filter(compare("items_a", "items_b") >= threshold).select("a", "b"))
    groups = connected_components(links.unionByName(copies))

    # Where at most one text of a bucket doesn't lead, all its pairs have met.
    crowded = leaders.filter(F.col("n") > F.size("leaders") + 1).select("band")
    crowd = (classes.join(groups, F.col("first_id") == F.col("id"), "left")
             .select(F.col("first_id").alias("doc_id"), "digest", "chars", "bands", F.coalesce("component", "first_id").alias("group"),
                     F.explode("bands").alias("band")).join(crowded, "band").checkpoint())
    blocks = (crowd.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("chars") / BLOCK_CHARS)).cast("int").alias("blocks"))
        .filter("least <> most").select("band", "blocks"))
    dealt = (crowd.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", "digest", "group", "bands", "band", "block", F.least("block", "other").alias("one"),
                     F.greatest("block", "other").alias("two")))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        group, block, keys = rows["group"].to_numpy(), rows["block"].to_numpy(), np.stack(list(rows["bands"]))
        unmet = group[:, None] != group
        if rows["one"].iloc[0] != rows["two"].iloc[0]:
            unmet &= block[:, None] != block
        for earlier in keys.T[:np.flatnonzero(keys[0] == rows["band"].iloc[0])[0]]:
            unmet &= earlier[:, None] != earlier  # these meet in the first bucket that they share
        return pd.DataFrame(joined_groups(list(rows["items"]), group, unmet, threshold), columns=["a", "b"], dtype=group.dtype)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    joined = (dealt.join(sets, ["doc_id", "digest"]).groupBy("band", "one", "two")
              .applyInPandas(meet, f"a {id_type}, b {id_type}"))
    groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(joined))
    return (docs.select("doc_id").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("group_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True))))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read_table(spark, base, "documents"))
