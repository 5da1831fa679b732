"""Hard negatives for contrastive training: vectors of another label that an anchor scores almost as high
as its positives.

Every vector is rotated and approximated by a sum of one-bit codes, each scaled by its stored alignment with
what the codes before it left over. The number of equal bits with an anchor's bit planes estimates the
score; one matrix product of planes and codes counts them for many pairs at once. What the codes leave out is bounded by the Cauchy-Schwarz inequality, so every score lies in a known
interval. Only pairs whose interval can still matter are scored exactly, in whole numbers.

Anchors are taken in blocks, each compared with all vectors where these lie. A task hands on only its best
few rows for each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.llm.common import ship_package
from runnel.operators.topk import top_k

CODES = 8
PLANES = 10
ANCHORS_PER_BLOCK = 20_000
ANCHORS_AT_ONCE = 64
MAX_SQUARES = 2.0 ** 62
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

CODED = "vec_id long, label long, vector array<long>, codes array<long>, aligned array<double>, rest double"


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of vectors of ``size`` into a whole number of 64-bit words."""
    width = -(-size // 64) * 64
    turned, _ = np.linalg.qr(np.random.default_rng(size).normal(size=(width, width)))
    return turned[:size]


def words(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis of booleans into 64-bit words."""
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows x CODES x words), the alignment of each, and the length of what they leave out."""
    left = vectors @ rotation(vectors.shape[1])
    codes, aligned = [], []
    for _ in range(CODES):
        signs = np.where(left > 0, 1.0, -1.0) / math.sqrt(left.shape[1])
        aligned.append((left * signs).sum(axis=1))
        codes.append(words(left > 0))
        left = left - aligned[-1][:, None] * signs
    return np.stack(codes, axis=1), np.stack(aligned, axis=1), np.linalg.norm(left, axis=1)


def decode(codes: np.ndarray, aligned: np.ndarray) -> np.ndarray:
    """What the codes of each row add up to, in the rotated space."""
    bits = np.unpackbits(np.ascontiguousarray(codes).view(np.uint8), axis=-1, bitorder="little")
    scale = (aligned / math.sqrt(bits.shape[-1])).astype(np.float32)
    total = np.zeros((len(bits), bits.shape[-1]), np.float32)
    for c in range(CODES):
        total += np.where(bits[:, c], scale[:, c, None], -scale[:, c, None])
    return total


class Anchors:
    """Anchors of one vector length as bit planes: low + step * sum(2**j * plane j)."""

    def __init__(self, vectors: np.ndarray):
        turned = vectors @ rotation(vectors.shape[1])
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum(turned.max(axis=1, keepdims=True) - low, 1e-9) / (2 ** PLANES - 1)
        planes = low + step * np.rint((turned - low) / step)
        self.planes = planes.astype(np.float32)
        self.length = np.linalg.norm(turned, axis=1)
        # Single precision adds an error that grows with the number of products in a sum.
        self.rounding = (np.linalg.norm(turned - planes, axis=1)
                         + (turned.shape[1] + 8) * np.finfo(np.float32).eps * np.linalg.norm(planes, axis=1))

    def intervals(self, some: slice, codes: np.ndarray, aligned: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The middle and half width of the interval that holds each score of ``some`` anchors."""
        return self.around(some, decode(codes, aligned), np.abs(aligned).sum(axis=1), rest)

    def around(self, some: slice, decoded: np.ndarray, known: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same from codes that are decoded already; ``known`` is at least as long as what they add up to."""
        spread = np.stack([self.rounding[some], self.length[some]], axis=1) * (1 + 1e-5)
        width = spread.astype(np.float32) @ np.stack([known, rest]).astype(np.float32)
        return self.planes[some] @ decoded.T, width + np.float32(1e-6)


class Best:
    """The k highest scores of each slot, equal ones by ascending id."""

    def __init__(self, slots: int, k: int):
        self.k, self.held = k, np.zeros(slots, np.int64)
        self.scores, self.ids = np.zeros((slots, k), np.int64), np.zeros((slots, k), np.int64)
        self.least = np.full(slots, LOWEST)  # what a new score has to reach

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Rank the new rows among those held; slots without new rows aren't looked at."""
        touched = np.unique(slots)
        before = self.rows(touched)
        slots, scores, ids = (np.concatenate(pair) for pair in zip(before, (slots, scores, ids)))
        order = np.lexsort([ids, -scores, slots])
        slots, scores, ids = slots[order], scores[order], ids[order]
        rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
        keep = rank < self.k
        slots, scores, ids, rank = slots[keep], scores[keep], ids[keep], rank[keep]
        self.scores[slots, rank], self.ids[slots, rank] = scores, ids
        self.held[touched] = np.searchsorted(slots, touched, "right") - np.searchsorted(slots, touched)
        last = rank == self.k - 1
        self.least[slots[last]] = scores[last]

    def rows(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slot, score and id of all rows held for ``slots``."""
        at, rank = np.nonzero(np.arange(self.k) < self.held[slots, None])
        return slots[at], self.scores[slots[at], rank], self.ids[slots[at], rank]


def below(scores: np.ndarray) -> np.ndarray:
    """Whole numbers in single precision, never rounded up."""
    return np.nextafter(scores.astype(np.float32), np.float32(-np.inf))


def above(scores: np.ndarray) -> np.ndarray:
    """Whole numbers in single precision, never rounded down."""
    return np.nextafter(scores.astype(np.float32), np.float32(np.inf))


def coded_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """The usable rows of ``vectors`` in whole numbers, with their codes."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * scale, F.lit(2.0)))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite
                            & (squares < MAX_SQUARES))

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["vector"].str.len()):
                codes, aligned, rest = encode(np.stack(rows["vector"].to_list()).astype(np.float64))
                yield rows.assign(codes=list(codes.reshape(len(rows), -1).view(np.int64)), aligned=list(aligned), rest=rest)

    # Each row meets every anchor, so even a small table is work for all cores.
    spread = usable.repartition(vectors.sparkSession.sparkContext.defaultParallelism)
    return spread.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector")).mapInPandas(code, CODED)


def _scan(coded: DataFrame, anchors: pd.DataFrame, k: int, windows: np.ndarray | None) -> DataFrame:
    """Per slot the ``k`` best rows of each task: slot, score, vec_id.

    Without ``windows`` an anchor has one slot, for other rows of its label. Otherwise it has a slot per window
    (anchors x windows x least and most score), for rows of other labels within it.
    """
    by_length = {size: (rows.index.to_numpy(), np.stack(rows["vector"].to_list()))
                 for size, rows in anchors.groupby(anchors["vector"].str.len())}
    shared = coded.sparkSession.sparkContext.broadcast(
        (by_length, anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), windows))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_length, anchor_ids, anchor_labels, windows = shared.value
        per_anchor = 1 if windows is None else windows.shape[1]
        best = Best(len(anchor_ids) * per_anchor, k)
        prepared = {size: Anchors(vectors.astype(np.float64)) for size, (_, vectors) in by_length.items()}
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].str.len()):
                if size not in by_length:
                    continue
                at, anchor_vectors = by_length[size]
                ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
                vectors, aligned = np.stack(rows["vector"].to_list()), np.stack(rows["aligned"].to_list())
                codes = np.stack(rows["codes"].to_list()).view(np.uint64).reshape(len(rows), CODES, -1)
                decoded, known, rest = decode(codes, aligned), np.abs(aligned).sum(axis=1), rows["rest"].to_numpy()
                for start in range(0, len(at), ANCHORS_AT_ONCE):
                    some = slice(start, start + ANCHORS_AT_ONCE)
                    own = at[some]
                    middle, width = prepared[size].around(some, decoded, known, rest)
                    least = best.least.reshape(-1, per_anchor)[own]
                    same = anchor_labels[own][:, None] == labels
                    if windows is None:
                        most = np.full(least.shape, HIGHEST)
                        wanted = same & (anchor_ids[own][:, None] != ids)
                    else:
                        least, most = np.maximum(least, windows[own, :, 0]), windows[own, :, 1]
                        wanted = ~same & (middle - width <= above(most.max(axis=1))[:, None])
                    wanted &= middle + width >= below(least.min(axis=1))[:, None]
                    i, j = np.nonzero(wanted)
                    scores = np.einsum("pd,pd->p", anchor_vectors[start + i], vectors[j])
                    pair, window = np.nonzero((scores[:, None] >= least[i]) & (scores[:, None] <= most[i]))
                    best.add(own[i[pair]] * per_anchor + window, scores[pair], ids[j[pair]])
        yield pd.DataFrame(dict(zip(["slot", "score", "vec_id"], best.rows(np.arange(len(best.held))))))

    return coded.mapInPandas(scan, "slot long, score long, vec_id long")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """Per anchor and positive the best negatives: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label, a whole number. Components count as floor(scale * x), and a
    score is the inner product. An anchor's positives are its ``positives`` best other rows of its label. Its
    negatives for one of them have other labels and scores between the two shares of the positive's score. Equal
    scores rank by vec_id, in both. Rows without an id or a label take no part, nor do vectors that are null,
    empty, hold null or non-finite numbers, or are so long that scores would not fit 64 bits. Vectors meet only
    others of their length. Repeated rows are rows of their own, but a row is never a positive of its own id.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    coded = coded_vectors(vectors, scale).checkpoint()
    chosen = coded.filter(is_anchor).select("vec_id", "label", "vector")
    blocks = math.ceil(chosen.count() / ANCHORS_PER_BLOCK)
    found = spark.createDataFrame([], "block int, slot long, anchor_id long, positive_id long, positive_score long, "
                                      "negative_id long, negative_score long")
    for block in range(blocks):
        anchors = chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        if anchors.empty:
            continue
        order = [F.desc("score"), F.asc("vec_id")]
        pairs = top_k(_scan(coded, anchors, positives, None), ["slot"], order, positives, "vec_id").toPandas()
        windows = np.tile(np.array([HIGHEST, LOWEST]), (len(anchors), positives, 1))
        slot, window = pairs["slot"].to_numpy(), pairs["rank"].to_numpy() - 1
        windows[slot, window, 0] = [-(-least_percent * s // 100) for s in pairs["score"].tolist()]
        windows[slot, window, 1] = [most_percent * s // 100 for s in pairs["score"].tolist()]
        # Scores below 0 leave no room between the two shares.
        windows[windows[:, :, 0] > windows[:, :, 1]] = HIGHEST, LOWEST
        ids = pd.DataFrame({"slot": slot * positives + window, "anchor_id": anchors["vec_id"].to_numpy()[slot],
                            "positive_id": pairs["vec_id"], "positive_score": pairs["score"]})
        if ids.empty:
            continue
        rows = _scan(coded, anchors, negatives, windows).join(F.broadcast(spark.createDataFrame(ids)), "slot")
        found = found.unionByName(rows.select(F.lit(block).alias("block"), "slot", "anchor_id", "positive_id", "positive_score",
                                              F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")))
    ranked = top_k(found, ["block", "slot"], [F.desc("negative_score"), F.asc("negative_id")], negatives, "negative_id")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
