"""Near-duplicate vectors through an inverted multi-index.

Vectors are scaled to length one and cut in two halves, each with its own codebook; a vector's
pair of nearest codes is its cell in the product grid. A search visits the cells in order of the
least distance that any of their vectors can have, by merging the two sorted lists of codes, and
stops when no further cell can hold a link. All links are thus found, and each is verified by the
exact cosine.

Equal vectors are searched once. Cells with many vectors are split into blocks, and a task hands on
only counts and the connected groups of its block, never its pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import sampled, ship_package
from runnel.llm.components import connected_components
from runnel.sources.tables import read_table

BLOCK = 1024
SLACK = 1e-6


def fit_codebook(halves: np.ndarray, n_codes: int, passes: int = 10, seed: int = 5) -> np.ndarray:
    """Centres of ``halves`` by k-means."""
    halves = np.unique(halves, axis=0)
    centres = halves[np.random.default_rng(seed).permutation(len(halves))[:n_codes]].copy()
    for _ in range(passes):
        nearest = _distances(halves, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, halves)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return np.unique(centres, axis=0)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return np.maximum((points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T, 0)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = np.asarray(vectors, np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def least_distances(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point, and the least squared distance from the point to anything that
    is nearest to each centre: the border between the two centres has to be crossed."""
    squared = _distances(points, centres)
    nearest = squared.argmin(axis=1)
    apart = np.sqrt(_distances(centres, centres))[nearest]
    over = squared - squared[np.arange(len(points)), nearest][:, None]
    border = np.divide(over, 2 * apart, out=np.zeros_like(over), where=apart > 0)
    return nearest, border ** 2


def cells_in_order(first: np.ndarray, second: np.ndarray, limit: float) -> Iterator[tuple[int, int]]:
    """Cells (i, j) by rising first[i] + second[j], up to ``limit``: a multi-sequence traversal."""
    rows, columns = first.argsort(kind="stable"), second.argsort(kind="stable")
    queue = [(first[rows[0]] + second[columns[0]], 0, 0)]
    while queue:
        total, i, j = heapq.heappop(queue)
        if total > limit:
            return
        yield int(rows[i]), int(columns[j])
        if j + 1 < len(columns):
            heapq.heappush(queue, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(queue, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))


def block_groups(linked: np.ndarray, visitors: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each visitor and each member of a block is linked to, over any path in it."""
    top = np.iinfo(np.int64).max
    left, right = visitors.copy(), members.copy()
    while True:
        new_left = np.minimum(left, np.where(linked, right, top).min(axis=1, initial=top))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], top).min(axis=0, initial=top))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def fit_codebooks(points: pd.Series, counts: dict[int, int], vectors_per_code: int) -> dict[int, list[np.ndarray]]:
    """The codebooks of both halves, for every length of vectors. Those without a sampled point get one cell."""
    books = {}
    for size, count in counts.items():
        own = points[points.str.len() == size]
        scaled = unit(np.stack(list(own))) if len(own) else np.eye(1, size)
        n_codes = int(np.clip(np.cbrt(count / vectors_per_code), 2, 1024))
        books[size] = [fit_codebook(half, n_codes) if half.shape[1] else half[:1] for half in np.split(scaled, [size // 2], axis=1)]
    return books


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, min_cosine: float = 0.98, sample: int = 20_000, vectors_per_code: int = 200) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    Only rows with equal, non-null labels are compared. Vectors that are null, zero, empty,
    or hold null or non-finite numbers have no links and are their own component. Vectors of different lengths never link. Repeated
    rows count as vectors of their own. The codebooks are fitted on at most about ``sample``
    vectors; every vector is indexed and searched. The number of codes grows with the cube root of
    the vectors: a search hands its vector to each cell it visits, which costs more than comparing it there.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select("vec_id", "embedding", "label")
    is_good = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    good = vectors.filter(is_good)
    counts = dict(map(tuple, good.groupBy(F.size("embedding")).count().collect()))  # vectors have few lengths
    classes = good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()

    points = sampled(classes, F.col("id"), min(1.0, sample / max(1, sum(counts.values())))).select("embedding").toPandas()["embedding"]
    books = spark.sparkContext.broadcast(fit_codebooks(points, counts, vectors_per_code))
    reach = 2 - 2 * min_cosine + SLACK

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # At most 500 vectors of one length at a time.
            lengths = batch["embedding"].str.len()
            for (size, _), part in batch.groupby([lengths, lengths.groupby(lengths).cumcount() // 500]):
                part = part.reset_index(drop=True)
                halves = np.split(unit(np.stack(list(part["embedding"]))), [size // 2], axis=1)
                (row, first), (column, second) = (least_distances(h, b) for h, b in zip(halves, books.value[size]))
                visits = [(n, (size << 20) + (i << 10) + j, i == row[n] and j == column[n])
                          for n in range(len(part)) for i, j in cells_in_order(first[n], second[n], reach)]
                at, cell, own = (np.array(x) for x in zip(*visits))
                yield part.iloc[at].assign(cell=cell, member=own)[["label", "cell", "member", "id", "copies", "embedding"]]

    label = vectors.schema["label"].dataType.simpleString()
    element = vectors.schema["embedding"].dataType.simpleString()
    visits = classes.repartition("id").mapInPandas(
        visit, f"label {label}, cell long, member boolean, id long, copies long, embedding {element}").checkpoint()
    # Members and visitors of large cells are dealt into blocks; each member block meets each visitor block.
    blocks = (visits.groupBy("label", "cell").agg(
        F.ceil(F.count_if("member") / BLOCK).cast("int").alias("member_blocks"),
        F.ceil(F.count("*") / BLOCK).cast("int").alias("visitor_blocks")).filter("member_blocks > 0"))
    dealt = visits.join(blocks, ["label", "cell"])
    block = lambda n: F.pmod(F.xxhash64("id", F.lit("block")), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    members = dealt.filter("member").withColumn("m", block("member_blocks")).withColumn("v", every("visitor_blocks"))
    visitors = dealt.withColumn("v", block("visitor_blocks")).withColumn("m", every("member_blocks"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        visiting, own = rows[~rows["searched"]], rows[rows["searched"]]
        if visiting.empty or own.empty:
            return pd.DataFrame({"id": [], "links": [], "least": []}, dtype="int64")
        linked = unit(np.stack(list(visiting["embedding"]))) @ unit(np.stack(list(own["embedding"]))).T >= min_cosine
        left, right = visiting["id"].to_numpy(), own["id"].to_numpy()
        linked |= left[:, None] == right  # a vector and its copies, whatever the rounding
        least_left, least_right = block_groups(linked, left, right)
        found = pd.DataFrame({"id": np.concatenate([left, right]),
                              "links": np.concatenate([linked @ own["copies"].to_numpy(), np.zeros(len(right), np.int64)]),
                              "least": np.concatenate([least_left, least_right])})
        return found[(found["links"] > 0) | (found["least"] != found["id"])]

    columns = ["label", "cell", "m", "v", "id", "copies", "embedding"]
    found = (visitors.select(*columns, F.lit(False).alias("searched"))
             .unionByName(members.select(*columns, F.lit(True).alias("searched")))
             .groupBy("label", "cell", "m", "v").applyInPandas(compare, "id long, links long, least long").checkpoint())
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    summed = (classes.join(found.groupBy("id").agg((F.sum("links") - 1).alias("n_links")), "id")
              .join(groups, "id", "left")
              .select("label", "embedding", "n_links", F.coalesce("component", "id").alias("component_id")))
    placed = good.join(summed, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    rest = vectors.filter(~is_good)
    rest = rest.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return placed.unionByName(rest).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_links(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(read_table(spark, base, "embeddings"))
