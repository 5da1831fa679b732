"""Mixing sources to target weights by whole blocks of tokens.

Targets share out all tokens by weight, but no source may repeat more than ``max_repeats``
times; what exceeds that is shared out again. Sainte-Laguë apportionment turns the targets
into whole numbers of equal-token blocks. The blocks are then cut from the source's documents
laid in a seeded random order, so a run of blocks is a random selection; a source that must
repeat is taken whole as often as fits, and the rest is such a run.

Positions in that order come from per-shard totals plus a window within each shard, so that a
source with most of the documents is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.llm.common import WORD_PATTERN
from runnel.sources.tables import read_table

WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """Targets of sources, from rows of (source, source_size), one per source.

    Sources take ``weights`` in turn, by code point and null last. The capped sources are those
    with the lowest cap per weight: one pass over the sorted sources finds how far they reach.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    rows = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
            .withColumn("cap", F.lit(float(max_repeats)) * F.col("source_size")))
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    open_tokens = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", open_tokens / open_weight)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return rows.withColumn("target", F.coalesce(F.least("cap", level * F.col("weight")), F.col("cap"))).drop("level", "cap")


def block_quotas(targets: DataFrame, blocks_per_least_target: int = 1000) -> DataFrame:
    """Add ``block_tokens`` and the ``quota`` of blocks that Sainte-Laguë gives each source.

    A block is a thousandth of the least positive target (one token at least), so each source
    ends within a thousandth of its target. The highest quotients target / (2 k + 1) win the
    blocks. All but about one block per source are settled by rounding down at a safe divisor;
    only the quotients near the last seat are ranked, two rows per source.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    least = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    rows = (targets.withColumn("block_tokens", F.greatest(F.lit(1), F.floor(least / blocks_per_least_target)))
            .withColumn("all_target", F.sum("target").over(everything))
            .withColumn("n_sources", F.count("*").over(everything))
            .withColumn("seats", F.round(F.col("all_target") / F.col("block_tokens")).cast("long"))
            .withColumn("share", F.when(F.col("all_target") > 0, F.col("target") / F.col("all_target")).otherwise(0.0)))
    rounded = lambda seats: F.floor(F.greatest(seats, F.lit(0.0)) * F.col("share") + 0.5)
    rows = (rows.withColumn("sure", rounded(F.col("seats") - F.col("n_sources") / 2.0))
            .withColumn("most", rounded(F.col("seats") + F.col("n_sources") / 2.0) + 1)
            .withColumn("open_seats", F.col("seats") - F.sum("sure").over(everything)))
    ranked = (rows.filter("share > 0").select("source", "open_seats", "share", F.explode(F.sequence("sure", "most")).alias("k"))
              .withColumn("rank", F.row_number().over(Window.orderBy(
                  F.desc(F.col("share") / (2 * F.col("k") + 1)), F.col("source").asc_nulls_last(), "k"))))
    won = (ranked.filter(F.col("rank") <= F.col("open_seats")).groupBy("source").agg(F.count("*").alias("won")))
    return (rows.join(won.withColumnRenamed("source", "won_by"), F.col("source").eqNullSafe(F.col("won_by")), "left")
            .select("source", "source_size", "target", "block_tokens",
                    (F.col("sure") + F.coalesce("won", F.lit(0))).cast("long").alias("quota")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = 3, seed: int = 17,
                docs_per_shard: int = 50_000, with_documents: bool = False) -> DataFrame:
    """Per document: doc_id, size, source_size, target (of its source) and taken words.

    A null text has size 0 and nothing taken. Null sources form one source. Repeated rows are
    documents of their own and share what their common place in the order is given. No document
    is taken more than ``max_repeats`` times; reruns agree. ``with_documents`` adds each row's own
    columns as the struct ``document``, since ids may be null or repeated.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))  # places documents that have no id
    whole = docs.select("doc_id", "source", size.alias("size"), unnamed.alias("unnamed"), F.struct(*docs.columns).alias("document"))
    # The sizes are needed three times; count the words of the texts once, or twice rather than store the documents.
    rows = whole.drop("document").checkpoint()
    n_shards = max(64, -(-rows.count() // docs_per_shard))
    place = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"), F.col("unnamed"))
    rows, whole = (r.withColumn("place", place).withColumn("shard", F.pmod(F.shiftright("place", 8), F.lit(n_shards)))
                   for r in (rows, whole))

    shards = rows.groupBy("source", "shard").agg(F.sum("size").alias("shard_size")).checkpoint()
    sources = shards.groupBy("source").agg(F.sum("shard_size").alias("source_size"))
    quotas = block_quotas(source_targets(sources, weights, max_repeats))
    tokens = F.least(F.col("quota") * F.col("block_tokens"), F.col("source_size") * max_repeats)
    some = F.nullif(F.col("source_size"), F.lit(0))
    quotas = quotas.select(
        F.col("source").alias("from_source"), "source_size", "target",
        F.coalesce(F.floor(tokens / some), F.lit(0)).alias("rounds"),
        F.coalesce(tokens % some, F.lit(0)).alias("rest"))
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (shards.withColumn("shard_start", F.coalesce(F.sum("shard_size").over(earlier), F.lit(0)))
              .join(quotas, F.col("source").eqNullSafe(F.col("from_source")))
              .select(F.col("source").alias("from_source"), F.col("shard").alias("from_shard"), "shard_start",
                      "source_size", "target", "rounds", "rest"))

    inside = Window.partitionBy("source", "shard").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (whole if with_documents else rows).withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("from_source")) & (F.col("shard") == F.col("from_shard"))
    start = F.col("shard_start") + F.col("before")
    run = F.least(F.greatest(F.col("rest") - start, F.lit(0)), F.col("size"))
    return placed.join(shards, same).select(
        "doc_id", "size", "source_size", "target", (F.col("rounds") * F.col("size") + run).cast("long").alias("taken"),
        *["document"] * with_documents)


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix_sources(read_table(spark, base, "documents"))
