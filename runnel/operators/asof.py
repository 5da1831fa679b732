"""As-of (temporal) joins: attach to each fact the version of its key that was
valid at the fact's time.

Versions are turned into validity intervals ``[valid_from, valid_to)`` by
finding each version's successor in its key's history (ties broken by arrival:
the later one wins and the earlier one gets an empty interval). A key's history
also gets an interval before its first version. Every fact with a known key and
a time then falls in exactly one interval. Small histories are broadcast and
probed directly; large ones are split so that no fact meets more than the
intervals overlapping its time bucket (see :func:`asof_join`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runnel.operators.partitioning import join_dimension
from runnel.operators.running import next_in_order

BEFORE_FIRST = "before_first"
VERSION = "version"
DELETE = "delete"


def validity_intervals(versions: DataFrame, key: str, time_col: str, tiebreak: list[str],
                       deleted_col: str = "deleted", known_keys: DataFrame | None = None,
                       balanced: bool = False) -> DataFrame:
    """Validity intervals of a version history.

    ``versions`` holds one row per version: ``key``, version time ``time_col``
    (rows with a null time are not versions), tie-break columns and a boolean
    ``deleted_col``. The result adds ``valid_from``, ``valid_to`` (null = open)
    and ``kind`` (``version``, ``delete`` or ``before_first``). ``known_keys``
    (one column ``key``) lists keys that exist even without a timed version.

    ``balanced`` finds each version's successor with a range-partitioned scan
    instead of one window per key, for histories where one key may hold a
    large share of all versions.
    """
    timed = versions.filter(F.col(time_col).isNotNull() & F.col(key).isNotNull())
    if balanced:
        iv = next_in_order(timed, [key], [time_col, *tiebreak], time_col, "valid_to")
    else:
        order = Window.partitionBy(key).orderBy(F.col(time_col), *[F.col(c) for c in tiebreak])
        iv = timed.withColumn("valid_to", F.lead(time_col).over(order))
    iv = (iv.withColumn("valid_from", F.col(time_col))
            .withColumn("kind", F.when(F.col(deleted_col), F.lit(DELETE)).otherwise(F.lit(VERSION))))
    firsts = timed.groupBy(key).agg(F.min(time_col).alias("valid_to"))
    if known_keys is not None:
        firsts = known_keys.select(key).filter(F.col(key).isNotNull()).distinct().join(firsts, key, "left")
    before = (firsts.withColumn("valid_from", F.lit(None).cast("timestamp"))
                    .withColumn("kind", F.lit(BEFORE_FIRST)))
    return iv.unionByName(before, allowMissingColumns=True)


def asof_join(facts: DataFrame, intervals: DataFrame, fact_key: str, fact_time: str,
              key: str, payload: list[str], max_broadcast_rows: int = 1_000_000,
              bucket_seconds: int = 86_400, max_direct_versions: int = 64) -> DataFrame:
    """Left-join each fact to the interval of its key that holds its time.

    Adds ``kind`` (null when the key is unknown or the fact's key or time is
    null) and the ``payload`` columns of the matched interval. Exactly one row
    per fact, and no fact is compared with more than the intervals of its key
    that overlap its time bucket:

    - a one-row-per-key summary (end of the stretch before the first version,
      start and payload of the open last interval) settles every fact before
      the first or at or after the last version with a plain equi-join;
    - the remaining facts join the closed intervals, copied into each
      ``bucket_seconds`` bucket they overlap, on (key, bucket) plus the range.

    One small job counts the intervals and the largest number per key. When
    there are at most ``max_broadcast_rows`` intervals and no key has more than
    ``max_direct_versions``, the intervals are broadcast and each fact probes
    only its key's few intervals in a single join. Otherwise the per-key summary
    is broadcast when the interval count allows it, and the bucketed intervals
    are left to adaptive execution's measured-size check.
    """
    width = int(bucket_seconds) * 1_000_000
    iv = intervals.select(F.col(key).alias("_k"), "valid_from", "valid_to", "kind", *payload)
    stats = iv.groupBy("_k").count().agg(F.sum("count").alias("n"), F.max("count").alias("per_key")).first()
    iv_rows, per_key = int(stats["n"] or 0), int(stats["per_key"] or 0)
    if iv_rows <= max_broadcast_rows and per_key <= max_direct_versions:
        t = facts[fact_time]
        cond = ((facts[fact_key] == F.col("_k"))
                & (F.col("valid_from").isNull() | (F.col("valid_from") <= t))
                & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
        direct = facts.join(F.broadcast(iv), cond, "left")
        return direct.drop("_k", "valid_from", "valid_to")
    last = F.max(F.when(F.col("valid_to").isNull() & (F.col("kind") != F.lit(BEFORE_FIRST)),
                        F.struct(F.col("valid_from").alias("f"), F.col("kind").alias("kind"),
                                 *[F.col(c).alias(c) for c in payload])))
    summary = iv.groupBy("_k").agg(
        F.max(F.when(F.col("kind") == F.lit(BEFORE_FIRST), F.col("valid_to"))).alias("_first"),
        last.alias("_last"))
    t = F.col(fact_time)
    with_summary = join_dimension(facts, summary, facts[fact_key] == F.col("_k"), "left", max_broadcast_rows,
                                  dim_rows=iv_rows)
    settled_kind = (F.when(F.col("_k").isNull() | t.isNull(), F.lit(None))
                     .when(F.col("_first").isNull() & F.col("_last").isNull(), F.lit(BEFORE_FIRST))
                     .when(F.col("_first").isNotNull() & (t < F.col("_first")), F.lit(BEFORE_FIRST))
                     .when(F.col("_last").isNotNull() & (t >= F.col("_last.f")), F.col("_last.kind")))
    middle = F.col("_k").isNotNull() & t.isNotNull() & settled_kind.isNull()
    classified = with_summary.withColumn("_mid", middle).withColumn("kind", settled_kind)
    outer = classified.where(~F.col("_mid")).select(
        *facts.columns, "kind",
        *[F.when(F.col("kind").isNotNull() & (F.col("kind") != F.lit(BEFORE_FIRST)), F.col(f"_last.{c}")).alias(c)
          for c in payload])
    closed = iv.where(F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull()
                      & (F.col("valid_from") < F.col("valid_to")))
    b_from = F.floor(F.unix_micros("valid_from") / F.lit(width)).cast("long")
    b_to = F.floor((F.unix_micros("valid_to") - F.lit(1)) / F.lit(width)).cast("long")
    closed = closed.withColumn("_b", F.explode(F.sequence(b_from, b_to))).select(
        F.col("_k").alias("_ck"), "_b", F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt"),
        F.col("kind").alias("_ckind"), *[F.col(c).alias(f"_c_{c}") for c in payload])
    mid = (classified.where(F.col("_mid")).select(*facts.columns, F.col("_k"))
                     .withColumn("_fb", F.floor(F.unix_micros(fact_time) / F.lit(width)).cast("long")))
    cond = ((mid["_k"] == closed["_ck"]) & (mid["_fb"] == closed["_b"])
            & (closed["_vf"] <= mid[fact_time]) & (mid[fact_time] < closed["_vt"]))
    matched = join_dimension(mid, closed, cond, "inner", None).select(
        *[mid[c] for c in facts.columns], F.col("_ckind").alias("kind"),
        *[F.col(f"_c_{c}").alias(c) for c in payload])
    return outer.unionByName(matched)
