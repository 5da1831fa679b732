"""Trailing range aggregates: ``SUM(v) OVER (PARTITION BY k ORDER BY t RANGE
BETWEEN <frame> PRECEDING AND CURRENT ROW)`` that stay balanced when one key
holds a large share of the rows.

Two plans compute the same result:

- **Buckets** (one shuffle). Rows are cut into time buckets as wide as the
  frame. A row's frame only reaches into its own and the previous bucket, so
  each row is placed in its own bucket and copied into the next one as frame
  context, and windows are partitioned by (key, bucket). A hot key is spread
  over its buckets.
- **Prefix differences** (several shuffles, any skew). The sum over
  ``[t - frame, t]`` is the key's prefix sum through ``t`` minus its prefix sum
  before ``t - frame``. Both prefixes are read off one running sum over the
  distinct (key, time) totals and two probe events per time, computed with
  range-partitioned slices, so even a burst of one key at one time is split.

``strategy="auto"`` counts rows per (key, bucket) first and takes the prefix
plan only when some bucket holds more than ``max_bucket_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runnel.operators.partitioning import micros
from runnel.operators.running import running_sum


def trailing_range_sum(df: DataFrame, keys: list[str], time_col: str, value_col: str,
                       frame_seconds: int, out_col: str, copy_key: list[str] | None = None,
                       strategy: str = "auto", max_bucket_rows: int = 4_000_000) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows of the same ``keys``
    whose time lies in ``[t - frame, t]``. Both ends are included, so rows with
    equal times get equal sums; null values add nothing and an all-null frame
    sums to null. Rows with a null time are dropped.

    ``copy_key`` names columns that identify a row; copies (rows equal in them)
    are counted once. ``strategy`` is ``"buckets"``, ``"prefix"`` or ``"auto"``.
    """
    frame_us = int(frame_seconds) * 1_000_000
    base = df.filter(F.col(time_col).isNotNull()).withColumn("_t", micros(time_col))
    if strategy == "auto":
        bucket = F.floor(F.col("_t") / F.lit(frame_us))
        largest = base.groupBy(*keys, bucket.alias("_bucket")).count().agg(F.max("count")).first()[0]
        strategy = "buckets" if (largest or 0) <= max_bucket_rows else "prefix"
    if strategy == "buckets":
        return _by_buckets(base, keys, value_col, frame_us, out_col, copy_key)
    if strategy == "prefix":
        return _by_prefix(base, keys, value_col, frame_us, out_col, copy_key)
    raise ValueError(f"unknown strategy: {strategy}")


def _by_buckets(base: DataFrame, keys: list[str], value_col: str, frame_us: int, out_col: str,
                copy_key: list[str] | None) -> DataFrame:
    bucket = F.floor(F.col("_t") / F.lit(frame_us)).cast("long")
    # Each row once in its own bucket (home) and once in the next bucket as frame
    # context; one scan feeds both copies.
    both = (base.withColumn("_shift", F.explode(F.array(F.lit(0), F.lit(1))))
                .withColumn("_bucket", bucket + F.col("_shift"))
                .withColumn("_home", F.col("_shift") == 0)
                .drop("_shift")
                .repartition(*keys, "_bucket"))
    if copy_key:
        dedup = Window.partitionBy(*keys, "_bucket", "_home", *copy_key).orderBy(*copy_key)
        both = both.withColumn("_copy", F.row_number().over(dedup)).filter(F.col("_copy") == 1).drop("_copy")
    frame = (Window.partitionBy(*keys, "_bucket").orderBy("_t")
             .rangeBetween(-frame_us, 0))
    return (both.withColumn(out_col, F.sum(value_col).over(frame))
                .filter(F.col("_home"))
                .drop("_t", "_bucket", "_home"))


def _by_prefix(base: DataFrame, keys: list[str], value_col: str, frame_us: int, out_col: str,
               copy_key: list[str] | None) -> DataFrame:
    rows = base.dropDuplicates(copy_key) if copy_key else base
    v = F.col(value_col)
    ties = rows.groupBy(*keys, "_t").agg(F.sum(v).alias("_s"))
    # Events in (key, position, rank) order: the lower probe of time t sits at
    # t - frame before any data there, data at its time, the upper probe after
    # the data at t. A probe's running total is the prefix it stands for.
    data = ties.select(*keys, F.col("_t").alias("_pos"), F.lit(1).alias("_rank"), "_s", F.col("_t").alias("_at"))
    lower = ties.select(*keys, (F.col("_t") - F.lit(frame_us)).alias("_pos"), F.lit(0).alias("_rank"),
                        F.lit(None).cast("long").alias("_s"), F.col("_t").alias("_at"))
    upper = ties.select(*keys, F.col("_t").alias("_pos"), F.lit(2).alias("_rank"),
                        F.lit(None).cast("long").alias("_s"), F.col("_t").alias("_at"))
    events = data.unionByName(lower).unionByName(upper)
    run = running_sum(events, keys, ["_pos", "_rank"], "_s").where(F.col("_rank") != 1)
    sums = run.groupBy(*keys, "_at").agg(
        F.max(F.when(F.col("_rank") == 2, F.coalesce(F.col("_total"), F.lit(0)))).alias("_hi"),
        F.max(F.when(F.col("_rank") == 0, F.coalesce(F.col("_total"), F.lit(0)))).alias("_lo"),
        F.max(F.when(F.col("_rank") == 2, F.col("_nonnull"))).alias("_hi_n"),
        F.max(F.when(F.col("_rank") == 0, F.col("_nonnull"))).alias("_lo_n"))
    sums = sums.select(*keys, F.col("_at").alias("_t"),
                       F.when(F.col("_hi_n") - F.col("_lo_n") > 0, F.col("_hi") - F.col("_lo")).alias(out_col))
    cond = [rows[k].eqNullSafe(sums[k]) for k in keys] + [rows["_t"] == sums["_t"]]
    return rows.join(sums, cond, "inner").select(rows["*"], sums[out_col]).drop("_t")
