"""Running (prefix) aggregates, running maxima and next-row lookups over a total
order, balanced whatever the skew.

The rows are range-partitioned on the full order (keys first), so every slice
holds a contiguous, similarly sized stretch of it: a key with a third of all
rows, or a burst at one instant, spreads over many slices. Each slice runs its
own window; a summary with one row per (slice, key) gives each slice the state
carried in from earlier slices of the same key. The result equals one ordered
window per key.

Range bounds come from sampling, so the sliced rows are checkpointed to the
session's checkpoint folder: the window and the summary then read the same
slices, also when a lost executor forces a stage to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _slices(df: DataFrame, order: list[str], slices: int | None) -> DataFrame:
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order]).withColumn(
        "_slice", F.spark_partition_id())
    return sliced.checkpoint(eager=True)


def _carry_join(rows: DataFrame, starts: DataFrame, keys: list[str]) -> DataFrame:
    # Null-safe equality lets a null key meet its carried state.
    cond = [rows[k].eqNullSafe(starts[k]) for k in keys] + [rows["_slice"] == starts["_slice"]]
    extra = [c for c in starts.columns if c not in keys and c != "_slice"]
    return rows.join(starts, cond, "left").select(rows["*"], *[starts[c] for c in extra])


def running_sum(df: DataFrame, keys: list[str], order_cols: list[str], value_col: str,
                slices: int | None = None) -> DataFrame:
    """Add per-key running columns in ``order_cols`` order (which must be total):

    ``_seq`` (1-based rank), ``_total`` (sum of non-null values so far, null while
    there are none), ``_prev_total`` (the total before this row, null for the
    first row or while no value has been seen) and ``_nonnull`` (how many
    non-null values so far).
    """
    v = F.col(value_col)
    rows = _slices(df, keys + order_cols, slices)
    summary = rows.groupBy("_slice", *keys).agg(
        F.count(F.lit(1)).alias("_bn"), F.sum(v).alias("_bs"), F.count(v).alias("_bnn"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = summary.select(
        *keys, "_slice",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_s0"),
        F.coalesce(F.sum("_bnn").over(before), F.lit(0)).alias("_nn0"))
    w = (Window.partitionBy("_slice", *keys).orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (rows.withColumn("_rn", F.row_number().over(Window.partitionBy("_slice", *keys).orderBy(*order_cols)))
                 .withColumn("_ls", F.coalesce(F.sum(v).over(w), F.lit(0)))
                 .withColumn("_lnn", F.count(v).over(w)))
    out = _carry_join(local, starts, keys)
    run_s = F.col("_s0") + F.col("_ls")
    run_nn = F.col("_nn0") + F.col("_lnn")
    cur_nn = F.when(v.isNotNull(), 1).otherwise(0)
    return (out.withColumn("_seq", F.col("_n0") + F.col("_rn"))
               .withColumn("_total", F.when(run_nn > 0, run_s))
               .withColumn("_prev_total", F.when(run_nn - cur_nn > 0, run_s - F.coalesce(v, F.lit(0))))
               .withColumn("_nonnull", run_nn)
               .drop("_slice", "_n0", "_s0", "_nn0", "_rn", "_ls", "_lnn"))


def running_max_before(df: DataFrame, order_cols: list[str], value_col: str, out_col: str,
                       slices: int | None = None) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows strictly earlier in the
    global ``order_cols`` order (null when none), as a watermark tracker sees it."""
    rows = _slices(df, order_cols, slices)
    summary = rows.groupBy("_slice").agg(F.max(value_col).alias("_smax"))
    # One row per slice: this prefix is as small as the number of slices.
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = summary.select("_slice", F.max("_smax").over(before).alias("_m0"))
    w = Window.partitionBy("_slice").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_lmax", F.max(value_col).over(w))
    joined = _carry_join(local, starts, [])
    return joined.withColumn(out_col, F.greatest(F.col("_m0"), F.col("_lmax"))).drop("_slice", "_m0", "_lmax")


def next_in_order(df: DataFrame, keys: list[str], order_cols: list[str], value_col: str, out_col: str,
                  slices: int | None = None) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the next row of the same key in
    ``order_cols`` order (null for the last), like ``lead`` over the key."""
    rows = _slices(df, keys + order_cols, slices)
    w = Window.partitionBy("_slice", *keys).orderBy(*order_cols)
    local = (rows.withColumn("_lead", F.lead(value_col).over(w))
                 .withColumn("_has_next", F.lead(F.lit(1)).over(w).isNotNull()))
    first = rows.groupBy("_slice", *keys).agg(
        F.min(F.struct(*order_cols, F.col(value_col).alias("_value"))).alias("_first"))
    starts = first.select(*keys, "_slice", F.lead(F.col("_first._value")).over(
        Window.partitionBy(*keys).orderBy("_slice")).alias("_next_slice_first"))
    joined = _carry_join(local, starts, keys)
    return (joined.withColumn(out_col, F.when(F.col("_has_next"), F.col("_lead"))
                              .otherwise(F.col("_next_slice_first")))
                  .drop("_slice", "_lead", "_has_next", "_next_slice_first"))


def previous_in_order(df: DataFrame, keys: list[str], order_cols: list[str], value_col: str, out_col: str,
                      slices: int | None = None) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the row of the same key just before in ``order_cols`` order (null for the
    first), like ``lag`` over the key. The value may be a whole row image."""
    rows = _slices(df, keys + order_cols, slices)
    w = Window.partitionBy("_slice", *keys).orderBy(*order_cols)
    local = rows.withColumn("_lag", F.lag(F.struct(value_col)).over(w))
    last = rows.groupBy("_slice", *keys).agg(F.max_by(F.struct(value_col), F.struct(*order_cols)).alias("_last"))
    starts = last.select(*keys, "_slice", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_slice")).alias("_carried"))
    joined = _carry_join(local, starts, keys)
    return joined.withColumn(out_col, F.coalesce("_lag", "_carried")[value_col]).drop("_slice", "_lag", "_carried")


def number_rows(df: DataFrame, keys: list[str], order_cols: list[str], out_col: str) -> DataFrame:
    """Add ``out_col``: numbers from 0 without gaps for the rows of each key.

    Rows stay in the partitions of ``df`` and are numbered in ``order_cols`` order within each of them, so a
    key may span many tasks and only one count per (partition, key) is shuffled. Range-partition ``df`` on
    (keys, order) first where the numbers must follow the order throughout.
    """
    rows = df.sortWithinPartitions(*keys, *order_cols).checkpoint()
    rows = rows.withColumn("_slice", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id())
    counts = rows.groupBy("_slice", *keys).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, "_slice", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (_carry_join(rows, starts, keys).withColumn(out_col, F.col("_place") + F.col("_shift"))
            .drop("_slice", "_place", "_shift"))
