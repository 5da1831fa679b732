"""Top-k per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
          spread_col: str, spreads: int = 64, rank_col: str = "rank") -> DataFrame:
    """Keep the ``k`` first rows of each group in ``order`` (which must be a total
    order), numbered 1..k in ``rank_col``.

    Each group is first cut by a hash of ``spread_col`` into ``spreads`` parts and
    only the k first rows of each part survive; the final ranking sees at most
    ``k * spreads`` rows per group.
    """
    part = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(spreads))
    stage = (df.withColumn("_part", part)
               .withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_part").orderBy(*order)))
               .filter(F.col("_r") <= k)
               .drop("_r", "_part"))
    return (stage.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
                 .filter(F.col(rank_col) <= k))
