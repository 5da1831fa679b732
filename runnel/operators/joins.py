"""Equi-joins of message streams, with and without a time bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str, bound_seconds: float) -> DataFrame:
    """Inner-join rows with equal non-null keys whose times differ by at most
    ``bound_seconds`` (both ends included).

    Time is cut into buckets as wide as the bound and each left row is matched
    against its own and the two neighbouring buckets, so the join is an
    equi-join on (key, bucket) plus a range check: a busy key is spread over its
    buckets instead of meeting all of its partners in one task.
    """
    bound = int(round(bound_seconds * 1_000_000))
    width = max(bound, 1)
    lt, rt = F.unix_micros(left[left_time]), F.unix_micros(right[right_time])
    lb = left.filter(F.col(left_key).isNotNull() & F.col(left_time).isNotNull()).withColumn(
        "_lb", F.explode(F.array(*[F.floor(lt / F.lit(width)).cast("long") + d for d in (-1, 0, 1)])))
    rb = right.filter(F.col(right_key).isNotNull() & F.col(right_time).isNotNull()).withColumn(
        "_rb", F.floor(rt / F.lit(width)).cast("long"))
    lt2, rt2 = F.unix_micros(lb[left_time]), F.unix_micros(rb[right_time])
    cond = ((lb[left_key] == rb[right_key]) & (lb["_lb"] == rb["_rb"])
            & (F.abs(lt2 - rt2) <= F.lit(bound)))
    return lb.join(rb, cond, "inner").drop("_lb", "_rb")
