"""Event-time watermarks and late rows, evaluated exactly per message.

A watermark tracker sees messages in arrival order and holds the largest event
time seen so far minus an allowed delay. A row is late when its event time (or
its window's last instant) is at or before the watermark it meets. Stream
engines move the watermark between micro-batches, so the rows they drop depend
on batching; this module states the per-message rule so it can be checked and
used to clean a batch replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.operators.running import running_max_before


def with_watermark_seen(df: DataFrame, event_col: str, arrival_cols: list[str],
                        delay_seconds: int, out_col: str = "watermark") -> DataFrame:
    """Add the watermark each row meets: the largest non-null ``event_col`` among
    rows earlier in ``arrival_cols`` order, minus ``delay_seconds``."""
    seen = running_max_before(df, arrival_cols, event_col, "_max_seen")
    return (seen.withColumn(out_col, F.col("_max_seen") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS"))
                .drop("_max_seen"))


def late_rows(df: DataFrame, event_col: str, arrival_cols: list[str], delay_seconds: int,
              window_seconds: int | None = None) -> DataFrame:
    """Rows that arrive behind the watermark, with the ``watermark`` they missed.

    Without ``window_seconds`` a row is late when its event time is at or before
    the watermark (row-level operators). With it, a row is late when the last
    millisecond of its tumbling window is at or before the watermark, as a
    windowed aggregate drops rows.
    """
    flagged = flag_late(df, event_col, arrival_cols, delay_seconds, window_seconds)
    return flagged.filter(F.col("_late")).drop("_late")


def flag_late(df: DataFrame, event_col: str, arrival_cols: list[str], delay_seconds: int,
              window_seconds: int | None = None) -> DataFrame:
    """Add ``watermark`` and a boolean ``_late`` per the rule of :func:`late_rows`."""
    seen = with_watermark_seen(df, event_col, arrival_cols, delay_seconds, "watermark")
    t = F.col(event_col)
    if window_seconds:
        w_us = window_seconds * 1_000_000
        last_ms = F.timestamp_micros(
            (F.floor(F.unix_micros(t) / F.lit(w_us)) + 1) * F.lit(w_us) - F.lit(1000))
        probe = last_ms
    else:
        probe = t
    late = t.isNotNull() & F.col("watermark").isNotNull() & (probe <= F.col("watermark"))
    return seen.withColumn("_late", late)
