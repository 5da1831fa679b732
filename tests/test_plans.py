"""Physical plans keep the properties the jobs are built for."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from runnel.operators.trailing import trailing_range_sum
from runnel.plans import topics, transfers
from runnel.sources.transfers import read_transfers


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_bucketed_trailing_window_reads_once_and_shuffles_once(spark, sf_small):
    rows = read_transfers(spark, sf_small).where((F.col("tran_direct") == "out")).select(
        "msg_partition", "msg_offset", "account", "trans_date_time", "amount")
    plan = _plan(trailing_range_sum(rows, ["account"], "trans_date_time", "amount", 3600, "s",
                                    copy_key=["msg_partition", "msg_offset"], strategy="buckets"))
    head = plan.split("\n\n")[0]
    assert head.count("Exchange") == 1 and head.count("Scan parquet") == 1
    assert "EqualTo(tran_direct,out)" in plan


def test_filters_reach_the_scan_below_the_dedup(spark, sf_small):
    plan = _plan(transfers.daily_direction_totals(spark, sf_small))
    assert "PushedFilters: [IsNotNull(trans_date_time)]" in plan
    assert "ReadSchema: struct<trans_date_time:timestamp,amount:bigint,tran_direct:string,msg_partition:int," \
           "msg_offset:bigint>" in plan


def test_topic_filter_and_pruning_reach_the_scan(spark, sf_small):
    plan = _plan(topics.click_watch_join(spark, sf_small))
    assert "EqualTo(topic,click_events)" in plan and "EqualTo(topic,watch_events)" in plan
    assert "timestamp" not in [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
