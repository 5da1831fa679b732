"""Writers, quarantines and their laws."""

from __future__ import annotations

import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from runnel.plans import topics, transfers, type_versions
from runnel.sources.type_log import decode_type_messages, latest_per_key


def test_json_quarantine_law(spark, sf_small):
    rows = topics.json_topic_decode(spark, sf_small)
    bad = topics.json_topic_quarantine(spark, sf_small)
    total = spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet")).where("topic = 'page_status'")
    assert rows.count() + bad.count() == total.count()
    assert rows.join(bad, ["partition", "offset"]).count() == 0


def test_csv_quarantine_law(spark, sf_small):
    from runnel.sources.decoded import behavior_quarantine
    rows = topics.behavior_csv_with_ts(spark, sf_small)
    bad = behavior_quarantine(spark, sf_small)
    total = spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet")).where("topic = 'user_behavior'")
    assert rows.count() + bad.count() == total.count() and bad.count() > 0


def test_validation_split(spark, sf_small, scratch_dir):
    passed = transfers.split_valid(spark, sf_small, f"{scratch_dir}/quarantine")
    failed = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert passed.count() + failed.count() == transfers.transfer_messages(spark, sf_small).count()
    assert failed.count() == transfers.transfer_validation_quarantine(spark, sf_small).count()


def test_round_robin_spreads_evenly(spark, sf_small, scratch_dir):
    out = topics.forward_success_pages(spark, sf_small, f"{scratch_dir}/out", partitions=4)
    counts = [r["count"] for r in out.groupBy("partition").count().collect()]
    assert len(counts) == 4 and max(counts) - min(counts) <= 4 * spark.sparkContext.defaultParallelism
    back = out.select(F.from_json(F.col("value").cast("string"), "user_id bigint, page_id bigint, status string")
                      .alias("j")).select("j.*")
    assert back.where("status <> 'success'").count() == 0
    assert back.count() == topics.page_success_forward(spark, sf_small).count()


def test_order_details_bind_by_position(spark, sf_small, scratch_dir):
    out = topics.publish_order_details(spark, sf_small, f"{scratch_dir}/od")
    parsed = out.select(F.from_json(F.col("value").cast("string"), topics.ORDER_DETAIL_SINK).alias("j"))
    assert parsed.where("j.producer_id is null").count() == 0
    assert out.count() == topics.order_product_detail(spark, sf_small).count()
    timed = topics.publish_order_details(spark, sf_small, f"{scratch_dir}/od30", within_seconds=30)
    assert timed.count() == topics.order_product_within_30s(spark, sf_small).count()


def test_compacted_topic_reads_as_latest_table(spark, sf_small, scratch_dir):
    type_versions.write_compacted_topic(spark, sf_small, f"{scratch_dir}/cmp")
    compacted = spark.read.parquet(f"{scratch_dir}/cmp")
    table = latest_per_key(decode_type_messages(compacted)).where(~F.col("deleted")).select(
        "tran_type_id", "tran_type_name", "update_time")
    want = type_versions.type_table_latest(spark, sf_small)
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_published_alerts_and_transfers(spark, sf_small, scratch_dir):
    alerts = transfers.publish_alerts(spark, sf_small, f"{scratch_dir}/alerts", limit=100_000)
    assert alerts.count() == transfers.trailing_hour_alerts(spark, sf_small, 100_000).count()
    pub = transfers.publish_transfers(spark, sf_small, f"{scratch_dir}/tx", partitions=5)
    assert pub.count() == transfers.transfer_messages(spark, sf_small).count()
    assert pub.where("key is not null").groupBy("key").agg(F.countDistinct("partition").alias("n")) \
        .where("n > 1").count() == 0


def test_incremental_topic_scan_resumes(spark, sf_small, scratch_dir):
    path = f"{scratch_dir}/offsets"
    first = topics.incremental_topic_scan(spark, sf_small, "text_pairs", path).count()
    second = topics.incremental_topic_scan(spark, sf_small, "text_pairs", path).count()
    assert first == topics.topic_scan_from_offsets(spark, sf_small).count() and second == 0


def test_late_counts_sum_to_late_rows(spark, sf_small):
    counts = transfers.late_transfer_counts(spark, sf_small)
    run_count = Observation()
    late = transfers.late_transfers(spark, sf_small, run_count=run_count).collect()
    assert counts.agg(F.sum("late_rows")).first()[0] == run_count.get["late_rows"] == len(late) > 0


def test_click_join_from_catalog(spark, sf_small):
    topics.register_click_tables(spark, sf_small, "clickstream")
    got = topics.click_watch_join_from_catalog(spark, "clickstream")
    assert got.count() == topics.click_watch_join(spark, sf_small).count()
