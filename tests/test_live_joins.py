"""Live joins equal their batch definitions however the topics are split, and published topics read like landed ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import  message
from runnel.plans import topics
from runnel.sources.written_topics import append_to_topic, read_written_topic
from runnel.streaming import joins


def rows_of(df, without=()):
    return sorted(map(tuple, df.drop(*without).collect()), key=repr)


def order(offset, arrival, order_id, product):
    return message("order_events", 0, offset, 5000 + arrival, f'{{"order_id": "{order_id}", "product_id": "{product}", "create_time": "t"}}')


def product(offset, arrival, name, price):
    return message("product_events", 0, offset, 5000 + arrival, f'{{"product_id": "{name}", "price": {price}}}')


def arrivals():
    """Made-up orders and products; product a is in nearly all of them."""
    orders = [order(i, 10 * i, f"o{i}", "b" if i % 9 == 0 else "a") for i in range(60)]
    products = [product(i, 25 * i + 5, "a", f"{i}.5") for i in range(24)] + [product(50 + i, 100 * i, "b", "123456789.123456789") for i in range(6)]
    return orders + [order(90, 600, "o0", "a"), message("order_events", 0, 91, 5601, "not json")], products


PLACES = ["order_partition", "order_offset", "product_partition", "product_offset"]


def test_stored_topics_match_the_batch_joins(spark, sf_small):
    detail = rows_of(topics.order_product_detail(spark, sf_small), PLACES)
    live = joins.stream_order_detail_topic(spark, sf_small)
    assert rows_of(live, ["partition", "offset", "timestamp"]) == detail and detail
    assert rows_of(joins.stream_order_product_within_30s(spark, sf_small)) == rows_of(topics.order_product_within_30s(spark, sf_small))


def test_a_written_topic_continues_offsets_and_skips_replays(spark, scratch_dir):
    path = f"{scratch_dir}/topic"
    assert read_written_topic(spark, path).count() == 0

    def append(values, writer, batch):
        rows = spark.createDataFrame([(None, v, i % 2) for i, v in enumerate(values)], "key string, value string, partition int")
        append_to_topic(rows.repartition(3), path, "t", writer, batch)

    append("abcde", "one", 0)
    append("fgh", "two", 0)
    append("abcde", "one", 0)
    append("", "one", 1)
    # A batch that stopped before its commit is not read, and its replay replaces it.
    spark.createDataFrame([(b"k", b"half", "t", 0, 5, "one", 2)], "key binary, value binary, topic string, partition int, offset long, writer string, batch long"
                          ).write.partitionBy("writer", "batch").mode("append").parquet(f"{path}/messages")
    assert read_written_topic(spark, path).count() == 8
    append("ij", "one", 2)
    found = read_written_topic(spark, path).select(F.col("value").cast("string"), "partition", "offset").collect()
    assert sorted(r.value for r in found) == list("abcdefghij")
    assert sorted((r.partition, r.offset) for r in found) == [(0, i) for i in range(6)] + [(1, i) for i in range(4)]


def test_messages_are_numbered_where_they_lie(spark, scratch_dir):
    # Sorting a batch would need room for all messages of a task.
    for batch, values in enumerate(["cabdz", "yx"]):
        rows = spark.createDataFrame([("k", v, i % 2) for i, v in enumerate(values)], "key string, value string, partition int").coalesce(1)
        append_to_topic(rows, f"{scratch_dir}/topic", "t", "one", batch)
    found = read_written_topic(spark, f"{scratch_dir}/topic").orderBy("partition", "offset").collect()
    assert [(r.partition, r.offset, r.value.decode()) for r in found] == [
        (0, 0, "c"), (0, 1, "b"), (0, 2, "z"), (0, 3, "y"), (1, 0, "a"), (1, 1, "d"), (1, 2, "x")]
