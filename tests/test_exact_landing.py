"""Streams over folder tables lose and repeat nothing; odd values give null, not errors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import  MESSAGE_DDL, message, ts
from runnel.functions.codecs import is_json_object, parse_json_value
from runnel.functions.text import strip_space
from runnel.functions.time import epoch_millis, epoch_millis_to_second
from runnel.operators.joins import interval_join
from runnel.plans.topics import incremental_topic_scan
from runnel.sources.decoded import decode_json, words_from_messages
from runnel.sources.sinks import round_robin

DAY = 86_400


def test_values_out_of_range_are_null(spark):
    row = spark.createDataFrame([(2 ** 62,), (-5,)], "ms long").select(
        epoch_millis(F.col("ms")).isNull(), epoch_millis_to_second(F.col("ms")).isNull()).collect()
    assert [tuple(r) for r in row] == [(True, True), (False, False)]


def test_json_objects_after_any_white_space(spark):
    rows = spark.createDataFrame([("\n\t{\"a\": 1}",), ("[1]",), ("{",), (None,)], "t string")
    found = rows.select(is_json_object(F.col("t"), parse_json_value(F.col("t")))).collect()
    assert [r[0] for r in found] == [True, False, False, False]


def test_repeated_json_keys_are_an_object(spark):
    rows = spark.createDataFrame([('{"a": 1, "a": 2}',), ("{1}",)], "value string")
    found = decode_json(rows, [("a", "int")], []).collect()
    assert [(r._is_object, r.a) for r in found] == [(True, 2), (False, None)]


def test_edge_space_of_any_kind_is_removed(spark):
    rows = spark.createDataFrame([("\x1c\x85 a\u3000b \u2028\x1f\n",)], "t string")
    assert rows.select(strip_space(F.col("t"))).first()[0] == "a\u3000b"


def test_far_times_count_in_their_window(spark):
    rows = spark.createDataFrame([(0, i, ts(i), f"{t},w") for i, t in enumerate([9_200_000_000_000, 10 ** 15, -9_200_000_000_000])],
                                 "partition int, offset long, timestamp timestamp, value string")
    timed = words_from_messages(rows).where("event_time is not null")
    assert timed.groupBy(F.window("event_time", "10 seconds"), "word").count().count() == timed.count() == 2


def test_interval_join_with_bound_zero(spark):
    left = spark.createDataFrame([(1, ts(5))], "a int, t timestamp")
    right = spark.createDataFrame([(1, ts(5)), (1, ts(5.000001))], "b int, u timestamp")
    assert interval_join(left, right, "a", "b", "t", "u", 0).count() == 1


def test_round_robin_fills_partitions_from_small_tasks(spark):
    counts = round_robin(spark.range(16).repartition(16), 4).groupBy("partition").count().collect()
    assert len(counts) == 4
    rows = spark.range(0, 16, 1, 16)
    assert {r["count"] for r in round_robin(rows, 4).groupBy("partition").count().collect()} == {4}


def test_offsets_of_two_topics_are_kept(spark, scratch_dir):
    rows = [message(t, 0, i, i, "x") for t in ("one", "two") for i in range(3)]
    spark.createDataFrame(rows, MESSAGE_DDL).write.parquet(f"{scratch_dir}/topic_messages.parquet")
    scan = lambda topic: incremental_topic_scan(spark, scratch_dir, topic, f"{scratch_dir}/offsets").count()
    assert [scan("one"), scan("two"), scan("one"), scan("two")] == [3, 3, 0, 0]
