"""Golden and edge cases on small hand-built rows, and brute-force checks."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import MESSAGE_DDL, TRANSFER_DDL, message, transfer, ts, write_tables
from runnel.functions.codecs import first_two_fields
from runnel.functions.text import normalize_account, normalize_direction
from runnel.functions.time import epoch_millis_to_second
from runnel.operators.asof import asof_join, validity_intervals
from runnel.operators.joins import interval_join
from runnel.operators.topk import top_k
from runnel.plans import topics, transfers
from runnel.sources.decoded import decode_csv, decode_json
from runnel.sources.topics import from_offsets, load_offsets, store_next_offsets
from runnel.sources.type_log import decode_type_messages, latest_per_key


def _sums(df):
    return [r[0] for r in df.orderBy("msg_offset").select("one_hour_account_amount_sum").collect()]


def test_trailing_hour_includes_both_ends_and_ties(spark):
    rows = [transfer(1, 0, "A", 5), transfer(2, 0, "A", 7), transfer(3, 3600, "A", 1), transfer(4, 3601, "A", 2),
            transfer(5, 3601, "A", 100, direct="in"), transfer(6, 3601, "B", None)]
    # A copy of message 1 landed twice counts once.
    df = spark.createDataFrame(rows + [rows[0]], TRANSFER_DDL)
    out = transfers.outgoing_trailing_hour(df)
    assert out.count() == 5
    assert _sums(out) == [12, 12, 13, 3, None]


def test_trailing_hour_matches_brute_force_on_a_hot_account(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        acct = "HOT" if rnd.random() < 0.5 else rnd.choice(["A", "B", None])
        amount = None if rnd.random() < 0.05 else rnd.randint(-50, 500)
        rows.append(transfer(i, rnd.randint(0, 4 * 3600) // 30 * 30, acct, amount))
    df = spark.createDataFrame(rows, TRANSFER_DDL)
    got = {r.msg_offset: r.one_hour_account_amount_sum for r in transfers.outgoing_trailing_hour(df).collect()}
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in TRANSFER_DDL.split(", ")])
    for r in pdf.itertuples():
        same = pdf[(pdf.account.fillna("<null>") == (r.account or "<null>"))
                   & (pdf.trans_date_time <= r.trans_date_time)
                   & (pdf.trans_date_time >= r.trans_date_time - pd.Timedelta(hours=1))]
        vals = same.amount.dropna()
        want = None if vals.empty else int(vals.sum())
        assert got[r.msg_offset] == want


def test_running_total_changelog_golden(spark):
    rows = [transfer(1, 10, "1", 3), transfer(2, 11, "1", 4), transfer(3, 12, "3", 2), transfer(4, 13, "1", 0),
            transfer(5, 14, "3", None)]
    out = transfers.running_total_changelog(spark.createDataFrame(rows, TRANSFER_DDL), slices=3)
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted([("1", 1, "+I", 3), ("1", 2, "-U", 3), ("1", 2, "+U", 7), ("3", 1, "+I", 2)])


def test_running_total_folds_to_sums(spark):
    rnd = random.Random(3)
    rows = [transfer(i, i, rnd.choice(["a", "b", "hot", "hot", None]), rnd.choice([None, 0, 5, -2, 9]))
            for i in range(300)]
    out = transfers.running_total_changelog(spark.createDataFrame(rows, TRANSFER_DDL), slices=7)
    last = out.groupBy("account").agg(F.max_by("total", F.struct("seq", F.col("op") == "+U")).alias("t"))
    folded = {r.account: r.t for r in last.collect()}
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in TRANSFER_DDL.split(", ")])
    for acct, grp in pdf.groupby(pdf.account.fillna("<null>")):
        vals = grp.amount.dropna()
        assert folded[None if acct == "<null>" else acct] == (None if vals.empty else int(vals.sum()))


def test_union_keeps_duplicates_and_order_of_branches(spark, scratch_dir):
    rows = [transfer(1, 0, "x", 200000), transfer(2, 0, "y", 5, direct="in"), transfer(3, 0, "z", 5, direct="IN"),
            transfer(4, 0, "x", 200000, offset=9), transfer(5, 0, "x", None)]
    base = write_tables(spark, scratch_dir, {"transfers": spark.createDataFrame(rows, TRANSFER_DDL)})
    got = [(r.branch, r.msg_offset) for r in transfers.large_out_small_in_union(spark, base).collect()]
    assert sorted(got) == [("A", 1), ("A", 9), ("B", 2)]


def test_interval_join_includes_both_bounds(spark):
    left = spark.createDataFrame([(1, ts(100))], "k int, lt timestamp")
    right = spark.createDataFrame([(1, ts(t), t) for t in (69, 70, 130, 131)] + [(None, ts(100), 0)],
                                  "rk int, rt timestamp, tag int")
    got = sorted(r.tag for r in interval_join(left, right, "k", "rk", "lt", "rt", 30).collect())
    assert got == [70, 130]


def test_asof_join_versions_deletes_and_unknown_keys(spark):
    versions = spark.createDataFrame(
        [(1, ts(100), 0, False, "A"), (1, ts(200), 1, False, "B"), (1, ts(300), 2, True, None),
         (2, ts(100), 3, False, "C"), (2, ts(200), 4, True, None)],
        "k int, vt timestamp, o int, deleted boolean, name string")
    facts = spark.createDataFrame(
        [(1, ts(t), i) for i, t in enumerate([99, 100, 199, 200, 300])] + [(2, ts(250), 5), (9, ts(250), 6),
                                                                           (None, ts(250), 7), (1, None, 8)],
        "k int, t timestamp, fid int")
    iv = validity_intervals(versions, "k", "vt", ["o"])
    out = asof_join(facts, iv, "k", "t", "k", ["name"])
    got = {r.fid: (r.name if r.kind == "version" else None) for r in out.collect()}
    assert got == {0: None, 1: "A", 2: "A", 3: "B", 4: None, 5: None, 6: None, 7: None, 8: None}
    assert out.count() == 9


def test_join_bag_semantics_and_null_keys(spark, scratch_dir):
    msgs = [message("order_events", 0, 0, 1, '{"order_id": "o1", "product_id": "p", "create_time": "t"}'),
            message("order_events", 0, 1, 2, '{"order_id": "o2", "product_id": "p", "create_time": "t"}'),
            message("order_events", 0, 2, 3, '{"order_id": "o3", "product_id": null, "create_time": "t"}'),
            message("product_events", 0, 0, 1, '{"product_id": "p", "price": 1.5, "create_time": "t"}'),
            message("product_events", 0, 1, 2, '{"product_id": "p", "price": "2.25", "create_time": "t"}'),
            message("product_events", 0, 2, 3, '{"product_id": null, "price": 3, "create_time": "t"}')]
    base = write_tables(spark, scratch_dir, {"topic_messages": spark.createDataFrame(msgs, MESSAGE_DDL)})
    out = topics.order_product_detail(spark, base)
    assert out.count() == 4
    assert sorted(float(r.price) for r in out.collect()) == [1.5, 1.5, 2.25, 2.25]


def test_upsert_topic_latest_row_per_key(spark):
    def m(k, off, value):
        key = bytearray(('{"tran_type_id": %d}' % k).encode())
        val = None if value is None else bytearray(
            ('{"tran_type_name": "%s", "update_time": "2024-03-04 00:00:0%d.000"}' % (value, off)).encode())
        return (key, val, "tran_type_table", 0, off, ts(off))
    rows = [m(1, 0, "A"), m(1, 1, "B"), m(2, 2, "C"), m(2, 3, None), m(3, 4, None), m(3, 5, "D")]
    log = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                      "timestamp timestamp")
    latest = latest_per_key(decode_type_messages(log)).where(~F.col("deleted"))
    assert sorted((r.tran_type_id, r.tran_type_name) for r in latest.collect()) == [(1, "B"), (3, "D")]


def test_epoch_millis_drop_milliseconds(spark):
    df = spark.createDataFrame([(1999,), (-1,), (None,)], "ms bigint")
    got = [r[0] for r in df.select(epoch_millis_to_second(F.col("ms"))).collect()]
    assert got == [ts(1), ts(-1), None]


def test_first_two_fields(spark):
    df = spark.createDataFrame([("a,b,c",), ("a,",), ("a",), (",b",), (None,)], "v string")
    first, second = first_two_fields(F.col("v"))
    assert [tuple(r) for r in df.select(first, second).collect()] == [
        ("a", "b"), ("a", ""), ("a", None), ("", "b"), (None, None)]


def test_lenient_json_decoding(spark):
    # Made up for the test, including deliberately malformed and mistyped payloads.
    values = ['{"user_id": 12, "page_id": "34", "status": "success", "x": 1}',
              '{"user_id": 12.5, "page_id": true, "status": 5}',
              '{"status": {"a": 1}}', '[1, 2]', '{broken', None, '"text"']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset int, value string")
    out = decode_json(df, [("user_id", "bigint"), ("page_id", "bigint"), ("status", "string")], keep=["offset"])
    got = [(r._is_object, r.user_id, r.page_id, r.status) for r in out.orderBy("offset").collect()]
    assert got == [(True, 12, 34, "success"), (True, None, None, None), (True, None, None, None),
                   (False, None, None, None), (False, None, None, None), (False, None, None, None),
                   (False, None, None, None)]


def test_csv_decoding(spark):
    # Made up for the test, including deliberately broken lines and a header line.
    values = [" 1 , 2 , pv", '"1","2","study_video"', "1,2,pv,extra", "a,2,pv", "", None, "user_id,item_id,behavior"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset int, value string")
    out = decode_csv(df, [("user_id", "bigint"), ("item_id", "bigint"), ("behavior", "string")], keep=["offset"])
    got = [(r._parsed, r.user_id, r.behavior) for r in out.orderBy("offset").collect()]
    assert [g[0] for g in got] == [True, True, False, False, False, False, False]
    assert got[0][1:] == (1, "pv") and got[1][1:] == (1, "study_video")


def test_normalization_laws(spark):
    # Made-up account numbers in full-width, padded and lower-case spellings.
    df = spark.createDataFrame([("ＡＣ０１２３４５６７８９",), (" ac0123456789 ",), ("AC0123456789",), ("   ",),
                                (None,)], "a string")
    once = df.select(normalize_account(F.col("a")).alias("a"))
    twice = once.select(normalize_account(F.col("a")).alias("a"))
    assert [r.a for r in once.collect()] == ["AC0123456789"] * 3 + [None, None]
    assert once.collect() == twice.collect()
    d = spark.createDataFrame([(" OUT",), ("in ",), ("Out",), ("",), ("x",), (None,)], "d string")
    assert [r[0] for r in d.select(normalize_direction(F.col("d"))).collect()] == ["out", "in", "out", None, None,
                                                                                  None]


def test_top_k_matches_single_window(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 2), f"acct{i}", rnd.randint(0, 40)) for i in range(400)]
    df = spark.createDataFrame(rows, "day int, account string, total int")
    order = [F.col("total").desc(), F.col("account").asc()]
    got = top_k(df, ["day"], order, 10, "account", spreads=8)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order))).where("rank <= 10")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_offsets_start_points_and_storage(spark, scratch_dir):
    msgs = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in range(5)], "topic string, partition int, offset bigint")
    assert from_offsets(msgs, "latest").count() == 0
    assert from_offsets(msgs, "earliest").count() == 10
    assert from_offsets(msgs, {0: 3}).count() == 7
    store_next_offsets(msgs, f"{scratch_dir}/offsets")
    assert load_offsets(spark, f"{scratch_dir}/offsets", "t") == {0: 5, 1: 5}


def test_exactly_twice_words_counts_and_retracts(spark, scratch_dir):
    lines = ["1,Hello", "2,World", "3,Hello", "4,Hello", "5,hello", "6,World", "7,x,World", "8", None]
    msgs = [message("word_lines", 0, i, i, v) for i, v in enumerate(lines)]
    base = write_tables(spark, scratch_dir, {"topic_messages": spark.createDataFrame(msgs, MESSAGE_DDL)})
    assert sorted(map(tuple, topics.exactly_twice_words(spark, base).collect())) == [("World", 2)]
    got = sorted(map(tuple, topics.exactly_twice_changelog(spark, base).collect()))
    assert got == [("Hello", 2, True, 2), ("Hello", 3, False, 2), ("World", 2, True, 2)]


def test_late_rows_follow_the_per_message_watermark(spark, scratch_dir):
    # (arrival order, event second, word): the row at 104 arrives after the watermark reached 110.
    lines = [(0, 101, "a"), (1, 105, "b"), (2, 109, "a"), (3, 112, "a"), (4, 103, "a"), (5, 120, "b"),
             (6, 104, "a"), (7, 102, "a"), (8, 200, "z")]
    msgs = [message("word_lines", 0, i, i, f"{t},{w}") for i, t, w in lines]
    base = write_tables(spark, scratch_dir, {"topic_messages": spark.createDataFrame(msgs, MESSAGE_DDL)})
    late = sorted(r.offset for r in topics.late_words(spark, base).collect())
    assert late == [6, 7]
    counts = {(r.window_start, r.word): r.cnt for r in topics.window_word_count_on_time(spark, base).collect()}
    assert counts[(ts(100), "a")] == 3 and counts[(ts(110), "a")] == 1


def test_approximate_distinct_and_quantiles_within_bounds(spark, sf_mid):
    approx = {r.day: r.approx_accounts for r in transfers.daily_distinct_accounts_approx(spark, sf_mid).collect()}
    t = (transfers.transfer_messages(spark, sf_mid, ["account", "trans_date_time", "amount", "tran_direct"])
         .where("trans_date_time is not null").toPandas())
    t["day"] = t.trans_date_time.dt.date
    exact = t.dropna(subset=["account"]).groupby("day").account.nunique()
    assert set(approx) == set(exact.index)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n
    q = transfers.amount_quantiles_approx(spark, sf_mid).collect()
    kept = t.dropna(subset=["amount"])
    kept = kept[kept.tran_direct.isin(["in", "out"])]
    for r in q:
        vals = sorted(kept[(kept.day == r.day) & (kept.tran_direct == r.tran_direct)].amount.astype(int))
        n = len(vals)
        assert r.n == n
        for p, got in ((0.5, r.p50), (0.99, r.p99)):
            target = -(-int(p * n * 1000) // 1000)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(rank - target) <= tol for rank in ranks)


def test_json_publish_round_trips(spark, sf_small):
    pub = transfers.transfers_json_publish(spark, sf_small)
    schema = "trans_id bigint, trans_date_time string, account string, amount bigint, tran_direct string, " \
             "target_account string, tran_type_id int"
    back = pub.select("msg_partition", "msg_offset", "key", F.from_json("value", schema).alias("v"))
    src = transfers.transfer_messages(spark, sf_small).select(
        "msg_partition", "msg_offset", "trans_id", F.date_format("trans_date_time", "yyyy-MM-dd HH:mm:ss.SSS").alias("t"),
        "account", "amount", "tran_direct", "target_account", "tran_type_id")
    got = back.select("msg_partition", "msg_offset", "v.trans_id", "v.trans_date_time", "v.account", "v.amount",
                      "v.tran_direct", "v.target_account", "v.tran_type_id")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)
    assert pub.where(F.col("key").isNull() != F.col("value").contains('"account":null')).count() == 0


def test_next_in_order_across_buckets_matches_lead(spark):
    from runnel.operators.running import next_in_order
    rnd = random.Random(11)
    rows = [(rnd.choice(["hot", "hot", "hot", "a", None]), i, rnd.randint(0, 10**6)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, pos long, v long")
    got = next_in_order(df, ["k"], ["pos"], "v", "nxt", slices=9)
    want = df.withColumn("nxt", F.lead("v").over(Window.partitionBy("k").orderBy("pos")))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_asof_join_matches_brute_force_with_small_buckets(spark):
    rnd = random.Random(17)
    versions = []
    for i in range(120):
        k = rnd.choice([1, 1, 1, 2, 3])
        versions.append((k, ts(rnd.randint(0, 5000)), i, rnd.random() < 0.2, f"n{i}"))
    facts = [(rnd.choice([1, 2, 3, 4, None]), None if rnd.random() < 0.05 else ts(rnd.randint(-100, 6000)), j)
             for j in range(400)]
    vdf = spark.createDataFrame(versions, "k int, vt timestamp, o int, deleted boolean, name string")
    fdf = spark.createDataFrame(facts, "k int, t timestamp, fid int")
    iv = validity_intervals(vdf, "k", "vt", ["o"], known_keys=vdf.select("k"))
    balanced = validity_intervals(vdf, "k", "vt", ["o"], known_keys=vdf.select("k"), balanced=True)
    assert sorted(map(repr, iv.collect())) == sorted(map(repr, balanced.select(*iv.columns).collect()))
    got = {r.fid: (r.kind, r.name if r.kind == "version" else None)
           for r in asof_join(fdf, iv, "k", "t", "k", ["name"], bucket_seconds=300, max_direct_versions=0).collect()}
    direct = {r.fid: (r.kind, r.name if r.kind == "version" else None)
              for r in asof_join(fdf, iv, "k", "t", "k", ["name"]).collect()}
    assert got == direct
    assert len(got) == len(facts)
    for k, t, fid in facts:
        if k is None or t is None or k not in {v[0] for v in versions}:
            assert got[fid] == (None, None)
            continue
        older = [v for v in versions if v[0] == k and v[1] <= t]
        if not older:
            assert got[fid] == ("before_first", None)
            continue
        best = max(older, key=lambda v: (v[1], v[2]))
        assert got[fid] == (("delete", None) if best[3] else ("version", best[4]))


def test_running_max_before_with_a_burst_matches_brute_force(spark):
    from runnel.operators.running import running_max_before
    rnd = random.Random(23)
    # A third of the rows arrive at the same instant; offsets break the tie.
    rows = [(ts(100 if i % 3 == 0 else rnd.randint(0, 500)), i % 4, i, None if i % 17 == 0 else rnd.randint(0, 10**6))
            for i in range(600)]
    df = spark.createDataFrame(rows, "arr timestamp, p int, o long, v long")
    got = {r.o: r.m for r in running_max_before(df, ["arr", "p", "o"], "v", "m", slices=11).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    best = None
    for arr, p, o, v in ordered:
        assert got[o] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_trailing_strategies_agree_on_a_burst(spark):
    from runnel.operators.trailing import trailing_range_sum
    rnd = random.Random(29)
    rows = []
    for i in range(500):
        burst = i % 3 == 0
        acct = "HOT" if burst or rnd.random() < 0.3 else rnd.choice(["A", None])
        t = 7200 if burst else rnd.randint(0, 3 * 3600)
        rows.append(transfer(i, t, acct, None if rnd.random() < 0.05 else rnd.randint(-50, 500)))
    df = spark.createDataFrame(rows + rows[:20], TRANSFER_DDL)
    args = (["account"], "trans_date_time", "amount", 3600, "s")
    runs = {st: {r.msg_offset: r.s for r in trailing_range_sum(df, *args, copy_key=["msg_partition", "msg_offset"],
                                                                strategy=st).collect()}
            for st in ("buckets", "prefix")}
    assert runs["buckets"] == runs["prefix"] and len(runs["prefix"]) == 500
    auto = trailing_range_sum(df, *args, copy_key=["msg_partition", "msg_offset"], max_bucket_rows=10)
    assert {r.msg_offset: r.s for r in auto.collect()} == runs["buckets"]
