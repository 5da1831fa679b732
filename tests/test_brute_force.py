"""Jobs without a SQL statement, checked against plain pandas or by round trips."""

from __future__ import annotations

import os
import unicodedata

import pandas as pd
from pyspark.sql import functions as F

from runnel.plans import transfers, type_versions


def _norm_account(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    out = unicodedata.normalize("NFKC", v).strip().upper()
    return out or None


def _norm_direction(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    out = v.strip().lower()
    return out if out in ("in", "out") else None


def _messages(base):
    t = pd.read_parquet(os.path.join(base, "transfers.parquet"))
    return t.drop_duplicates(["msg_partition", "msg_offset"])


def _bases(data_dir):
    return [os.path.join(data_dir, d) for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_dir, d))]


def test_normalized_transfers_match_python(spark, data_dir):
    for base in _bases(data_dir):
        got = transfers.normalized_transfers(spark, base).toPandas().set_index(["msg_partition", "msg_offset"])
        src = _messages(base).set_index(["msg_partition", "msg_offset"])
        assert len(got) == len(src)
        for col, fn in (("account", _norm_account), ("target_account", _norm_account),
                        ("tran_direct", _norm_direction)):
            want = src[col].map(fn)
            joined = got[col].reindex(src.index)
            assert [None if pd.isna(x) else x for x in joined] == [None if pd.isna(x) else x for x in want]


def test_account_daily_net_flow_matches_pandas(spark, data_dir):
    for base in _bases(data_dir):
        t = _messages(base)
        t["account"] = t["account"].map(_norm_account)
        t["tran_direct"] = t["tran_direct"].map(_norm_direction)
        t = t.dropna(subset=["account", "tran_direct", "trans_date_time"])
        t["day"] = t["trans_date_time"].dt.tz_convert("UTC").dt.date
        rows = {}
        for (acct, day), g in t.groupby(["account", "day"]):
            inn = int(g[g.tran_direct == "in"].amount.dropna().sum())
            out = int(g[g.tran_direct == "out"].amount.dropna().sum())
            rows[(acct, day)] = (len(g), inn, out, inn - out)
        got = {(r.account, r.day): (r.transfers, r.in_total, r.out_total, r.net)
               for r in transfers.account_daily_net_flow(spark, base).collect()}
        assert got == rows


def test_enriched_ledger_composes_its_parts(spark, sf_small):
    ledger = type_versions.enriched_transfer_ledger(spark, sf_small)
    firsts = transfers.transfer_dedup(spark, sf_small)
    typed = type_versions.transfer_type_as_of(spark, sf_small).select("msg_partition", "msg_offset", "tran_type_name")
    norm = transfers.normalized_transfers(spark, sf_small).select("msg_partition", "msg_offset", "account",
                                                                  "tran_direct")
    want = (firsts.drop("account", "tran_direct").join(norm, ["msg_partition", "msg_offset"])
                  .join(typed, ["msg_partition", "msg_offset"])
                  .select("trans_id", F.to_date("trans_date_time").alias("event_date"), "trans_date_time", "account",
                          "tran_direct", "amount", "target_account", "tran_type_id", "tran_type_name", "copies"))
    assert sorted(map(tuple, ledger.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def _ms_image(cols):
    """A row image as the wire carries it: timestamps in whole milliseconds."""
    return F.struct(*[F.date_trunc("millisecond", F.col(c)).alias("updated_at") if c.endswith("updated_at")
                      else F.col(c).alias(c.split(".")[-1]) for c in cols])
