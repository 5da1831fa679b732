"""Merges over several runs end as one run over everything does."""

from __future__ import annotations

from helpers import MESSAGE_DDL, TRANSFER_DDL, transfer, write_tables
from runnel.plans.type_versions import merge_ledger

DAY = 86_400


def _merge(spark, folder, run, rows):
    tables = {"transfers": spark.createDataFrame(rows, TRANSFER_DDL), "tran_type_log": spark.createDataFrame([], MESSAGE_DDL)}
    merged = merge_ledger(spark, write_tables(spark, f"{folder}/{run}", tables), f"{folder}/ledger")
    return {r.trans_id: (r.amount, r.event_date.day if r.event_date else None, r.copies) for r in merged.collect()}


def test_ledger_keeps_the_first_arrival_across_days_and_runs(spark, scratch_dir):
    first = [transfer(1, 100, "a", 10, offset=1, arrival=100), transfer(2, 100, "a", 20, offset=2, arrival=101),
             transfer(3, None, "a", 30, offset=3, arrival=102)]
    assert _merge(spark, scratch_dir, "one", first) == {1: (10, 1, 1), 2: (20, 1, 1), 3: (30, None, 1)}
    # Id 1 is sent again with another day and amount, once as a copy of the message.
    again = [transfer(1, 100 + DAY, "a", 11, offset=4, arrival=200)] * 2 + [transfer(4, 100 + DAY, "b", 40, offset=5, arrival=201)]
    want = {1: (10, 1, 2), 2: (20, 1, 1), 3: (30, None, 1), 4: (40, 2, 1)}
    assert _merge(spark, scratch_dir, "two", again) == want
    assert _merge(spark, scratch_dir, "three", first + again) == want


def test_ledger_row_moves_when_an_earlier_arrival_lands_later(spark, scratch_dir):
    _merge(spark, scratch_dir, "one", [transfer(1, 100, "a", 10, offset=1, arrival=100)])
    # The other partition lands later, though its message came first; day 1 is then empty.
    earlier = [transfer(1, 100 + DAY, "a", 11, partition=1, offset=0, arrival=50)]
    assert _merge(spark, scratch_dir, "two", earlier) == {1: (11, 2, 2)}
    assert _merge(spark, scratch_dir, "three", earlier) == {1: (11, 2, 2)}


def test_ledger_starts_without_transfers(spark, scratch_dir):
    assert _merge(spark, scratch_dir, "one", []) == {}
    assert _merge(spark, scratch_dir, "two", [transfer(1, 100, "a", 10)]) == {1: (10, 1, 1)}
