"""Streams equal their batch definitions however input is split, and resume
from checkpoints without losing or repeating rows."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from runnel.plans import topics, transfers, type_versions
from runnel.sources.catalog import list_namespace


def _land_batches(spark, df, folder, split_col, pieces):
    """Write ``df`` as one file per slice of ``split_col`` (ascending), in order."""
    bounds = sorted(r[0] for r in df.select(split_col).distinct().collect())
    size = max(1, len(bounds) // pieces)
    for i in range(0, len(bounds), size):
        chunk = bounds[i:i + size]
        (df.where(F.col(split_col).isin(chunk)).coalesce(1).write.mode("append")
           .parquet(os.path.join(folder, f"batch={i:06d}")))


def _files_stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_ledger_merge_is_idempotent(spark, sf_small, scratch_dir):
    path = f"{scratch_dir}/ledger"
    first = type_versions.merge_ledger(spark, sf_small, path)
    n = first.count()
    again = type_versions.merge_ledger(spark, sf_small, path)
    assert again.count() == n
    assert again.select("trans_id").distinct().count() == n
    assert n == type_versions.enriched_transfer_ledger(spark, sf_small).count()


def test_namespaced_table(spark, sf_small):
    for _ in range(2):  # a second run replaces the table
        back = topics.namespaced_page_status_table(spark, sf_small, "ops_pages", comment="decoded page status", properties={"team": "ops"})
    messages = spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet")).where("topic = 'page_status'")
    assert back.count() == spark.table("ops_pages.page_status").count() == messages.count() > 0
    ns = list_namespace(spark, "ops_pages")
    assert "ops_pages" in ns["databases"] and "page_status" in ns["tables"]
    props = spark.sql("DESCRIBE DATABASE EXTENDED ops_pages").collect()
    assert any("team" in str(r) for r in props)
