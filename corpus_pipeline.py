"""From raw documents to token ids, in five stages.

Every stage takes (spark, docs, folder of the tables) and returns what it keeps, with the columns of
the documents; the last returns token ids. Between stages the documents are written as Parquet, so a
lost executor costs no more than the stage that it was in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.bpe import default_vocabulary, encode_texts
from runnel.llm.minhash import near_duplicates
from runnel.llm.mixing import mix_sources
from runnel.llm.quality_classifier import fit_quality, score_quality
from runnel.llm.quality_rules import judge_documents, trusted_documents
from runnel.session import run_folder
from runnel.sources.tables import read_table


def _chosen(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``choose`` keeps. Their other columns are set aside, so that it can't replace them."""
    own = [c if c in ("doc_id", "text") else f"column {i}" for i, c in enumerate(docs.columns)]
    return choose(docs.toDF(*own)).select(own).toDF(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality(docs, read_table(spark, base, "labels"))
    return _chosen(docs, lambda own: score_quality(own, model).filter("predicted = 1"))


def passing_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that mostly repeat themselves or read unlike the trusted ones; short ones may stay."""
    trusted = trusted_documents(read_table(spark, base, "labels"))
    return _chosen(docs, lambda own: judge_documents(own, trusted, min_words=1).filter("kept"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies; documents without an id all stay."""
    staying = near_duplicates(docs).filter("kept and doc_id is not null").select("doc_id").distinct()
    # Rows that share an id are one document. They meet in the join already.
    chosen = docs.join(staying, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.unionByName(docs.filter("doc_id is null"))


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources reach their target weights.

    A document of which the mix takes a part stays if that is at least half of it.
    """
    copies = F.round(F.col("taken") / F.nullif(F.col("size"), F.lit(0))).cast("int")
    taken = mix_sources(docs, with_documents=True).select("document", copies.alias("copies")).filter("copies > 0")
    return taken.select("document.*", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode every document: doc_id, lang, source, n_tokens and ids."""
    return encode_texts(docs, default_vocabulary()).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", passing_rules),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, and return the last one's result."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
