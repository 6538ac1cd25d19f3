"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, written as Parquet and read
again, and its decisions take effect at once: documents of low quality, then
those without a recognisable language, then all but one of each group of near
copies are dropped; the rest is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.language import keep_identified, train_languages
from ledgerworks.llm.ngrams import ngram_groups
from ledgerworks.llm.packing import pack_documents
from ledgerworks.llm.quality import keep_quality, train_quality
from ledgerworks.session import fresh_path


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_quality(docs, train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def accept_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, each with a ``row_key`` of its own, which is fixed once written."""
    return keep_identified(docs, train_languages(docs)).withColumn("row_key", F.monotonically_increasing_id())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (5-word n-grams, 80 % alike).

    The one with the smallest id stays, rows without an id coming last. Rows are
    told apart by ``row_key``, so different texts may share an id or have none.
    """
    groups = ngram_groups(docs.select(F.col("row_key").alias("doc_id"), "text"), size=5, percent=80).select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    firsts = docs.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key"))
    return docs.join(firsts, "row_key", "left_semi").drop("row_key")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("quality classifier", accept_quality),
    ("language identification", accept_languages),
    ("near-copy removal", drop_near_copies),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
