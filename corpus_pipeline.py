"""Corpus preparation from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), works on everything that the stage before kept, and returns
documents with their original columns; the last one returns the pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.jaccard_join import near_duplicate_groups
from touchline.llm.latent_leaks import find_leaks
from touchline.llm.line_spread import remove_widespread_lines
from touchline.llm.packing import pack_documents
from touchline.llm.rule_ledger import keep_good
from touchline.llm.tables import Workspace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the current rule policy rejects."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of texts that many sources share."""
    return remove_widespread_lines(docs).select(docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of every near-duplicate group, and all documents without an id."""
    others = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage. One without an id can't be told from others and stays."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of at most 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each stage's output written before the next reads it."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = work.store(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
