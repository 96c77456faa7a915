"""Cleaning a text corpus for training: language, quality, exact and near duplicates, then packing.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and
returns the documents it keeps, with their columns; the last returns the packed
pieces instead. ``run`` applies all of them to the ``documents`` table and
writes every step's result to the shared working folder, where the next one
starts and where a broken run can be inspected. Models are fitted to the
corpus's own labelled documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import exact_dedup, jobs, language_id, near_dedup, quality
from martlet.llm.staging import staged

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is clear; those without letters or between languages go."""
    judged = language_id.predict(docs, language_id.sample_training_text(docs))
    return judged.where("accepted").select(COLUMNS)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and the learned verdict."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return quality.judge(docs, quality.fit_quality(docs, labels)).where("kept").select(COLUMNS)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number per row: the document id, or a written one where ids repeat or are null."""
    unclear = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if unclear.isEmpty():
        return docs.select(*COLUMNS, F.col("doc_id").cast("long").alias("row"))
    return staged(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered")


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    docs = numbered(docs)
    own = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    kept = exact_dedup.exact_duplicates(docs.select(own.alias("doc_id"), "text")).where("kept").select("doc_id.row")
    return docs.join(kept, "row", "left_semi").select(COLUMNS)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    docs = numbered(docs)
    groups = near_dedup.near_duplicates(docs.select(F.col("row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(docs.select("row", "doc_id"), "row")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.row")
    return docs.join(kept, "row", "left_semi").select(COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of fixed length."""
    return jobs.packed_sequences(docs)


STAGES = [
    ("language identification", known_language),
    ("quality rules", good_quality),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_contents),
    ("sequence packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``tables_dir``; the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
