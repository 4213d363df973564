"""Prepare a document table for training in five stages.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` that works on
all documents its predecessor kept.  All but the last return the columns of
``documents``; the last returns token ids.  :func:`run` writes each stage's
result as a table in the shared work folder and reads it back for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from seekframe.llm import bpe, decontaminate, jaccard, jobs, quality, suffixes
from seekframe.llm.tables import read_table, saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return quality.worth_keeping(docs, read_table(spark, data_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group connected by a similarity of 0.8 or more over five-word shingles."""
    return jaccard.one_of_each_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the 100-byte strings that occur earlier in the
    corpus; a document of which nothing is left goes."""
    cut = suffixes.without_repeats(docs, into="kept_text")
    left = cut.where((F.col("kept_text.n_removed") == 0) | (F.trim("kept_text.text") != ""))
    changed = F.col("kept_text.n_removed") > 0
    text = F.when(changed, F.col("kept_text.text")).otherwise(F.col("text"))
    return left.withColumns({"text": text, "n_chars": F.when(changed, F.length("kept_text.text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)}).drop("kept_text")


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than 5 % is benchmark text."""
    return decontaminate.without_benchmark_documents(docs, read_table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left: ``doc_id``, ``ids``."""
    return bpe.encode_texts(docs, jobs.tokenizer_path()).select("doc_id", "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_documents),
    ("near-copy removal", keep_one_of_near_copies),
    ("repeated-passage removal", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_documents),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "corpus")
    return docs
