"""Cleans the `documents` table for training, stage by stage.

Each stage takes all documents that the one before kept, and returns the documents it keeps
with the columns of `documents`; the last returns their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import bpe, jaccard, languages, secrets, suffixes
from fleetlake.llm.graphs import written


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text in one of the labelled languages."""
    return languages.keep_known_languages(docs, languages.fit_languages(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the smallest id.

    Each row is judged by its own id and text, so different texts with one id, or without an id, all stay.
    Of rows with the same id and text one stays.
    """
    rows = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    grouped = jaccard.similar_groups(rows, key="_row")
    others = grouped.where("_row != group").select("_row").distinct()
    return rows.join(others, "_row", "left_anti").dropDuplicates(["_row"]).select(docs.columns)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten words in a row of a benchmark item."""
    return suffixes.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark; every document stays."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), file)
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("languages", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmark text", no_benchmark_text),
    ("secrets", no_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; each result is written to the checkpoint folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
