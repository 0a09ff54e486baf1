"""Serving tables keyed by a column, merged in place.

A serving table is Parquet partitioned by a hash bucket of its key.  A merge
reads only the buckets the new rows touch, keeps the best row per key under a
given order, and rewrites just those buckets with dynamic partition overwrite.
The merged rows are checkpointed (reliably, to the checkpoint folder) before
the overwrite, because the write replaces files the merge reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.refine import first_per_key
from fleetlake.session import path_exists

BUCKET = "_bucket"


def merge_into(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str], order: Sequence[Column],
               buckets: int = 64, existing_wins_ties: bool = True) -> None:
    """Merges `rows` into the table at `path`: per key the first row under `order` survives.

    Exact ties go to the row already in the table (`existing_wins_ties`) or to
    the new row.  Keys absent from the table are inserted.
    """
    keys = list(keys)
    new = rows.withColumn(BUCKET, F.pmod(F.hash(*keys), F.lit(buckets))).withColumn("_src", F.lit(1))
    if path_exists(spark, path):
        touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
        # The schema is given because a first merge without rows leaves no file to take it from.
        current = spark.read.schema(new.drop("_src").schema).parquet(path).filter(F.col(BUCKET).isin(touched)).withColumn("_src", F.lit(0))
        both = current.unionByName(new)
    else:
        both = new
    tie = F.col("_src").asc() if existing_wins_ties else F.col("_src").desc()
    merged = first_per_key(both, [*keys], [*order, tie]).drop("_src").checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))


def upsert(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str], buckets: int = 64) -> None:
    """Replaces the rows of the same keys by `rows` and inserts the others."""
    merge_into(spark, path, rows, keys, [], buckets, existing_wins_ties=False)


def read_serving(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BUCKET)
