"""Shuffled training shards by a two-pass external shuffle.

Pass one scatters the records by seeded hashes into buckets that fit in memory;
pass two shuffles each bucket in memory (Fisher-Yates) and writes it.  A shard is
a sequence of such buckets.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shard_of(key: str | Column, n_shards: int) -> Column:
    """The shard of a key by highest hash: with one more shard, keys move only into the new one.

    Equal keys, and all null keys, share a shard.
    """
    key = F.col(key) if isinstance(key, str) else key
    ranked = F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda s: F.struct(F.xxhash64(s, key).alias("h"), s.alias("s")))
    return F.array_max(ranked)["s"]


def write_shuffled_shards(docs: DataFrame, path: str, key: str, n_shards: int, text: str = "text", seed: int = 17, bucket_bytes: int = 48 << 20) -> None:
    """Write every record of `docs` to a random place of the shard that its key belongs to.

    Files below `path/shard=N` hold `bucket`, `position` in the bucket and the whole
    input row as `record`, so columns of any name are safe.  The order follows from
    `seed` for the same input files and split size.  Null keys, null texts and
    repeated rows are records like any other; an empty table gives no files.

    Each shard has buckets for its own size, filled by a hash of each row's place in the
    input, not of its content, so however often a key or text repeats, no bucket outgrows memory.
    """
    sizes = docs.groupBy(shard_of(key, n_shards).alias("shard")).agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64).alias("size"))
    sizes = {r.shard: r.size for r in sizes.collect()}  # one number for each shard
    buckets = F.get(F.lit([max(1, ceil(sizes.get(shard, 0) / bucket_bytes)) for shard in range(n_shards)]), "shard")
    scattered = docs.select(
        shard_of(key, n_shards).alias("shard"), F.monotonically_increasing_id().alias("row"), F.struct("*").alias("record")
    ).select("shard", F.pmod(F.xxhash64(F.lit(seed), "row"), buckets).cast("int").alias("bucket"), "row", "record")

    def shuffled(bucket: pa.Table) -> pa.Table:
        shard, number = bucket["shard"][0].as_py(), bucket["bucket"][0].as_py()
        order = np.argsort(bucket["row"].to_numpy())  # rows reach a task in any order
        order = order[np.random.default_rng([seed, shard, number]).permutation(len(order))]  # NumPy's permutation is Fisher-Yates
        return bucket.drop_columns(["row"]).take(order).append_column("position", pa.array(np.arange(len(order), dtype=np.int32)))

    schema = T.StructType([f for f in scattered.schema if f.name != "row"]).add("position", T.IntegerType())
    done = scattered.groupBy("shard", "bucket").applyInArrow(shuffled, schema)
    done.sortWithinPartitions("shard", "bucket", "position").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Written shards as (shard, slot, record); slots of a shard run from 0 without gaps."""
    rows = spark.read.schema(T.StructType().add("bucket", T.IntegerType()).add("record", schema).add("position", T.IntegerType()).add("shard", T.IntegerType())).parquet(path)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n")).withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    # One short row for each bucket of tens of megabytes: some 50 MB for 100 TB of records.
    return rows.join(F.broadcast(offsets.drop("n")), ["shard", "bucket"]).select("shard", (F.col("offset") + F.col("position")).alias("slot"), "record")
