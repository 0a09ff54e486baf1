"""Connected components of links that are spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import run_dir

#: Rows to a file of links, some 2 MB.
LINKS_PER_FILE = 100_000


def written(df: DataFrame, label: str, links: int | None = None) -> DataFrame:
    """`df` written to the shared checkpoint folder and read again, which cuts its lineage.

    `links` is about how many links `df` holds.  A few of them then go to a few files, however many partitions `df` has:
    each file costs its executor a call to the file system, on local disks a process of its own.
    """
    if links is not None:
        df = df.coalesce(1 + links // LINKS_PER_FILE)
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, about: int | None = None) -> DataFrame:
    """(node, root) for every node of the links (a, b), root being the smallest node it is connected to.

    `about` is how many different links there may be, if the caller knows.

    Alternates between pointing larger neighbours and smaller neighbours of each node to its
    smallest one, until only stars are left: a few rounds, whatever the size.  Each round
    aggregates before it shuffles; nothing is collected but one flag.
    """
    # A round reads its edges several times, so the work behind the links is done once, before the first.
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links", about)
    count = edges.count()
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = written(smaller.select("e.a", "e.b").where("a != b").distinct(), "stars", count)
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out")).unionAll(edges.select(F.col("b").alias("node"), F.lit(None).cast("int").alias("out")).distinct())
        if ends.groupBy("node").agg(F.count("out").alias("out"), F.count("*").alias("n")).where("out > 1 or out = 1 and n > 1").isEmpty():
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots.select("node", F.col("node").alias("root")))


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of links held in memory, and the smallest node each is connected to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new
