"""Connected components of links."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlake.llm.graphs import components


def test_the_work_behind_the_links_is_done_once(spark):
    done = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            done.add(len(batch))
            yield batch

    # A chain of 40 nodes and a pair.
    links = spark.range(39).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionAll(spark.createDataFrame([(90, 77)], "a long, b long"))
    found = {r["node"]: r["root"] for r in components(links.mapInArrow(counted, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(40), 0) | {77: 77, 90: 77}
    assert done.value == 40


def test_a_few_links_are_written_to_one_file(spark):
    combine = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(combine, "false")
    try:
        found = components(spark.range(300).select((F.col("id") * 2).alias("a"), (F.col("id") * 2 + 1).alias("b")))
        assert found.count() == 600 and len(found.inputFiles()) == 1
    finally:
        spark.conf.unset(combine)
