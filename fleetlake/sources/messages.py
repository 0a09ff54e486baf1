"""The chunk topic as a source, batch or streaming.

The format is a parameter: `kafka` on a cluster (with `includeHeaders`), or any
file format holding records with the topic's schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators.messages import unpack_headers
from fleetlake.schemas import MESSAGE_DDL


def read_topic(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        reader = reader.option("includeHeaders", "true")
    return reader.load(path) if path else reader.load()


def read_topic_stream(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
                      options: dict[str, str] | None = None) -> DataFrame:
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        reader = reader.option("includeHeaders", "true")
    else:
        reader = reader.schema(MESSAGE_DDL)
    return reader.load(path) if path else reader.load()


def message_source(records: DataFrame) -> DataFrame:
    """Topic records with headers unpacked: partition, offset, snapshot_key, chunk_id, chunk_count, value, timestamp."""
    return unpack_headers(records)
