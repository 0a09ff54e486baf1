"""Jobs on the raw feed: API payloads, landed files and chunk-topic records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import landing as L
from fleetlake.operators import messages as MSG
from fleetlake.operators import snapshots as SN
from fleetlake.session import run_dir
from fleetlake.sinks.topic import message_sink
from fleetlake.sources.files import snapshot_scan as scan_files
from fleetlake.sources.messages import message_source as unpack
from fleetlake.sources.tables import read_table


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_payloads")


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_files")


def _chunks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_chunks")


def drop_empty_payloads(spark: SparkSession, root: str) -> DataFrame:
    return SN.drop_empty_payloads(_payloads(spark, root)).select("fetch_id", "fetched_at", "http_status", "body")


def decode_snapshots(spark: SparkSession, root: str) -> DataFrame:
    docs = SN.decode_snapshots(_payloads(spark, root))
    return docs.select("fetch_id", *SN.document_counts("doc"), F.col("doc").isNotNull().alias("parsed"))


def encode_snapshots(spark: SparkSession, root: str) -> DataFrame:
    docs = SN.decode_snapshots(_payloads(spark, root)).filter(F.col("doc").isNotNull())
    return SN.encode_snapshots(docs).select("fetch_id", "bytes")


# Bodies that do not parse have a null document, and exploding a null array
# gives no rows: no filter is needed, and none would re-run the parse below it.


def explode_lines(spark: SparkSession, root: str) -> DataFrame:
    return SN.explode_lines(SN.decode_snapshots(_payloads(spark, root)), keep=["fetch_id"])


def explode_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return SN.explode_vehicles(SN.decode_snapshots(_payloads(spark, root)), keep=["fetch_id"])


def classify_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return SN.classify_snapshots(_files(spark, root)).select("path", "status", "n_vehicles")


def stamp_lineage(spark: SparkSession, root: str) -> DataFrame:
    classified = SN.classify_snapshots(_files(spark, root))
    ok_docs = classified.withColumn("doc", F.when(F.col("status") == "ok", F.col("doc")))
    rows = SN.explode_vehicles(ok_docs, keep=["path"])
    return SN.stamp_lineage(rows).select("path", "p", "id_arquivo")


def snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    return scan_files(_files(spark, root))


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    return L.landing_manifest(_files(spark, root))


def files_for_day(spark: SparkSession, root: str) -> DataFrame:
    return L.files_for_day(_files(spark, root), date(2025, 3, 10))


def eligible_files(spark: SparkSession, root: str) -> DataFrame:
    return L.eligible_files(_files(spark, root))


def object_paths(spark: SparkSession, root: str) -> DataFrame:
    return L.object_paths(_files(spark, root))


def chunk_payloads(spark: SparkSession, root: str) -> DataFrame:
    return MSG.chunk_payloads(_payloads(spark, root))


def reassemble_chunks(spark: SparkSession, root: str) -> DataFrame:
    return MSG.reassemble_chunks(_chunks(spark, root))


def message_source(spark: SparkSession, root: str) -> DataFrame:
    return unpack(_chunks(spark, root))


def chunk_stream_completeness(spark: SparkSession, root: str) -> DataFrame:
    return MSG.chunk_stream_completeness(_chunks(spark, root))


def publish_snapshots(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Publishes the chunks to a topic-shaped sink and returns the chunk rows written."""
    chunks = MSG.publish_snapshots(_payloads(spark, root))
    out = run_dir(spark, "topic")
    message_sink(chunks, fmt=fmt, path=out)
    return chunks
