"""Chunk-topic operators: cut payloads into chunks, unpack and pack headers, reassemble.

A snapshot is published as ordered byte slices keyed by a snapshot key, with
`chunk-id` (zero based) and `chunk-count` headers in ASCII decimal.  Joining
happens on bytes before decoding, so a multi-byte character cut between two
chunks comes back intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import clock
from fleetlake.functions import payloads as B

CHUNK_SIZE = 750_000
CHUNK_ID = "chunk-id"
CHUNK_COUNT = "chunk-count"


def chunk_bytes(data: Column, size: int = CHUNK_SIZE) -> Column:
    """Array of consecutive slices of at most `size` bytes; empty for empty input."""
    n = F.ceil(F.octet_length(data) / F.lit(size)).cast("int")
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(idx, lambda i: F.substring(data, i * size + 1, size))


def chunk_payloads(payloads: DataFrame, size: int = CHUNK_SIZE, body: str = "body",
                   keep: tuple[str, ...] = ("fetch_id",)) -> DataFrame:
    """One row per slice of each body's UTF-8 bytes: chunk_id from 0, chunk_count, value."""
    data = F.encode(F.col(body), "UTF-8")
    sliced = payloads.select(*keep, chunk_bytes(data, size).alias("_chunks"))
    return sliced.select(*keep, F.posexplode("_chunks").alias("chunk_id", "value"),
                         F.size("_chunks").alias("chunk_count")).select(
        *keep, F.col("chunk_id").cast("int"), F.col("chunk_count").cast("int"), "value")


def header_int(headers: str, name: str) -> Column:
    """The first header called `name` read as ASCII decimal; null when absent or not a number."""
    found = F.filter(F.col(headers), lambda h: h["key"] == F.lit(name))
    text = F.try_element_at(found, F.lit(1))["value"].cast("string")
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def unpack_headers(records: DataFrame) -> DataFrame:
    """Topic records with the key decoded and chunk headers as typed columns."""
    return records.select(
        "partition", "offset", F.col("key").cast("string").alias("snapshot_key"),
        header_int("headers", CHUNK_ID).alias("chunk_id"), header_int("headers", CHUNK_COUNT).alias("chunk_count"),
        "value", "timestamp")


def pack_records(chunks: DataFrame) -> DataFrame:
    """Topic records (key, value, headers) from chunk rows (snapshot_key, chunk_id, chunk_count, value)."""
    def ascii(c: str) -> Column:
        return F.encode(F.col(c).cast("string"), "US-ASCII")

    headers = F.array(F.struct(F.lit(CHUNK_ID).alias("key"), ascii("chunk_id").alias("value")),
                      F.struct(F.lit(CHUNK_COUNT).alias("key"), ascii("chunk_count").alias("value")))
    return chunks.select(F.encode("snapshot_key", "UTF-8").alias("key"), "value", headers.alias("headers"))


def keyed_chunks(records: DataFrame) -> DataFrame:
    """Records that can be assembled: a key and numeric chunk-id and chunk-count headers."""
    return unpack_headers(records).filter(
        F.col("snapshot_key").isNotNull() & F.col("chunk_id").isNotNull() & F.col("chunk_count").isNotNull())


def assemble(chunks: DataFrame) -> DataFrame:
    """Complete sets only: one row per key with its values joined in chunk-id order.

    `chunks` has snapshot_key, chunk_id, chunk_count, value and timestamp.
    Redelivered copies of a chunk are interchangeable; one is kept per id.
    """
    one = chunks.groupBy("snapshot_key", "chunk_id").agg(
        F.first("value").alias("value"), F.min("chunk_count").alias("_cmin"), F.max("chunk_count").alias("_cmax"),
        F.min("timestamp").alias("_first_at"))
    sets = one.groupBy("snapshot_key").agg(
        F.count("*").alias("_present"), F.min("chunk_id").alias("_lo"), F.max("chunk_id").alias("_hi"),
        F.min("_cmin").alias("_cmin"), F.max("_cmax").alias("_cmax"), F.min("_first_at").alias("first_at"),
        F.expr("listagg(value) WITHIN GROUP (ORDER BY chunk_id)").alias("payload"))
    complete = ((F.col("_cmin") == F.col("_cmax")) & (F.col("_lo") == 0)
                & (F.col("_hi") == F.col("_cmax") - 1) & (F.col("_present") == F.col("_cmax")))
    return sets.filter(complete).select("snapshot_key", F.col("_cmax").cast("int").alias("n_chunks"), "payload", "first_at")


def reassemble_chunks(records: DataFrame) -> DataFrame:
    """Whole documents of complete keys from raw topic records; incomplete keys give no row."""
    return assemble(keyed_chunks(records)).select("snapshot_key", "n_chunks", "payload")


def chunk_stream_completeness(records: DataFrame) -> DataFrame:
    """Per snapshot key: expected and present chunks, redeliveries and status; plus one legacy row."""
    keyed = keyed_chunks(records)
    per_key = keyed.groupBy("snapshot_key").agg(
        F.max("chunk_count").alias("expected"), F.count_distinct("chunk_id").alias("present"),
        F.count("*").alias("records"), F.min("chunk_id").alias("_lo"), F.max("chunk_id").alias("_hi"))
    complete = ((F.col("present") == F.col("expected")) & (F.col("_lo") == 0) & (F.col("_hi") == F.col("expected") - 1))
    keyed_out = per_key.select(
        "snapshot_key", F.col("expected").cast("int"), F.col("present").cast("int"), "records",
        (F.col("records") - F.col("present")).alias("redelivered"),
        F.when(complete, F.lit("complete")).otherwise(F.lit("incomplete")).alias("status"))
    legacy = records.agg(F.count_if(F.col("key").isNull()).alias("records")).select(
        F.lit(None).cast("string").alias("snapshot_key"), F.lit(None).cast("int").alias("expected"),
        F.lit(None).cast("int").alias("present"), "records", F.lit(None).cast("bigint").alias("redelivered"),
        F.lit("legacy").alias("status"))
    return keyed_out.unionByName(legacy)


def publishable(payloads: DataFrame) -> DataFrame:
    """Responses worth publishing: HTTP 200 and a body that is not blank or falsy."""
    return payloads.filter((F.col("http_status") == 200) & ~B.is_unpublishable("body"))


def publish_snapshots(payloads: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Chunk rows for the positions topic: one key per fetch, slices of `size` bytes of the JSON body.

    The body already is the document's UTF-8 JSON, so it is published byte for
    byte: parsing the joined chunks gives exactly the parsed body, unknown
    fields and escapes included.
    """
    keyed = publishable(payloads).withColumn(
        "snapshot_key", F.format_string("%s-%d", F.date_format(clock.wall_clock("fetched_at"), "yyyyMMdd'T'HHmm"),
                                        F.col("fetch_id")))
    return chunk_payloads(keyed, size, keep=("fetch_id", "snapshot_key"))
