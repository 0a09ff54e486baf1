"""Chunking, header packing and reassembly of snapshot payloads."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetlake.operators import messages as M
from fleetlake.schemas import MESSAGE_DDL


def _chunks(spark, body: str, size: int):
    df = spark.createDataFrame([(1, body)], "fetch_id bigint, body string")
    return [bytes(r.value) for r in M.chunk_payloads(df, size).orderBy("chunk_id").collect()]


def test_default_size_boundaries(spark):
    assert len(_chunks(spark, "a" * 750_000, M.CHUNK_SIZE)) == 1
    assert len(_chunks(spark, "a" * 750_001, M.CHUNK_SIZE)) == 2


def test_space_at_a_cut_is_kept(spark):
    assert _chunks(spark, '{"x":"A B"}', 8)[0] == b'{"x":"A '


def test_empty_payload_gives_no_chunks(spark):
    assert _chunks(spark, "", 8) == []


def _records(spark, key: str | None, parts: list[bytes], count: int, start: int = 0, legacy: bool = False):
    rows = []
    for i, part in enumerate(parts):
        headers = [("chunk-id", str(i).encode())] + ([] if legacy else [("chunk-count", str(count).encode())])
        rows.append((key.encode() if key else None, bytearray(part), "t", 0, start + i, None, 0,
                     [(k, bytearray(v)) for k, v in headers]))
    return rows


def test_reassembly_tolerates_order_and_repeats_and_holds_incomplete_sets(spark):
    text = "SÃO PAULO " * 7  # made-up text whose cuts fall inside multi-byte characters
    parts = [p for p in _chunks(spark, text, 5)]
    recs = _records(spark, "k1", parts, len(parts))
    recs.append(recs[3])  # a redelivered chunk
    random.Random(7).shuffle(recs)
    recs += _records(spark, "k2", parts[:-1], len(parts), start=100)  # one chunk missing
    recs += _records(spark, None, parts, len(parts), start=200, legacy=True)
    df = spark.createDataFrame(recs, MESSAGE_DDL)
    out = {r.snapshot_key: r for r in M.reassemble_chunks(df).collect()}
    assert set(out) == {"k1"}
    assert bytes(out["k1"].payload).decode("utf-8") == text
    status = {r.snapshot_key: r.status for r in M.chunk_stream_completeness(df).collect()}
    assert status == {"k1": "complete", "k2": "incomplete", None: "legacy"}


def test_pack_unpack_round_trip(spark, sf001):
    payloads = spark.read.parquet(f"{sf001}/feed_payloads.parquet")
    chunks = M.publish_snapshots(payloads, size=1000)
    records = M.pack_records(chunks).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"), "headers")
    unpacked = M.unpack_headers(records).select("snapshot_key", "chunk_id", "chunk_count", "value")
    assert unpacked.exceptAll(chunks.select("snapshot_key", "chunk_id", "chunk_count", "value")).count() == 0
    whole = M.reassemble_chunks(records).select(F.decode("payload", "UTF-8").alias("body"))
    sent = M.publishable(payloads).select("body")
    assert whole.exceptAll(sent).count() == 0 and sent.exceptAll(whole).count() == 0
    sizes = chunks.filter(F.col("chunk_id") < F.col("chunk_count") - 1).select(F.octet_length("value")).distinct()
    assert [r[0] for r in sizes.collect()] in ([], [1000])


def test_chunk_then_reassemble_is_identity_for_any_text_and_size(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts=st.lists(st.text(min_size=1, max_size=300), min_size=1, max_size=6),
           size=st.integers(min_value=1, max_value=64), seed=st.integers(0, 1000))
    def check(texts, size, seed):
        payloads = spark.createDataFrame(list(enumerate(texts)), "fetch_id bigint, body string")
        chunks = M.chunk_payloads(payloads, size).select(
            F.concat(F.lit("k"), F.col("fetch_id").cast("string")).alias("snapshot_key"), "chunk_id", "chunk_count", "value")
        # Redeliver every chunk once more and shuffle the order.
        records = M.pack_records(chunks.unionByName(chunks).orderBy(F.rand(seed))).select(
            "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
            F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"), "headers")
        got = {r.snapshot_key: bytes(r.payload).decode("utf-8") for r in M.reassemble_chunks(records).collect()}
        assert got == {f"k{i}": t for i, t in enumerate(texts)}

    check()
