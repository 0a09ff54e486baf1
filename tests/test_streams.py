"""Streaming jobs: lateness, restarts and agreement with the batch computation."""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from fleetlake.jobs import streams as JS
from fleetlake.operators import mobility, refine
from fleetlake.sources.tables import read_table
from fleetlake.streaming import jobs as SJ
from tests.helpers import bronze_df


def test_late_rows_and_repeats_across_micro_batches(spark):
    src, out, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "out-", "ckpt-"))
    loaded = datetime(2024, 1, 1, 12, 59)
    batches = [[(1, "10:00"), (1, "10:00")], [(1, "10:00"), (2, "12:00")], [(3, "12:10")], [(4, "09:00"), (5, "12:20")]]
    for i, batch in enumerate(batches):
        rows = [{"p": p, "hr": hr, "dt_processamento": loaded, "id_arquivo": i} for p, hr in batch]
        bronze_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{src}/f{i}")
    schema = bronze_df(spark, []).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    for _ in range(2):
        SJ.stream_silver(stream, out, ckpt).awaitTermination()
    got = sorted(r.p for r in spark.read.parquet(out).collect())
    assert got == [1, 2, 3, 5]


def _batch_windows(silver):
    rows = silver.filter(F.col("p").isNotNull() & F.col("cl").isNotNull() & F.col("dt_delta").isNotNull())
    start = F.date_trunc("hour", "dt_delta") + F.make_dt_interval(
        F.lit(0), F.lit(0), (F.minute("dt_delta") / 10).cast("int") * 10)
    return rows.groupBy(start.cast("timestamp_ntz").alias("window_start"), "cl").agg(
        F.count_distinct("p").alias("vehicles"), F.count_distinct("p", "dt_delta").alias("observations"))


def test_windowed_stream_equals_batch(spark, sf001):
    got = JS.stream_busiest_lines_windowed(spark, sf001)
    want = _batch_windows(read_table(spark, sf001, "silver_positions"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_latest_positions_stream_equals_batch(spark, sf001):
    got = JS.stream_latest_positions(spark, sf001)
    silver = read_table(spark, sf001, "silver_positions").filter(F.col("p").isNotNull() & F.col("dt_delta").isNotNull())
    want = refine.first_per_key(silver, ["p"], SJ.latest_order()).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dwells_match_a_plain_python_scan(spark, odd):
    import math

    silver = read_table(spark, odd, "silver_positions")
    got = sorted((r.p, r.start, r.end, r.fixes) for r in mobility.dwell_detection(silver, radius_m=300.0).collect())
    fixes = sorted((r.p, r.dt_delta, r.py, r.px) for r in mobility.fixes(silver).collect())

    def dist(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (a[2], a[3], b[2], b[3]))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 2 * 6371000 * math.asin(min(1, math.sqrt(h)))

    want, i = [], 0
    while i < len(fixes):
        j = i + 1
        while (j < len(fixes) and fixes[j][0] == fixes[i][0]
               and (fixes[j][1] - fixes[j - 1][1]).total_seconds() <= 1800 and dist(fixes[i], fixes[j]) <= 300):
            j += 1
        if j - i >= 3:
            want.append((fixes[i][0], fixes[i][1], fixes[j - 1][1], j - i))
        i = j
    assert got == want


def test_each_window_is_written_once_when_it_closes(spark, tmp_path):
    # Made-up positions, one file to a micro-batch; the watermark trails the latest by half an hour.
    at = lambda hhmm: datetime(2024, 1, 1, int(hhmm[:2]), int(hhmm[3:]))
    batches = [[(1, "10:01"), (1, "10:01"), (2, "10:02")], [(3, "10:09"), (1, "10:35")], [(4, "10:41")], [(9, "10:03"), (5, "11:30")]]
    src, out, ckpt = (str(tmp_path / x) for x in ("src", "out", "ckpt"))
    schema, written = "p int, cl int, dt_delta timestamp_ntz", []
    for i, batch in enumerate(batches):
        spark.createDataFrame([(p, 7, at(t)) for p, t in batch], schema).coalesce(1).write.parquet(f"{src}/f{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        SJ.stream_busiest_lines_windowed(stream, out, ckpt).awaitTermination()
        rows = spark.read.parquet(out).collect() if i else []
        written.append(sorted((f"{r.window_start:%H:%M}", r.vehicles, r.observations) for r in rows))
    assert written == [[], [], [("10:00", 3, 3)], [("10:00", 3, 3), ("10:30", 1, 1), ("10:40", 1, 1)]]
    left = SJ.open_windows(spark.read.option("recursiveFileLookup", "true").parquet(src)).collect()
    assert [(f"{r.window_start:%H:%M}", r.vehicles) for r in left] == [("11:30", 1)]


def test_chunks_wait_in_the_stream_until_their_snapshot_is_whole(spark, tmp_path):
    # Made-up records: a cut inside a character, a chunk delivered again, and sets that end in later batches or never.
    from fleetlake.operators.messages import pack_records
    from fleetlake.schemas import MESSAGE_DDL

    text = "añb".encode()
    batches = [[("k", 1, 2, text[2:]), ("open", 0, 2, b"x")], [("k", 0, 2, text[:2]), ("k", 0, 2, text[:2])], [("k", 0, 2, text[:2]), ("k", 1, 2, text[2:]), ("one", 0, 1, b"{}")]]
    src, manifest, ckpt = (str(tmp_path / x) for x in ("src", "manifest", "ckpt"))
    landed = []
    for i, batch in enumerate(batches):
        records = pack_records(spark.createDataFrame(batch, "snapshot_key string, chunk_id int, chunk_count int, value binary"))
        when = F.lit(f"2024-01-0{3 - i} 02:30:00").cast("timestamp")
        records.select("*", F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), when.alias("timestamp"), F.lit(0).alias("timestampType")).write.parquet(f"{src}/f{i}")
        for _ in range(2):  # the second run finds nothing new
            stream = spark.readStream.schema(MESSAGE_DDL).option("recursiveFileLookup", "true").parquet(src)
            SJ.land_snapshot_files(stream, manifest, str(tmp_path / "raw"), ckpt).awaitTermination()
        landed.append(sorted((r.snapshot_key, str(r.day), r.n_chunks, r.document) for r in SJ.landed_snapshots(spark, manifest).collect()))
    k = ("k", "2024-01-01", 2, "añb")
    assert landed == [[], [k], [k, ("one", "2023-12-31", 1, "{}")]]
    assert {p.read_bytes() for p in (tmp_path / "raw").rglob("*.json")} == {text, b"{}"}
