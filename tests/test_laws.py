"""Laws of the jobs whose output has no single SQL form: approximation bounds and identities."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlake.functions import clock
from fleetlake.jobs import feed, reports, streams
from fleetlake.operators import messages
from fleetlake.sources.tables import read_table


def test_approx_distinct_within_bounds(spark, sf001):
    est = reports.approx_distinct_vehicles_daily(spark, sf001)
    bronze = read_table(spark, sf001, "bronze_positions")
    exact = bronze.groupBy(F.to_date("dt_processamento").alias("day"), "cl").agg(F.count_distinct("p").alias("n"))
    joined = est.join(exact, on=[est.day.eqNullSafe(exact.day), est.cl.eqNullSafe(exact.cl)])
    assert joined.count() == exact.count() == est.count()
    assert joined.filter(F.abs(F.col("vehicles_est") - F.col("n")) > 0.08 * F.col("n")).count() == 0


def test_approx_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.cd_linha: r for r in reports.approx_lag_quantiles(spark, sf001).collect()}
    gold = read_table(spark, sf001, "gold_positions")
    lags = (gold.select("cd_prefixo_veiculo", "dt_delta", "cd_linha", "hr_localizacao").distinct()
            .select("cd_linha", clock.lag_seconds("hr_localizacao", "dt_delta").alias("lag")).filter("lag IS NOT NULL"))
    per_line: dict = {}
    for r in lags.collect():
        per_line.setdefault(r.cd_linha, []).append(r.lag)
    assert set(per_line) == set(got)
    for line, values in per_line.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[line].p50), (0.9, got[line].p90), (0.99, got[line].p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_landed_documents_equal_reassembled_chunks(spark, sf001):
    landed = streams.land_snapshot_files(spark, sf001)
    chunks = read_table(spark, sf001, "feed_chunks")
    assembled = messages.assemble(messages.keyed_chunks(chunks)).select(
        "snapshot_key", F.to_date(clock.wall_clock("first_at")).alias("day"), "n_chunks",
        F.col("payload").cast("string").alias("document"))
    assert landed.exceptAll(assembled).count() == 0 and assembled.exceptAll(landed).count() == 0


def test_vehicle_rows_per_line_equal_its_vs_length(spark, sf001):
    rows = feed.explode_vehicles(spark, sf001).groupBy("fetch_id", "cl").count()
    lines = feed.explode_lines(spark, sf001).groupBy("fetch_id", "cl").agg(F.sum("n_vs").alias("n"))
    diff = lines.filter("n > 0").join(rows, on=["fetch_id", "cl"], how="full").filter(
        F.coalesce(F.col("count"), F.lit(0)) != F.coalesce(F.col("n"), F.lit(0)))
    assert diff.count() == 0


def test_decode_flags_and_counts(spark, sf001):
    rows = {r.fetch_id: r for r in feed.decode_snapshots(spark, sf001).collect()}
    payloads = {r.fetch_id: r.body for r in read_table(spark, sf001, "feed_payloads").collect()}
    for fid, r in rows.items():
        if not payloads[fid].strip():
            assert not r.parsed and r.n_lines is None
        if r.parsed:
            assert r.n_lines is None or r.n_lines >= 0


def test_repeated_rows_do_not_change_the_distinct_estimate(spark, odd):
    from fleetlake.operators import reports as R

    bronze = read_table(spark, odd, "bronze_positions")
    once = R.approx_distinct_vehicles_daily(bronze)
    twice = R.approx_distinct_vehicles_daily(bronze.unionByName(bronze))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
