"""Sink jobs: write the given rows out and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import clock
from fleetlake.functions import paths as P
from fleetlake.functions.payloads import utf8_text_replacing
from fleetlake.session import run_dir
from fleetlake.sinks.objects import landing_name, write_objects
from fleetlake.sinks.trusted import read_flat, trusted_flat_sink as write_flat
from fleetlake.sources.files import landed_files
from fleetlake.sources.tables import read_table


def landing_sink(spark: SparkSession, root: str) -> DataFrame:
    """Lands each HTTP 200 payload as its own JSON file under its Sao Paulo day; reads them back."""
    payloads = read_table(spark, root, "feed_payloads").filter(F.col("http_status") == 200)
    local = clock.wall_clock("fetched_at")
    named = payloads.select(
        landing_name(F.to_date(local), local, "fetch_id").alias("name"), F.encode("body", "UTF-8").alias("data"))
    out = run_dir(spark, "landing")
    write_objects(named, out + "/raw/api", "name", "data").count()
    back = landed_files(spark, out, include_empty=True)
    return back.select(P.day_of_folder("path").alias("day"), utf8_text_replacing("content").alias("body"))


def trusted_flat_sink(spark: SparkSession, root: str) -> DataFrame:
    """Writes bronze as CSV and reads it back with the bronze schema."""
    out = run_dir(spark, "trusted_flat")
    write_flat(read_table(spark, root, "bronze_positions"), out)
    return read_flat(spark, out)
