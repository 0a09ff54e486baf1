"""Serving and monitoring reports over the layer and audit tables.

Distinct counts are computed in two levels where a group can be hot (one
trunk line carries a tenth of all rows): first per (group, vehicle), which
spreads a hot group over its vehicles, then per group over small partials.
Top-k reports use `orderBy().limit()`, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import clock, geo
from fleetlake.functions import paths as P
from fleetlake.functions import text as X
from fleetlake.operators.refine import first_per_key
from fleetlake.operators.sequences import with_previous


def _ranked(top: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    """Numbers the rows of an already limited result 1..k in `order` (k rows, one partition)."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select("rank", *columns)


def busiest_lines(gold: DataFrame, k: int = 10) -> DataFrame:
    """Top `k` lines by distinct vehicles, then by distinct vehicle observations."""
    keys = ["cd_linha", "cd_letreiro", "nu_sentido"]
    per_vehicle = gold.groupBy(*keys, "cd_prefixo_veiculo").agg(F.count_distinct("dt_delta").alias("_obs"))
    per_line = per_vehicle.groupBy(*keys).agg(
        F.count("cd_prefixo_veiculo").alias("vehicles"),
        F.coalesce(F.sum(F.when(F.col("cd_prefixo_veiculo").isNotNull(), F.col("_obs"))), F.lit(0)).cast("bigint").alias("observations"),
    )
    order = [F.col("vehicles").desc(), F.col("observations").desc(), F.col("cd_linha").asc_nulls_last(),
             F.col("cd_letreiro").asc_nulls_last(), F.col("nu_sentido").asc_nulls_last()]
    return _ranked(per_line.orderBy(*order).limit(k), order, [*keys, "vehicles", "observations"])


def latest_positions(gold: DataFrame) -> DataFrame:
    """Each bus's row with the greatest snapshot time."""
    rows = gold.filter(F.col("cd_prefixo_veiculo").isNotNull() & F.col("dt_delta").isNotNull())
    order = [F.col("dt_delta").desc(), F.col("hr_localizacao").desc_nulls_last(), F.col("dt_processamento").desc(),
             F.col("cd_linha").asc_nulls_last(), F.col("latitude").asc_nulls_last(), F.col("longitude").asc_nulls_last()]
    best = first_per_key(rows, ["cd_prefixo_veiculo"], order)
    return best.select("cd_prefixo_veiculo", "dt_delta", "cd_linha", "nu_sentido", "hr_localizacao", "latitude",
                       "longitude", "flg_acessibilidade")


def _gold_lags(gold: DataFrame) -> DataFrame:
    rows = gold.select("cd_prefixo_veiculo", "dt_delta", "cd_linha", "hr_localizacao").distinct()
    return rows.withColumn("lag_s", clock.lag_seconds("hr_localizacao", "dt_delta")).filter(F.col("lag_s").isNotNull())


def reporting_delay(gold: DataFrame, stale_s: int = 600) -> DataFrame:
    """Per line: how old fixes are when the snapshot is taken (mean, maximum, stale count)."""
    return _gold_lags(gold).groupBy("cd_linha").agg(
        F.count("*").alias("n"), F.avg("lag_s").cast("double").alias("mean_lag_s"),
        F.max("lag_s").cast("bigint").alias("max_lag_s"),
        F.count_if(F.col("lag_s") > stale_s).alias("stale"),
    )


def approx_lag_quantiles(gold: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per line: approximate median, 90th and 99th percentile of fix-to-snapshot lag."""
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy)
    agg = _gold_lags(gold).groupBy("cd_linha").agg(F.count("*").alias("n"), q.alias("_q"))
    return agg.select("cd_linha", "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def vehicles_in_service_hourly(gold: DataFrame) -> DataFrame:
    """Distinct buses and snapshots per line and hour."""
    rows = gold.filter(F.col("cd_prefixo_veiculo").isNotNull() & F.col("dt_delta").isNotNull())
    rows = rows.select("cd_linha", clock.hour_of("dt_delta").alias("hour"),
                       "cd_prefixo_veiculo", "dt_delta")
    return rows.groupBy("cd_linha", "hour").agg(
        F.count_distinct("cd_prefixo_veiculo").alias("vehicles"), F.count_distinct("dt_delta").alias("snapshots"))


def accessible_fleet_share(gold: DataFrame) -> DataFrame:
    """Per line: the share of distinct buses seen that are wheelchair accessible."""
    per_bus = gold.filter(F.col("cd_prefixo_veiculo").isNotNull()).groupBy("cd_linha", "cd_prefixo_veiculo").agg(
        F.max(F.col("flg_acessibilidade").cast("int")).alias("_flag"))
    per_line = per_bus.groupBy("cd_linha").agg(
        F.count("*").alias("vehicles"), F.count_if(F.col("_flag") == 1).alias("accessible"),
        F.count_if(F.col("_flag").isNull()).alias("unknown"))
    denom = F.col("vehicles") - F.col("unknown")
    return per_line.withColumn("share", F.when(denom > 0, F.col("accessible") / denom).cast("double"))


def _cells(gold: DataFrame) -> DataFrame:
    rows = gold.filter(F.col("cd_prefixo_veiculo").isNotNull() & F.col("dt_delta").isNotNull()
                       & geo.has_position("latitude", "longitude"))
    return rows.select("cd_prefixo_veiculo", "dt_delta", "latitude", "longitude",
                       geo.grid_cell("latitude").alias("cell_y"), geo.grid_cell("longitude").alias("cell_x"))


def grid_density(gold: DataFrame) -> DataFrame:
    """Bus observations per 0.01-degree grid cell and hour."""
    obs = _cells(gold).distinct().withColumn("hour", clock.hour_of("dt_delta"))
    return obs.groupBy("cell_y", "cell_x", "hour").agg(
        F.count("*").alias("observations"), F.count_distinct("cd_prefixo_veiculo").alias("vehicles"))


def hotspot_cells_topk(gold: DataFrame, k: int = 20) -> DataFrame:
    """Top `k` grid cells by distinct buses over the whole period."""
    per_bus = _cells(gold).groupBy("cell_y", "cell_x", "cd_prefixo_veiculo").agg(
        F.count_distinct("dt_delta").alias("_obs"))
    per_cell = per_bus.groupBy("cell_y", "cell_x").agg(
        F.count("*").alias("vehicles"), F.sum("_obs").cast("bigint").alias("observations"))
    order = [F.col("vehicles").desc(), F.col("observations").desc(), F.col("cell_y").asc(), F.col("cell_x").asc()]
    return _ranked(per_cell.orderBy(*order).limit(k), order, ["cell_y", "cell_x", "vehicles", "observations"])


def line_bounding_boxes(silver: DataFrame) -> DataFrame:
    """Per line and direction: coordinate extremes and mean position."""
    rows = silver.filter(F.col("cl").isNotNull() & geo.has_position("py", "px"))
    return rows.groupBy("cl", "sl").agg(
        F.count("*").alias("n"), F.min("py").alias("min_lat"), F.max("py").alias("max_lat"),
        F.min("px").alias("min_lon"), F.max("px").alias("max_lon"),
        F.avg("py").alias("mean_lat"), F.avg("px").alias("mean_lon"))


def snapshot_completeness(bronze: DataFrame) -> DataFrame:
    """Per file, line and direction: vehicles the feed reports versus vehicles listed."""
    agg = bronze.groupBy("id_arquivo", "cl", "sl").agg(
        F.max("qv").alias("reported"), F.count("*").alias("listed"),
        F.count_distinct("p").alias("distinct_vehicles"), F.min("hr").alias("hr"))
    missing = F.coalesce(F.greatest(F.col("reported") - F.col("listed"), F.lit(0)), F.lit(0)).cast("bigint")
    return agg.select("id_arquivo", "cl", "sl", "hr", "reported", "listed", "distinct_vehicles", missing.alias("missing"))


def _bad_vehicle(p: str = "p") -> Column:
    return F.col(p).isNull() | F.col(p).try_cast("int").isNull()


def gps_quality_report(bronze: DataFrame) -> DataFrame:
    """Daily quality counts of bronze positions.

    Exact repeats are counted by grouping on all columns first, which also
    collapses the repeated rows before the per-day totals.
    """
    distinct_rows = bronze.groupBy(*bronze.columns).agg(F.count("*").alias("_n"))
    py, px = F.col("py"), F.col("px")
    null_coord = py.isNull() | px.isNull()
    zero = (py == 0) & (px == 0)
    out_of_area = ~null_coord & ~zero & ~geo.in_service_area("py", "px")
    bad_ta = clock.fix_instant("ta").isNull()

    def total(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("_n")).otherwise(0)).cast("bigint")

    per_day = distinct_rows.groupBy(F.to_date("dt_processamento").alias("day")).agg(
        F.sum("_n").cast("bigint").alias("rows"), total(null_coord).alias("null_coord"),
        total(F.coalesce(zero, F.lit(False))).alias("zero_coord"),
        total(F.coalesce(out_of_area, F.lit(False))).alias("out_of_area"), total(bad_ta).alias("bad_ta"),
        total(_bad_vehicle()).alias("bad_p"), F.count("*").alias("_distinct"))
    return per_day.select("day", "rows", "null_coord", "zero_coord", "out_of_area", "bad_ta", "bad_p",
                          (F.col("rows") - F.col("_distinct")).alias("repeated"))


def quarantine_reason(p: str = "p", hr: str = "hr", py: str = "py", px: str = "px") -> Column:
    """The first reason a bronze row must not reach silver, or null for a clean row."""
    return (F.when(_bad_vehicle(p), F.lit("bad_vehicle"))
            .when(~clock.valid_hhmm(hr), F.lit("bad_hour"))
            .when(~geo.has_position(py, px), F.lit("no_position"))
            .when(~geo.in_service_area(py, px), F.lit("out_of_area")))


def position_quarantine(bronze: DataFrame) -> DataFrame:
    """Every bronze row with its quarantine reason (null when clean)."""
    return bronze.withColumn("reason", quarantine_reason())


def approx_distinct_vehicles_daily(bronze: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct buses per day and line with one HyperLogLog sketch per group.

    The DataSketches HLL that Spark ships keeps small groups as exact lists and
    moves to 2**lg_config_k registers (about 2.6 KB at 12) only when they grow,
    with a relative standard error of about 1.04 / sqrt(2**12) = 1.6 %.
    Sketches merge, so partial per-task sketches are combined after the
    shuffle; repeated rows do not change them.
    """
    sketch = F.hll_sketch_agg("p", lg_config_k)
    return bronze.groupBy(F.to_date("dt_processamento").alias("day"), "cl").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("vehicles_est"))


def ingestion_health(log: DataFrame) -> DataFrame:
    """Per process and day: runs, failures, empty runs and rows loaded."""
    ok = F.col("ds_status") == 1
    return log.groupBy("nm_processo", "dt_delta").agg(
        F.count("*").alias("runs"), F.count_if(F.col("ds_status") == 0).alias("failures"),
        F.count_if(ok & (F.col("qtde_registro") == 0)).alias("nothing"),
        F.coalesce(F.sum(F.when(ok, F.col("qtde_registro"))), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.max("dt_processamento").alias("last_run"))


def log_message(log: DataFrame) -> DataFrame:
    """Process-log messages trimmed, cut to 1000 characters and classified."""
    trimmed = X.strip_ws("ds_log")
    outcome = (F.when(F.col("ds_status") == 0, F.lit("failed"))
               .when((F.col("ds_status") == 1) & (F.col("qtde_registro") > 0), F.lit("loaded"))
               .when((F.col("ds_status") == 1) & (F.col("qtde_registro") == 0), F.lit("nothing")))
    return log.select("nm_processo", "dt_processamento", outcome.alias("outcome"),
                      F.substring(trimmed, 1, X.MESSAGE_LIMIT).alias("message"),
                      (F.char_length(trimmed) > X.MESSAGE_LIMIT).alias("truncated"))


def day_keys(log: DataFrame) -> DataFrame:
    """Run day and its two text forms for each distinct logged processing time."""
    t = log.select("dt_processamento").distinct()
    day = F.to_date("dt_processamento")
    return t.select("dt_processamento", day.alias("day"), clock.day_dash(day).alias("day_dash"),
                    clock.day_compact(day).alias("day_compact"))


def local_load_time(registry: DataFrame) -> DataFrame:
    """Registration wall clock and the instant it denotes in Sao Paulo."""
    return registry.select("id", F.col("dt_processamento").alias("local"),
                           clock.instant_of("dt_processamento").alias("utc_instant"))


def row_counts(bronze: DataFrame) -> DataFrame:
    """Rows and distinct vehicles per source file."""
    return bronze.groupBy("id_arquivo").agg(F.count("*").alias("rows"), F.count_distinct("p").alias("vehicles"))


def layer_reconciliation(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per snapshot day: rows and distinct (vehicle, minute) keys in bronze, silver and gold."""
    b = bronze.select("p", clock.snapshot_time("dt_processamento", "hr").alias("dt_delta"))

    def per_day(df: DataFrame, vehicle: str, layer: str) -> DataFrame:
        rows = df.filter(F.col("dt_delta").isNotNull())
        keys = rows.filter(F.col(vehicle).isNotNull()).select(vehicle, "dt_delta").distinct()
        r = rows.groupBy(F.to_date("dt_delta").alias("day")).agg(F.count("*").alias(f"{layer}_rows"))
        k = keys.groupBy(F.to_date("dt_delta").alias("day")).agg(F.count("*").alias(f"{layer}_keys"))
        return r.unionByName(k, allowMissingColumns=True)

    parts = (per_day(b, "p", "bronze")
             .unionByName(per_day(silver, "p", "silver"), allowMissingColumns=True)
             .unionByName(per_day(gold, "cd_prefixo_veiculo", "gold"), allowMissingColumns=True))
    cols = [f"{layer}_{m}" for layer in ("bronze", "silver", "gold") for m in ("rows", "keys")]
    out = parts.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    return out.withColumn("gold_copies", F.col("gold_rows") - F.col("gold_keys"))


def freshness_by_layer(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Latest snapshot time and latest load time (Sao Paulo wall clock) of each layer."""
    b = bronze.agg(F.lit("bronze").alias("layer"), F.count("*").alias("rows"),
                   F.max(clock.snapshot_time("dt_processamento", "hr")).alias("latest_snapshot"),
                   F.max("dt_processamento").alias("latest_load"))

    def instants(df: DataFrame, layer: str) -> DataFrame:
        return df.agg(F.lit(layer).alias("layer"), F.count("*").alias("rows"),
                      F.max("dt_delta").alias("latest_snapshot"),
                      clock.wall_clock(F.max("dt_processamento")).alias("latest_load"))

    return b.unionByName(instants(silver, "silver")).unionByName(instants(gold, "gold"))


def registry_retries(registry: DataFrame, bronze: DataFrame) -> DataFrame:
    """Files registered more than once, and whether bronze holds rows of several attempts."""
    loaded = bronze.select(F.col("id_arquivo").alias("id")).distinct().withColumn("_loaded", F.lit(1))
    attempts = registry.join(loaded, on="id", how="left")
    agg = attempts.groupBy("nm_arquivo").agg(
        F.count("*").alias("attempts"), F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        F.min("dt_processamento").alias("first_at"), F.max("dt_processamento").alias("last_at"),
        F.count("_loaded").alias("loaded_ids"))
    return agg.filter(F.col("attempts") >= 2).withColumn("duplicated", F.col("loaded_ids") > 1)


def snapshot_gaps(registry: DataFrame, gap_minutes: int = 20) -> DataFrame:
    """Missed polls: consecutive registered snapshots of an area more than `gap_minutes` apart."""
    name = P.base_name("nm_arquivo")
    area = F.regexp_extract(name, r"[0-9]{8}_[0-9]{4}_?(.*)\.json", 1)
    snaps = registry.select(P.name_stamp(name).alias("t"), area.alias("area"))
    snaps = snaps.filter(F.col("t").isNotNull()).distinct()
    seq = with_previous(snaps, ["area"], "t", []).withColumnRenamed("prev_t", "gap_start")
    minutes = F.timestamp_diff("MINUTE", F.col("gap_start"), F.col("t"))
    gaps = seq.filter(F.col("gap_start").isNotNull() & (minutes > gap_minutes))
    return gaps.select(F.nullif("area", F.lit("")).alias("area"), "gap_start", F.col("t").alias("gap_end"),
                       (F.floor(minutes / 10) - 1).cast("bigint").alias("missed"))


def landing_latency(files: DataFrame, late_s: int = 600) -> DataFrame:
    """Per poll day: how long after the poll minute files land, and how many land late."""
    stamp = P.name_stamp(P.base_name("path"))
    rows = files.select(stamp.alias("stamp"), "modificationTime").filter(F.col("stamp").isNotNull())
    latency = (F.unix_micros("modificationTime") - F.unix_micros(clock.instant_of("stamp"))) / 1e6
    rows = rows.select(F.to_date("stamp").alias("day"), latency.alias("latency_s"))
    return rows.groupBy("day").agg(
        F.count("*").alias("files"), F.avg("latency_s").alias("mean_latency_s"),
        F.floor(F.max("latency_s")).cast("bigint").alias("max_latency_s"),
        F.count_if(F.col("latency_s") > late_s).alias("late"))


def duplicate_file_content(files: DataFrame) -> DataFrame:
    """Groups of non-empty landed files whose bodies are byte-identical.

    Files are grouped by SHA-256 and length, so only 40 bytes per file are
    shuffled instead of whole bodies.
    """
    keyed = files.filter(F.col("length") > 0).select("path", "length", F.sha2("content", 256).alias("_h"))
    groups = keyed.groupBy("_h", "length").agg(F.count("*").alias("copies"), F.sort_array(F.collect_list("path")).alias("paths"))
    return groups.filter(F.col("copies") >= 2).select(F.col("paths")[0].alias("first_path"), "copies", "length", "paths")


def unknown_fields_report(files: DataFrame, known: tuple[str, ...] = ("hr", "l")) -> DataFrame:
    """Top-level fields of landed documents that the snapshot schema does not know."""
    from fleetlake.functions.payloads import utf8_text, whole_json

    keys = (files.filter(F.col("length") > 0).select("path", utf8_text("content").alias("body"))
            .select("path", "body", F.json_object_keys("body").alias("_keys")))
    # Only documents with some unknown key need the whole-text check.
    candidates = keys.filter(F.exists("_keys", lambda k: ~k.isin(*known))).filter(whole_json("body"))
    fields = candidates.select("path", F.explode(F.array_distinct("_keys")).alias("field")).filter(
        ~F.col("field").isin(*known))
    return fields.groupBy("field").agg(F.count_distinct("path").alias("files"), F.min("path").alias("first_path"))


def fleet_daily_summary(gold: DataFrame) -> DataFrame:
    """Per snapshot day: buses, lines, snapshots and (bus, minute) observations, accessible buses, mean lag.

    Gold copies count once: every count is distinct, and the lag is averaged
    over distinct (bus, minute, line, fix) rows as in the delay report.
    """
    rows = gold.filter(F.col("dt_delta").isNotNull()).withColumn("day", F.to_date("dt_delta"))
    per_bus = rows.filter(F.col("cd_prefixo_veiculo").isNotNull()).groupBy("day", "cd_prefixo_veiculo").agg(
        F.count_distinct("dt_delta").alias("_obs"), F.max(F.col("flg_acessibilidade").cast("int")).alias("_acc"))
    buses = per_bus.groupBy("day").agg(
        F.count("*").alias("buses"), F.sum("_obs").cast("bigint").alias("observations"),
        F.count_if(F.col("_acc") == 1).alias("accessible_buses"))
    other = rows.groupBy("day").agg(F.count_distinct("cd_linha").alias("lines"),
                                    F.count_distinct("dt_delta").alias("snapshots"))
    lags = _gold_lags(gold.filter(F.col("dt_delta").isNotNull())).groupBy(F.to_date("dt_delta").alias("day")).agg(
        F.avg("lag_s").alias("mean_lag_s"))
    out = other.join(buses, on="day", how="left").join(lags, on="day", how="left")
    return out.select("day", F.coalesce("buses", F.lit(0)).cast("bigint").alias("buses"), "lines", "snapshots",
                      F.coalesce("observations", F.lit(0)).cast("bigint").alias("observations"),
                      F.coalesce("accessible_buses", F.lit(0)).cast("bigint").alias("accessible_buses"), "mean_lag_s")


# A registry file name as the process log quotes it.
LOGGED_FILE = r"(api/[^ :]*?\.json)"


def file_audit(registry: DataFrame, log: DataFrame) -> DataFrame:
    """Per registered file name: attempts, logged outcomes and whether any load succeeded.

    Process-log rows name their file in the message; rows of other processes
    (stage runs) name none and are left out.  status is 'loaded' when a
    success was logged, 'failed' when only failures or empty outcomes were,
    and 'unlogged' when the registry holds attempts the log never mentions.
    """
    attempts = registry.groupBy("nm_arquivo").agg(
        F.count("*").alias("attempts"), F.max("dt_processamento").alias("last_attempt"))
    named = log.select(F.regexp_extract("ds_log", LOGGED_FILE, 1).alias("nm_arquivo"), "ds_status",
                       "qtde_registro", "dt_processamento").filter(F.col("nm_arquivo") != "")
    outcomes = named.groupBy("nm_arquivo").agg(
        F.count("*").alias("outcomes"), F.count_if(F.col("ds_status") == 1).alias("successes"),
        F.coalesce(F.sum(F.when(F.col("ds_status") == 1, F.col("qtde_registro"))), F.lit(0)).cast("bigint")
        .alias("rows_logged"), F.max("dt_processamento").alias("last_outcome"))
    out = attempts.join(outcomes, on="nm_arquivo", how="left")
    status = (F.when(F.col("successes") > 0, F.lit("loaded")).when(F.col("outcomes") > 0, F.lit("failed"))
              .otherwise(F.lit("unlogged")))
    return out.select("nm_arquivo", "attempts", F.coalesce("outcomes", F.lit(0)).cast("bigint").alias("outcomes"),
                      F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes"),
                      F.coalesce("rows_logged", F.lit(0)).cast("bigint").alias("rows_logged"),
                      "last_attempt", "last_outcome", status.alias("status"))
