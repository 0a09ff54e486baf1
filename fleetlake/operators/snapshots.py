"""Operators on snapshot documents: decode, classify, flatten, encode.

All of them are narrow (no shuffle): each body is parsed where it lies and the
nested arrays are flattened with generators inside the same stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import paths as P
from fleetlake.functions import payloads as B
from fleetlake.schemas import LINE_FIELDS


def drop_empty_payloads(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Keeps API responses that carry a document; drops blank and falsy bodies."""
    return payloads.filter(~B.is_empty_payload(body))


def decode_snapshots(payloads: DataFrame, body: str = "body", out: str = "doc") -> DataFrame:
    """Adds `out`, the body parsed as a snapshot document (null when it does not parse)."""
    return payloads.withColumn(out, B.parse_snapshot(body))


def document_counts(doc: str = "doc") -> list[Column]:
    """hr, the number of lines and of vehicles of a parsed document."""
    d = F.col(doc)
    lines = d["l"]
    vehicles = F.when(lines.isNotNull(), B.vehicle_count(d).cast("int"))
    return [d["hr"].alias("hr"), F.when(lines.isNotNull(), F.size(lines)).alias("n_lines"), vehicles.alias("n_vehicles")]


def scan_landed_files(files: DataFrame) -> DataFrame:
    """One row per non-empty landed file: file, body (UTF-8 text or null), doc, corrupt.

    `files` has the binary-file source's columns (path, modificationTime,
    length, content).  Whole-file reads keep one verdict per file, which the
    multi-line JSON reader cannot give for `[]`, `null` or blank files.
    """
    body = B.utf8_text("content")
    return (
        files.filter(F.col("length") > 0)
        .select(F.col("path").alias("file"), body.alias("body"))
        .withColumn("doc", B.parse_snapshot("body"))
        .withColumn("corrupt", F.col("doc").isNull() & ~F.coalesce(F.col("body").rlike(r"^\s*$"), F.lit(False)))
    )


def classify_snapshots(files: DataFrame) -> DataFrame:
    """Labels each non-empty landed file ok / empty / error, with the vehicles it yields.

    Columns: path, length, status, n_vehicles, reason (for errors), body (UTF-8
    text or null), text (error bodies with invalid bytes replaced) and doc.
    """
    body = B.utf8_text("content")
    parsed = files.filter(F.col("length") > 0).select(
        "path", "length", body.alias("body"), "content").withColumn("doc", B.parse_snapshot("body"))
    status = B.snapshot_status("body", "doc")
    return parsed.select(
        "path", "length", status.alias("status"),
        F.when(status == "ok", B.vehicle_count("doc")).otherwise(F.lit(0)).cast("bigint").alias("n_vehicles"),
        F.when(status == "error", B.error_reason("body", "doc")).alias("reason"),
        "body",
        F.when(status == "error", B.utf8_text_replacing("content")).alias("text"),
        "doc",
    )


def _elements(array, index: str, value: str) -> list[Column]:
    """Generator columns for the elements of `array`, to be kept where `index` is not null.

    `posexplode_outer` plus that filter equals `explode`, but Spark infers no
    "array is non-empty" filter from it.  Such an inferred filter would be
    pushed below earlier operators and re-run the JSON parse that built the
    array.
    """
    return [F.posexplode_outer(array).alias(index, value)]


def explode_lines(docs: DataFrame, doc: str = "doc", keep: list[str] | None = None) -> DataFrame:
    """One row per non-null element of `l`, carrying `hr`; lines without vehicles are kept."""
    keep = keep or []
    lines = docs.select(*keep, F.col(doc)["hr"].alias("hr"), *_elements(F.col(doc)["l"], "_li", "line"))
    return lines.filter(F.col("_li").isNotNull() & F.col("line").isNotNull()).select(
        *keep, "hr", *[F.col("line")[f].alias(f) for f in LINE_FIELDS],
        F.when(F.col("line")["vs"].isNull(), F.lit(0)).otherwise(F.size(F.col("line")["vs"])).alias("n_vs"),
    )


def explode_vehicles(docs: DataFrame, doc: str = "doc", keep: list[str] | None = None) -> DataFrame:
    """One row per element of `vs` in each line, with the line fields; `is` becomes `vs_is`.

    Lines whose `vs` is empty or null give no row; repeated vehicles stay repeated.
    """
    keep = keep or []
    lines = docs.select(*keep, F.col(doc)["hr"].alias("hr"), *_elements(F.col(doc)["l"], "_li", "line"))
    lines = lines.filter(F.col("_li").isNotNull())
    vehicles = lines.select(
        *keep, "hr", *[F.col("line")[f].alias(f) for f in LINE_FIELDS],
        *_elements(F.col("line")["vs"], "_vi", "v"),
    ).filter(F.col("_vi").isNotNull())
    return vehicles.select(
        *keep, "hr", *LINE_FIELDS,
        F.col("v")["p"].alias("p"), F.col("v")["a"].alias("a"), F.col("v")["ta"].alias("ta"),
        F.col("v")["py"].alias("py"), F.col("v")["px"].alias("px"), F.col("v")["sv"].alias("sv"),
        F.col("v")["is"].alias("vs_is"),
    )


def stamp_lineage(rows: DataFrame, path: str = "path", out: str = "id_arquivo") -> DataFrame:
    """Tags each row with the stable id of the file it came from (MD5 of the relative name)."""
    return rows.withColumn(out, P.file_id(P.relative_name(path)))


def encode_snapshots(docs: DataFrame, doc: str = "doc", out: str = "bytes") -> DataFrame:
    """Serialises documents as UTF-8 JSON bytes; null fields are written, not omitted."""
    text = F.to_json(F.col(doc), {"ignoreNullFields": "false"})
    return docs.withColumn(out, F.encode(text, "UTF-8"))

