"""Body verdicts, parsing, flattening and encoding of snapshot documents."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import refine, snapshots
from tests.helpers import files_df

# A made-up snapshot: three lines, the last without vehicles; bus 10001 is listed on two lines.
VALID = json.dumps({"hr": "07:05", "l": [
    {"c": "8000-10", "cl": 101, "sl": 1, "lt0": "TERM. SÃO 0", "lt1": "PRAÇA 0", "qv": 2, "vs": [
        {"p": 10001, "a": True, "ta": "2024-01-01T10:04:10Z", "py": -23.55, "px": -46.63, "sv": None, "is": None},
        {"p": 10002, "a": False, "ta": "2024-01-01T09:50:00Z", "py": -23.56, "px": -46.64, "sv": "x", "is": "y"}]},
    {"c": "8000-10", "cl": 102, "sl": 2, "lt0": "TERM. SÃO 0", "lt1": "PRAÇA 0", "qv": 1, "vs": [
        {"p": 10001, "a": True, "ta": "2024-01-01T10:04:50Z", "py": -23.54, "px": -46.62, "sv": None, "is": None}]},
    {"c": "8001-10", "cl": 103, "sl": 1, "lt0": "TERM. SÃO 1", "lt1": "PRAÇA 1", "qv": 0, "vs": []}]})

# Made-up bodies and the verdict each must get.
CASES = {
    "valid": (VALID, "ok", 3),
    "blank": ("   \n", "empty", 0),
    "null": ("null", "empty", 0),
    "empty_array": ("[]", "empty", 0),
    "empty_object": ("{}", "empty", 0),
    "all_null": ('{"hr":null,"l":null}', "empty", 0),
    "no_lines": ('{"hr":"07:00","l":[]}', "ok", 0),
    "empty_vehicles": ('{"hr":"07:00","l":[{"c":"x","cl":1,"vs":[]}]}', "ok", 0),
    "denied": ('{"Message":"denied"}', "error", 0),
    "cut_start": (VALID[:60], "error", 0),
    "cut_end": (VALID[40:], "error", 0),
    "string_number": ('{"hr":"07:00","l":[{"c":"x","cl":1,"vs":[{"p":"12"}]}]}', "error", 0),
    "number_for_text": ('{"hr":"07:00","l":[{"c":5,"cl":1,"vs":[]}]}', "error", 0),
    "two_documents": (VALID + VALID, "ok", 3),
    "extra_field": (VALID[:-1] + ', "extra": 1}', "ok", 3),
    "html": ("<html>503 Service Unavailable</html>", "error", 0),
    "array_of_docs": ("[" + VALID + "]", "error", 0),
    "cut_tail_object": ('{"p":1,"a":true,"ta":null}]},{"c":"x","cl":2,"vs":[]}]}', "error", 0),
}


@pytest.fixture(scope="module")
def classified(spark):
    files = files_df(spark, {f"raw/api/2024-01-01/{k}_20240101.json": v for k, (v, _, _) in CASES.items()})
    files = files.unionByName(spark.createDataFrame(
        [("raw/api/2024-01-01/bad_utf8_20240101.json", None, 3, bytearray(b"\xff\xfe{"))], files.schema))
    return {r.path.split("/")[-1].rsplit("_", 1)[0]: r for r in snapshots.classify_snapshots(files).collect()}


@pytest.mark.parametrize("name", sorted(CASES))
def test_file_status(classified, name):
    _, status, vehicles = CASES[name]
    assert classified[name].status == status
    assert classified[name].n_vehicles == vehicles


def test_invalid_utf8_is_an_unparsable_error(classified):
    row = classified["bad_utf8"]
    assert (row.status, row.reason) == ("error", "unparsable")
    assert "�" in row.text


def test_error_reasons(classified):
    assert classified["denied"].reason == "no_lines"
    assert classified["html"].reason == "unparsable"
    assert classified["string_number"].reason == "wrong_type"
    assert classified["array_of_docs"].reason == "wrong_type"
    assert classified["cut_tail_object"].reason == "unparsable"
    assert classified["cut_start"].reason == "unparsable"


def test_flatten_and_dedup_of_the_valid_snapshot(spark):
    docs = snapshots.decode_snapshots(spark.createDataFrame([(1, VALID)], "fetch_id bigint, body string"))
    assert snapshots.explode_lines(docs).count() == 3
    vehicles = snapshots.explode_vehicles(docs)
    assert vehicles.count() == 3
    assert "vs_is" in vehicles.columns
    bronze = vehicles.withColumn("dt_processamento", F.expr("TIMESTAMP_NTZ'2024-01-01 07:06:00'"))
    silver = refine.dedup_positions(refine.with_snapshot_time(bronze)).collect()
    assert len(silver) == 2
    kept = {r.p: r for r in silver}[10001]
    assert (kept.cl, kept.ta) == (102, "2024-01-01T10:04:50Z")


def test_escapes_are_decoded(spark):
    body = '{"hr":"07:05","l":[{"c":"x","cl":1,"lt0":"S\\u00c3O","vs":[]}]}'
    doc = snapshots.decode_snapshots(spark.createDataFrame([(body,)], "body string")).first().doc
    assert doc.l[0].lt0 == "SÃO"


def test_encode_parses_back_to_the_same_document(spark, sf001):
    payloads = spark.read.parquet(f"{sf001}/feed_payloads.parquet")
    docs = snapshots.decode_snapshots(payloads).filter(F.col("doc").isNotNull())
    enc = snapshots.encode_snapshots(docs)
    back = snapshots.decode_snapshots(enc.withColumn("text", F.decode("bytes", "UTF-8")), body="text", out="again")
    assert back.filter(~F.col("doc").eqNullSafe(F.col("again"))).count() == 0
    # Null fields are written out, not dropped.
    assert back.filter(F.decode("bytes", "UTF-8").contains('"sv":null')).count() > 0


def test_whole_json_agrees_with_a_full_parser(spark, sf001):
    from fleetlake.functions.payloads import whole_json

    def full(text: str) -> bool:
        decoder, i, n, seen = json.JSONDecoder(), 0, len(text), False
        while True:
            while i < n and text[i] in " \t\r\n":
                i += 1
            if i >= n:
                return seen
            try:
                _, i = decoder.raw_decode(text, i)
            except ValueError:
                return False
            seen = True

    made_up = ['{"a":1}{"b":2}', '{"p":1}]},{"c":"x"}]}', '{"a":"}{"}', '{"a":1},5', '{"a":[1,2]} x', ' {"a":1} ',
               '{"a":"say \\"}{\\""}', '{"a":', "", "[1]"]
    bodies = spark.read.parquet(f"{sf001}/feed_payloads.parquet").select("body")
    bodies = bodies.unionByName(spark.createDataFrame([(b,) for b in made_up], "body string"))
    for r in bodies.select("body", whole_json("body").alias("w")).collect():
        assert r.w == full(r.body), r.body[:80]
