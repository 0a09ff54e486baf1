"""Each stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, lang string, source string, text string, n_chars long"


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, "en", "made-up", t, len(t or "")) for i, t in rows], SCHEMA)


def test_different_texts_with_one_id_stay(spark):
    near = prose(1) + " end"
    rows = [(1, prose(1)), (2, near), (2, prose(2)), (3, prose(3)), (3, prose(4)), (None, prose(5)), (None, prose(6)), (4, None), (5, ""), (5, "")]
    kept = corpus_pipeline.one_of_each_group(spark, frame(spark, rows), "")
    assert kept.columns == frame(spark, rows).columns
    expected = [(1, prose(1)), (2, prose(2)), (3, prose(3)), (3, prose(4)), (None, prose(5)), (None, prose(6)), (4, None), (5, "")]
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, expected))


def test_benchmark_text_goes(spark, tmp_path):
    spark.createDataFrame([("b1", prose(7, 12))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, prose(1) + " " + prose(7, 12)), (2, prose(2)), (3, None)]
    kept = corpus_pipeline.no_benchmark_text(spark, frame(spark, rows), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_secrets_are_masked_and_authors_stay(spark):
    # A made-up credential.
    rows = [(1, 'passphrase = "q9X2\\"mL7vR4tZ8wB1"'), (2, '"author": "Jonathan Smithson"'), (3, None)]
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.no_secrets(spark, frame(spark, rows), "").collect()}
    assert got == {1: ('passphrase = "[secret]"', 23), 2: (rows[1][1], len(rows[1][1])), 3: (None, None)}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_stages_take_empty_tables(spark, tmp_path, rows):
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, frame(spark, rows), str(tmp_path)).count() <= len(rows)
