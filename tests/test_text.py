"""Text normalisation and log messages."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from fleetlake.functions import text

# Made-up catalog texts: decomposed accents, stray spaces, lower case.
TEXTS = ["  term. são  paulo ", "PRAÇA", "PRAÇA", None, "abc\tdef"]


def test_catalog_text_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    jvm = [r[0] for r in df.select(text.catalog_text("t")).collect()]
    py = [r[0] for r in df.select(F.upper(text._nfc(F.regexp_replace(text.strip_ws("t"), r"\s+", " ")))).collect()]

    def expected(t):
        return None if t is None else unicodedata.normalize("NFC", " ".join(t.split())).upper()

    assert jvm == py == [expected(t) for t in TEXTS]


def test_log_text_cuts_characters_not_bytes(spark):
    df = spark.createDataFrame([("  " + "Ã" * 1200 + "\n",)], "t string")
    out = df.select(text.log_text("t")).first()[0]
    assert out == "Ã" * 1000
