"""Text expressions: log messages and catalog attribute normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Messages in the process log are cut to this many characters.
MESSAGE_LIMIT = 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(text) -> Column:
    """Leading and trailing white space removed (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def log_text(text, limit: int = MESSAGE_LIMIT) -> Column:
    """A message trimmed and cut to its first `limit` characters (characters, not bytes)."""
    return F.substring(strip_ws(text), 1, limit)


def file_message(status, file, error=None) -> Column:
    """The process-log text for one file outcome."""
    status, file = _col(status), _col(file)
    err = F.coalesce(_col(error), F.lit("")) if error is not None else F.lit("")
    text = (
        F.when(status == "ok", F.format_string("file %s loaded", file))
        .when(status == "empty", F.format_string("empty or null file: %s", file))
        .otherwise(F.concat(F.format_string("error processing %s: ", file), err))
    )
    return log_text(text)


@pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


# Spark 4 ships ICU4J (for collations); its static NFC composer is called on the JVM.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def _icu_available() -> bool:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(_ICU_NORMALIZER)
        return True
    except Exception:
        return False


def nfc(text) -> Column:
    """Unicode NFC composition, so decomposed accents compare equal to composed ones.

    Runs on the JVM through ICU when the cluster has it, else in an
    Arrow-batched Python helper.
    """
    c = _col(text)
    if _icu_available():
        return F.when(c.isNotNull(), F.reflect(F.lit(_ICU_NORMALIZER), F.lit("compose"), c, F.lit(False)))
    return _nfc(c)


def catalog_text(text) -> Column:
    """Attribute normalised for comparison: white space trimmed and collapsed, NFC, upper case."""
    collapsed = F.regexp_replace(strip_ws(text), r"\s+", " ")
    return F.upper(nfc(collapsed))
