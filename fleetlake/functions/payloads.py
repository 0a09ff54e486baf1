"""Expressions on snapshot bodies: decoding, parsing and the ok / empty / error verdict."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.schemas import SNAPSHOT_DDL

_PARSE_DDL = SNAPSHOT_DDL + ", _corrupt_record string"

# Spark's JSON reader turns a number or an object given for a text field into its
# JSON text, and takes "NaN" for a number; the feed schema counts both as a wrong
# JSON type.  Read as variants, these fields keep the type that the body gave them.
_TYPED_DDL = SNAPSHOT_DDL.replace("string", "variant").replace("double", "variant")

_NUMBER = "BIGINT|DECIMAL|DOUBLE"

# Bodies that carry no document at all.
_BLANK_OR_NULL = r"^\s*(null|\[\s*\])?\s*$"

# Falsy JSON values that an API response can carry instead of a document.
_FALSY_JSON = r'^\s*(null|\{\s*\}|\[\s*\]|""|"null"|false|-?0(\.0*)?([eE][+-]?[0-9]+)?)?\s*$'

# The bodies a publisher skips, after trimming white space.
_UNPUBLISHABLE = r'^\s*(null|\{\}|\[\]|""|0|false)?\s*$'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(content) -> Column:
    """Binary content as text; null when the bytes are not valid UTF-8."""
    text = _col(content).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def utf8_text_replacing(content) -> Column:
    """Binary content as text, invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(content).cast("string"))


# A JSON string literal (possessive, so long strings never backtrack).
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'

# The seam between two documents standing back to back.
_DOCUMENT_SEAM = r"\}\s*\{"


def whole_json(body) -> Column:
    """True when the text is one or more complete JSON values back to back, and nothing else.

    Spark's JSON functions read the first value and ignore what follows, so
    the tail of a cut document (`{...}]},{...`) would pass them.  Here string
    literals are blanked, seams between back-to-back documents get a comma,
    and the text is wrapped as `[text,0]`: the parser must then consume it
    whole to count one element per document plus the sentinel.  Garbage after
    a value closes the array early (or breaks it), so the count falls short.
    """
    bare = F.regexp_replace(_col(body), _STRING_LITERAL, '""')
    documents = F.regexp_count(bare, F.lit(_DOCUMENT_SEAM)) + 1
    wrapped = F.concat(F.lit("["), F.regexp_replace(bare, _DOCUMENT_SEAM, "},{"), F.lit(",0]"))
    return F.coalesce(F.json_array_length(wrapped) == documents + 1, F.lit(False))


def _well_typed(body: Column) -> Column:
    """Whether text and decimal fields of the (first) document hold text and numbers, or null."""
    doc = F.from_json(body, _TYPED_DDL)

    def holds(value: Column, pattern: str) -> Column:
        return F.coalesce(F.schema_of_variant(value).rlike(f"^(VOID|{pattern})"), F.lit(True))

    def vehicle(v: Column) -> Column:
        return holds(v["ta"], "STRING") & holds(v["sv"], "STRING") & holds(v["is"], "STRING") & holds(v["py"], _NUMBER) & holds(v["px"], _NUMBER)

    def line(x: Column) -> Column:
        texts = holds(x["c"], "STRING") & holds(x["lt0"], "STRING") & holds(x["lt1"], "STRING")
        return texts & F.coalesce(F.forall(x["vs"], vehicle), F.lit(True))

    return holds(doc["hr"], "STRING") & F.coalesce(F.forall(doc["l"], line), F.lit(True))


def parse_snapshot(body) -> Column:
    """The body parsed as one snapshot object.

    Null when the body is blank, not a JSON object, truncated, or holds a value
    of the wrong JSON type anywhere.  Unknown fields are ignored; when two
    documents stand back to back the first one is taken.
    """
    body = _col(body)
    parsed = F.from_json(body, _PARSE_DDL, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    clean = (
        parsed.isNotNull()
        & parsed["_corrupt_record"].isNull()
        & F.ltrim(body).startswith("{")
        & _well_typed(body)
        & whole_json(body)
    )
    return F.when(clean, F.struct(parsed["hr"].alias("hr"), parsed["l"].alias("l")))


def all_top_level_null(body) -> Column:
    """True for a JSON object whose top-level values are all null (including `{}`)."""
    as_map = F.from_json(_col(body), "map<string,string>")
    return F.coalesce(F.forall(F.map_values(as_map), lambda v: v.isNull()), F.lit(False))


def snapshot_status(body, doc) -> Column:
    """'empty', 'error' or 'ok' for a decoded body (null body = not valid UTF-8 = error).

    empty: blank, `null`, `[]`, or an object whose top-level values are all null.
    error: not valid UTF-8 JSON, not an object, a wrong JSON type, or `l` null or absent.
    """
    body, doc = _col(body), _col(doc)
    return (
        F.when(body.isNull(), F.lit("error"))
        .when(body.rlike(_BLANK_OR_NULL), F.lit("empty"))
        # The body is parsed once more only where the fields of the schema are null already.
        .when(doc.isNotNull() & doc["hr"].isNull() & doc["l"].isNull() & all_top_level_null(body), F.lit("empty"))
        .when(doc.isNull() | doc["l"].isNull(), F.lit("error"))
        .otherwise(F.lit("ok"))
    )


def vehicle_count(doc) -> Column:
    """Number of vehicle elements over all lines of a document (0 when it has none)."""
    lines = F.coalesce(_col(doc)["l"], F.array())
    return F.aggregate(
        lines, F.lit(0).cast("bigint"),
        lambda acc, line: acc + F.when(line.isNull() | line["vs"].isNull(), F.lit(0)).otherwise(F.size(line["vs"])).cast("bigint"),
    )


def is_empty_payload(body) -> Column:
    """An API response that carries no document: blank, or a falsy JSON value."""
    return F.coalesce(_col(body).rlike(_FALSY_JSON), F.lit(True))


def is_unpublishable(body) -> Column:
    """A response the publisher skips: blank, `null`, `{}`, `[]`, `""`, `0` or `false`."""
    return F.coalesce(_col(body).rlike(_UNPUBLISHABLE), F.lit(True))


def error_reason(body, doc) -> Column:
    """Why a body is an error: 'unparsable' (not valid UTF-8 JSON), 'wrong_type' (not an
    object, or a value of the wrong JSON type) or 'no_lines' (`l` null or absent)."""
    body, doc = _col(body), _col(doc)
    return (
        F.when(body.isNull() | ~whole_json(body), F.lit("unparsable"))
        .when(doc.isNull(), F.lit("wrong_type"))
        .when(doc["l"].isNull(), F.lit("no_lines"))
    )
