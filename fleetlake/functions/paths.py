"""Expressions on object paths of the landing zone.

Landed objects live under `raw/api/<yyyy-MM-dd>/<name>`; loaded ones are moved
to a `processed/` folder below their day.  Registry names drop the leading
`raw/`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def relative_name(path) -> Column:
    """The path without its leading 'raw/' (the registry's file name)."""
    return F.regexp_replace(_col(path), r"^raw/", "")


def folder(path) -> Column:
    """The path up to and including its last '/'."""
    return F.regexp_extract(_col(path), r"^(.*/)", 1)


def stem(name) -> Column:
    """A base name up to its first '.'; empty for names starting with '.'."""
    return F.substring_index(_col(name), ".", 1)


def day_folder(path) -> Column:
    """The folder segment directly after 'api/' (text, possibly not a date)."""
    return F.regexp_extract(_col(path), r"(^|/)api/([^/]*)/", 2)


def day_of_folder(path) -> Column:
    """The day folder parsed as yyyy-MM-dd; null when it is not a valid date."""
    seg = day_folder(path)
    return F.when(seg.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(seg, "yyyy-MM-dd"))


def in_processed(path) -> Column:
    """True for objects inside a 'processed' archive folder."""
    return _col(path).rlike(r"(^|/)processed/")


def starts_alnum(name) -> Column:
    """Names starting with '_', '.', '-' or a non-ASCII character are hidden or partial."""
    return _col(name).rlike(r"^[A-Za-z0-9]")


def stamped_for_day(path) -> Column:
    """The base name carries its folder day as yyyyMMdd."""
    stamp = F.date_format(day_of_folder(path), "yyyyMMdd")
    return F.coalesce(F.instr(base_name(path), stamp) > 0, F.lit(False))


def is_eligible(path, length) -> Column:
    """A landed file worth loading: non-empty, not archived, visible and stamped for its day."""
    path = _col(path)
    return (
        (_col(length) > 0)
        & ~in_processed(path)
        & starts_alnum(base_name(path))
        & stamped_for_day(path)
    )


def file_id(relative) -> Column:
    """Stable file id: the first 15 hex digits of MD5 of the relative name, as an integer."""
    return F.conv(F.substring(F.md5(_col(relative)), 1, 15), 16, 10).cast("bigint")


def name_stamp(name) -> Column:
    """The first yyyyMMdd_HHmm stamp in a base name as wall clock; null when absent or invalid."""
    stamp = F.regexp_extract(_col(name), r"([0-9]{8}_[0-9]{4})", 1)

    def part(start: int, n: int) -> Column:
        return F.substring(stamp, start, n).cast("int")

    valid = (stamp != "") & F.try_to_timestamp(stamp, F.lit("yyyyMMdd_HHmm")).isNotNull()
    return F.when(valid, F.make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), F.lit(0)))
