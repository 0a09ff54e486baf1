"""Time expressions: snapshot time, wall clock <-> instant, day keys, fix times.

Every expression here is independent of the session time zone: instants are
moved through epoch microseconds and wall clocks are `timestamp_ntz`, so a job
gives the same answer whatever `spark.sql.session.timeZone` the cluster uses.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SAO_PAULO = "America/Sao_Paulo"

# A snapshot hour is exactly two digits 00-23, a colon and two digits 00-59.
HHMM_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"

# A position fix time: yyyy-MM-ddTHH:mm:ss followed by Z or a numeric offset.
ISO_FIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_hhmm(hr: Column | str) -> Column:
    """True when `hr` is a strict HH:mm snapshot hour; false (never null) otherwise."""
    return F.coalesce(_col(hr).rlike(HHMM_PATTERN), F.lit(False))


def naive_snapshot_time(loaded_at: Column | str, hr: Column | str) -> Column:
    """The load day joined with the HH:mm snapshot hour; null when `hr` is malformed."""
    loaded_at, hr = _col(loaded_at), _col(hr)
    return F.when(
        valid_hhmm(hr),
        F.make_timestamp_ntz(
            F.year(loaded_at), F.month(loaded_at), F.dayofmonth(loaded_at),
            F.substring(hr, 1, 2).cast("int"), F.substring(hr, 4, 2).cast("int"), F.lit(0),
        ),
    )


def rolled_over(loaded_at: Column | str, hr: Column | str) -> Column:
    """True when the naive snapshot time lies more than 12 h after the load time.

    A 23:59 snapshot loaded at 00:01 belongs to the previous day; small clock
    skew (a snapshot a minute after its load) is left alone.
    """
    naive = naive_snapshot_time(loaded_at, hr)
    return F.coalesce(naive > _col(loaded_at).cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS"), F.lit(False))


def snapshot_time(loaded_at: Column | str, hr: Column | str, rollover: bool = True) -> Column:
    """Full snapshot time from the load time and the HH:mm hour.

    With `rollover` the result moves back a day when it would lie more than 12 h
    after the load; without it the load day is used as is.
    """
    naive = naive_snapshot_time(loaded_at, hr)
    if not rollover:
        return naive
    return F.when(rolled_over(loaded_at, hr), naive - F.expr("INTERVAL 1 DAY")).otherwise(naive)


def wall_clock(instant: Column | str, tz: str = SAO_PAULO) -> Column:
    """The wall-clock time (`timestamp_ntz`) of an instant in zone `tz`."""
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.expr(_EPOCH_NTZ))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def instant_of(wall: Column | str, tz: str = SAO_PAULO) -> Column:
    """The instant (`timestamp`) at which zone `tz` shows the wall-clock time `wall`."""
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(wall).cast("timestamp_ntz"))
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), utc_wall))


def wall_literal(value: datetime) -> Column:
    """A wall-clock literal (`timestamp_ntz`) that no time zone can shift.

    A naive Python datetime would be read in the Python process's zone and
    converted in the session's; going through text keeps it as written.
    """
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def day_dash(day: Column | str) -> Column:
    """A date as yyyy-MM-dd text."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def day_compact(day: Column | str) -> Column:
    """A date as yyyyMMdd text, the stamp that landed file names carry."""
    return F.date_format(_col(day), "yyyyMMdd")


def fix_instant(ta: Column | str) -> Column:
    """A position fix time parsed as an instant; null unless strict ISO-8601 with Z or an offset."""
    ta = _col(ta)
    normalised = F.regexp_replace(F.regexp_replace(ta, r"([+-][0-9]{2})([0-9]{2})$", "$1:$2"), r"([+-][0-9]{2})$", "$1:00")
    return F.when(ta.rlike(ISO_FIX_PATTERN), F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def lag_seconds(ta: Column | str, snapshot: Column | str, tz: str = SAO_PAULO) -> Column:
    """Seconds from the fix time to the snapshot's wall clock in `tz`, floored at 0."""
    diff = F.unix_seconds(instant_of(snapshot, tz)) - F.unix_seconds(fix_instant(ta))
    # greatest() skips nulls, so an unparsable fix must stay null explicitly.
    return F.when(diff.isNotNull(), F.greatest(diff, F.lit(0).cast("bigint")))


def hour_of(stamp: Column | str) -> Column:
    """The wall-clock hour a `timestamp_ntz` falls in, whatever the session time zone."""
    t = _col(stamp)
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), zero, zero)
