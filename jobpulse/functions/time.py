"""Time conversions between epoch milliseconds and ISO 8601 text.

All arithmetic is done on ``TIMESTAMP_NTZ`` values or integers, so results do not
depend on the session time zone.  Zones are explicit arguments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobpulse.settings import LOCAL_ZONE, MS_PER_DAY, MS_PER_HOUR

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z: the
# instants that have a four-digit calendar year.  Times outside are unusable
# (typos, corrupt values) and give null instead of failing the job.
MIN_MS = -62_135_596_800_000
MAX_MS = 253_402_300_799_999


# The last whole day, in milliseconds and either way from 1970, that a timestamp can hold.
MAX_TIMESTAMP_MS = 9_223_372_000_000_000


def ms_in_range(ms: Column) -> Column:
    """``ms`` when it has a four-digit calendar year, else null."""
    return F.when(ms.between(MIN_MS, MAX_MS), ms)


def epoch_ms_to_iso(ms: Column, now_ms: int, zone: str = LOCAL_ZONE) -> Column:
    """Local wall time of ``ms`` in ``zone`` as ``yyyy-MM-ddTHH:mm:ss``.

    The time is floored to whole seconds.  Null or 0 stands for "unknown" and
    gives ``now_ms`` instead.  Negative times are formatted like any other;
    times without a four-digit year give null.
    """
    value = ms_in_range(F.when(ms.isNull() | (ms == 0), F.lit(now_ms)).otherwise(ms))
    seconds = F.floor(value / 1000)
    utc_wall = F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return F.date_format(local_wall, "yyyy-MM-dd'T'HH:mm:ss")


# ISO 8601 forms accepted by iso_to_epoch_ms.  Groups: 1 year, 2 month, 3 day,
# 4 hour, 5 minute, 6 second, 7 fraction, 8 zone designator.
_EXTENDED = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})()(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def iso_to_epoch_ms(text: Column, now_ms: int, zone: str = LOCAL_ZONE) -> Column:
    """Epoch milliseconds of an ISO 8601 time; anything unparseable gives ``now_ms``.

    Accepted: ``YYYY-MM-DD``; ``YYYY-MM-DDTHH:MM``, ``...:SS`` or ``...:SS.f``
    with 1 to 9 fraction digits; compact ``YYYYMMDDTHHMMSS``; each optionally with
    ``Z`` or ``+HH:MM``/``-HH:MM``.  With a designator the instant is exact;
    without, the text is wall time in ``zone``.  Fractions are truncated to
    milliseconds.  Surrounding spaces, a bare time or out-of-range fields give
    ``now_ms``.
    """
    extended = text.rlike(_EXTENDED)

    def part(i: int) -> Column:
        return F.when(
            extended, F.regexp_extract(text, _EXTENDED, i)
        ).otherwise(F.regexp_extract(text, _COMPACT, i))

    def number(i: int) -> Column:
        raw = part(i)
        return F.when(raw != "", raw.cast("int")).otherwise(F.lit(0))

    year, month, day = number(1), number(2), number(3)
    hour, minute, second = number(4), number(5), number(6)
    fraction = part(7)
    millis = F.when(fraction != "", F.rpad(F.substring(fraction, 1, 3), 3, "0").cast("int")).otherwise(0)
    designator = part(8)

    wall = F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)"))
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59) & wall.isNotNull()

    offset_minutes = F.when(designator.isin("", "Z"), F.lit(0)).otherwise(
        (F.substring(designator, 2, 2).cast("int") * 60 + F.substring(designator, 5, 2).cast("int"))
        * F.when(F.substring(designator, 1, 1) == "-", -1).otherwise(1)
    )
    offset_ok = designator.isin("", "Z") | (
        (F.substring(designator, 2, 2).cast("int") <= 23) & (F.substring(designator, 5, 2).cast("int") <= 59)
    )
    utc_wall = F.when(designator == "", F.convert_timezone(F.lit(zone), F.lit("UTC"), wall)).otherwise(wall)
    ms = (
        F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), utc_wall) * 1000
        + millis
        - offset_minutes.cast("bigint") * 60_000
    )
    matched = extended | text.rlike(_COMPACT)
    return F.when(matched & in_range & offset_ok, ms).otherwise(F.lit(now_ms)).cast("bigint")


def ms_utc_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds (null outside years 1 to 9999)."""
    return F.date_from_unix_date(F.floor(ms_in_range(ms) / MS_PER_DAY).cast("int"))


def ms_hour_start(ms: Column) -> Column:
    """Start of the UTC hour holding ``ms``, in epoch milliseconds."""
    return F.try_multiply(F.floor(ms / MS_PER_HOUR), F.lit(MS_PER_HOUR)).cast("bigint")


def ms_utc_hour(ms: Column) -> Column:
    """Hour of day 0 to 23 in UTC."""
    return F.pmod(F.floor(ms / MS_PER_HOUR), F.lit(24)).cast("int")


def ms_utc_weekday(ms: Column) -> Column:
    """ISO weekday in UTC: 1 is Monday, 7 Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(F.floor(ms / MS_PER_DAY) + 3, F.lit(7)) + 1).cast("int")


def ms_week_start(ms: Column) -> Column:
    """The Monday (UTC) of the week holding ``ms`` (null outside years 1 to 9999)."""
    day = F.floor(ms_in_range(ms) / MS_PER_DAY)
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))
