"""Column expressions for feed files: batch hours, trailer counts and outcome codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAILER_SEP = "|"

# Outcome of one scheduled pull, with the code each one reports.
ACCEPTED = "ACCEPTED"
FETCH_FAILED = "FETCH_FAILED"
COUNT_MISMATCH = "COUNT_MISMATCH"
BAD_TRAILER = "BAD_TRAILER"
PUBLISH_FAILED = "PUBLISH_FAILED"
NO_DATA = "NO_DATA"
STATUS_CODES = {ACCEPTED: 0, FETCH_FAILED: 1, COUNT_MISMATCH: 2, BAD_TRAILER: 2,
                PUBLISH_FAILED: 3, NO_DATA: 4}

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def batch_hour(ts: Column | str) -> Column:
    """The UTC hour of a timestamp as ``yyyyMMddHH`` text, whatever the session time zone.

    Computed from epoch microseconds, so daylight-saving shifts of a local session zone
    cannot merge or split hours.
    """
    us = F.unix_micros(_c(ts))
    day = F.floor(us / F.lit(_MICROS_PER_DAY)).cast("int")
    hour = F.floor(F.pmod(us, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")
    return F.concat(F.date_format(F.date_from_unix_date(day), "yyyyMMdd"),
                    F.lpad(hour.cast("string"), 2, "0"))


def batch_day(datadt: Column | str) -> Column:
    """The date of a batch hour."""
    return F.make_date(*(F.substring(_c(datadt), at, size).cast("int") for at, size in ((1, 4), (5, 2), (7, 2))))


def declared_count(trailer: Column | str) -> Column:
    """The count a trailer line declares: its second ``|`` field, without surrounding spaces,
    tabs and CR, when that is a base-10 integer; otherwise null. The tag is not checked."""
    field = F.split_part(_c(trailer), F.lit(TRAILER_SEP), F.lit(2))
    stripped = F.regexp_replace(field, r"^[ \t\r]+|[ \t\r]+$", "")
    return F.when(stripped.rlike(r"^[+-]?[0-9]+$"), stripped.try_cast("bigint"))


def fetch_ok(status: Column | str) -> Column:
    s = _c(status)
    return s.isNotNull() & (s >= 200) & (s <= 299)


def status_code(status: Column | str) -> Column:
    s = _c(status)
    expr = None
    for name, code in STATUS_CODES.items():
        expr = (F.when(s == name, F.lit(code)) if expr is None
                else expr.when(s == name, F.lit(code)))
    return expr.cast("int")
