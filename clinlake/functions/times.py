"""Time parsing rules for the three feeds.

Wall-clock results are ``timestamp_ntz``; instants are ``timestamp``. All parsing is
lenient: text that does not fit a rule, or names an impossible date, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

D8 = r"^\d{8}$"
D14 = r"^\d{14}$"
D14_OFFSET = r"^\d{14}[+-]\d{4}$"
D14_ANY = r"^\d{14}([+-]\d{4})?$"
D_8_12_14 = r"^(\d{8}|\d{12}|\d{14})$"
_FMT_ZONED = "yyyyMMddHHmmssZ"


def digits14_to_ntz(d: Column) -> Column:
    """Wall time from exactly 14 digits ``yyyyMMddHHmmss``; NULL if impossible."""
    part = lambda start, n: F.substring(d, start, n).cast("int")
    return F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2),
                                    part(11, 2), F.substring(d, 13, 2).cast("decimal(16,6)"))


def hl7_wall(raw: Column) -> Column:
    """HL7 wall time: 14 digits (any offset ignored) or 8 digits at midnight."""
    d = (F.when(raw.rlike(D14_ANY), F.substring(raw, 1, 14))
         .when(raw.rlike(D8), F.concat(raw, F.lit("000000"))))
    return digits14_to_ntz(d)


def hl7_instant(raw: Column) -> Column:
    """HL7 instant: 14 digits with +hhmm/-hhmm shifted to UTC; bare 14 or 8 digits read as UTC."""
    return (F.when(raw.rlike(D14_OFFSET), F.try_to_timestamp(raw, F.lit(_FMT_ZONED)))
            .when(raw.rlike(D14), F.try_to_timestamp(F.concat(raw, F.lit("+0000")), F.lit(_FMT_ZONED)))
            .when(raw.rlike(D8), F.try_to_timestamp(F.concat(raw, F.lit("000000+0000")), F.lit(_FMT_ZONED)))
            .cast("timestamp"))


def ccda_wall(raw: Column) -> Column:
    """C-CDA time: 8, 12 or 14 digits as wall time (missing parts zero), else an
    ISO 8601 date-time's wall time with any offset dropped, else NULL."""
    t = F.trim(raw)
    return (F.when(t.rlike(D_8_12_14), digits14_to_ntz(F.rpad(t, 14, "0")))
            .otherwise(iso_wall(t)))


def digits_date(raw: Column) -> Column:
    """Date of 8, 12 or 14 digits; NULL otherwise."""
    t = F.trim(raw)
    return F.when(t.rlike(D_8_12_14), F.to_date(digits14_to_ntz(F.rpad(t, 14, "0"))))


_ISO = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:?\d{2})?$"
_HAS_OFFSET = r"(Z|[+-]\d{2}:?\d{2})$"


def iso_wall(raw: Column) -> Column:
    """Wall time written in ISO text (a date, or a date-time whose offset is dropped)."""
    t = F.trim(raw)
    return F.when(t.rlike(_ISO), _cast_ntz(F.regexp_replace(t, _HAS_OFFSET, "")))


def _cast_ntz(c: Column) -> Column:
    # try_cast accepts ISO dates and date-times and gives NULL for impossible values.
    return c.try_cast("timestamp_ntz")


def iso_instant(raw: Column) -> Column:
    """Instant of ISO text: an offset or 'Z' is applied, none means UTC; dates are UTC midnight."""
    t = F.trim(raw)
    has_off = t.rlike(_HAS_OFFSET) & t.rlike(r"[T ]\d{2}:\d{2}")
    wall = _cast_ntz(F.regexp_replace(t, _HAS_OFFSET, ""))
    return (F.when(~t.rlike(_ISO), F.lit(None).cast("timestamp"))
            .when(has_off, t.try_cast("timestamp"))
            .otherwise(utc_instant(wall)))


def utc_instant(wall: Column) -> Column:
    """The instant at which UTC clocks show ``wall``."""
    return F.try_make_timestamp(F.year(wall), F.month(wall), F.dayofmonth(wall), F.hour(wall),
                                F.minute(wall), F.second(wall).cast("decimal(16,6)"), F.lit("UTC"))


def utc_wall(instant: Column) -> Column:
    """UTC wall time of an instant (the session time zone is pinned to UTC)."""
    return instant.cast("timestamp_ntz")


def csv_wall(raw: Column) -> Column:
    """CSV wall time: ISO text or digits-only date-time, offset dropped; else NULL."""
    t = F.trim(raw)
    return (F.when(t.rlike(D_8_12_14), digits14_to_ntz(F.rpad(t, 14, "0")))
            .otherwise(iso_wall(t)))


def hour_boundaries(a: Column, b: Column) -> Column:
    """Hour boundaries crossed from a to b: both truncated to the hour, then the difference."""
    return F.timestamp_diff("HOUR", F.date_trunc("hour", a), F.date_trunc("hour", b))


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(ts), "month")
