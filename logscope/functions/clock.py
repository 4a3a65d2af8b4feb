"""Wall-clock and date handling for the text fields of the log table.

Nodes stamp a local wall clock ``hh:mm:ss`` and the collector a date
``yyyy.MM.dd``; both are stored as text and may be junk. These helpers validate
the text first and give NULL for anything that is not a real clock or date, so
one bad line never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# hh 00-23, mm 00-59, ss 00-59, ASCII digits only, nothing around it.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# yyyy.MM.dd shape; the calendar check is left to try_to_timestamp.
DATE_PATTERN = r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_clock(log_time: Column | str = "log_time") -> Column:
    """True when the text is a valid ``hh:mm:ss`` clock; NULL input gives false."""
    return F.coalesce(_col(log_time).rlike(CLOCK_PATTERN), F.lit(False))


#: The last epoch second whose hour can still be written as a timestamp.
LAST_EPOCH = (2**63 - 1) // 1_000_000 - 3600


def epoch_seconds(epoch: str = "epoch") -> Column:
    """The epoch text as a number; NULL unless it is ASCII digits that fit 64 bits."""
    return F.when(F.col(epoch).rlike(r"^[0-9]+\z"), F.col(epoch).try_cast("long"))


def hour_of(log_time: Column | str = "log_time") -> Column:
    """Hour of day 0-23 of a valid clock, else NULL (an int column)."""
    t = _col(log_time)
    return F.when(is_valid_clock(t), F.substring(t, 1, 2).cast("int"))


def clock_seconds(log_time: Column | str = "log_time") -> Column:
    """Seconds since midnight (``hh*3600 + mm*60 + ss``) of a valid clock, else NULL."""
    t = _col(log_time)
    secs = (
        F.substring(t, 1, 2).cast("long") * 3600
        + F.substring(t, 4, 2).cast("long") * 60
        + F.substring(t, 7, 2).cast("long")
    )
    return F.when(is_valid_clock(t), secs)


def _date_parts(d: Column) -> tuple[Column, Column, Column]:
    return (
        F.substring(d, 1, 4).cast("int"),
        F.substring(d, 6, 2).cast("int"),
        F.substring(d, 9, 2).cast("int"),
    )


def _midnight(d: Column) -> Column:
    y, m, day = _date_parts(d)
    return F.try_make_timestamp_ntz(y, m, day, F.lit(0), F.lit(0), F.lit(0))


def is_valid_date(log_date: Column | str = "log_date") -> Column:
    """True when the text is a real calendar date written ``yyyy.MM.dd``."""
    d = _col(log_date)
    shaped = F.coalesce(d.rlike(DATE_PATTERN), F.lit(False))
    return shaped & F.when(shaped, _midnight(d).isNotNull()).otherwise(F.lit(False))


def local_timestamp(log_date: Column | str = "log_date", log_time: Column | str = "log_time") -> Column:
    """Collector date plus wall clock as a ``timestamp_ntz``; NULL unless both are valid.

    Built from the numeric fields, so it does not depend on the session time zone.
    """
    d, t = _col(log_date), _col(log_time)
    y, m, day = _date_parts(d)
    ts = F.try_make_timestamp_ntz(
        y, m, day, F.substring(t, 1, 2).cast("int"), F.substring(t, 4, 2).cast("int"), F.substring(t, 7, 2).cast("int")
    )
    return F.when(is_valid_date(d) & is_valid_clock(t), ts)


def naive_epoch_seconds(log_date: Column | str = "log_date", log_time: Column | str = "log_time") -> Column:
    """Seconds since 1970-01-01 00:00:00 of date and clock read as a naive time, else NULL."""
    d, t = _col(log_date), _col(log_time)
    days = F.unix_date(_midnight(d).cast("date")).cast("long")
    return F.when(is_valid_date(d) & is_valid_clock(t), days * 86400 + clock_seconds(t))
