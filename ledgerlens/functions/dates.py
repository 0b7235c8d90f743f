"""Date and time parsing without the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss' exactly: four-digit year, two-digit fields, one space.
DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Day zero of spreadsheet serial dates (serial 46023 is 2026-01-01).
SERIAL_DAY_ZERO = "1899-12-30"


def parse_datetime_ntz(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to a zone-less timestamp of that wall time.

    Null unless the text has exactly that shape and names a real calendar time
    (no 30 February, month 13, hour 24 or second 60).
    """
    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    built = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(c.rlike(DATETIME_SHAPE) & (F.substring(c, 18, 2).try_cast("int") < 60), built)


def is_valid_datetime(c: Column) -> Column:
    """True when ``c`` is a real 'yyyy-MM-dd HH:mm:ss' time; false otherwise (also for null)."""
    return F.coalesce(parse_datetime_ntz(c).isNotNull(), F.lit(False))


def epoch_millis_ntz(c: Column) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 to a zone-less timestamp."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def from_epoch_millis_ntz(c: Column) -> Column:
    """Zone-less timestamp ``c`` milliseconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("MILLISECOND", c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def serial_date(c: Column) -> Column:
    """Spreadsheet day number to a calendar date (1899-12-30 plus ``c`` days)."""
    return F.date_add(F.lit(SERIAL_DAY_ZERO).cast("date"), c)
