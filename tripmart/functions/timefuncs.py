"""Calendar functions on zone-less timestamps.

Trip times are clock times without zone (``timestamp_ntz``).  These helpers
never pass through the session time zone, so the same month, day and hour
come out under any session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def pickup_date(c: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def month_start(c: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_start_ts(c: Column | str) -> Column:
    """Midnight of the first day of the month, as timestamp_ntz."""
    return month_start(c).cast("timestamp_ntz")


def clock_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less clock time, fractions kept.

    Built from the calendar date and the clock fields, so no session time
    zone (and no daylight-saving shift) enters the arithmetic.
    """
    c = _col(c)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("double")
    return (days * 86400.0 + F.hour(c) * 3600.0 + F.minute(c) * 60.0
            + F.date_part(F.lit("SECOND"), c).cast("double"))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """end - start in fractional minutes, independent of the session time zone."""
    return (clock_seconds(end) - clock_seconds(start)) / F.lit(60.0)


def weekday_iso(c: Column | str) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return F.weekday(F.to_date(_col(c))) + F.lit(1)


def file_month(source_file: Column | str) -> Column:
    """The 'YYYY-MM' in a monthly file name such as yellow_tripdata_2019-01.parquet."""
    return F.regexp_extract(_col(source_file), r"(\d{4}-\d{2})", 1)
