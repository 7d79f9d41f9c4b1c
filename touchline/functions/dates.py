"""Date parsing for the result files, and month keys for month-partitioned tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month key of a row without a time, in month-partitioned tables.
NO_MONTH = "none"


def parse_result_date(text: Column) -> Column:
    """Parse a result-file date to midnight UTC, or null.

    Tries ``d/M/yy`` first, reading two-digit years 00-68 as 20xx and 69-99 as
    19xx, then ``d/M/yyyy``, then ``yyyy-M-d``. Impossible calendar dates such
    as 31/02 give null.
    """
    t = F.trim(text)
    two_digit = F.try_to_timestamp(t, F.lit("d/M/yy"))
    # Spark reads every two-digit year into 2000-2099; move 69-99 back a century.
    two_digit = F.when(F.year(two_digit) >= 2069, F.add_months(two_digit, -1200).cast("timestamp")) \
        .otherwise(two_digit)
    # add_months returns a date; both branches are midnight timestamps.
    four_digit = F.try_to_timestamp(t, F.lit("d/M/yyyy"))
    iso = F.try_to_timestamp(t, F.lit("yyyy-M-d"))
    return F.coalesce(two_digit, four_digit, iso)


def month_key(ts: Column) -> Column:
    """Month of a timestamp as ``yyyy-MM`` text (session time zone, UTC here), or ``none``."""
    return F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit(NO_MONTH))


def in_months(ts: Column, months: list[str]) -> Column:
    """``month_key(ts)`` is one of ``months`` (never null), written as time
    ranges so a Parquet scan can skip row groups and files outside them."""
    cond = F.lit(False)
    for month in sorted(set(months)):
        if month == NO_MONTH:
            cond = cond | ts.isNull()
            continue
        start = _dt.datetime.strptime(month, "%Y-%m").replace(tzinfo=_dt.timezone.utc)
        end = start.replace(year=start.year + start.month // 12, month=start.month % 12 + 1)
        cond = cond | ((ts >= F.lit(start)) & (ts < F.lit(end)))
    return F.coalesce(cond, F.lit(False))
