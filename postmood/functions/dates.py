"""Date and time expressions.  All buckets are UTC (see ``session.ensure_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a creation time on the wire, e.g. '2022-09-14 23:30:00+00:00'.
# Lower-case 'xxx' prints '+00:00' for UTC where 'XXX' would print 'Z'.
WIRE_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"
# When parsing it accepts any '+hh:mm' offset, but not the letter 'Z'.
# Placeholder for a missing creation time.
MISSING_TIME = "None"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_created_at(ts: Column | str) -> Column:
    """Timestamp to its wire text, fractions of a second cut off; null gives 'None'."""
    return F.coalesce(F.date_format(_col(ts), WIRE_FORMAT), F.lit(MISSING_TIME))


def parse_created_at(text: Column | str) -> Column:
    """Wire text back to a timestamp; 'None' and other formats give null."""
    return F.try_to_timestamp(_col(text), F.lit(WIRE_FORMAT))


def month_day(text: Column | str) -> Column:
    """'MM-dd' of a wire-format creation time in UTC, ignoring the year."""
    return F.date_format(parse_created_at(text), "MM-dd")


def utc_day(ts: Column | str) -> Column:
    """Calendar date (with the year) of a timestamp in UTC."""
    return F.to_date(_col(ts))
