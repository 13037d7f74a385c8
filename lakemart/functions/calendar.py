"""Calendar attributes and time-zone-free date arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def calendar_columns(date_col: str = "date_key") -> dict[str, Column]:
    """year, month, day_of_week (Sunday 1 .. Saturday 7), English month_name, quarter, is_weekend."""
    d = F.col(date_col)
    dow = F.dayofweek(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day_of_week": dow,
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
        "is_weekend": dow.isin(1, 7),
    }


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def utc_midnight(date) -> Column:
    """The instant a calendar date starts in UTC, whatever the session time zone."""
    c = F.col(date) if isinstance(date, str) else date
    return F.timestamp_seconds(F.unix_date(c).cast("long") * F.lit(86400))
