"""Calendar dates of moments in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_A_DAY = 86_400


def utc_date(moment: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / SECONDS_A_DAY).cast("int"))


def utc_month(moment: Column) -> Column:
    """The first day of a timestamp's UTC calendar month."""
    return F.trunc(utc_date(moment), "month")
