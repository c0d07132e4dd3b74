"""Times as text, always in UTC whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def utc_text(time: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, cut to whole seconds."""
    since_epoch = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(time))
    return (F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch).cast("string")


def from_utc_text(text: Column) -> Column:
    """The time that ``utc_text`` wrote; null for other text."""
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssxxx"))


def hour_start(time: Column) -> Column:
    """The start of the UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)
