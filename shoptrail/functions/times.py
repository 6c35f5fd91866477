"""Epoch time conversions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    timestamp_millis,
    timestamp_seconds,
    weekday,
    when,
)

MS_PER_MINUTE = 60_000
MS_PER_DAY = 86_400_000

# Epoch values with a magnitude below one year in milliseconds are interpreted as seconds.
EPOCH_SECONDS_THRESHOLD = 31_536_000_000
LAST_TIMESTAMP_MS = (2**63 - 1) // 1000


def epoch_to_timestamp(epoch: Column) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp, or null if out of range."""
    is_seconds = (epoch > -EPOCH_SECONDS_THRESHOLD) & (epoch < EPOCH_SECONDS_THRESHOLD)
    in_range = epoch.between(-LAST_TIMESTAMP_MS, LAST_TIMESTAMP_MS)
    return when(is_seconds, timestamp_seconds(epoch)).when(
        in_range, timestamp_millis(epoch)
    )


def utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(epoch_ms / MS_PER_DAY).try_cast("int"))


def utc_week(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to the start date (Monday) of the UTC week."""
    return date_sub(utc_date(epoch_ms), weekday(utc_date(epoch_ms)))
