"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, unix_seconds


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains `timestamp`."""
    return floor(unix_seconds(timestamp) / bucket_seconds)
