"""Ordinal buckets for years, watch durations, runtimes and hours of the day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = -1

# Bucket boundaries: each value is the inclusive lower bound of the next bucket.
DECADE_STARTS = (1960, 1970, 1980, 1990, 2000, 2010, 2020)
WATCH_SECONDS = (900, 2700, 5400, 9000)
RUNTIME_MINUTES = (60, 100, 140)
DAY_PART_HOURS = (5, 12, 17, 22)


def _bucketize(value: Column, boundaries: Sequence[int]) -> Column:
    bucket = F.when(value < boundaries[0], 0)
    for index, boundary in enumerate(boundaries[1:], start=1):
        bucket = bucket.when(value < boundary, index)
    return bucket.when(value.isNotNull(), len(boundaries))


def decade_bucket(year: Column) -> Column:
    """Bucket a year by decade: 0 before 1960, 1 for the 1960s and so on up to 7; -1 if null."""
    return F.coalesce(_bucketize(year, DECADE_STARTS), F.lit(UNKNOWN))


def click_duration_bucket(seconds: Column) -> Column:
    """Bucket a watch duration from 1 (under 15 minutes) to 5 (150 minutes or more); 0 if nothing was watched."""
    return F.when(seconds > 0, _bucketize(seconds, WATCH_SECONDS) + 1).otherwise(0)


def runtime_bucket(minutes: Column) -> Column:
    """Bucket a runtime from 0 (under 60 minutes) to 3 (140 minutes or more); -1 if unknown."""
    return F.when(minutes > 0, _bucketize(minutes, RUNTIME_MINUTES)).otherwise(UNKNOWN)


def hour_bucket(hour: Column) -> Column:
    """Bucket an hour: 0 morning, 1 afternoon, 2 evening, 3 night (wraps around midnight); -1 if null."""
    day_part = F.pmod(_bucketize(hour, DAY_PART_HOURS) - 1, F.lit(len(DAY_PART_HOURS)))
    return F.coalesce(day_part, F.lit(UNKNOWN))
