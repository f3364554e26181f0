"""Date and time utilities for timezone-naive timestamps (``timestamp_ntz``).

Spark's ``timestamp_diff`` and ``date_format`` use the session time zone, which shifts timestamps
that fall into a daylight-saving gap. The expressions in this module are time zone independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Durations in microseconds.
MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def parse_time(text: Column, time_format: str = TIME_FORMAT) -> Column:
    """Parse timestamps strictly using ``time_format``, returning null for malformed input or invalid dates."""
    if time_format != TIME_FORMAT:
        time_json = F.to_json(F.struct(text.alias("time")))
        return F.from_json(
            time_json, "time timestamp_ntz", {"timestampNTZFormat": time_format}
        )["time"]
    return F.when(
        text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def periods_between(start: Column, end: Column, period_micros: int) -> Column:
    """Count the complete periods of ``period_micros`` microseconds from ``start`` to ``end``."""
    return F.call_function(
        "div", end - start, F.expr(f"INTERVAL {period_micros} MICROSECONDS")
    )


def micros_between(start: Column, end: Column) -> Column:
    return periods_between(start, end, 1)


def period_index(time: Column, period_micros: int) -> Column:
    """Return the index of the tumbling window of ``period_micros`` microseconds that contains ``time``."""
    return periods_between(
        F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"), time, period_micros
    )


def is_weekend(time: Column | str) -> Column:
    return F.weekday(time) >= 5


def month_label(time: Column) -> Column:
    """Return the calendar month formatted as ``yyyy-MM``."""
    return F.substring(time.cast("date").cast("string"), 1, 7)
