"""Infer each source's timestamp format by counting successful parses across all of its values.

A small sample is unreliable: the first value may be malformed, and dates like ``02/01/2024`` are
ambiguous until a day above 12 appears. Tasks therefore count the valid timestamps per source and
format, and only those counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.clock import parse_time

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d"
_SLASH_DATETIME_PATTERN = rf"(\d\d)/(\d\d)/({_YEAR}) (\d\d:\d\d)"
_FLEXIBLE_TIME_PATTERN = r"\d\d?:\d\d(?::\d\d(?:\.\d{1,9})?)?"
_AM_PM_PATTERN = (
    rf"(\d\d?)/(\d\d?)/({_YEAR}),? ((?:1[0-2]|0?[1-9]):\d\d(?::\d\d)?) ?([AaPp][Mm])"
)
_WEB_LOG_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
_TIMEZONE_PATTERN = r"(?: ?(?:Z|UTC|[+-]\d\d(?::?\d\d)?))?"


def _parse_iso(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def _parse_twelve_hour(text: Column) -> Column:
    timestamp = _parse_iso(F.substring_index(text, " ", 2))
    is_pm = F.upper(text).endswith("PM")
    return timestamp + (
        is_pm.cast("int") - (F.hour(timestamp) == 12).cast("int")
    ) * F.expr("INTERVAL 12 HOURS")


def _parse_epoch(text: Column, unit_micros: int) -> Column:
    micros = (text.try_cast("decimal(22, 9)") * unit_micros).try_cast("long")
    return F.try_add(
        F.expr("TIMESTAMP_NTZ '1970-01-01'"), micros * F.expr("INTERVAL 1 MICROSECOND")
    )


class TimeFormat(NamedTuple):
    """A timestamp format: display ``pattern``, ``shape`` regex, optional regex replacement and ``convert`` function."""

    pattern: str
    shape: str
    reordered: str | None = None
    convert: Callable[[Column], Column] = _parse_iso

    def parse(self, text: Column) -> Column:
        """Parse this format as ``timestamp_ntz``, defaulting omitted fields to 0. Other values become null."""
        normalized = (
            F.regexp_replace(text, self.shape, self.reordered)
            if self.reordered
            else text
        )
        return F.when(text.rlike(rf"\A{self.shape}\z"), self.convert(normalized))


# Strict candidate formats. Each is identified by its index, and ties go to the lowest index.
TIME_FORMATS = (
    TimeFormat("yyyy-MM-dd HH:mm:ss", f"{_DATE} {_CLOCK}"),
    TimeFormat("yyyy-MM-dd'T'HH:mm:ss", f"{_DATE}T{_CLOCK}"),
    TimeFormat("yyyy-MM-dd HH:mm:ss.SSS", rf"{_DATE} {_CLOCK}\.\d\d\d"),
    TimeFormat("yyyy-MM-dd", _DATE),
    TimeFormat("MM/dd/yyyy HH:mm", _SLASH_DATETIME_PATTERN, "$3-$1-$2 $4"),
    TimeFormat("dd/MM/yyyy HH:mm", _SLASH_DATETIME_PATTERN, "$3-$2-$1 $4"),
)

# The strict formats plus lenient database, spreadsheet and web server formats. Time zones are ignored to preserve
# the user's local hour. Unix timestamps have no zone, so they are read as UTC, and are recognised from 1973 to 2286.
COMMON_FORMATS = (
    *TIME_FORMATS,
    TimeFormat(
        "ISO 8601",
        rf"({_DATE}(?:[ T]{_FLEXIBLE_TIME_PATTERN})?){_TIMEZONE_PATTERN}",
        "$1",
    ),
    TimeFormat(
        "yyyy/M/d[ H:mm[:ss]]",
        rf"({_YEAR})/(\d\d?)/(\d\d?)( {_FLEXIBLE_TIME_PATTERN})?",
        "$1-$2-$3$4",
    ),
    TimeFormat(
        "M/d/yyyy[ H:mm[:ss]]",
        rf"(\d\d?)[/-](\d\d?)[/-]({_YEAR})( {_FLEXIBLE_TIME_PATTERN})?",
        "$3-$1-$2$4",
    ),
    TimeFormat(
        "d/M/yyyy[ H:mm[:ss]]",
        rf"(\d\d?)[/.-](\d\d?)[/.-]({_YEAR})( {_FLEXIBLE_TIME_PATTERN})?",
        "$3-$2-$1$4",
    ),
    TimeFormat(
        "M/d/yyyy h:mm[:ss] a", _AM_PM_PATTERN, "$3-$1-$2 $4 $5", _parse_twelve_hour
    ),
    TimeFormat(
        "d/M/yyyy h:mm[:ss] a", _AM_PM_PATTERN, "$3-$2-$1 $4 $5", _parse_twelve_hour
    ),
    TimeFormat(
        "yyyyMMdd['T']HHmmss",
        rf"({_YEAR})(\d\d)(\d\d)T?(\d\d)(\d\d)(\d\d){_TIMEZONE_PATTERN}",
        "$1-$2-$3 $4:$5:$6",
    ),
    TimeFormat(
        _WEB_LOG_FORMAT,
        rf"(\d\d/\w\w\w/{_YEAR}:{_CLOCK}){_TIMEZONE_PATTERN}",
        "$1",
        partial(parse_time, time_format=_WEB_LOG_FORMAT),
    ),
    TimeFormat(
        "Unix seconds",
        r"[1-9]\d{8,9}(?:\.\d{1,9})?",
        convert=partial(_parse_epoch, unit_micros=1_000_000),
    ),
    TimeFormat(
        "Unix milliseconds",
        r"[1-9]\d{11,12}",
        convert=partial(_parse_epoch, unit_micros=1000),
    ),
)

# Either an explicit Spark datetime pattern or the candidate formats to infer from.
TimeFormatSpec = str | Sequence[TimeFormat]


def _best_format_index(text: Column, candidates: Sequence[TimeFormat]) -> Column:
    match_counts = F.array(
        *(F.count(candidate.parse(text)) for candidate in candidates)
    )
    return (
        (F.array_position(match_counts, F.array_max(match_counts)) - 1)
        .cast("int")
        .alias("time_format")
    )


def infer_time_formats(
    df: DataFrame, source_col: str, text: Column, candidates: Sequence[TimeFormat]
) -> DataFrame:
    """Return each source's ``time_format``: the index of the candidate that parses the most values."""
    return df.groupBy(source_col).agg(_best_format_index(text, candidates))


def parse_with_inferred_format(
    text: Column, format_index: Column, candidates: Sequence[TimeFormat]
) -> Column:
    """Parse each value using only the candidate at its row's ``format_index``."""
    return F.coalesce(
        *(
            F.when(format_index == i, candidate.parse(text))
            for i, candidate in enumerate(candidates)
        )
    )


def resolve_time_format(
    df: DataFrame, column: str, format_spec: TimeFormatSpec
) -> TimeFormatSpec:
    """Narrow multiple candidate formats to the best match for a string column, in a single pass."""
    if (
        isinstance(format_spec, str)
        or len(format_spec) == 1
        or (column, "string") not in df.dtypes
    ):
        return format_spec
    return [
        format_spec[df.agg(_best_format_index(F.col(column), format_spec)).first()[0]]
    ]


def parse_times(df: DataFrame, column: str, format_spec: TimeFormatSpec) -> Column:
    """Parse a string column as timestamps, using the same format for every row."""
    resolved = resolve_time_format(df, column, format_spec)
    return (
        parse_time(F.col(column), resolved)
        if isinstance(resolved, str)
        else resolved[0].parse(F.col(column))
    )
