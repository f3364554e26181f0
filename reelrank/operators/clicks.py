"""Clean a raw click log into typed click records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import evaluate_once
from reelrank.functions.clock import TIME_FORMAT
from reelrank.functions.text import MISSING, finite_number
from reelrank.operators.time_formats import TimeFormatSpec, parse_times

REQUIRED_COLUMNS = ("user_id", "item_id", "datetime")
OPTIONAL_COLUMNS = ("duration", "title", "genres", "release_date")


def require_columns(df: DataFrame, columns: Sequence[str], table_name: str) -> None:
    """Raise ``ValueError`` listing any of ``columns`` that are missing from the DataFrame."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")


def optional_defaults(item_id: Column) -> dict[str, Column]:
    """Return the default string expression for each optional column, used when the source lacks that column."""
    return {
        "duration": F.lit(None).cast("string"),
        "title": item_id,
        "genres": F.lit(MISSING),
        "release_date": F.lit(MISSING),
    }


def clean_clicks(
    log: DataFrame, time_format: TimeFormatSpec = TIME_FORMAT
) -> DataFrame:
    """Cast a raw log's columns and drop rows without a user, a movie or a parseable timestamp.

    The log needs ``row_no`` (a unique sort key), ``user_id``, ``datetime`` and ``item_id`` or
    ``movie_id``. Ids are not normalized and clicks are not deduplicated: a rewatch is a signal.
    ``time_format`` is a Spark pattern, or candidates such as ``COMMON_FORMATS`` to infer the format from.
    """
    if "item_id" not in log.columns:
        log = log.withColumnRenamed("movie_id", "item_id")
    require_columns(log, ("row_no", *REQUIRED_COLUMNS), "The click log")
    defaults = optional_defaults(F.col("item_id"))
    log = log.withColumns(
        {name: value for name, value in defaults.items() if name not in log.columns}
    )

    dtypes = dict(log.dtypes)
    duration = (
        finite_number(F.col("duration"))
        if dtypes["duration"] == "string"
        else F.col("duration").cast("double")
    )
    if dtypes["datetime"] == "string":
        timestamp = evaluate_once(parse_times(log, "datetime", time_format))
    else:
        timestamp = F.col("datetime").cast("timestamp_ntz")
    typed_clicks = log.select(
        F.col("row_no").cast("long"),
        *(F.col(name).cast("string") for name in ("user_id", "item_id")),
        timestamp.alias("datetime"),
        F.nanvl(duration, F.lit(None)).alias("duration"),
        *(F.col(name).cast("string") for name in ("title", "genres", "release_date")),
    )
    return typed_clicks.filter(is_valid_click())


def is_valid_click() -> Column:
    """Return a predicate matching typed records with non-empty user and movie ids and a non-null timestamp."""
    return F.expr("user_id <> '' AND item_id <> '' AND datetime IS NOT NULL")


def aggregate_click_pairs(
    clicks: DataFrame, user_col: str = "user_id", item_col: str = "item_id"
) -> DataFrame:
    """Aggregate clicks per user and movie: ``n_clicks, first_seen, last_seen``. Most counts derive from these."""
    time_bounds = F.min("datetime").alias("first_seen"), F.max("datetime").alias(
        "last_seen"
    )
    return clicks.groupBy(user_col, item_col).agg(
        F.count("*").alias("n_clicks"), *time_bounds
    )
