"""CSV readers for clicks and indexed interactions. Each file is parsed using its own header."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.clock import TIME_FORMAT, parse_time
from reelrank.functions.text import blank_to_null, finite_number
from reelrank.operators.clicks import (
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    is_valid_click,
    optional_defaults,
)
from reelrank.operators.indexing import INTERACTION_COLUMNS, with_row_index
from reelrank.operators.skew import lookup_join
from reelrank.operators.time_formats import (
    TimeFormatSpec,
    infer_time_formats,
    parse_with_inferred_format,
)
from reelrank.runtime import materialize
from reelrank.sources.csv_files import Paths, read_fields, read_headers, read_records

_FIELDS = (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)
_LINE_KEY_COLUMNS = ("file_name", "line_no")


class ClickFiles(NamedTuple):
    """Typed ``clicks`` with ``row_no`` and ``file_name``, plus a per-file validation report in ``files``."""

    clicks: DataFrame
    files: DataFrame


def parse_file_headers(lines: DataFrame, order_column: str | None = None) -> DataFrame:
    """Parse click file headers, accepting ``movie_id`` as an alias for ``item_id``."""
    column_aliases = {name: [name] for name in _FIELDS} | {
        "item_id": ["item_id", "movie_id"]
    }
    order_aliases = {"row_no": [order_column]} if order_column else {}
    return read_headers(
        lines, column_aliases | order_aliases, [*REQUIRED_COLUMNS, *order_aliases]
    )


def _parse_click_fields(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each line, fill in defaults for missing optional columns and cast all fields except the timestamp."""
    records = read_fields(lines, headers).withColumns(
        {name: blank_to_null(name) for name in _FIELDS}
    )
    defaults = optional_defaults(F.col("item_id"))
    filled_df = records.withColumns(
        {
            name: F.when(F.col("at")[name] == 0, default).otherwise(F.col(name))
            for name, default in defaults.items()
        }
    )
    return filled_df.withColumn("duration", finite_number(F.col("duration"))).drop("at")


def _parse_typed_lines(
    lines: DataFrame, headers: DataFrame, time_format: TimeFormatSpec
) -> DataFrame:
    """Parse all fields, using either the given timestamp format or one inferred per file.

    The index of an inferred format is returned in the ``time_format`` column.
    """
    fields = _parse_click_fields(lines, headers)
    raw_time = F.col("datetime")
    if isinstance(time_format, str):
        return fields.withColumn("datetime", parse_time(raw_time, time_format))
    fields = materialize(fields)
    file_formats = materialize(
        infer_time_formats(
            fields, "file_name", F.when(F.col("is_record"), raw_time), time_format
        )
    )
    parsed_time = parse_with_inferred_format(
        raw_time, F.col("time_format"), time_format
    )
    return lookup_join(fields, file_formats, "file_name").withColumn(
        "datetime", parsed_time
    )


def _filter_valid_clicks(typed_df: DataFrame) -> DataFrame:
    return typed_df.filter(
        F.col("is_record") & (F.size("missing") == 0) & is_valid_click()
    ).drop("missing", "is_record")


def _build_file_report(typed_df: DataFrame) -> DataFrame:
    by_file = typed_df.groupBy(
        "file_name", "missing", *{"time_format"}.intersection(typed_df.columns)
    )
    is_valid = F.col("is_record") & (F.size("missing") == 0) & is_valid_click()
    counts = by_file.agg(
        F.count_if("is_record").alias("n_records"),
        F.count_if(is_valid).alias("n_clicks"),
    )
    return counts.withColumn("n_dropped", F.col("n_records") - F.col("n_clicks"))


def parse_click_files(
    lines: DataFrame, headers: DataFrame, time_format: TimeFormatSpec = TIME_FORMAT
) -> DataFrame:
    """Parse the lines of the files in ``headers`` into clicks, skipping files that lack a required column."""
    return _filter_valid_clicks(_parse_typed_lines(lines, headers, time_format))


def validate_click_files(
    lines: DataFrame, headers: DataFrame, time_format: TimeFormatSpec = TIME_FORMAT
) -> DataFrame:
    """Report each file's missing required columns and its valid and dropped record counts."""
    return _build_file_report(_parse_typed_lines(lines, headers, time_format))


def read_click_csv(
    spark: SparkSession,
    paths: Paths,
    time_format: TimeFormatSpec = TIME_FORMAT,
    order_column: str | None = None,
) -> ClickFiles:
    """Read a click log from CSV files. Files that lack a required column are skipped and listed in the report.

    ``row_no`` is a zero-based index ordered by file name and position, unless ``order_column`` names
    a source column to take it from. If ``time_format`` lists candidates, the format is inferred per
    file and both DataFrames include its index as ``time_format``.
    """
    lines = read_records(spark, paths)
    typed_df = _parse_typed_lines(
        lines, parse_file_headers(lines, order_column), time_format
    )
    clicks = materialize(_filter_valid_clicks(typed_df))
    if not order_column:
        clicks = with_row_index(clicks, _LINE_KEY_COLUMNS, "row_no")
    return ClickFiles(
        clicks.withColumn("row_no", F.col("row_no").cast("long")).drop("line_no"),
        _build_file_report(typed_df),
    )


def read_interaction_csv(
    spark: SparkSession, paths: Paths, time_format: str = TIME_FORMAT
) -> DataFrame:
    """Read indexed interactions written by another tool, assigning ``ord`` by file name and line number.

    A missing column or an invalid value fails the job with an error that identifies it, because the
    models cannot handle either.
    """
    columns = [name for name in INTERACTION_COLUMNS if name != "ord"]
    lines = read_records(spark, paths)
    headers = read_headers(lines, {name: [name] for name in columns}, columns)
    if invalid_header := headers.filter(F.size("missing") > 0).first():
        raise ValueError(
            f"{invalid_header.file_name} lacks required columns: {', '.join(invalid_header.missing)}"
        )

    values = {
        name: F.col(name).try_cast("long") if name.endswith("_idx") else F.col(name)
        for name in columns
    }
    values["datetime"] = parse_time(F.col("datetime"), time_format)
    location = "file_name", F.col("line_no") + 1
    validated_columns = (
        F.coalesce(
            value,
            F.raise_error(
                F.format_string(f"%s has no valid {name} on line %d.", *location)
            ),
        ).alias(name)
        for name, value in values.items()
    )
    records = materialize(
        read_fields(lines, headers)
        .filter("is_record")
        .select(*_LINE_KEY_COLUMNS, *validated_columns)
    )
    return with_row_index(records, _LINE_KEY_COLUMNS, "ord").select(
        *INTERACTION_COLUMNS
    )
