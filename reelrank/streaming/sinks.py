"""Exactly-once sinks for click and interaction streams.

Arbitrarily late clicks must still be processed, so there is no watermark or expiring state. Each job
keeps its state in its own output table. The streaming checkpoint is stored in ``_progress`` under
the table directory so that the two stay in sync.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelrank.functions.clock import month_label
from reelrank.operators.clicks import clean_clicks
from reelrank.plans.incremental import IncrementalTable

_MONTHLY_SCHEMA = "row_no bigint, user_id string, item_id string, datetime timestamp_ntz, duration double, click_month string"
_MONTHLY_COLUMNS = (
    "row_no",
    "user_id",
    "item_id",
    "datetime",
    "click_month",
    "duration",
)


def _start_query(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", f"{folder}/_progress").start()


def append_clicks_by_month(
    watch_log: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Validate a streaming watch log and append its clicks to a Parquet table partitioned by month.

    ``trigger_interval`` is a processing-time interval such as ``"1 minute"``. If it is omitted, the
    query processes all available data and stops.
    """
    clicks = (
        clean_clicks(watch_log)
        .withColumn("click_month", month_label(F.col("datetime")))
        .select(*_MONTHLY_COLUMNS)
    )
    return _start_query(
        clicks.writeStream.format("parquet")
        .partitionBy("click_month")
        .option("path", folder),
        folder,
        trigger_interval,
    )


def read_clicks_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed files of the monthly click table."""
    return spark.read.schema(_MONTHLY_SCHEMA).parquet(folder).select(*_MONTHLY_COLUMNS)


def merge_stream_into_table(
    stream: DataFrame, table: IncrementalTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into ``table`` idempotently. Replayed batches keep their batch ID and are skipped."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, batch_id)

    return _start_query(
        stream.writeStream.foreachBatch(merge_batch), table.folder, trigger_interval
    )
