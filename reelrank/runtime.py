"""Shared Spark session utilities: size thresholds, scratch storage, checkpointing and concurrent actions."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from operator import attrgetter
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SizeThreshold:
    """A size threshold that can be overridden in the Spark config. It affects query plans, never results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast table; larger tables are shuffle-joined or sharded.
BROADCAST_BYTES = SizeThreshold("spark.reelrank.broadcastBytes", 64 << 20)
# Keys with more rows than this are treated as skewed and split across tasks.
SKEWED_KEY_ROWS = SizeThreshold("spark.reelrank.heavyKeyRows", 200_000)
# Maximum bucket size for incrementally loaded tables, regardless of total table size.
BUCKET_BYTES = SizeThreshold("spark.reelrank.bucketBytes", 32 << 20)
# Maximum number of keys that an incremental load pushes down into its table scans.
MAX_PUSHDOWN_KEYS = SizeThreshold("spark.reelrank.pushedKeys", 1000)

_TASKS_PER_CORE = 3


def build_session(
    name: str = "reelrank", master: str | None = None, **overrides: str
) -> SparkSession:
    """Get or create a session with defaults tuned for this library. Any other session also works."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Jobs generate hundreds of classes; evicting them from the cache would also discard their compiled code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Each sort and aggregate in each task zeroes at least one memory page, which is up to 64 MB by default.
        "spark.buffer.pageSize": "2m",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName(name).config(map=defaults | overrides)
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelrank-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    active_dir = sc.getCheckpointDir()
    if (
        active_dir is None
        or urlparse(checkpoint_dir).path.strip("./") not in active_dir
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs without an output directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_bucketed(df: DataFrame, key: str, num_buckets: int, path: str) -> DataFrame:
    """Write bucketed Parquet to a new ``path`` and read it back for shuffle-free joins with co-bucketed tables.

    Bucketing requires a catalog entry. The entry is dropped immediately, which leaves the files in place.
    """
    spark = df.sparkSession
    table_name = f"reelrank_{uuid.uuid4().hex}"
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location = (
        location.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(location)
        .toString()
    )
    df.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
        table_name, "parquet", path=location
    )
    bucketed_df = spark.table(table_name).select("*")
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def with_summary_metrics(
    df: DataFrame, column: str, metrics: dict[str, Any]
) -> DataFrame:
    """Log a job's summary metrics and attach them as column metadata, which is preserved in Parquet."""
    logging.getLogger(__package__).info("%s: %s", column, metrics)
    return df.withMetadata(column, metrics)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_target_task_count(spark: SparkSession) -> int:
    """Return the target task count. Tasks stream their rows, so a few per core suffice if the core count is known."""
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(get_shuffle_partitions(spark), num_cores)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true":
        return num_tasks
    return min(num_tasks, _TASKS_PER_CORE * num_cores)


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Coalesce and checkpoint shuffled narrow rows, avoiding one task and one file per shuffle partition."""
    return materialize(df.coalesce(_get_target_task_count(df.sparkSession)))


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores ahead of a step that is expensive relative to its input size.

    AQE sizes partitions by bytes and would coalesce these rows into a few tasks. Partitioning by a
    hash of the keys also stops Spark from merging this shuffle into a preceding join on the same keys.
    """
    return df.repartition(_get_target_task_count(df.sparkSession), F.xxhash64(*keys))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently so that their stages can use otherwise idle cores."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return tuple(future.result() for future in futures)


@contextmanager
def one_behind(spark: SparkSession) -> Iterator[Callable[[Callable[[], None]], None]]:
    """Yield a function that waits for the previous action, then submits the next one in the background.

    Exceptions from the actions propagate to the caller.
    """
    with ThreadPoolExecutor(1) as pool:
        previous_future = pool.submit(lambda: None)

        def submit(action: Callable[[], None]) -> None:
            nonlocal previous_future
            previous_future.result()
            previous_future = pool.submit(inheritable_thread_target(spark)(action))

        yield submit
        previous_future.result()


class locked_cached_property(cached_property):
    """A thread-safe cached property. Concurrent callers block until the first has computed the value."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)


def prepare(spark: SparkSession, instance: object, *properties: str) -> None:
    """Compute the named ``locked_cached_property`` attributes of ``instance`` concurrently."""
    run_concurrently(
        spark, *(partial(attrgetter(name), instance) for name in properties)
    )
