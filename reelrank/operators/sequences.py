"""Watch histories and their leave-one-out split.

A user's last click is the test case, the previous one is the validation case, and the rest are
training data. Users with fewer than three clicks have no training data and are excluded. Most
consumers need only a user's latest clicks or distinct items, which are computed without
collecting the full history in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.arrays import collect_ordered_list, drop_last
from reelrank.operators.skew import SLICE_COLUMN, running_totals, split_skewed_rows

TIME_ORDER = ("datetime", "ord")
MAX_LENGTH = 50
QUICK_USERS = 500

# Maps each held-out split to its click's 1-based position from the end of the history.
HELD_OUT = {"validation": 2, "test": 1}
N_HELD_OUT = len(HELD_OUT)


def latest_clicks(
    interactions: DataFrame, limit: int, keys: Sequence[str] = ("user_idx",)
) -> DataFrame:
    """Keep the latest ``limit`` rows per group (per user by default) and add ``recency``, where 1 is the newest.

    Spark also applies the limit before the shuffle, so each input partition shuffles at most
    ``limit`` rows per group.
    """
    recency_window = Window.partitionBy(*keys).orderBy(*map(F.desc, TIME_ORDER))
    return interactions.withColumn(
        "recency", F.row_number().over(recency_window)
    ).filter(F.col("recency") <= limit)


def recent_items(
    interactions: DataFrame, limit: int, keys: Sequence[str] = ("user_idx",)
) -> DataFrame:
    """Collect the latest ``limit`` items per group (per user by default) into ``items``, oldest first."""
    latest = latest_clicks(interactions, limit, keys)
    return latest.groupBy(*keys).agg(
        collect_ordered_list(F.col("item_idx"), [-F.col("recency")]).alias("items")
    )


def partition_histories(
    interactions: DataFrame, value: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Collect ``value`` per user in chronological order, into arrays small enough for a single task.

    Returns ``user_idx, items`` for non-skewed users and ``user_idx, part, items`` for skewed users
    (``None`` if there are none). The parts of a history must be read in ``part`` order.
    """
    entries = interactions.select("user_idx", *TIME_ORDER, value.alias("entry"))
    items_agg = collect_ordered_list(F.col("entry"), TIME_ORDER).alias("items")
    regular_df, skewed_df = split_skewed_rows(entries, "user_idx", TIME_ORDER)
    parts = (
        None
        if skewed_df is None
        else skewed_df.groupBy("user_idx", F.col(SLICE_COLUMN).alias("part")).agg(
            items_agg
        )
    )
    return regular_df.groupBy("user_idx").agg(items_agg), parts


def concat_history_parts(array_col: str) -> Column:
    """Concatenate the parts of a history into one array, which must stay below Spark's 2 GB row limit."""
    return F.flatten(collect_ordered_list(F.col(array_col), ["part"])).alias(array_col)


def full_histories(interactions: DataFrame, value: Column) -> DataFrame:
    """Return exactly one ``user_idx, items`` row per user. No other operator depends on these unbounded arrays."""
    histories, parts = partition_histories(interactions, value)
    return (
        histories
        if parts is None
        else histories.union(
            parts.groupBy("user_idx").agg(concat_history_parts("items"))
        )
    )


def filter_min_history(
    interactions: DataFrame, min_clicks: int = N_HELD_OUT + 1
) -> DataFrame:
    """Drop users with fewer than ``min_clicks`` rows. The join key ``ord`` is unique, which avoids skew."""
    latest = latest_clicks(interactions, min_clicks)
    click_counts = latest.select(
        "ord", F.count("*").over(Window.partitionBy("user_idx")).alias("clicks")
    )
    return interactions.join(
        click_counts.filter(F.col("clicks") < min_clicks), "ord", "left_anti"
    )


def evaluated_users(interactions: DataFrame) -> DataFrame:
    """Return users with at least one training row in addition to their held-out rows."""
    return (
        interactions.groupBy("user_idx")
        .count()
        .filter(F.col("count") > N_HELD_OUT)
        .select("user_idx")
    )


def first_users(users: DataFrame, limit: int = QUICK_USERS) -> DataFrame:
    """Return the lowest-indexed users with a broadcast hint, as a fixed subset for monitoring training."""
    return F.broadcast(users.select("user_idx").orderBy("user_idx").limit(limit))


def with_splits(interactions: DataFrame) -> DataFrame:
    """Add ``pos`` (0-based per user) and ``split``, which is null for users with no training rows."""
    numbered = running_totals(interactions, "user_idx", TIME_ORDER, clicks=F.lit(1))
    recency = F.col("clicks") - F.col("clicks_so_far") + 1
    split = F.coalesce(
        *(F.when(recency == offset, name) for name, offset in HELD_OUT.items()),
        F.lit("train"),
    )
    new_cols = {
        "pos": F.col("clicks_so_far") - 1,
        "split": F.when(F.col("clicks") > N_HELD_OUT, split),
    }
    return numbered.withColumns(new_cols).drop("clicks", "clicks_so_far")


def leave_one_out(interactions: DataFrame) -> DataFrame:
    """Add ``pos`` and ``split``, dropping users with no training rows."""
    return with_splits(interactions).filter(F.isnotnull("split"))


def train_rows(interactions: DataFrame) -> DataFrame:
    """Remove each user's held-out clicks. Users with short histories are dropped entirely as a result."""
    return interactions.join(
        latest_clicks(interactions, N_HELD_OUT).select("ord"), "ord", "left_anti"
    )


def pair_split_counts(interactions: DataFrame) -> DataFrame:
    """Compute the ``n_train`` row count and the ``validation`` and ``test`` flags for each user-item pair.

    Held-out clicks are subtracted from the total pair counts, which avoids numbering every row.
    Users with short histories are retained with zero training rows.
    """
    all_clicks = interactions.select("user_idx", "item_idx", F.lit(0).alias("recency"))
    held_out = latest_clicks(interactions, N_HELD_OUT).select(*all_clicks.columns)
    return (
        all_clicks.union(held_out)
        .groupBy("user_idx", "item_idx")
        .agg(
            F.sum(F.when(F.col("recency") == 0, 1).otherwise(-1)).alias("n_train"),
            *(
                F.bool_or(F.col("recency") == offset).alias(name)
                for name, offset in HELD_OUT.items()
            ),
        )
    )


def train_items(histories: DataFrame) -> DataFrame:
    """Remove the held-out items from each ``items`` array and drop users with no training items."""
    eligible = histories.filter(F.size("items") > N_HELD_OUT)
    return eligible.withColumn("items", drop_last(F.col("items"), N_HELD_OUT))


def evaluation_cases(
    histories: DataFrame, splits: Sequence[str] = tuple(HELD_OUT)
) -> DataFrame:
    """Build one evaluation case per user and held-out split from histories of at least the last three items.

    ``target`` is the held-out item and ``items`` is the history preceding it. ``also_seen`` holds
    the earlier held-out items, which are part of the history but not of the training data.
    """
    items = F.col("items")
    cases = [
        F.struct(
            F.lit(split).alias("split"),
            F.element_at(items, -HELD_OUT[split]).alias("target"),
            drop_last(items, HELD_OUT[split]).alias("items"),
            F.slice(items, -N_HELD_OUT, N_HELD_OUT - HELD_OUT[split]).alias(
                "also_seen"
            ),
        )
        for split in splits
    ]
    return histories.filter(F.size(items) > N_HELD_OUT).select(
        "user_idx", F.inline(F.array(*cases))
    )
