"""Exact and approximate summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.clock import month_label
from reelrank.operators.sequences import HELD_OUT, pair_split_counts

# HyperLogLog sketches with 2^13 and 2^15 registers have standard errors of about 1.1% and 0.6%.
ITEM_SKETCH_BITS = 13
LOG_SKETCH_BITS = 15
# The approximate median of an item's durations has a relative rank error of at most 1/1000.
MEDIAN_ACCURACY = 1000


def dataset_summary(interactions: DataFrame) -> DataFrame:
    """Count rows, users and items before and after the split, plus the training graph's adjacency entries."""
    has_train_rows = F.col("n_train") > 0
    pairs = pair_split_counts(interactions).select(
        "n_train",
        sum((F.col(split).cast("int") for split in HELD_OUT), F.col("n_train")).alias(
            "n_rows"
        ),
        F.posexplode(F.array("user_idx", "item_idx")).alias("side", "node"),
    )
    nodes = pairs.groupBy("side", "node").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_train").alias("n_train"),
        F.count_if(has_train_rows).alias("n_edges"),
    )
    is_user = F.col("side") == 0
    counts = {
        "n_interactions": F.sum(F.when(is_user, F.col("n_rows"))),
        "n_users": F.count_if(is_user),
        "n_items": F.count_if(~is_user),
        "n_kept_users": F.count_if(is_user & has_train_rows),
        "n_train_rows": F.sum(F.when(is_user, F.col("n_train"))),
        "n_train_items": F.count_if(~is_user & has_train_rows),
        "n_graph_entries": F.sum("n_edges"),
    }
    return nodes.agg(
        *(F.coalesce(count, F.lit(0)).alias(name) for name, count in counts.items())
    )


def approx_item_stats(clicks: DataFrame) -> DataFrame:
    """Estimate each item's distinct users and median watch time using one shuffle and a few kilobytes per item."""
    return clicks.groupBy("item_id").agg(
        F.count("*").alias("click_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", ITEM_SKETCH_BITS)).alias(
            "n_unique_users"
        ),
        F.percentile_approx("duration", 0.5, MEDIAN_ACCURACY).alias(
            "median_click_duration_sec"
        ),
    )


def approx_log_summary(clicks: DataFrame) -> DataFrame:
    """Estimate distinct users, items and user-item pairs per month, merging the sketches for the ``all`` period."""
    sketch_cols = {
        "n_users": F.col("user_id"),
        "n_items": F.col("item_id"),
        "n_pairs": F.xxhash64("user_id", "item_id"),
    }
    monthly_sketches = clicks.groupBy(F.trunc("datetime", "month").alias("month")).agg(
        F.count("*").alias("n_clicks"),
        *(
            F.hll_sketch_agg(value, LOG_SKETCH_BITS).alias(name)
            for name, value in sketch_cols.items()
        ),
    )
    period_sketches = monthly_sketches.withColumn(
        "period", F.explode(F.array(month_label(F.col("month")), F.lit("all")))
    )
    return period_sketches.groupBy("period").agg(
        F.sum("n_clicks").alias("n_clicks"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_cols
        ),
    )
