"""Bind a saved model to rebuilt feature tables, whose indices may have changed since training."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.models.dataset import Dataset
from reelrank.models.weights import Model
from reelrank.runtime import run_concurrently, materialize

_MAX_IDS_IN_ERROR = 10


def raise_on_invalid_ids(invalid_df: DataFrame, column: str, message: str) -> None:
    """Raise ``ValueError`` if ``invalid_df`` is not empty, listing the first few distinct values of ``column``."""
    ids = invalid_df.select(column).distinct()
    if examples := [
        repr(row[0]) for row in ids.orderBy(column).take(_MAX_IDS_IN_ERROR)
    ]:
        raise ValueError(f"{message}: {', '.join(examples)} ({ids.count()} in all).")


def bind_by_id(model: Model, data: Dataset) -> Model:
    """Reindex a saved model's embeddings to match ``data`` by joining on id.

    Movies missing from the model raise ``ValueError`` because they cannot be scored. Users missing
    from the model are flagged ``is_new`` and initialized with a zero vector. Ids that are no longer
    in ``data`` are dropped.
    """

    def bind_items() -> DataFrame:
        joined = materialize(
            data.items.select("item_idx", "item_id").join(
                model.items.drop("item_idx"), "item_id", "left"
            )
        )
        raise_on_invalid_ids(
            joined.filter(F.isnull("vec")),
            "item_id",
            f"The stored {model.name} model does not know these movies",
        )
        return joined.drop("item_id")

    def bind_users() -> DataFrame | None:
        if "vec" not in model.users.columns:
            return None
        zeros = F.array_repeat(F.lit(0).cast("float"), model.width)
        joined = data.users.select("user_idx", "user_id").join(
            model.users.select("user_id", "vec"), "user_id", "left"
        )
        return materialize(
            joined.select(
                "user_idx",
                F.coalesce("vec", zeros).alias("vec"),
                F.isnull("vec").alias("is_new"),
            )
        )

    return replace(
        model,
        **dict(
            zip(
                ("items", "users"),
                run_concurrently(model.spark, bind_items, bind_users),
            )
        ),
    )
