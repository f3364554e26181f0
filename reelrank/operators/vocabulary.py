"""Token vocabularies: item indices offset by the number of special tokens in a model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.skew import lookup_join

PAD = 0
MASK = 1
NO_LABEL = -100


@dataclass(frozen=True)
class Vocabulary:
    """The special tokens that precede the items, and whether the highest item index must have an interaction."""

    specials: tuple[str, ...]
    must_be_full: bool = False

    @property
    def offset(self) -> int:
        return len(self.specials)

    def token(self, item_idx: Column) -> Column:
        return item_idx + self.offset

    def tokens(self, items: Column) -> Column:
        return F.transform(items, self.token)


PLAIN = Vocabulary(())
CAUSAL = Vocabulary(("<PAD>",))
MASKED = Vocabulary(("<PAD 0>", "<MASK 1>"), must_be_full=True)


def with_special_tokens(
    items: DataFrame, vocabulary: Vocabulary, **fill_values: Column
) -> DataFrame:
    """Prepend a ``token`` column to ``items`` and add one row per special token, populated with ``fill_values``."""
    item_rows = items.select(vocabulary.token(F.col("item_idx")).alias("token"), "*")
    special_rows = (
        items.sparkSession.range(0, vocabulary.offset, numPartitions=1)
        .toDF("token")
        .withColumns(fill_values)
    )
    return item_rows.unionByName(special_rows, allowMissingColumns=True)


def decode_tokens(
    df: DataFrame,
    items: DataFrame,
    token_col: str,
    output_col: str = "item_id",
    vocabulary: Vocabulary = PLAIN,
) -> DataFrame:
    """Add ``output_col`` with each token's item ID or special symbol, falling back to ``unk_<token>``."""
    id_lookup = items.select(
        vocabulary.token(F.col("item_idx")).alias(token_col),
        F.col("item_id").alias(output_col),
    )
    decoded = F.coalesce(
        *(
            F.when(F.col(token_col) == token_id, symbol)
            for token_id, symbol in enumerate(vocabulary.specials)
        ),
        F.col(output_col),
        F.when(F.col(token_col) < 0, F.format_string("<special %d>", token_col)),
        F.format_string("unk_%d", token_col),
    )
    return lookup_join(df, id_lookup, token_col, "left", costly=True).select(
        *df.columns, decoded.alias(output_col)
    )


def vocabulary_report(
    interactions: DataFrame, items: DataFrame, vocabularies: Mapping[str, Vocabulary]
) -> DataFrame:
    """Report for each model whether all interaction tokens are within the bounds of its item embedding matrix."""
    n_items, max_idx = items.count(), F.col("highest")
    stats = interactions.agg(
        F.max("item_idx").alias("highest"),
        F.count_if(F.col("item_idx") >= n_items).alias("over"),
    )
    is_full = max_idx == n_items - 1
    reports = [
        F.struct(
            F.lit(model_name).alias("model"),
            F.lit(n_items + vocabulary.offset).cast("long").alias("vocab_size"),
            vocabulary.token(max_idx).alias("max_token"),
            F.col("over").alias("n_outside"),
            F.coalesce(
                is_full if vocabulary.must_be_full else max_idx < n_items, F.lit(False)
            ).alias("ok"),
        )
        for model_name, vocabulary in vocabularies.items()
    ]
    return stats.select(F.inline(F.array(*reports)))


def require_known_items(interactions: DataFrame, items: DataFrame) -> None:
    """Raise ``ValueError`` if an interaction references an out-of-vocabulary item. Indices may have gaps."""
    known = items.select("item_idx", F.lit(True).alias("known"))
    # An anti join would be pushed below the aggregate and process every click on a hot item before deduplication.
    watched = interactions.select("item_idx").distinct().join(known, "item_idx", "left")
    n_unknown, example_idx = (
        watched.filter(F.col("known").isNull())
        .agg(F.count("*"), F.min("item_idx"))
        .first()
    )
    if n_unknown:
        raise ValueError(
            f"{n_unknown} watched movies are outside the vocabulary, for example item_idx {example_idx}."
        )


def loss_weights(interactions: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each item's ``n_clicks``, share of all clicks and ``loss_weight`` of 1 / sqrt(clicks).

    The weight keeps popular items from dominating the training loss.
    """
    click_counts = interactions.groupBy("item_idx").agg(F.count("*").alias("n_clicks"))
    total_clicks = interactions.agg(F.greatest(F.count("*"), F.lit(1))).scalar()
    n_clicks = F.coalesce("n_clicks", F.lit(0))
    return (
        items.select("item_idx")
        .join(click_counts, "item_idx", "left")
        .select(
            "item_idx",
            n_clicks.alias("n_clicks"),
            (1 / F.sqrt(F.greatest(n_clicks, F.lit(1)))).alias("loss_weight"),
            (n_clicks / total_clicks).alias("popularity"),
        )
    )
