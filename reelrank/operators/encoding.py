"""Encode feature tables as numeric vectors: fit column statistics, then encode every row with one expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reelrank.functions.arrays import double_array_from_sql, string_array_literal
from reelrank.functions.text import blank_to_null, quoted

SPARSITY_THRESHOLD = 0.95
USER_CATEGORIES = ("user_engagement_tier", "user_preferred_hour_bucket")

_LANGUAGE = "original_language"
# The minimum theta sketch size. Counts are exact until it holds 16 distinct values, and its size is bounded.
_SKETCH_BITS = 4


def _as_number(name: str) -> str:
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"


def _category_level(df: DataFrame, category: str) -> Column:
    """Return a categorical column as a string. Missing languages default to ``unknown`` and missing ordinals to 0."""
    value = F.col(category) if category in df.columns else F.lit(None).cast("string")
    if category == _LANGUAGE:
        return F.coalesce(blank_to_null(value), F.lit("unknown"))
    return F.coalesce(value.cast("int"), F.lit(0)).cast("string")


@dataclass(frozen=True)
class Encoder:
    """A fitted feature encoder: the offset and scale of each numeric column, and the levels of each categorical one.

    It is plain data, so it can be stored with a model and applied to new tables. Unseen columns
    and levels are ignored, and missing columns are treated as null.
    """

    numbers: dict[str, list[float]]
    levels: dict[str, list[str]]

    @property
    def names(self) -> list[str]:
        """The ordered feature names: numeric columns, then a one-hot ``<category>_<level>`` feature per level."""
        prefixes = {
            category: "lang" if category == _LANGUAGE else category
            for category in self.levels
        }
        return [
            *self.numbers,
            *(
                f"{prefixes[name]}_{level}"
                for name, levels in self.levels.items()
                for level in levels
            ),
        ]

    def encode(self, df: DataFrame, index_col: str) -> DataFrame:
        """Return ``<index_col>, features``, with feature names in the column metadata, which Parquet preserves."""
        input_cols = set(df.columns)
        numeric_features = double_array_from_sql(
            f"(coalesce({_as_number(name) if name in input_cols else 'NULL'}, 0D) - {offset!r}D) / {scale!r}D"
            for name, (offset, scale) in self.numbers.items()
        )

        def one_hot_encode(category: str) -> Column:
            value = _category_level(df, category)
            return F.transform(
                string_array_literal(self.levels[category]),
                lambda level: (level == value).cast("double"),
            )

        features = F.concat(numeric_features, *map(one_hot_encode, self.levels))
        return df.select(
            index_col, features.alias("features", metadata={"names": self.names})
        )


def feature_names(vectors: DataFrame) -> list[str]:
    """Read the ordered feature names from the metadata of an encoded ``features`` column."""
    return list(vectors.schema["features"].metadata["names"])


def _profile_columns(
    df: DataFrame,
    index_col: str,
    categories: Sequence[str],
    sparsity_threshold: float | None,
) -> DataFrame:
    """Profile in one aggregation: a row per numeric column, indexed by ``place``, and per category and ``level``."""
    names = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name != index_col
    ]
    unpivoted = df.select(
        F.posexplode(
            double_array_from_sql(
                [*map(_as_number, names), *["NULL"] * len(categories)]
            )
        ).alias("place", "cell"),
        F.array(*(_category_level(df, category) for category in categories))
        .cast("array<string>")
        .alias("levels"),
    )
    value = F.coalesce("cell", F.lit(0.0))
    stats = unpivoted.groupBy(
        "place", F.get("levels", F.col("place") - len(names)).alias("level")
    ).agg(
        F.expr("count_if(cell = 0) / count(*)").alias("zero_share"),
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("stddev"),
        F.theta_sketch_estimate(F.theta_sketch_agg(value, _SKETCH_BITS)).alias(
            "n_values"
        ),
    )
    name = string_array_literal([*names, *categories])[F.col("place")]
    treatment = (
        F.when(name.isin(list(categories)), "one_hot")
        .when(F.col("zero_share") >= F.lit(sparsity_threshold), "dropped")
        .when(F.col("n_values") > 2, "scaled")
        .otherwise("kept")
    )
    return stats.withColumns({"column_name": name, "treatment": treatment})


def column_stats(
    df: DataFrame,
    index_col: str,
    categories: Sequence[str] = (),
    sparsity_threshold: float | None = None,
) -> DataFrame:
    """Profile every numeric column except ``index_col`` in one pass and decide how to encode it.

    ``treatment`` is ``one_hot`` for ``categories``, ``dropped`` if the fraction of zeros is at least
    ``sparsity_threshold``, ``scaled`` with more than two distinct values, and ``kept`` otherwise.
    Nulls count as 0 in ``mean`` and ``stddev`` but not in ``zero_share``.
    """
    numeric_stats = _profile_columns(
        df, index_col, categories, sparsity_threshold
    ).filter(F.isnull("level"))
    return numeric_stats.select(
        "column_name", "zero_share", "mean", "stddev", "treatment"
    )


def fit_encoder(
    df: DataFrame,
    index_col: str,
    categories: Sequence[str],
    sparsity_threshold: float | None = None,
) -> Encoder:
    """Fit an encoder on the numeric columns, in schema order, and the sorted levels of any ``categories`` present."""
    encoder = Encoder(
        {}, {category: [] for category in categories if category in df.columns}
    )
    for row in sorted(
        _profile_columns(
            df, index_col, list(encoder.levels), sparsity_threshold
        ).collect(),
        key=lambda row: row.place,
    ):
        if row.level is not None:
            encoder.levels[row.column_name].append(row.level)
        elif row.treatment == "scaled":
            encoder.numbers[row.column_name] = [row.mean, row.stddev or 1.0]
        elif row.treatment == "kept":
            encoder.numbers[row.column_name] = [0.0, 1.0]
    for category, levels in encoder.levels.items():
        levels.sort(key=str if category == _LANGUAGE else int)
    return encoder


def item_encoder(items: DataFrame) -> Encoder:
    """Fit an encoder on an item table: standardized numeric features, then the one-hot encoded language."""
    return fit_encoder(items, "item_idx", [_LANGUAGE])


def user_encoder(
    users: DataFrame, sparsity_threshold: float = SPARSITY_THRESHOLD
) -> Encoder:
    """Fit an encoder on a user table, dropping sparse columns that are nearly always 0."""
    encoder = fit_encoder(users, "user_idx", USER_CATEGORIES, sparsity_threshold)
    if not encoder.names and not users.isEmpty():
        raise ValueError("The user table has no usable feature.")
    return encoder


def item_vectors(items: DataFrame) -> DataFrame:
    """Fit and encode an item table as ``item_idx, features``."""
    return item_encoder(items).encode(items, "item_idx")


def user_vectors(
    users: DataFrame, sparsity_threshold: float = SPARSITY_THRESHOLD
) -> DataFrame:
    """Fit and encode a user table as ``user_idx, features``."""
    return user_encoder(users, sparsity_threshold).encode(users, "user_idx")
