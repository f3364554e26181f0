"""Helpers for slicing, padding and collecting array columns."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_array_literal(values: Iterable[int]) -> Column:
    """Build an integer array literal in one JVM call; ``lit`` would make one call per element."""
    return F.expr(f"array({', '.join(f'{value:d}L' for value in values)})")


def double_array_from_sql(expressions: Iterable[str]) -> Column:
    """Build an array of doubles from SQL expressions in one JVM call."""
    return F.expr(f"CAST(array({', '.join(expressions)}) AS array<double>)")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal of arbitrary strings, passing them to the JVM in one call."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def last(values: Column, count: int) -> Column:
    """Return the last ``count`` elements. A negative ``slice`` start would return nothing for shorter arrays."""
    return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)


def drop_last(values: Column, count: int | Column) -> Column:
    return F.slice(values, 1, F.greatest(F.size(values) - count, F.lit(0)))


def drop_first(values: Column) -> Column:
    return F.slice(values, 2, F.size(values))


def left_pad(values: Column, length: int, pad_value: int) -> Column:
    """Return the last ``length`` elements, left-padding shorter arrays with ``pad_value``."""
    return F.slice(
        F.concat(F.array_repeat(F.lit(pad_value).cast("long"), length), values),
        -length,
        length,
    )


def collect_ordered_list(value: Column, order_by: Sequence[str | Column]) -> Column:
    """Aggregate ``value`` into an array sorted by ``order_by``, regardless of input row order."""
    return F.sort_array(F.collect_list(F.struct(*order_by, value.alias("value"))))[
        "value"
    ]


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer cannot inline it into filters and lambdas."""
    return F.explode(F.array(expression))


def is_finite_vector(values: Column, dim: int) -> Column:
    """Check that an array has exactly ``dim`` elements and that none is null, NaN or infinite."""
    return (F.size(values) == dim) & F.forall(
        values, lambda value: F.abs(value) < float("inf")
    )
