"""Parse logged JSON responses from the metadata service into typed movie details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import evaluate_once

DETAIL_COLUMNS = (
    "title",
    "release_date",
    "genres",
    "popularity",
    "vote_average",
    "runtime",
    "original_language",
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_json_object(body: Column) -> Column:
    """Parse ``body`` and a trailing sentinel as a two-element JSON array.

    Spark's parser stops after the first value and would accept ``{} junk``. It only reaches the
    sentinel, a checksum that the body cannot contain, if the body is exactly one complete value.
    Fields are read as variants to prevent coercion between numbers and strings.
    """
    fields = ", ".join(f"{name} variant" for name in (*DETAIL_COLUMNS, "_mark"))
    wrapped_body = F.concat(
        F.lit("["), body, F.lit(',{"_mark":'), F.xxhash64(body), F.lit("}]")
    )
    return F.from_json(wrapped_body, f"array<struct<{fields}>>", _STRICT_JSON_OPTIONS)


def _extract_string(value: Column) -> Column:
    """Return a variant's string value, or null. Any variant casts to string, but only strings cast to binary."""
    return value.try_cast("binary").cast("string")


def _extract_number(value: Column) -> Column:
    """Return a variant's numeric value, or null. Strings serialize to JSON with quotes, so they fail the cast."""
    return F.to_json(value).try_cast("double")


def _extract_genre_names(value: Column) -> Column:
    """Extract non-empty genre names, falling back to the raw body since variants cannot hold duplicate keys."""
    fallback_names = F.from_json(
        "body", "genres array<struct<name variant>>", _STRICT_JSON_OPTIONS
    )["genres"]["name"]
    variant_names = value.try_cast("array<struct<name binary>>")["name"].cast(
        "array<string>"
    )
    names = F.when(
        value.isNull(), F.transform(fallback_names, _extract_string)
    ).otherwise(variant_names)
    return F.coalesce(F.filter(names, lambda name: name != ""), F.array())


def parse_responses(responses: DataFrame) -> DataFrame:
    """Return each request's ``outcome`` (ok, malformed or failed) and, if ok, the movie details.

    Responses are deduplicated first. The shuffle also balances the parsing work, which costs far more.
    """
    is_http_ok = F.col("status").eqNullSafe(200)
    parsed_df = responses.distinct().withColumn(
        "values", evaluate_once(F.when(is_http_ok, _parse_json_object(F.col("body"))))
    )
    movie = F.get("values", 0)
    sentinel = F.get("values", 1)["_mark"]
    parsed_df = parsed_df.withColumn(
        "ok", movie.isNotNull() & (sentinel.try_cast("bigint") == F.xxhash64("body"))
    )
    is_valid = F.col("ok")
    extractors = {
        "genres": _extract_genre_names,
        "popularity": _extract_number,
        "vote_average": _extract_number,
        "runtime": _extract_number,
    }
    return parsed_df.select(
        "request_id",
        "catalog_id",
        "fetched_at",
        F.when(~is_http_ok, "failed")
        .when(is_valid, "ok")
        .otherwise("malformed")
        .alias("outcome"),
        *(
            F.when(is_valid, extractors.get(name, _extract_string)(movie[name])).alias(
                name
            )
            for name in DETAIL_COLUMNS
        ),
    )


def get_latest_details(responses: DataFrame) -> DataFrame:
    """Return the latest valid response per movie: ``id``, the details and ``source`` (fetch time and request ID)."""
    valid_df = parse_responses(responses).filter(F.col("outcome") == "ok")
    valid_df = valid_df.withColumn("source", F.struct("fetched_at", "request_id"))
    latest_df = valid_df.groupBy(F.col("catalog_id").alias("id")).agg(
        F.max_by(F.struct(*DETAIL_COLUMNS, "source"), "source").alias("answer")
    )
    return latest_df.select("id", "answer.*")
