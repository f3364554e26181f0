"""Fuzzy matching of logged titles to the catalog by edit distance, using a q-gram index.

The index holds every q-gram of each catalog title, with its position and the title's length. A
logged title is split into disjoint q-grams. An edit affects at most one of them, so among any
``k + 1`` q-grams one is unchanged after ``k`` edits and shifted by at most ``k`` positions (Qin, Wang,
Lu, Xiao and Lin, 2011). Only the rarest ``k + 1`` are therefore probed, which finds every match while
avoiding joins on common prefixes such as "the". Titles are deduplicated before the search.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.arrays import evaluate_once
from reelrank.functions.text import MISSING, strip
from reelrank.operators.catalog import ANY_YEAR, preference, year_key
from reelrank.operators.skew import lookup_join, running_totals
from reelrank.operators.title_search import pairs_by_word
from reelrank.runtime import run_concurrently, materialize

MAX_DISTANCE = 2
# One edit is allowed per this many code points in the longer title of a pair.
LENGTH_PER_EDIT = 5

_LONGEST_GRAM = 4
# Parity bitmask of a title's character counts over 64 hash buckets. An edit flips at most two bits.
_CHAR_PARITY_SQL = "aggregate(split(title, ''), 0L, (bits, letter) -> bits ^ shiftleft(1L, hash(letter) & 63))"


def _normalize_titles(
    rows: DataFrame, *columns: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Normalize titles, then materialize the rows that have one and the distinct titles with a ``spelling`` id."""
    rows = rows.select(F.lower(strip("title")).alias("title"), *columns)
    rows = materialize(rows.filter(~F.col("title").isin("", MISSING.lower())))
    title_cols = {
        "spelling": F.monotonically_increasing_id(),
        "size": F.length("title"),
        "parities": F.expr(_CHAR_PARITY_SQL),
    }
    return rows, materialize(rows.select("title").distinct().withColumns(title_cols))


def _max_edits(length: Column, max_distance: int) -> Column:
    """Return the maximum edit distance for a logged title, reached when every edit is an insertion."""
    return F.least(
        F.floor(length / (LENGTH_PER_EDIT - 1)).cast("int"), F.lit(max_distance)
    )


def _gram_size(length: Column, max_distance: int) -> Column:
    return F.least(
        F.floor(length / (_max_edits(length, max_distance) + 1)).cast("int"),
        F.lit(_LONGEST_GRAM),
    )


def _catalog_ngrams(catalog_titles: DataFrame, max_distance: int) -> DataFrame:
    """Generate each catalog title's q-grams for every q that a logged title of similar length may probe with."""
    lengths = F.sequence(
        F.greatest(F.col("size") - max_distance, F.lit(1)), F.col("size") + max_distance
    )
    gram_sizes = F.array_distinct(
        F.transform(lengths, lambda length: _gram_size(length, max_distance))
    )
    grams = F.regexp_extract_all("title", F.format_string("(?s)(?=(.{%d})).", "q"), 1)
    with_gram_size = catalog_titles.withColumn("q", F.explode(gram_sizes))
    return with_gram_size.select(
        "spelling", "parities", "size", F.posexplode(grams).alias("place", "gram")
    )


def _probe_ngrams(
    query_titles: DataFrame, frequencies: DataFrame, max_distance: int
) -> DataFrame:
    """Return each logged title's rarest disjoint q-grams, with every position and title length the edits allow."""
    length, edits = F.col("size"), F.col("edits")
    with_gram_size = query_titles.withColumns(
        {
            "q": _gram_size(length, max_distance),
            "edits": _max_edits(length, max_distance),
        }
    )
    grams = F.regexp_extract_all("title", F.format_string("(?s).{%d}", "q"), 0)
    exploded = with_gram_size.select(
        "spelling",
        "parities",
        "size",
        "q",
        "edits",
        F.posexplode(grams).alias("turn", "gram"),
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("spelling").orderBy("count", "turn")
    )
    rarest = lookup_join(exploded, frequencies, "gram", "left").withColumn(
        "rarity", rarity_rank
    )
    rarest = rarest.filter((F.col("rarity") <= edits + 1) & F.isnotnull("count"))

    remaining_edits = edits - F.abs("before")
    shifted = rarest.withColumn("before", F.explode(F.sequence(-edits, edits)))
    shifted = shifted.withColumn(
        "after", F.explode(F.sequence(-remaining_edits, remaining_edits))
    )
    key_exprs = "size + before + after AS size", "turn * q + before AS place"
    return shifted.selectExpr("spelling", "parities", *key_exprs, "gram")


def _fuzzy_match_titles(
    query_titles: DataFrame, catalog_titles: DataFrame, max_distance: int
) -> DataFrame:
    """Match distinct titles as ``title, listed, distance``. Candidates are filtered by parity and shuffled as ids."""

    def to_postings(grams: DataFrame) -> DataFrame:
        posting_cols = F.xxhash64("gram", "place", "size").alias("word"), F.struct(
            "spelling", "parities"
        ).alias("title")
        return grams.select(*posting_cols)

    grams = materialize(_catalog_ngrams(catalog_titles, max_distance))
    probes = materialize(
        to_postings(
            _probe_ngrams(
                query_titles, materialize(grams.groupBy("gram").count()), max_distance
            )
        )
    )
    hamming_distance = F.bit_count(
        F.col("left.parities").bitwiseXOR(F.col("right.parities"))
    )
    candidates = pairs_by_word(probes, to_postings(grams)).filter(
        hamming_distance <= 2 * max_distance
    )
    pairs = materialize(
        candidates.select(
            "left.spelling", F.col("right.spelling").alias("other")
        ).distinct()
    )

    pairs = lookup_join(pairs, query_titles.select("spelling", "title"), "spelling")
    pairs = lookup_join(
        pairs,
        catalog_titles.selectExpr("spelling AS other", "title AS listed"),
        "other",
        costly=True,
    )
    distance = evaluate_once(F.levenshtein("title", "listed", max_distance)).alias(
        "distance"
    )
    allowed_edits = F.greatest(F.length("title"), F.length("listed")) / LENGTH_PER_EDIT
    return materialize(
        pairs.select("title", "listed", distance).filter(
            F.col("distance").between(0, allowed_edits)
        )
    )


def near_title_matches(
    items: DataFrame, catalog: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Fuzzy-match movies to catalog entries by title: ``item_id, catalog_id, distance, same_year, rank``.

    Titles are stripped and lower-cased; missing titles are excluded. ``distance`` is the Levenshtein
    distance in code points, limited to both ``max_distance`` and a fifth of the longer title's
    length. Each movie's matches are ranked from 1 by distance, then matching release year, then
    popularity and id.
    """
    (movies, query_titles), (entries, catalog_titles) = run_concurrently(
        items.sparkSession,
        partial(
            _normalize_titles,
            items,
            "item_id",
            year_key("release_date_raw").alias("year"),
        ),
        partial(
            _normalize_titles,
            catalog,
            preference().alias("preference"),
            year_key("release_date").alias("listed_year"),
        ),
    )
    joined = lookup_join(
        movies, _fuzzy_match_titles(query_titles, catalog_titles, max_distance), "title"
    ).drop("title")
    joined = lookup_join(
        joined, entries.withColumnRenamed("title", "listed"), "listed", costly=True
    )
    year_mismatch = (
        (F.col("year") == ANY_YEAR) | (F.col("year") != F.col("listed_year"))
    ).alias("other_year")
    matches = materialize(
        joined.select("item_id", "distance", year_mismatch, "preference")
    )
    return running_totals(
        matches, "item_id", matches.columns[1:], entries=F.lit(1)
    ).select(
        "item_id",
        F.col("preference.id").alias("catalog_id"),
        "distance",
        (~F.col("other_year")).alias("same_year"),
        F.col("entries_so_far").cast("int").alias("rank"),
    )
