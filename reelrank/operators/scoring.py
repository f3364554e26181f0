"""Exact lists, ranks and softmax losses over a whole catalog.

Every model ends in the dot product of a query vector and a movie vector, so these jobs serve them
all. Each is a small kernel for ``catalog_scan``, which describes ``queries`` and ``seen``, and a way
to merge its results exactly if the catalog comes in several shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.batches import locate, positions, to_lists, to_matrix
from reelrank.functions.draws import SEED, random_bits, stream_bits
from reelrank.operators.catalog_scan import query_keys, scan_catalog, unseen_scores
from reelrank.operators.skew import salted_join
from reelrank.operators.vectors import ItemVectors, Tensors, map_vectors, unknown_item
from reelrank.runtime import materialize

# Two sums of the same products differ by less than this share of their magnitudes, in any order of adding.
_SUMMING_ERROR = 1e-13
_COLUMNS_PER_RUN = 24


def _strike_highest(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(values))
    columns, highest = [], []
    for _ in range(min(k, values.shape[1])):
        columns.append(values.argmax(axis=1))
        highest.append(values[rows, columns[-1]])
        values[rows, columns[-1]] = -np.inf
    return np.stack(columns, axis=1), np.stack(highest, axis=1)


def take_best(merit: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Find the ``k`` highest finite values of every row, leftmost first among equals.

    Gives the row, the rank from 1, the column and the value of each, row by row. They all lie in
    the ``k`` runs of neighbouring columns with the highest peaks, so only those runs are searched.
    """
    width = merit.shape[1]
    runs, peaks = _strike_highest(
        np.maximum.reduceat(merit, np.arange(0, width, _COLUMNS_PER_RUN), axis=1), k
    )
    starts = np.sort(np.where(peaks > -np.inf, runs * _COLUMNS_PER_RUN, width), axis=1)
    columns = (starts[:, :, None] + np.arange(_COLUMNS_PER_RUN)).reshape(len(merit), -1)
    candidates = np.take_along_axis(merit, np.minimum(columns, width - 1), axis=1)
    picks, values = _strike_highest(np.where(columns < width, candidates, -np.inf), k)
    row, place = np.nonzero(values > -np.inf)
    return (
        row,
        (place + 1).astype(np.int32),
        columns[row, picks[row, place]],
        values[row, place],
    )


def pair_scores(queries: np.ndarray, movies: np.ndarray) -> np.ndarray:
    """Score row against row. Unlike a matrix product, this gives equal vectors equal scores in any shard."""
    return (queries * movies).sum(axis=1)


def _log_sum_exp(scores: np.ndarray) -> np.ndarray:
    highest = np.nan_to_num(scores.max(axis=1), neginf=0.0)
    shifted = scores - highest[:, None]
    with np.errstate(divide="ignore"):
        return highest + np.log(np.exp(shifted, out=shifted).sum(axis=1))


def _gumbel_noise(lots: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Draw per query lot and movie, whatever shard the movie is in."""
    noise = (
        (stream_bits(lots, items) >> np.uint64(12)).view(np.int64) + 0.5
    ) * 2.0**-52
    for _ in range(2):
        np.negative(np.log(noise, out=noise), out=noise)
    return noise


def _count_per_row(flags: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.packbits(flags, axis=1)).sum(axis=1, dtype=np.int64)


def merge_lists(lists: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Keep the best ``k`` of every query's lists from several shards and number them anew."""
    best_first = Window.partitionBy(*keys).orderBy(F.desc("merit"), "item_idx")
    return lists.withColumn("rank", F.row_number().over(best_first)).filter(
        F.col("rank") <= k
    )


def _merge_log_totals(
    rows: DataFrame, keys: list[str], speaks_for_shard: Column
) -> DataFrame:
    """Replace each shard's ``log_total`` by that of the whole catalog."""
    query = Window.partitionBy(*keys)
    highest = F.col("_highest")
    share = F.when(speaks_for_shard, F.exp(F.col("log_total") - highest))
    rows = rows.withColumn("_highest", F.max("log_total").over(query))
    return rows.withColumn("log_total", highest + F.log(F.sum(share).over(query))).drop(
        "_highest"
    )


def _listed_scores(
    chunk: pa.RecordBatch,
    shard: Tensors,
    scores: np.ndarray,
    owner: np.ndarray,
    movies: np.ndarray,
    is_sharded: bool,
) -> np.ndarray:
    """Give the scores of listed pairs, such that ties also hold between shards."""
    if is_sharded:
        return pair_scores(to_matrix(chunk["query"])[owner], shard["vec"][movies])
    return scores[owner, movies]


def _with_lots(queries: DataFrame, seed: int) -> DataFrame:
    return queries.withColumn(
        "_lot", random_bits(seed, "recommendation", *query_keys(queries))
    )


def top_items(
    queries: DataFrame,
    catalog: ItemVectors,
    seen: DataFrame | None = None,
    k: int = 10,
    softmax: bool = False,
) -> DataFrame:
    """List each query's ``k`` best unseen movies as ``rank, item_idx, score``, ties by index.

    With ``softmax`` the column ``prob`` holds the movie's probability among all unseen ones.
    """
    is_sharded = not catalog.fits
    is_draw = "_lot" in queries.columns

    def kernel(chunk: pa.RecordBatch, shard: Tensors) -> tuple[np.ndarray, Tensors]:
        scores = unseen_scores(chunk, shard)
        noisy = (
            scores + _gumbel_noise(chunk["_lot"].to_numpy(), shard["item_idx"])
            if is_draw
            else scores
        )
        owner, rank, movies, merit = take_best(noisy, k)
        score = _listed_scores(chunk, shard, scores, owner, movies, is_sharded)
        return owner, {
            "rank": rank,
            "item_idx": shard["item_idx"][movies],
            "score": score,
            "merit": merit if is_draw else score,
            "log_total": (
                _log_sum_exp(scores)[owner] if softmax else np.zeros(len(owner))
            ),
        }

    keys = query_keys(queries)
    columns = "rank int, item_idx bigint, score double, merit double, log_total double"
    lists = scan_catalog(queries, catalog, seen, kernel, columns)
    if is_sharded:
        lists = merge_lists(_merge_log_totals(lists, keys, F.col("rank") == 1), keys, k)
    probability = (
        [F.exp(F.col("score") - F.col("log_total")).alias("prob")] if softmax else []
    )
    return lists.select(*keys, "rank", "item_idx", "score", *probability)


def sampled_items(
    queries: DataFrame,
    catalog: ItemVectors,
    seen: DataFrame | None = None,
    k: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``k`` different unseen movies per query in proportion to their softmax ``prob``, ranked as drawn.

    Taking the best scores after adding Gumbel noise is the same as drawing one by one without
    replacement (Kool, van Hoof and Welling, 2019), and it merges across shards.
    """
    return top_items(_with_lots(queries, seed), catalog, seen, k, softmax=True)


def _merge_side_by_side(lists: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Merge the best and the drawn lists of several shards, each in its own order, and pair them again by rank."""

    def leading(merit: str, *fields: str) -> Column:
        return F.slice(
            F.sort_array(
                F.collect_list(F.struct((-F.col(merit)).alias("order"), *fields))
            ),
            1,
            k,
        )

    merged = _merge_log_totals(lists, keys, F.col("rank") == 1).groupBy(*keys)
    both = merged.agg(
        F.max("log_total").alias("log_total"),
        leading("score", "item_idx", "score").alias("_best"),
        leading("merit", "sampled_idx", "sampled_score").alias("_drawn"),
    )
    paired = both.select(
        *keys,
        "log_total",
        F.posexplode(F.arrays_zip("_best", "_drawn")).alias("_place", "_pair"),
    )
    return paired.select(
        *keys,
        "log_total",
        (F.col("_place") + 1).alias("rank"),
        "_pair._best.*",
        "_pair._drawn.*",
    )


def best_and_sampled_items(
    queries: DataFrame,
    catalog: ItemVectors,
    seen: DataFrame | None = None,
    k: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Give the lists of ``top_items`` and ``sampled_items`` from one pass over the catalog, side by side.

    The columns after the queries' keys are ``rank, item_idx, score, prob, sampled_idx, sampled_prob``.
    """
    is_sharded = not catalog.fits

    def kernel(chunk: pa.RecordBatch, shard: Tensors) -> tuple[np.ndarray, Tensors]:
        scores = unseen_scores(chunk, shard)
        owner, rank, best, _ = take_best(scores, k)
        # Noise is finite, so both lists of a query are equally long.
        _, _, drawn, merit = take_best(
            scores + _gumbel_noise(chunk["_lot"].to_numpy(), shard["item_idx"]), k
        )
        return owner, {
            "rank": rank,
            "item_idx": shard["item_idx"][best],
            "score": _listed_scores(chunk, shard, scores, owner, best, is_sharded),
            "sampled_idx": shard["item_idx"][drawn],
            "sampled_score": _listed_scores(
                chunk, shard, scores, owner, drawn, is_sharded
            ),
            "merit": merit,
            "log_total": _log_sum_exp(scores)[owner],
        }

    keys = query_keys(queries)
    listed = "rank int, item_idx bigint, score double, sampled_idx bigint, sampled_score double"
    lists = scan_catalog(
        _with_lots(queries, seed),
        catalog,
        seen,
        kernel,
        f"{listed}, merit double, log_total double",
    )
    if is_sharded:
        lists = _merge_side_by_side(lists, keys, k)
    prob, sampled_prob = (
        F.exp(F.col(name) - F.col("log_total")) for name in ("score", "sampled_score")
    )
    return lists.select(
        *keys,
        "rank",
        "item_idx",
        "score",
        prob.alias("prob"),
        "sampled_idx",
        sampled_prob.alias("sampled_prob"),
    )


def _with_target_vectors(cases: DataFrame, catalog: ItemVectors) -> DataFrame:
    """Let the cases carry their target's vector if they are going to visit shards that lack it."""
    if catalog.fits:
        return cases
    targets = catalog.rows.select(
        F.col("item_idx").alias("target"), F.col("vec").alias("_target")
    )
    joined = salted_join(materialize(cases), targets, "target", "left")
    return joined.withColumn("_target", F.coalesce("_target", unknown_item("target")))


def _target_products(chunk: pa.RecordBatch, shard: Tensors) -> np.ndarray:
    if "_target" in chunk.schema.names:
        return to_matrix(chunk["query"]) * to_matrix(chunk["_target"])
    return (
        to_matrix(chunk["query"])
        * shard["vec"][positions(shard["item_idx"], chunk["target"].to_numpy())]
    )


def target_ranks(cases: DataFrame, catalog: ItemVectors, seen: DataFrame) -> DataFrame:
    """Find the ``rank`` of each case's ``target`` from 1, and whether it was ``seen``.

    Unseen movies come first, by score and then index; seen ones follow by index. The rank is a
    count of the movies ahead, so nothing is sorted.
    """

    def kernel(chunk: pa.RecordBatch, shard: Tensors) -> tuple[np.ndarray, Tensors]:
        scores = unseen_scores(chunk, shard)
        products = _target_products(chunk, shard)
        own = products.sum(axis=1, keepdims=True)
        slack = _SUMMING_ERROR * np.abs(products).sum(axis=1, keepdims=True)
        targets = chunk["target"].to_numpy()
        lower_index = shard["item_idx"] < targets[:, None]
        rows = np.arange(len(chunk))
        places, found = locate(shard["item_idx"], targets)
        return rows, {
            "seen": found & (scores[rows, places] == -np.inf),
            "ahead_if_unseen": _count_per_row(
                (scores > own + slack) | ((scores >= own - slack) & lower_index)
            ),
            "ahead_if_seen": _count_per_row((scores > -np.inf) | lower_index),
        }

    keys = query_keys(cases)
    columns = "seen boolean, ahead_if_unseen bigint, ahead_if_seen bigint"
    counts = scan_catalog(
        _with_target_vectors(cases, catalog), catalog, seen, kernel, columns
    )
    if not catalog.fits:
        sums = [
            F.sum(name).alias(name) for name in ("ahead_if_unseen", "ahead_if_seen")
        ]
        counts = counts.groupBy(*keys).agg(F.bool_or("seen").alias("seen"), *sums)
    ahead = F.when(F.col("seen"), F.col("ahead_if_seen")).otherwise(
        F.col("ahead_if_unseen")
    )
    return counts.select(*keys, "seen", (ahead + 1).alias("rank"))


def target_surprise(cases: DataFrame, catalog: ItemVectors) -> DataFrame:
    """Give each case the ``log_total`` of its softmax and its ``surprise``, minus the log probability of its target."""

    def kernel(chunk: pa.RecordBatch, shard: Tensors) -> tuple[np.ndarray, Tensors]:
        return np.arange(len(chunk)), {
            "log_total": _log_sum_exp(unseen_scores(chunk, shard)),
            "own": _target_products(chunk, shard).sum(axis=1),
        }

    keys = query_keys(cases)
    totals = scan_catalog(
        _with_target_vectors(cases, catalog),
        catalog,
        None,
        kernel,
        "log_total double, own double",
    )
    if not catalog.fits:
        merged = _merge_log_totals(totals, keys, F.lit(True))
        totals = merged.groupBy(*keys).agg(
            F.max("log_total").alias("log_total"), F.max("own").alias("own")
        )
    return totals.select(
        *keys, "log_total", (F.col("log_total") - F.col("own")).alias("surprise")
    )


def exponential_sums(queries: DataFrame, catalog: ItemVectors) -> DataFrame:
    """Per query and shard, sum the catalog's vectors weighted by the exponentials of their scores, as ``vec``."""

    def kernel(chunk: pa.RecordBatch, shard: Tensors) -> tuple[np.ndarray, Tensors]:
        return np.arange(len(chunk)), {
            "vec": to_lists(np.exp(unseen_scores(chunk, shard)) @ shard["vec"])
        }

    return scan_catalog(queries, catalog, None, kernel, "vec array<double>")


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(length > 0, length, 1.0)


def unit_vectors(catalog: ItemVectors) -> ItemVectors:
    """Scale every vector to length 1, so that dot products are cosines. A zero vector stays zero."""
    return catalog.derive(map_vectors(catalog.rows, ["vec"], unit_rows)).materialized()


def neighbour_queries(units: ItemVectors) -> DataFrame:
    """Make every movie a query, named ``origin``, that cannot find itself."""
    return units.rows.selectExpr(
        "item_idx AS origin", "vec AS query", "array(item_idx) AS also_seen"
    )


def as_neighbours(lists: DataFrame) -> DataFrame:
    """Rename the lists of ``neighbour_queries`` to ``item_idx, rank, similar_idx, similarity``."""
    return lists.selectExpr(
        "origin AS item_idx", "rank", "item_idx AS similar_idx", "score AS similarity"
    )


def similar_items(
    catalog: ItemVectors, k: int = 10, chosen: DataFrame | None = None
) -> DataFrame:
    """List the ``k`` nearest others by cosine for every movie, or only for the ``item_idx`` values in ``chosen``."""
    units = unit_vectors(catalog)
    queries = neighbour_queries(units)
    if chosen is not None:
        queries = queries.join(
            chosen.select(F.col("item_idx").alias("origin")), "origin", "left_semi"
        )
    return as_neighbours(top_items(queries, units, k=k))
