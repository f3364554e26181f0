"""Corpus pipeline: quality filtering, exact and near deduplication, and packing into training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages but the
last return a subset of the input rows unchanged, including any extra columns. Empty input produces
an empty result, and no stage truncates text. See the operator docstrings for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm import exact_dedup, quality, queries, simhash
from reelrank.runtime import new_scratch_path, with_summary_metrics
from reelrank.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier rejects or whose text is null or blank.

    A score of exactly 0.5 passes, long texts are scored in full, and duplicate rows get the same result. Rows
    with a null id are treated as unlabelled. If no document has a label, all non-blank documents are kept.
    """
    return quality.drop_low_quality(docs, queries.read_quality_labels(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Texts are compared in full, null text is treated as empty, null ids sort last, and identical rows collapse to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each connected component.

    Documents are connected if the SimHash fingerprints of their 3-word shingles are within Hamming distance 3.
    Texts are hashed in full, null text is treated as empty, null ids sort last, and identical rows collapse to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Pack all rows into sequences of 4,096 token ids, write them as shards and return their document segments.

    Shards are written to the new directory ``output``, which defaults to a shared scratch path. The path is
    recorded under ``sequences`` in the metadata of ``sequence_id``. Null text yields only the EOS token, and
    long texts span multiple sequences. Duplicate rows are each packed, and ties on id are ordered by text.
    """
    output = output or new_scratch_path(spark, "sequences")
    return with_summary_metrics(
        queries.packed_pieces(docs, output), "sequence_id", {"sequences": output}
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory.

    See ``pack`` for the return value and the location of the token ids.
    """
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
