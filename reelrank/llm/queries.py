"""Predefined corpus jobs over a folder of ``documents``, ``pages``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (
    exact_dedup,
    html_extraction,
    language_model,
    packing,
    quality,
    sharding,
    simhash,
    spelling,
    toxicity,
    warc,
    whitening,
    winnowing,
)
from reelrank.llm.html_examples import generate_example_pages
from reelrank.llm.sentence_pieces import SentencePieces
from reelrank.llm.texts import ensure_parallelism, null_to_empty
from reelrank.runtime import new_scratch_path, with_summary_metrics
from reelrank.sources.tables import read_table

SHARDS = 16
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
WHITENED_COMPONENTS = 32


def resolve_tokenizer_file(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text with a decision tree fitted on built-in layouts: ``page_id, url, text, n_chars``."""
    classifier = html_extraction.fit_block_classifier(
        html_extraction.label_blocks(generate_example_pages(spark))
    )
    pages = ensure_parallelism(read_table(spark, folder, "pages"))
    texts = pages.select(
        "page_id", "url", html_extraction.main_text("html", classifier).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again: ``doc_id, ids, n_tokens, round_trip``.

    ``round_trip`` is true when the decoded text matches the original.
    """
    tokenizer = SentencePieces(spark, resolve_tokenizer_file("piece_bpe_32k.model"))
    docs = ensure_parallelism(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return docs.withColumn("ids", tokenizer.encode("text")).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (tokenizer.decode("ids") == null_to_empty("text")).alias("round_trip"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace. Mark the longest as kept, breaking ties by smallest id.

    One row per document: ``doc_id, keep_id, group_size, kept`` and ``text_sha256``, the hash of the
    text with whitespace removed.
    """
    dedup_key = exact_dedup.remove_whitespace("text")
    extra_cols = {"text_sha256": F.sha2(dedup_key, 256)}
    docs = read_table(spark, folder, "documents")
    return exact_dedup.find_exact_duplicates(
        docs, dedup_key, prefer=exact_dedup.longest_first("text"), carry=extra_cols
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Train the recurrent language model on 6/7 of the documents, split by id hash, and score all documents.

    Columns: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Both scores
    are log10 probabilities; ``base_score`` comes from a unigram baseline with add-one smoothing.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(
        read_table(spark, folder, "documents"), held_out
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Apply winnowing to five-word shingles. Return ``doc_id`` and ``fingerprint``, a list of ``hash, position``."""
    return winnowing.fingerprint_documents(read_table(spark, folder, "documents"))


def packed_pieces(docs: DataFrame, output_path: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the location of each document piece.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``. If ``output_path`` is
    set, the sequences are first written there in 16 shards, and the result describes the written data.
    """
    sequences = packing.pack_documents(
        docs,
        resolve_tokenizer_file("word_bpe_49k.json"),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    if output_path:
        sequences = packing.write_sequences(sequences, output_path, SHARDS)
    pieces = packing.explode_pieces(sequences).withColumn("ids_crc32", F.crc32("ids"))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences, with one row per piece. See ``packed_pieces``."""
    return packed_pieces(read_table(spark, folder, "documents"))


def read_quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").select("doc_id", "quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Co-train on the labelled and unlabelled documents and score them all.

    Columns: ``doc_id, text_quality, metadata_quality, quality, keep``.
    """
    return quality.score_quality(
        read_table(spark, folder, "documents"), read_quality_labels(spark, folder)
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates by linking word-trigram SimHash fingerprints within Hamming distance 3.

    One row per document: ``doc_id``, ``fingerprint`` in hexadecimal and ``component_id``, the
    smallest id in its connected component.
    """
    clusters = simhash.find_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC archives in shared scratch storage, deduplicating payloads, and read the records back.

    One row per page: ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``. The size
    and base32 SHA-1 digest describe the full payload, even for revisit records.
    """
    archive_path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_path)
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    content_length = F.col("http_headers")["content-length"].cast("long")
    return warc.read_archives(spark, archive_path).select(
        headers[warc.PAGE_FIELD.lower()].cast("long").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        headers[warc.REFERRED_PAGE_FIELD.lower()].cast("long").alias("refers_to"),
        "url",
    )


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, stratified by source.

    Columns: ``doc_id, size, text_crc32, law, shard, slot, grown_shard, source``. ``size`` is the text's
    byte length plus one separator. ``law`` is always ``rows``: shards are balanced by row count. Adding
    a shard moves every shard boundary, so ``grown_shard`` is null.
    """
    text = null_to_empty("text").cast("binary")
    doc_stats = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    assignments = sharding.assign_shards(doc_stats, SHARDS)
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Group words of seven or more letters under canonical spellings that are ten times as frequent.

    One row per word that occurs at least twice: ``word, form, root, n, n_near, form_n``.
    """
    docs = ensure_parallelism(read_table(spark, folder, "documents").select("text"))
    words = docs.select(F.explode(spelling.extract_words("text")).alias("word"))
    return spelling.group_variants(spelling.count_spellings(words))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project each embedding onto 32 uncorrelated, unit-variance components: ``vec_id, whitened``.

    Invalid vectors yield null. The explained variance ratios (``explained``) and the measured
    ``identity_error`` are stored in the column metadata of ``whitened``.
    """
    embeddings = read_table(spark, folder, "embeddings")
    whitener = whitening.fit_whitener(embeddings, n_components=WHITENED_COMPONENTS)
    error = whitening.identity_error(embeddings, whitener)
    whitened_df = embeddings.select(
        "vec_id", whitener.whiten("embedding").alias("whitened")
    )
    return with_summary_metrics(
        whitened_df,
        "whitened",
        {"explained": whitener.explained.tolist(), "identity_error": error},
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxic span detector on 3/4 of the labels, split by id hash, and score all documents.

    Columns: ``doc_id, held_out, score, predicted, n_tokens, toxic_tokens, spans``.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(
        docs,
        read_table(spark, folder, "labels").filter(~held_out).select("doc_id", "toxic"),
    )
    scored_df = toxicity.score_toxicity(ensure_parallelism(docs), model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), *scored_df.columns[1:]
    )
