"""Tests for the pipeline on a synthetic corpus with low-quality documents, exact duplicates and near duplicates."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelrank.llm.__main__ import main
from reelrank.llm.queries import resolve_tokenizer_file
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_quality import LABELS_SCHEMA, shouted, stuttered
from tests.support import make_df, collect_sorted_rows

CLEAN_DOCS = [(number, prose(number, 30 + 25 * number)) for number in range(50)]
LOW_QUALITY_DOCS = [
    (number, (shouted, stuttered)[number % 2](number)) for number in range(100, 130)
] + [(130, None), (131, " ")]
EXACT_DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[20][1]),
    (201, CLEAN_DOCS[21][1].replace(" ", "", 1)),
    CLEAN_DOCS[22],
]
NEAR_DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[49][1] + " and"),
    (301, CLEAN_DOCS[48][1].replace("A", "a")),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(
        make_documents(
            spark,
            CLEAN_DOCS + LOW_QUALITY_DOCS + EXACT_DUPLICATE_DOCS + NEAR_DUPLICATE_DOCS,
        )
    ).write.parquet(f"{path}/documents.parquet")
    label_rows = [(doc_id, 1) for doc_id in range(0, 50, 2)] + [
        (doc_id, 0) for doc_id in range(100, 116)
    ]
    make_df(spark, LABELS_SCHEMA, label_rows).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes = docs.dtypes
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES,
        (
            CLEAN_DOCS + EXACT_DUPLICATE_DOCS + NEAR_DUPLICATE_DOCS,
            CLEAN_DOCS + NEAR_DUPLICATE_DOCS,
            CLEAN_DOCS,
        ),
    ):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == input_dtypes and collect_sorted_rows(
            docs, "doc_id", "text"
        ) == sorted(expected), name


def test_run_writes_token_ids_for_every_retained_document(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    sequences_df = spark.read.parquet(
        pieces.schema["sequence_id"].metadata["sequences"]
    )
    sequences = dict(collect_sorted_rows(sequences_df, "sequence_id", "ids"))
    ids_by_doc = defaultdict(list)
    for doc_id, _, length, sequence_id, offset in collect_sorted_rows(
        pieces, "doc_id", "start", "length", "sequence_id", "offset"
    ):
        ids_by_doc[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_file("word_bpe_49k.json"))
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in CLEAN_DOCS
    }
    assert all(
        len(ids_by_doc[doc_id]) == num_tokens
        for doc_id, num_tokens in collect_sorted_rows(pieces, "doc_id", "doc_tokens")
    )
    assert sequences_df.select("shard").distinct().count() > 4


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, folder, name, stage, rows
):
    result = stage(spark, with_conflicting_columns(make_documents(spark, rows)), folder)
    expected_count = {
        "quality_classifier": 10,
        "exact_dedup": 9,
        "simhash_near_dedup": 9,
        "packing": 13,
    }[name]
    assert (result.filter("start = 0") if name == "packing" else result).count() == (
        expected_count if rows else 0
    )


def test_job_runs_from_command_line(spark, folder, tmp_path):
    main(["document_fingerprints", folder, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(
        CLEAN_DOCS + LOW_QUALITY_DOCS + EXACT_DUPLICATE_DOCS + NEAR_DUPLICATE_DOCS
    )
