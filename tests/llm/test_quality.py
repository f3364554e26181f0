"""Tests for the co-trained quality classifier, evaluated by its accuracy on unlabelled documents."""

import re
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.functions.draws import SEED, random_bits
from reelrank.llm import queries
from reelrank.llm.quality import (
    CoTrainingSettings,
    co_train,
    extract_views,
    drop_low_quality,
    score_quality,
)
from reelrank.llm.quality_views import compute_text_ratios
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


# Generators for two kinds of synthetic low-quality text: all caps and repeated words.
def shouted(seed) -> str:
    return "!! ".join(prose(seed, 90).upper().split())


def stuttered(seed) -> str:
    return " ".join(word for word in prose(seed, 6).split() for _ in range(15))


def test_ratios_are_computed_per_text():
    ratios = compute_text_ratios(
        pa.array(["", "aB3, é!", "word word word word x", "x"])
    )
    assert not ratios[0].any()
    assert ratios[1, :6] * (7 + 25) == pytest.approx([1, 1, 1, 1, 1, 1])
    assert ratios[2, 6:] * (5 + 5) == pytest.approx([4, 0, 3, 3, 3, 1, 1])
    assert not ratios[3, 6:].any()


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01/documents.parquet"))
    labels = queries.read_quality_labels(spark, data_dir / "sf0.01").toDF(
        "doc_id", "truth"
    )
    scored = score_quality(docs, labels.filter("doc_id % 2 = 0")).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    y_true, quality, keep = np.array(
        collect_sorted_rows(scored, "truth", "quality", "keep")
    ).T
    assert keep[y_true == 1].mean() > 0.98 and keep[y_true == 0].mean() < 0.15
    assert (
        quality.mean() == pytest.approx(y_true.mean(), abs=0.03)
        and np.mean((quality - y_true) ** 2) < 0.02
    )


def test_rejects_random_letters_without_labelled_examples(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.1/documents.parquet"))
    labels = queries.read_quality_labels(spark, data_dir / "sf0.1").toDF(
        "doc_id", "truth"
    )
    rng = Random(0)
    # Corrupt high-quality documents by replacing every lowercase letter with a random one.
    corrupted_rows = [
        (
            -1 - doc_id,
            re.sub("[a-z]", lambda _: rng.choice(ascii_lowercase), text),
            *other_fields,
        )
        for doc_id, text, *other_fields in docs.join(
            labels.filter("truth = 1"), "doc_id", "left_semi"
        ).take(200)
    ]
    scored = score_quality(
        docs.union(spark.createDataFrame(corrupted_rows, docs.schema)),
        labels.filter("doc_id % 2 = 0"),
    )
    keep_by_doc = dict(collect_sorted_rows(scored, "doc_id", "keep"))
    assert np.mean([keep_by_doc[row[0]] for row in corrupted_rows]) < 0.1
    assert (
        np.mean(
            [
                keep_by_doc[doc_id] == label
                for doc_id, label in collect_sorted_rows(labels)
                if doc_id % 2
            ]
        )
        > 0.99
    )


def fit_reference_logistic(features, targets, weights, penalty):
    design = np.column_stack([features, np.ones(len(features))])
    coefs = np.zeros(design.shape[1])
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T * weights * probs * (1 - probs) @ design + penalty * np.eye(
            len(coefs)
        )
        coefs -= (
            np.linalg.solve(
                hessian, design.T @ (weights * (probs - targets)) + penalty * coefs
            )
            / 2
        )
    return lambda rows: rows @ coefs[:-1] + coefs[-1]


def test_single_co_training_round_matches_reference(spark):
    rows = [
        (n, (shouted(n), prose(n, 30 + n))[n % 3 > 0], ("farm", "library")[n % 3 > 0])
        for n in range(240)
    ]
    views_df = extract_views(
        make_df(spark, "doc_id bigint, text string, source string", rows), ["source"]
    )
    sample_key = random_bits(SEED, "labelled sample", "id", "text", "metadata")
    ordered_rows = views_df.orderBy(F.col("id") >= 120, sample_key).collect()
    y_true = np.array([row.id % 3 > 0 for row in ordered_rows])
    is_labelled = np.arange(240) < 120
    smoothed_targets = np.where(y_true[is_labelled], 81 / 82, 1 / 42)
    views = {
        name: np.array(
            [
                [*row[name].numbers, *np.bincount(row[name].slots, minlength=128)]
                for row in ordered_rows
            ]
        )
        for name in ("text", "metadata")
    }

    def compute_calibrated_logits(name, labels, weights):
        features = views[name]
        penalty = {"text": 0.01, "metadata": 1.0}[name]
        oof_logits = np.zeros(120)
        for fold in range(4):
            train_mask = ~is_labelled | (np.arange(240) % 4 != fold)
            oof_logits[fold::4] = fit_reference_logistic(
                features, labels, weights * train_mask, penalty
            )(features[~train_mask])
        calibrate = fit_reference_logistic(
            oof_logits[:, None], smoothed_targets, 1.0, 0.1
        )
        return calibrate(
            fit_reference_logistic(features, labels, weights, penalty)(features)[
                :, None
            ]
        ), calibrate(oof_logits[:, None])

    student_logits = []
    for student, teacher in (("text", "metadata"), ("metadata", "text")):
        teacher_logits, _ = compute_calibrated_logits(teacher, y_true, is_labelled)
        is_confident = np.abs(teacher_logits) >= np.log(19)
        assert is_confident[~is_labelled].any()
        student_logits.append(
            compute_calibrated_logits(
                student,
                np.where(is_labelled, y_true, teacher_logits > 0),
                np.where(is_labelled, 1, is_confident / 2),
            )
        )
    logits, oof_logits = map(np.column_stack, zip(*student_logits))
    expected = 1 / (
        1
        + np.exp(
            -fit_reference_logistic(oof_logits, smoothed_targets, 1.0, 0.1)(logits)
        )
    )

    model = co_train(
        views_df,
        make_df(spark, LABELS_SCHEMA, [(n, min(n % 3, 1)) for n in range(120)]),
        CoTrainingSettings(rounds=1),
    )
    actual = views_df.select(
        "id", model.quality(F.col("text"), F.col("metadata")).alias("quality")
    )
    assert_rows(
        actual,
        [(row.id, quality) for row, quality in zip(ordered_rows, expected)],
        tolerance=2e-3,
    )


def test_text_view_learns_new_low_quality_pattern_from_metadata_pseudo_labels(spark):
    rows = [(doc_id, prose(doc_id, 90), "library") for doc_id in range(200)]
    rows += [
        (doc_id, (shouted if doc_id < 260 else stuttered)(doc_id), "farm")
        for doc_id in range(200, 400)
    ]
    views_df = extract_views(
        make_df(spark, "doc_id bigint, text string, source string", rows), ["source"]
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < 200)) for doc_id in range(140, 260)],
    )

    def score_repetitive_docs(rounds: int) -> tuple[float, dict]:
        model = co_train(views_df, labels, CoTrainingSettings(["source"], rounds))
        return (
            views_df.filter("id >= 260")
            .agg(F.avg(model.views["text"].logit(F.col("text"))))
            .first()[0],
            model.taught,
        )

    (baseline_logit, _), (co_trained_logit, pseudo_label_counts) = (
        score_repetitive_docs(0),
        score_repetitive_docs(2),
    )
    assert (
        co_trained_logit < -2
        and baseline_logit > 0
        and min(pseudo_label_counts.values()) > 100
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [(number, prose(number, 20 + 9 * number)) for number in range(40)] + [
        (n, shouted(n)) for n in range(40, 60)
    ]
    label_rows = [(number, int(number < 40)) for number in range(55)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (3, 1),
        (7777, 0),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows + make_edge_case_rows()))
    labels = make_df(spark, LABELS_SCHEMA, label_rows)
    settings = CoTrainingSettings(rounds=1)
    scores = collect_sorted_rows(
        score_quality(docs, labels, settings), "doc_id", "quality", "keep"
    )
    assert len(scores) == docs.count() and all(
        0 <= quality <= 1 for _, quality, _ in scores
    )
    assert [quality for doc_id, quality, _ in scores if doc_id in (900, 901, 902)] == [
        0,
        0,
        0,
    ]
    assert all(
        keep == (doc_id not in range(40, 60))
        for doc_id, _, keep in scores
        if doc_id in (*range(60), 908, None)
    )

    filtered_df = drop_low_quality(docs, labels, settings)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id"), [(doc_id,) for doc_id, _, keep in scores if keep]
    )


@pytest.mark.parametrize(
    ("votes", "quality"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, votes, quality):
    scored = score_quality(
        make_documents(spark, [(1, "one"), (2, "two")]),
        make_df(spark, LABELS_SCHEMA, votes),
    )
    assert_rows(scored.select("quality", "keep"), [(quality, quality >= 0.5)] * 2)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            score_quality(
                make_documents(spark, []), make_df(spark, LABELS_SCHEMA, [(1, 1)])
            )
        )
        == []
    )
