"""A document quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic regression model uses text features and another uses page metadata. In each round, both
score all unlabelled documents, and each trains on the other's high-confidence pseudo-labels. Their
calibrated logits are then blended with weights fitted on the ground-truth labels.

Labelled low-quality documents mostly contain real words but are poorly structured. To make the text
model sensitive to vocabulary too, garbled copies of some good documents serve as synthetic negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import double_array_from_sql
from reelrank.functions.batches import parent_indices, to_matrix
from reelrank.functions.draws import SEED, random_bits
from reelrank.llm.fitting import (
    fit_platt_scaling,
    fit_logistic,
    sample_labelled_texts,
    sample_bottom_k,
    majority_labels,
)
from reelrank.llm.quality_views import (
    CATEGORY_SLOTS,
    NgramTables,
    metadata_view,
    text_view,
)
from reelrank.llm.texts import (
    column,
    select_id_and_text,
    cache_per_worker,
    null_to_empty,
)
from reelrank.operators.skew import salted_join
from reelrank.runtime import materialize, materialize_narrow

VIEWS = ("text", "metadata")

_FOLDS = 4
# L2 penalties. Text ratios are small and need large weights; the many categorical features tend to overfit.
_PENALTIES = {"text": 0.01, "metadata": 1.0}


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters. Each model is fitted on at most ``max_labelled + rounds * per_round`` rows.

    ``confidence`` is the minimum calibrated probability for one view to pseudo-label a document for
    the other. Up to ``per_round`` such documents are sampled, stratified by the label distribution.
    N-grams are counted in at most ``max_counted`` labelled texts, and up to ``max_garbled`` of those
    are garbled to create additional negative examples for the text model.
    """

    categories: Sequence[str] = ("source", "lang")
    rounds: int = 3
    confidence: float = 0.95
    per_round: int = 1000
    max_labelled: int = 20_000
    max_counted: int = 8000
    max_garbled: int = 500
    pseudo_label_weight: float = 0.5
    seed: int = SEED


def _build_design_matrix(view: pa.ChunkedArray) -> np.ndarray:
    numeric_features, slots = view.combine_chunks().flatten()
    category_features = np.zeros(
        (len(view), CATEGORY_SLOTS if len(slots.flatten()) else 0)
    )
    np.add.at(
        category_features,
        (parent_indices(slots.value_lengths().to_numpy()), slots.flatten().to_numpy()),
        1,
    )
    return np.hstack([to_matrix(numeric_features), category_features])


@dataclass(frozen=True)
class ViewModel:
    """Calibrated coefficients for a view's numeric features and category slots, followed by the intercept."""

    coefficients: np.ndarray

    def logit(self, view: Column) -> Column:
        weights = double_array_from_sql(
            f"{value!r}D" for value in self.coefficients.tolist()
        )

        def compute_logit(features: Column) -> Column:
            numeric_terms = F.transform(
                features["numbers"], lambda value, i: value * weights[i]
            )
            category_terms = F.transform(
                features["slots"],
                lambda slot: weights[F.size(features["numbers"]) + slot],
            )
            return F.aggregate(
                F.concat(numeric_terms, category_terms),
                F.element_at(weights, -1),
                lambda acc, x: acc + x,
            )

        return (
            F.transform(F.array(view), compute_logit)[0]
            if len(self.coefficients) > 1
            else weights[0]
        )


def _fit_view(
    name: str, labelled: pa.Table, pseudo_labels: pa.Table, pseudo_weight: float
) -> tuple[ViewModel, np.ndarray]:
    """Fit and calibrate one view. Return the model and the labelled rows' calibrated out-of-fold logits."""
    train_data = pa.concat_tables(
        [labelled.select([name, "label"]), pseudo_labels.select([name, "label"])],
        promote_options="default",
    )
    features = _build_design_matrix(train_data[name])
    labels = train_data["label"].to_numpy()
    weights = np.r_[np.ones(len(labelled)), np.full(len(pseudo_labels), pseudo_weight)]
    folds = np.r_[np.arange(len(labelled)) % _FOLDS, np.full(len(pseudo_labels), -1)]

    coefs = fit_logistic(features, labels, weights, _PENALTIES[name])
    oof_logits = np.zeros(len(labelled))
    for fold in range(_FOLDS):
        is_train = folds != fold
        fold_coefs = fit_logistic(
            features[is_train],
            labels[is_train],
            weights[is_train],
            _PENALTIES[name],
            coefs,
        )
        oof_logits[fold::_FOLDS] = (
            features[~is_train] @ fold_coefs[:-1] + fold_coefs[-1]
        )
    scale, shift = fit_platt_scaling(oof_logits[:, None], labels[: len(labelled)])
    return (
        ViewModel(np.r_[scale * coefs[:-1], scale * coefs[-1] + shift]),
        scale * oof_logits + shift,
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


@dataclass(frozen=True)
class QualityModel:
    """Both view models, their ``blend`` weights and intercept, and pseudo-label counts by teacher (``taught``)."""

    views: dict[str, ViewModel]
    blend: Sequence[float]
    taught: dict[str, int]

    def quality(self, text: Column, metadata: Column) -> Column:
        """Return the probability that a document is high quality, given its text and metadata views."""
        text_logit = self.views["text"].logit(text)
        metadata_logit = self.views["metadata"].logit(metadata)
        return _sigmoid(
            self.blend[0] * text_logit + self.blend[1] * metadata_logit + self.blend[2]
        )


def _has_words(text_col: str) -> Column:
    return null_to_empty(text_col).rlike(r"\S")


class NgramModel(NamedTuple):
    """A worker-side accessor for the n-gram ``tables``, and the text views of the ``garbled`` examples."""

    tables: Callable[[], NgramTables]
    garbled: pa.Table


def fit_ngram_model(
    texts: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> NgramModel:
    """Count n-grams in a sample of labelled ``id, text`` rows and featurise garbled copies of positive examples."""
    sample = materialize(
        sample_labelled_texts(texts, labels, settings.max_counted, settings.seed)
    )
    tables = NgramTables.count(sample)
    get_tables = cache_per_worker(texts.sparkSession, lambda: tables)
    positives = sample.filter(F.col("label") & F.col("text").rlike("[a-z]{3}"))
    sampled_ids = (
        positives.orderBy(random_bits(settings.seed, "garbled", "id"))
        .select("id")
        .limit(settings.max_garbled)
    )
    negatives = positives.join(F.broadcast(sampled_ids), "id").select(
        "id", text_view("text", get_tables, garble=True).alias("text")
    )
    return NgramModel(
        get_tables,
        negatives.withColumn("label", F.lit(False))
        .toArrow()
        .sort_by("id")
        .drop_columns("id"),
    )


def extract_views(
    docs: DataFrame,
    category_cols: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    ngram_model: NgramModel | None = None,
) -> DataFrame:
    """Materialize ``id, has_words`` and the ``text`` and ``metadata`` views in a single pass over the documents."""
    text = text_view(text_col, ngram_model and ngram_model.tables)
    metadata = metadata_view(text_col, category_cols)
    views = text.alias("text"), metadata.alias("metadata")
    return materialize(
        docs.select(
            column(id_col).alias("id"), _has_words(text_col).alias("has_words"), *views
        )
    )


def _sample_pseudo_labels(
    unlabelled_df: DataFrame,
    models: dict[str, ViewModel],
    positive_rate: float,
    settings: CoTrainingSettings,
    round_idx: int,
) -> pa.Table:
    """Score all unlabelled rows and sample each view's confident predictions, with their ``teacher`` and ``label``."""
    logit_threshold = math.log(settings.confidence / (1 - settings.confidence))
    scores = (
        F.struct(
            F.lit(name).alias("teacher"), models[name].logit(F.col(name)).alias("logit")
        )
        for name in VIEWS
    )
    confident_df = unlabelled_df.select(
        "id", *VIEWS, F.inline(F.array(*scores))
    ).filter(F.abs("logit") >= logit_threshold)
    confident_df = confident_df.withColumn("label", F.col("logit") > 0).drop("logit")

    quotas = {
        True: round(settings.per_round * positive_rate),
        False: round(settings.per_round * (1 - positive_rate)),
    }
    sample_key = random_bits(settings.seed, f"pseudo-labels {round_idx}", "id", *VIEWS)
    samples = [confident_df.withColumn("draw", sample_key).limit(0)]
    for teacher, label, num_candidates in (
        confident_df.groupBy("teacher", "label").count().collect()
    ):
        candidates_df = confident_df.filter(
            (F.col("teacher") == teacher) & (F.col("label") == label)
        )
        samples.append(
            sample_bottom_k(candidates_df, quotas[label], num_candidates, sample_key)
        )
    pseudo_labels = reduce(DataFrame.union, samples).withColumn(
        "key", F.xxhash64("teacher", "id", *VIEWS)
    )
    return pseudo_labels.toArrow().sort_by("key")


def co_train(
    views_df: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
    ngram_model: NgramModel | None = None,
) -> QualityModel:
    """Co-train on the output of ``extract_views`` and ``labels``, which has two columns: id and label (1 good, 0 bad).

    Null labels and labels with no matching document are ignored. Multiple labels for an id are resolved
    by majority vote; a tie leaves it unlabelled. If either class is missing, the model predicts the
    smoothed positive rate for every document, which is 0.5 when there are no labels.
    """
    joined_df = materialize_narrow(
        salted_join(views_df.filter("has_words"), majority_labels(labels), "id", "left")
    )
    unlabelled_df = joined_df.filter(F.isnull("label"))
    labelled_df = joined_df.filter(F.isnotnull("label"))
    sample_key = random_bits(settings.seed, "labelled sample", "id", *VIEWS)
    labelled = (
        sample_bottom_k(
            labelled_df, settings.max_labelled, labelled_df.count(), sample_key
        )
        .toArrow()
        .sort_by("draw")
    )

    y_true = labelled["label"].to_numpy()
    if y_true.all() or not y_true.any():
        prior = ViewModel(
            np.log([(y_true.sum() + 1) / (len(y_true) - y_true.sum() + 1)])
        )
        return QualityModel(
            dict.fromkeys(VIEWS, prior), (0.5, 0.5, 0.0), dict.fromkeys(VIEWS, 0)
        )

    pseudo_labels = labelled.slice(0, 0).append_column(
        "teacher", pa.array([], pa.string())
    )
    pseudo_labels = pseudo_labels.append_column("key", pa.array([], pa.int64())).select(
        ["key", "teacher", "label", *VIEWS]
    )
    for round_idx in range(settings.rounds + 1):
        extra_rows = {
            name: pseudo_labels.filter(pc.field("teacher") != name).select(
                [name, "label"]
            )
            for name in VIEWS
        }
        if ngram_model:
            extra_rows["text"] = pa.concat_tables(
                [extra_rows["text"], ngram_model.garbled], promote_options="default"
            )
        fits = {
            name: _fit_view(
                name, labelled, extra_rows[name], settings.pseudo_label_weight
            )
            for name in VIEWS
        }
        models = {name: model for name, (model, _) in fits.items()}
        if round_idx < settings.rounds:
            sampled = _sample_pseudo_labels(
                unlabelled_df, models, y_true.mean(), settings, round_idx
            ).select(pseudo_labels.column_names)
            new_labels = sampled.filter(
                pc.invert(
                    pc.is_in(sampled["key"], pseudo_labels["key"].combine_chunks())
                )
            )
            pseudo_labels = pa.concat_tables(
                [pseudo_labels, new_labels], promote_options="default"
            )

    blend = fit_platt_scaling(
        np.stack([oof_logits for _, oof_logits in fits.values()], axis=1), y_true
    )
    return QualityModel(
        models,
        blend.tolist(),
        {name: pseudo_labels["teacher"].to_pylist().count(name) for name in VIEWS},
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Co-train on all documents and score them: ``<id_col>, text_quality, metadata_quality, quality, keep``.

    Scores are probabilities that a document is high quality, and ``keep`` is ``quality >= threshold``.
    See ``co_train`` for the label format. Null, empty and blank texts get a ``quality`` of 0, and long
    texts are not truncated. Null is treated as its own category. Duplicate rows and null ids are
    scored normally. Other columns are ignored, and empty input returns no rows.
    """
    ngram_model = fit_ngram_model(
        select_id_and_text(docs, id_col, text_col), labels, settings
    )
    views_df = extract_views(docs, settings.categories, id_col, text_col, ngram_model)
    model = co_train(views_df, labels, settings, ngram_model)
    quality = F.when(F.col("has_words"), model.quality(*map(F.col, VIEWS))).otherwise(
        0.0
    )
    view_scores = (
        _sigmoid(model.views[name].logit(F.col(name))).alias(f"{name}_quality")
        for name in VIEWS
    )
    scored_df = views_df.select(
        F.col("id").alias(id_col), *view_scores, quality.alias("quality")
    )
    return scored_df.withColumn("keep", F.col("quality") >= threshold)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows ``score_quality`` keeps, with all columns. Features are recomputed to avoid shuffling text."""
    ngram_model = fit_ngram_model(
        select_id_and_text(docs, id_col, text_col), labels, settings
    )
    model = co_train(
        extract_views(docs, settings.categories, id_col, text_col, ngram_model),
        labels,
        settings,
        ngram_model,
    )
    quality = model.quality(
        text_view(text_col, ngram_model.tables),
        metadata_view(text_col, settings.categories),
    )
    return docs.filter(
        F.when(_has_words(text_col), quality).otherwise(0.0) >= threshold
    )
