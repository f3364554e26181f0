"""Tests for the GRU language model: gradients, hidden state carry-over, exact counts and held-out likelihood."""

import math
import zlib
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm import queries
from reelrank.llm.gru import GruNetwork
from reelrank.llm.language_model import (
    GruSettings,
    encode,
    score_documents,
    strips_per_round,
    train,
)
from reelrank.llm.word_counts import TOKEN_TYPE, Lexicon, count_words
from tests.llm.corpus import (
    WORDS,
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_rows, collect_sorted_rows
from tests.support import settings as spark_settings

EOS_TOKEN_ID = 3


@pytest.fixture
def network():
    initial = GruNetwork.start(np.arange(12.0, 0, -1), EOS_TOKEN_ID, 5, 3, 0)
    rng = np.random.default_rng(0)
    return replace(
        initial,
        weights={
            name: rng.normal(0, 0.6, value.shape)
            for name, value in initial.weights.items()
        },
    )


def reference_log_likelihood(network: GruNetwork, tokens) -> float:
    """Compute a document's log-likelihood token by token using the explicit GRU equations."""
    weights = network.weights
    state = np.zeros(network.width)
    total = 0.0
    for input_id, target_id in zip([network.end, *tokens], tokens):
        input_proj = np.split(
            weights["input"] @ weights["embedding"][input_id] + weights["bias"][:, 0], 3
        )
        hidden_proj = np.split(weights["recurrent"] @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        ) + update * state
        class_id = np.searchsorted(network.classes, target_id, side="right") - 1
        start, end = network.classes[class_id : class_id + 2]
        for layer, target_index in (
            (weights["class"], class_id),
            (weights["word"][start:end], target_id - start),
        ):
            exp_logits = np.exp(layer @ np.append(state, 1))
            total += math.log(exp_logits[target_index] / exp_logits.sum())
    return total


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    window = *rng.integers(0, 12, (2, 7, 4)), rng.normal(size=(5, 4))
    _, gradients, _ = network.gradients(*window)
    for name, values in network.weights.items():
        direction = rng.normal(size=values.shape)
        perturbed_networks = (
            replace(
                network, weights=network.weights | {name: values + step * direction}
            )
            for step in (1e-6, -1e-6)
        )
        loss_plus, loss_minus = (
            perturbed.gradients(*window)[0] for perturbed in perturbed_networks
        )
        assert (loss_plus - loss_minus) / 2e-6 == pytest.approx(
            np.vdot(gradients[name], direction), rel=1e-5
        ), name


@pytest.mark.parametrize("at_once", [1, 13, 10_000])
def test_hidden_state_spans_whole_document_for_any_window_size(network, at_once):
    rng = np.random.default_rng(2)
    docs = [
        [*rng.choice([0, 1, 2, *range(4, 12)], size), EOS_TOKEN_ID]
        for size in (40, 0, 7, 200, 7, 1)
    ]
    actual = network.log_likelihoods(
        np.concatenate(docs).astype(TOKEN_TYPE), np.array(list(map(len, docs))), at_once
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, tokens) for tokens in docs]
    )


def test_token_mass_equals_sum_of_smoothed_word_counts(spark):
    texts = [prose(seed, 200) for seed in range(5)]
    counts = Counter(word for text in texts for word in tokenize_words(text))
    lexicon = Lexicon.of(
        count_words(make_documents(spark, enumerate(texts))),
        own_ids=20,
        shared_ids=7,
        max_listed=100,
    )
    masses = np.zeros(len(lexicon.masses))
    masses[lexicon.ending_ids], masses[lexicon.end] = 1, len(texts) + 1
    for count, tokens in zip(
        counts.values(),
        lexicon.encode(pa.array(map(bytes.decode, counts)))["tokens"].to_pylist(),
    ):
        masses[np.frombuffer(tokens, TOKEN_TYPE)[0]] += count + 1
    assert masses.tolist() == lexicon.masses.tolist() == sorted(masses, reverse=True)
    assert 20 <= len(lexicon.words) <= 100


def reference_counts(rows, is_held_out) -> list[tuple]:
    docs = [
        (doc_id, is_held_out(doc_id), [*tokenize_words(text), b""])
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()

    def score_unigrams(tokens) -> float:
        return sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )

    return [
        (
            *doc,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            score_unigrams(tokens),
        )
        for *doc, tokens in docs
    ]


def test_job_matches_reference_counts_and_beats_unigram_baseline(spark, data_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(str(data_dir / "sf0.01/documents.parquet")), "doc_id", "text"
    )
    actual = collect_sorted_rows(
        queries.document_likelihoods(spark, data_dir / "sf0.01")
    )
    assert_rows(
        [row[:-1] for row in actual],
        reference_counts(rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2),
    )
    gains = [
        score - base_score for _, held_out, *_, base_score, score in actual if held_out
    ]
    assert np.mean(np.array(gains) > 0) > 0.95


@pytest.mark.parametrize("listed_words", [0, 50])
def test_edge_case_counts_are_exact_with_small_vocabulary(spark, listed_words):
    rows = make_edge_case_rows(long_words=12_000)
    settings = GruSettings(listed_words=listed_words, strip_tokens=2000)
    actual = collect_sorted_rows(
        score_documents(
            with_conflicting_columns(make_documents(spark, rows)),
            F.col("doc_id") == 904,
            settings,
        )
    )
    assert_rows(
        [row[:-1] for row in actual],
        reference_counts(rows, lambda doc_id: doc_id in (904, None)),
    )
    assert all(-math.inf < row[-1] < 0 for row in actual)


def test_scores_match_reference_for_any_partitioning(spark):
    rows = [(number, prose(number, 5 * number)) for number in range(90)]
    settings = GruSettings(
        own_ids=40, shared_ids=9, listed_words=100, strip_tokens=5000
    )
    docs = make_documents(spark, rows, partitions=1).selectExpr("doc_id AS id", "text")
    lexicon = Lexicon.of(
        count_words(docs), settings.own_ids, settings.shared_ids, settings.listed_words
    )
    network = train(encode(docs, lexicon), lexicon, settings)

    counts = Counter(
        token for _, text in rows for token in [*tokenize_words(text), b""]
    )
    expected = []
    for doc_id, text in rows[::6]:
        ids = np.frombuffer(
            lexicon.encode(pa.array([text]))["tokens"][0].as_py(), TOKEN_TYPE
        ).tolist()
        word_probs = [
            (counts[token] + 1) / lexicon.masses[token_id]
            for token, token_id in zip([*tokenize_words(text), b""], ids)
        ]
        expected.append(
            (
                doc_id,
                reference_log_likelihood(network, ids) / math.log(10)
                + sum(map(math.log10, word_probs)),
            )
        )
    for partitions, batch_rows in ((8, 10_000), (64, 3)):
        with spark_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
        ):
            scored = score_documents(
                make_documents(spark, rows[::-1], partitions), F.lit(False), settings
            )
            assert_rows(
                collect_sorted_rows(scored, "doc_id", "score")[::6],
                expected,
                tolerance=1e-6,
            )


def test_rounds_and_replicas_scale_with_token_count():
    schedules = [strips_per_round(10**power, GruSettings()) for power in (6, 9, 12)]
    assert [(len(schedule), schedule.max()) for schedule in schedules] == [
        (7, 1),
        (63, 90),
        (625, 9141),
    ]


def test_model_learns_word_order(spark):
    rng = Random(3)

    def generate_random_walk() -> list[str]:
        positions = np.cumsum(rng.choices([1, 2], k=80)) + rng.randrange(30)
        return [WORDS[100 + position % 30] for position in positions]

    ordered_words = generate_random_walk()
    rows = [(0, " ".join(ordered_words)), (1, " ".join(rng.sample(ordered_words, 80)))]
    rows += [(doc_id, " ".join(generate_random_walk())) for doc_id in range(2, 400)]
    result = score_documents(
        make_documents(spark, rows, partitions=2), F.col("doc_id") < 2
    )
    (_, base_score, ordered_score), (_, shuffled_base_score, shuffled_score) = (
        collect_sorted_rows(result.filter("held_out"), "doc_id", "base_score", "score")
    )
    assert (
        base_score == pytest.approx(shuffled_base_score)
        and shuffled_score < base_score < 2 * ordered_score
    )


def test_handles_empty_training_set_and_empty_input(spark):
    rows = [(1, "a b"), (2, None)]
    actual = collect_sorted_rows(
        score_documents(make_documents(spark, rows), F.lit(True))
    )
    assert_rows([row[:-1] for row in actual], reference_counts(rows, lambda _: True))
    assert (
        collect_sorted_rows(score_documents(make_documents(spark, []), F.lit(False)))
        == []
    )
