"""Tests that models produce identical results after a save/load round trip."""

import numpy as np
import pytest

from reelrank.llm.chain_crf import NUM_FEATURE_SLOTS, CrfTagger
from reelrank.llm.toxicity import ToxicityModel, score_toxicity
from reelrank.llm.whitening import Whitener, fit_whitener
from tests.support import make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize("count", [0, 40])
def test_loaded_whitener_matches_fitted_whitener_on_new_vectors(spark, tmp_path, count):
    vectors = list(enumerate(np.random.default_rng(0).normal(1e9, 1, (50, 4)).tolist()))
    fitted = fit_whitener(make_df(spark, VECTORS_SCHEMA, vectors[:count]))
    held_out_df = make_df(spark, VECTORS_SCHEMA, vectors[count:])
    fitted.save(spark, tmp_path)
    loaded = Whitener.load(spark, tmp_path)
    before, after = (
        collect_sorted_rows(held_out_df.select("vec_id", whitener.whiten("embedding")))
        for whitener in (fitted, loaded)
    )
    assert (
        after == before
        and loaded.n == count
        and loaded.explained.tolist() == fitted.explained.tolist()
    )


def test_load_returns_latest_toxicity_model_and_rejects_wrong_model_type(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    old_model, new_model = (
        ToxicityModel(
            CrfTagger(rng.normal(size=NUM_FEATURE_SLOTS + 2)), rng.normal(size=4)
        )
        for _ in range(2)
    )
    for model in (old_model, new_model):
        model.save(spark, tmp_path)
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        enumerate(["a few plain words", "and some more", None]),
    )
    loaded_scores = collect_sorted_rows(
        score_toxicity(docs, ToxicityModel.load(spark, tmp_path))
    )
    assert (
        loaded_scores
        == collect_sorted_rows(score_toxicity(docs, new_model))
        != collect_sorted_rows(score_toxicity(docs, old_model))
    )
    with pytest.raises(ValueError, match="holds a toxicity model, not a whitener"):
        Whitener.load(spark, tmp_path)
