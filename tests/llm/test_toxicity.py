import random

import numpy as np
import pytest

from spendlake.llm.pu_learning import SparseRows, fit_non_negative_risk
from spendlake.llm.toxicity import ToxicityLearner
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, make_random_words

# Synthetic placeholders for toxic terms.
INSULTS = [f"grr{i}" for i in range(12)]


def text(rng: random.Random, is_toxic: bool) -> str:
    words = make_random_words(rng, rng.randrange(30, 200), 400) + rng.choices(
        INSULTS, k=4 * is_toxic
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus in which 20% of the texts are toxic.

    Half of the toxic texts are labelled positive, and one is duplicated many times.
    """
    rng = random.Random(10)
    rows = [(doc_id, text(rng, doc_id % 5 == 0)) for doc_id in range(1500)]
    rows += [(doc_id, rows[0][1]) for doc_id in range(2000, 2400, 10)]
    rows += [(None, "x"), (-10, None), rows[1]]
    corpus_df = samples.with_clashing_columns(create_documents_df(spark, rows))
    positives_df = create_documents_df(
        spark, [(doc_id, None) for doc_id in [*range(-20, 3000, 10), 0, None]]
    )
    return ToxicityLearner(max_positives=120, max_unlabelled=1200).fit(
        corpus_df, positives_df, 0.2
    )


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(11)
    held_out_df = create_documents_df(
        spark, [(doc_id, text(rng, doc_id < 100)) for doc_id in range(600)]
    )
    retained_ids = {row.doc_id for row in model.remove_toxic(held_out_df).collect()}
    assert (
        len(retained_ids & set(range(100))) <= 3
        and len(retained_ids - set(range(100))) >= 495
    )


def test_keeps_edge_case_texts_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_toxic_text = " ".join(["calm"] * 100_000 + INSULTS * 500)
    rows = [(None, edge_case) for edge_case in EDGE_CASE_TEXTS] + [(1, long_toxic_text)]
    retained_rows = model.remove_toxic(
        samples.with_clashing_columns(create_documents_df(spark, rows))
    ).collect()
    assert [row.doc_id for row in retained_rows] == [None] * len(EDGE_CASE_TEXTS)
    assert all(map(samples.kept_clashing_columns, retained_rows))


def test_score_equals_prior_when_training_data_is_empty(spark):
    empty_df = create_documents_df(spark, [])
    score_col = ToxicityLearner().fit(empty_df, empty_df, 0.25).score()
    assert create_documents_df(spark, [(1, "any")]).select(score_col).first()[
        0
    ] == pytest.approx(0.25)
    assert empty_df.select(score_col).collect() == []


def test_negative_class_risk_is_approximately_non_negative_when_model_can_overfit():
    indices = np.arange(200)
    is_positive = np.arange(200) < 50
    one_hot_features = SparseRows(indices, indices, np.ones(200), (200, 200))
    weights, bias = fit_non_negative_risk(
        one_hot_features, is_positive, ~is_positive, 0.3, 0 * indices
    )
    losses = np.logaddexp(0, weights + bias)
    assert losses[~is_positive].mean() - 0.3 * losses[is_positive].mean() > -0.1
