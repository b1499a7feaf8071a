"""Tests for the ML models, evaluated on held-out data."""

import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from spendlake.operators.silver import to_silver
from spendlake.operators.star import to_fact
from spendlake.queries import estimates
from spendlake.queries.inputs import load_fact
from spendlake.reports import learning
from tests.compare import to_multiset, fetch, values
from tests.exports import make_df, make_raw_row


@pytest.fixture(scope="module", params=["large", "typical", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def normalize_text(text):
    decomposed = unicodedata.normalize("NFD", (text or "").lower())
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char)[0] != "M"
    )
    return re.sub(" +", " ", unaccented).strip(" ")


def test_forecast_does_not_leak_target_year_data(spark, awkward):
    fact_df = load_fact(spark, awkward)
    with_year, without_year = (
        to_multiset(learning.forecast_monthly_payments(df, 2025).drop("actual"))
        for df in (fact_df, fact_df.filter("ano < 2025").repartition(5))
    )
    assert with_year == without_year


@pytest.mark.parametrize("n_profiles", [1, 2, 3])
def test_assigns_one_cluster_per_profile_when_fewer_profiles_than_clusters(
    spark, n_profiles
):
    rows = [
        make_raw_row(
            f"2025/{unit % n_profiles + 1}", str(unit), codigo_unidade_gestora=str(unit)
        )
        for unit in range(1, 7)
    ]
    clusters_df = learning.cluster_units_by_seasonality(
        to_fact(to_silver(make_df(spark, rows)))
    )
    expected = {(cluster, 0.0): 6 // n_profiles for cluster in range(n_profiles)}
    assert to_multiset(clusters_df.select("cluster", "distance")) == expected


def test_area_predictions_beat_majority_class_baseline_on_held_out_names(
    spark, data_dir
):
    area_counts = defaultdict(Counter)
    counts_sql = "SELECT nm_acao, cd_funcao, count(*) FROM silver GROUP BY ALL"
    for name, area, n in fetch(data_dir, counts_sql):
        area_counts[normalize_text(name)].update({area: n} if (area or 0) > 0 else {})
    area_counts.pop("", None)
    labels = {
        name: max(sorted(counts), key=counts.get, default=None)
        for name, counts in area_counts.items()
    }

    result = estimates.function_from_action_name(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (
            name,
            label,
            "unlabelled" if label is None else "train" if len(name) % 5 else "test",
        )
        for name, label in labels.items()
    )
    train_counts = Counter(row.label for row in result if row.role == "train")
    assert {row.predicted for row in result} <= set(train_counts)
    if train_counts.total() >= 200:
        held_out = [row for row in result if row.role == "test"]
        baseline_errors = sum(
            row.label != train_counts.most_common(1)[0][0] for row in held_out
        )
        assert (
            sum(row.label != row.predicted for row in held_out)
            <= 0.75 * baseline_errors
        )


def test_predictions_are_null_without_training_data(spark):
    raw_df = make_df(
        spark,
        [
            make_raw_row(nome_acao="cinco"),
            make_raw_row(nome_acao="x", codigo_funcao="-1"),
        ],
    )
    assert values(
        learning.predict_areas_from_action_names(to_silver(raw_df)), "predicted"
    ) == [None, None]
