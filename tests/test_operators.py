import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, pairwise
from math import ceil

import pytest
from pyspark.sql import functions as F

from spendlake.operators import joins
from spendlake.operators.classifier import PhraseClassifier
from spendlake.operators.components import connected_components
from spendlake.operators.silver import HeaderError, split_by_validity, to_silver
from spendlake.queries.inputs import load_staging
from spendlake.session import session_settings
from tests.compare import to_multiset, values

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_to_silver_renames_and_casts_arbitrary_columns(spark):
    headers = ["Mês/Ano", "Código Município", "Valor Glosado (R$)", "Obs. `livre`"]
    silver_df = to_silver(
        spark.createDataFrame([("2024/5", "007", "1.000,5", " x ")], headers)
    )
    assert silver_df.columns == [
        "mesano",
        "cd_municipio",
        "vl_glosado_r",
        "obs_livre",
        "ano",
        "mes",
    ]
    assert silver_df.first() == ("2024/5", 7, Decimal("1000.50"), " x ", 2024, 5)


def test_to_silver_casts_numeric_input_without_adding_period_columns(spark):
    raw_df = spark.createDataFrame(
        [(1500.5, 12.7), (1e30, 1e30)], ["Valor Empenhado", "Código X"]
    )
    assert to_multiset(to_silver(raw_df)) == {
        (Decimal("1500.50"), 12): 1,
        (None, None): 1,
    }


def test_to_silver_keeps_text_codes_as_strings(spark):
    raw_df = spark.createDataFrame(
        [(" 20rp", "20RP")], ["Código Ação", "Código Função"]
    )
    assert to_silver(raw_df, text_codes=["cd_acao"]).first() == ("20RP", None)


def test_header_collision_error_names_both_headers(spark):
    with pytest.raises(HeaderError, match="'Código A' and 'cd a' both become cd_a"):
        to_silver(spark.createDataFrame([("1", "2")], ["Código A", "cd a"]))


def test_split_by_validity_preserves_all_input_rows(spark, awkward):
    raw_df = load_staging(spark, awkward)
    valid_df, rejected_df = split_by_validity(raw_df)
    assert to_multiset(valid_df) + to_multiset(
        to_silver(rejected_df.select(raw_df.columns))
    ) == to_multiset(to_silver(raw_df))


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame(
        [(None, 1, "a"), (1, None, "b")], "x int, y int, l string"
    )
    right_df = spark.createDataFrame(
        [(None, 1, "c"), (None, None, "d")], "x int, y int, r string"
    )
    expected = {(None, 1, "a", "c"), (1, None, "b", None), (None, None, None, "d")}
    assert to_multiset(
        joins.join_null_safe(left_df, right_df, ["x", "y"], "full")
    ) == Counter(expected)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (a third of keys 0, some null) and a lookup with half the keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id END AS key"
    skewed_df = spark.range(30_000, numPartitions=40).selectExpr(key_expr, "id")
    return skewed_df, spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS found")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how):
    skewed_df, lookup_df = skewed
    with session_settings(spark, NO_BROADCAST_CONF):
        salted_df = joins.join_lookup(skewed_df, lookup_df, ["key"], how)
        assert to_multiset(salted_df) == to_multiset(
            skewed_df.join(lookup_df, "key", how)
        )


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(spark, skewed):
    with session_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.autoBroadcastJoinThreshold": "100k"}
    ):
        joined_df = joins.join_lookup(*skewed, ["key"]).select(
            "key", F.spark_partition_id()
        )
        hot_key_counts = [
            n_rows for (key, _), n_rows in to_multiset(joined_df).items() if key == 0
        ]
    assert 1 < len(hot_key_counts) <= 8
    assert max(hot_key_counts) < sum(hot_key_counts) / 3


@pytest.mark.parametrize("n_keys", [0, 3, joins.MAX_PUSHDOWN_KEYS + 1])
def test_filter_by_batch_keys_keeps_only_matching_keys(spark, n_keys):
    filtered_df = joins.filter_by_batch_keys(
        spark.range(5_000), spark.range(0, 2 * n_keys, 2), "id"
    )
    assert values(filtered_df, "id") == list(range(0, 2 * n_keys, 2))


def test_connected_components_handles_chain_star_and_cycle_graphs(spark):
    nodes = random.Random(3).sample(range(10_000), 600)
    chain = nodes[:100]
    star = nodes[100:590]
    cycle = nodes[590:599]
    isolated = nodes[599]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle * 2),
    ]
    expected = {
        node: min(component)
        for component in (chain, star, cycle)
        for node in component
        if node > min(component)
    }
    components_df = connected_components(
        spark.createDataFrame([*edges, (isolated, isolated)], "a int, b int")
    )
    assert to_multiset(components_df) == Counter(expected.items())


def test_classifier_uses_discriminative_phrases_and_falls_back_to_majority_class(spark):
    training_data = [
        ("obras de pontes", "roads", 3),
        ("obras de escolas", "schools", 2),
    ]
    training_data = spark.createDataFrame(training_data, ["text", "label", "weight"])
    classifier = PhraseClassifier.train(training_data)
    expected = {
        "novas obras de escolas": "schools",
        "nada conhecido": "roads",
        "": "roads",
    }
    expected["palavra " * 2_000 + "escolas"] = "schools"
    texts_df = spark.createDataFrame(list(zip(expected)), ["text"])
    assert dict(classifier.predict(texts_df).collect()) == expected
