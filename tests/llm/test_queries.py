from pathlib import Path

import duckdb
import pytest

from spendlake.llm import queries, recipe, sql_checks

REFERENCE_SQL = {
    queries.near_duplicate_groups: sql_checks.NEAR_DUPLICATE_GROUPS_SQL,
    queries.benchmark_contamination: sql_checks.BENCHMARK_CONTAMINATION_SQL,
    queries.nearest_vectors: sql_checks.NEAREST_VECTORS_SQL,
    queries.repeated_passages: sql_checks.REPEATED_PASSAGES_SQL,
    queries.texts_without_repeated_lines: sql_checks.TEXTS_WITHOUT_REPEATED_LINES_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, typical, query):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(str(Path(typical, f"{table}.parquet"))).create_view(
            table
        )
    expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    actual = query(spark, typical).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert sorted(actual.to_pylist(), key=repr) == sorted(
        expected.to_pylist(), key=repr
    )


def test_detects_toxicity_in_held_out_documents(spark, large):
    scores_df = queries.toxicity_scores(spark, large).join(
        recipe.table(spark, large, "labels"), "doc_id"
    )
    positive_rates = dict(
        scores_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_pseudonymization_replaces_all_email_addresses(spark, typical):
    rows = queries.pseudonymized_texts(spark, typical).collect()
    assert sum(row.n_replaced for row in rows) > 50
    assert not any("example.com" in row.text.lower() for row in rows)
