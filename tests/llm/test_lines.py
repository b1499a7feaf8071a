import random

from spendlake.llm.lines import remove_repeated_lines, deduplicate_corpus_lines
from spendlake.session import session_settings
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df


def expected_line_dedup(
    texts: dict[int, str | None],
) -> dict[int, tuple[str | None, int]]:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\r"))
        ]
        for (first, a), (_, b), (last, c) in zip(
            non_blank, non_blank[1:], non_blank[2:]
        ):
            if (a, b, c) in seen:
                removed_indices.update(range(first, last + 1))
            seen.add((a, b, c))
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result[doc_id] = (text and deduped_text, len(removed_indices))
    return result


def test_matches_brute_force_with_skewed_window_and_broadcast_disabled(spark):
    rng = random.Random(2)
    lines = ["a", "b", "ab", " a\r", "c", "d", "e", "", "\t", "A"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(100)]
    texts += [f"own {i}\nhome\nabout\ncontact\nend {i}" for i in range(60)]
    texts += ["\n".join(f"line {i % 30_000}" for i in range(50_000)), *EDGE_CASE_TEXTS]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = remove_repeated_lines(create_documents_df(spark, texts.items()))
        rows = result_df.collect()
    assert {
        row.doc_id: (row.text, row.n_lines_removed) for row in rows
    } == expected_line_dedup(texts)
    assert "Python" not in samples.get_executed_plan(result_df)


def test_drops_only_documents_emptied_by_deduplication(spark):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "a\nb\nc\n"),
        (3, "z\na\n\nb\nc"),
        (4, ""),
        (5, None),
    ]
    corpus_df = samples.with_clashing_columns(
        create_documents_df(spark, [*rows, (None, "z\na\nb")])
    )
    result_df = deduplicate_corpus_lines(corpus_df)
    actual = sorted(result_df.collect())
    assert [row[:2] for row in actual] == [(1, "a\nb\nc"), (3, "z"), (4, ""), (5, None)]
    assert result_df.columns == corpus_df.columns and all(
        map(samples.kept_clashing_columns, actual)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
