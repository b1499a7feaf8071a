import random

import pyarrow as pa

from spendlake.llm import substrings
from spendlake.llm.parcels import Parcels
from spendlake.llm.substrings import remove_repeated_passages
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_random_words,
    split,
)


def expected_retained_words(
    texts: dict[int, str | None], width: int
) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split(text)
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        removed_indices = {
            i + j
            for i, window in enumerate(windows)
            if window in seen
            for j in range(width)
        }
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        seen.update(windows)
    return retained_words


def test_matches_brute_force_on_highly_duplicated_corpus(spark):
    rng = random.Random(1)
    passage = " ".join(make_random_words(rng, 60))
    texts = [
        " ".join(make_random_words(rng, rng.randrange(40), n_distinct=3))
        for _ in range(80)
    ]
    texts += [
        f"{' '.join(make_random_words(rng, 9))}\t{passage}\n{passage}"
        for _ in range(40)
    ]
    texts += [
        " ".join(make_random_words(rng, 200_000)) + f" {passage}",
        passage.upper(),
        *EDGE_CASE_TEXTS,
    ]
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))

    rows = remove_repeated_passages(
        create_documents_df(spark, texts.items()), width=4
    ).collect()
    assert {row.doc_id: split(row.text) for row in rows} == expected_retained_words(
        texts, 4
    )
    for row in rows:
        assert (
            row.n_words
            == len(split(texts[row.doc_id]))
            == len(split(row.text)) + row.n_removed
        )
        assert row.n_removed or row.text == texts[row.doc_id]
        assert all(
            a.end < b.start for a, b in zip(row.removed_spans, row.removed_spans[1:])
        )


def test_handles_null_or_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b c a b c"),
        (2, "x\ta b c\n\ny z"),
        (2, "x\ta b c\n\ny z"),
        (2, "k"),
        (None, "y z"),
    ]
    corpus_df = samples.with_clashing_columns(
        create_documents_df(spark, rows)
    ).selectExpr("*", "'' n_words")
    actual = sorted(remove_repeated_passages(corpus_df, width=2).collect())
    assert [(row.text, row.n_words, row.removed_spans) for row in actual] == [
        ("a b c a b c", 6, []),
        ("x\ty z", 6, [(1, 4)]),
    ]
    assert all(map(samples.kept_clashing_columns, actual))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_passage_shared_by_all_documents_does_not_skew_buckets():
    batch = pa.record_batch({"doc_id": range(2000), "text": ["again " * 30] * 2000})
    (bucketed_batch,) = substrings._hash_windows(
        Parcels(substrings._FIELDS, 10), 13, [batch]
    )
    bucket_sizes = bucketed_batch["n"].to_pylist()
    assert len(bucket_sizes) == 10 and max(bucket_sizes) < 2 * min(bucket_sizes)
