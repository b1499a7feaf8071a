import random
import re

import pyarrow as pa
import pytest

from spendlake.llm import decontamination
from spendlake.llm.decontamination import Decontaminator
from spendlake.llm.words import ALPHANUMERIC_WORDS, RollingHash, TokenizedTexts
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower,
    make_random_words,
)


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def expected_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        n = min(ngram_size, len(item_words))
        ngrams = {item_words[i : i + n] for i in range(len(item_words) - n + 1)}
        for start in (i for i in range(len(words)) if words[i : i + n] in ngrams):
            matched_positions.update(range(start, start + n))
            matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        20 * len(matched_positions) >= len(words) > 0,
    )


def benchmark(spark, items):
    return create_documents_df(spark, items, n_parts=1).withColumnRenamed(
        "doc_id", "item_id"
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_report_matches_brute_force_regardless_of_shard_count(spark, shard_bytes):
    rng = random.Random(7)
    items = [
        (i % 11, " ".join(make_random_words(rng, rng.randrange(2, 14), 3)))
        for i in range(14)
    ]
    items += [
        (None, "One"),
        (20, None),
        (21, "..."),
        (22, "😀"),
        (23, "the very end"),
        items[0],
    ]
    texts = [
        ", ".join(make_random_words(rng, rng.randrange(150), 3)).title()
        for _ in range(60)
    ]
    texts += [
        " ".join(make_random_words(rng, 50_000)) + " The very END!",
        *EDGE_CASE_TEXTS,
    ]
    texts += ["one" + " x" * 19, "one" + " x" * 20]
    decontaminator = Decontaminator(
        benchmark(spark, items), width=5, shard_bytes=shard_bytes
    )
    rows = sorted(
        decontaminator.report(create_documents_df(spark, enumerate(texts))).collect()
    )
    actual = [(row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in rows]
    assert actual == [expected_contamination(text, items, 5) for text in texts]


def test_removes_spans_or_documents_per_row_without_shuffle(spark):
    rows = [
        (1, "Before. What is TWO plus two? After"),
        (None, "clean"),
        (2, None),
        (2, None),
    ]
    corpus_df = samples.with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    decontaminator = Decontaminator(benchmark(spark, [(0, "what is two plus two")]))
    assert [row.text for row in decontaminator.remove_spans(corpus_df).collect()] == [
        "Before. After",
        "clean",
        None,
        None,
    ]
    clean_df = decontaminator.remove_documents(corpus_df)
    plan = samples.get_executed_plan(clean_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert [
        row[:2] for row in filter(samples.kept_clashing_columns, clean_df.collect())
    ] == rows[1:]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(RollingHash, "of", lambda self, starts, widths: starts * 0)
    index = decontamination._build_index(
        pa.table({"item_id": ["0"], "text": ["a b c"]}), 2
    )
    tokenized = TokenizedTexts(pa.array(["a c b c x"]), ALPHANUMERIC_WORDS)
    assert decontamination._find_verified_matches(tokenized, index, [2])[
        0
    ].tolist() == [2]


def test_handles_empty_benchmark_and_corpus(spark):
    decontaminator = Decontaminator(benchmark(spark, []))
    assert (
        decontaminator.remove_documents(create_documents_df(spark, [(1, "a")])).count()
        == 1
    )
    assert decontaminator.report(create_documents_df(spark, [])).collect() == []
