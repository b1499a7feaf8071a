import random
from array import array
from collections import defaultdict
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendlake.llm.packing import Limits, pack, pack_texts, build_sequences
from spendlake.llm.tokens import Encoder, Vocabulary
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, make_random_words

TEXT_FRAGMENTS = [
    *"ab1 \n\t\r.,'é😀  \x1c",
    "'s",
    "'ll",
    "  ",
    "\n\n",
    "the",
    "<|endoftext|>",
]


@cache
def encoders(name: str) -> tuple[Encoder, Tokenizer]:
    tokenizer = Vocabulary.from_file(name).tokenizer
    return Encoder(tokenizer), tokenizer


def get_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def group_pieces(segments, group_col: str, offset_col: str) -> dict[int, list]:
    groups = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment[offset_col]):
        assert segment[offset_col] == sum(
            previous.length for previous in groups[segment[group_col]]
        )
        groups[segment[group_col]].append(segment)
    return groups


def assert_within_limits(segments, limits: Limits) -> int:
    sequences = group_pieces(segments, "sequence_id", "offset").values()
    assert max(map(len, sequences)) <= limits.segments
    assert (
        max(sum(segment.length for segment in sequence) for sequence in sequences)
        <= limits.tokens
    )
    assert (
        max(sum(segment.loss_tokens for segment in sequence) for sequence in sequences)
        <= limits.loss_tokens
    )
    return len(sequences)


def create_examples_df(spark, sizes: list[tuple[int, int]]):
    rows = [
        (i, bytes(4 * (prompt_len + response_len)), prompt_len)
        for i, (prompt_len, response_len) in enumerate(sizes)
    ]
    columns = ["example_id", "token_ids", "prompt_tokens"]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), columns)
    ).coalesce(1)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    actual = encoders(name)[0].encode(pa.array(texts, pa.string())).to_pylist()
    assert [array("I", ids).tolist() for ids in actual] == [
        get_token_ids(text, name) for text in texts
    ]


def test_packed_documents_round_trip_with_low_padding(spark):
    rng = random.Random(5)
    limits = Limits(512, 64, 512, max_padding=4)
    texts = [
        " ".join(make_random_words(rng, n))
        for n in [20_000, *rng.choices(range(300), k=150)]
    ] + EDGE_CASE_TEXTS
    corpus_df = samples.with_clashing_columns(
        create_documents_df(spark, enumerate(texts), n_parts=2)
    )
    segments = pack_texts(
        corpus_df, Vocabulary.from_file(), limits, pool_size=32
    ).collect()

    segments_by_doc = group_pieces(segments, "example_id", "start")
    for doc_id, text in enumerate(texts):
        token_ids = array(
            "I", b"".join(segment.token_ids for segment in segments_by_doc[doc_id])
        ).tolist()
        assert token_ids == [*get_token_ids(text), 1]
        assert {segment.example_tokens for segment in segments_by_doc[doc_id]} == {
            len(token_ids)
        }
    assert sum(
        segment.length for segment in segments
    ) > 0.98 * 512 * assert_within_limits(segments, limits)


def test_packs_instruction_examples_near_optimally_without_splitting(spark):
    rng = random.Random(6)
    limits = Limits(tokens=1000, segments=8, loss_tokens=400)
    mean_sizes = [(180, 10), (10, 120), (30, 20)]
    sizes = [
        (rng.randrange(2 * p), 1 + rng.randrange(2 * r))
        for p, r in mean_sizes
        for _ in range(300)
    ]
    segments = pack(create_examples_df(spark, sizes), limits).collect()
    assert sorted(
        (s.length - s.loss_tokens, s.loss_tokens) for s in segments
    ) == sorted(sizes)
    min_sequences = max(
        sum(map(sum, sizes)) / 1000, len(sizes) / 8, sum(r for _, r in sizes) / 400
    )
    assert assert_within_limits(segments, limits) < 1.1 * min_sequences


def test_splits_oversized_example_and_preserves_loss_tokens(spark):
    segments = pack(create_examples_df(spark, [(12, 9)]), Limits(10, 1, 4)).collect()
    actual = sorted(
        (segment.start, segment.length, segment.loss_tokens) for segment in segments
    )
    assert actual == [(0, 10, 0), (10, 6, 4), (16, 4, 4), (20, 1, 1)]


def test_splits_poorly_fitting_examples_only_when_max_padding_is_set(spark):
    examples_df = create_examples_df(spark, [(0, 55)] * 100)
    unlimited_padding = Limits(100, 8, 100)
    no_padding = Limits(100, 8, 100, max_padding=0)
    assert (
        assert_within_limits(
            pack(examples_df, unlimited_padding).collect(), unlimited_padding
        )
        == 100
    )
    assert (
        assert_within_limits(pack(examples_df, no_padding).collect(), no_padding) == 55
    )


def test_excludes_prompts_from_loss_and_keeps_null_or_duplicate_ids(spark):
    examples_df = create_documents_df(
        spark, [(None, "yes"), (1, None), (1, None)]
    ).selectExpr("*", "'Is it?' q")
    segments = pack_texts(examples_df, Vocabulary.from_file(), prompt="q").collect()
    assert sorted((s.length, s.loss_tokens) for s in segments) == [
        (4, 1),
        (4, 1),
        (5, 2),
    ]


def test_pads_sequences_unless_length_is_power_of_two(spark):
    segments_df = pack(create_examples_df(spark, [(0, 8), (0, 11)]), Limits(16, 1, 16))
    rows = build_sequences(segments_df, length=16, padding_id=7).collect()
    actual = sorted(array("I", row.token_ids).tolist() for row in rows)
    assert actual == [[0] * 8, [0] * 11 + [7] * 5]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_texts(create_documents_df(spark, []), Vocabulary.from_file()).collect()
        == []
    )
