import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from spendlake.llm.arrays import merge_intervals
from spendlake.llm.parcels import Parcels
from spendlake.llm.words import (
    ALPHANUMERIC_WORDS,
    EXACT_WORDS,
    RollingHash,
    TokenizedTexts,
    iter_chunks,
)
from tests.llm.samples import lower, split

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé😀 \t\n.\x00 ", max_size=40), max_size=6
)
INT64_STRATEGY = st.integers(-(2**63), 2**63 - 1)


def decode_words(words: TokenizedTexts) -> list[str]:
    return [
        word.decode()
        for word in words.spellings(np.arange(len(words.owners))).to_pylist()
    ]


@given(TEXTS_STRATEGY)
def test_tokenization_matches_regex_reference(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    exact_words = TokenizedTexts(column, EXACT_WORDS)
    assert decode_words(exact_words) == [word for text in texts for word in split(text)]
    assert exact_words.counts.tolist() == [len(split(text)) for text in texts]
    alphanumeric_words = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)) for text in texts
    ]
    assert decode_words(TokenizedTexts(column, ALPHANUMERIC_WORDS)) == sum(
        alphanumeric_words, []
    )


@given(TEXTS_STRATEGY, st.integers(1, 3))
def test_shingle_hashes_match_iff_shingles_are_equal(texts, width):
    words = TokenizedTexts(pa.array(texts, pa.string()), EXACT_WORDS)
    starts, widths = words.shingles(width)
    hashes = RollingHash(words.hashes()).of(starts, widths).tolist()
    shingles = [
        tuple(decode_words(words)[start : start + n])
        for start, n in zip(starts, widths)
    ]
    assert len(set(hashes)) == len(set(shingles)) == len(set(zip(hashes, shingles)))


def test_word_hashes_do_not_collide_on_thue_morse_strings():
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(4096))
    complement = thue_morse.translate(str.maketrans("ab", "ba"))
    assert (
        len(
            set(
                TokenizedTexts(pa.array([thue_morse, complement]), EXACT_WORDS).hashes()
            )
        )
        == 2
    )


@given(TEXTS_STRATEGY, st.integers(1, 30))
def test_iter_chunks_yields_each_text_once(texts, chunk_size):
    chunks = iter_chunks([pa.array(texts, pa.string())], chunk_size)
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merged_intervals_are_maximal_and_preserve_coverage(intervals):
    owners, starts, lengths = np.array(intervals, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_intervals(owners, starts, starts + lengths)))
    covered = {(owner, start + k) for owner, start, n in intervals for k in range(n)}
    positions = [(owner, k) for owner, start, end in merged for k in range(start, end)]
    assert positions == sorted(covered)
    assert all((owner, end) not in covered for owner, _, end in merged)


@given(
    st.lists(
        st.lists(st.tuples(st.integers(-3, 300), INT64_STRATEGY)),
        min_size=1,
        max_size=3,
    )
)
def test_packed_records_round_trip_and_are_bucketed_by_key(batches):
    packer = Parcels(["route", "value"], n_buckets=4)
    fields = (np.array(records, np.int64).reshape(-1, 2).T for records in batches)
    table = pa.Table.from_batches(
        packer.pack(keys, keys, values) for keys, values in fields
    )
    buckets = [
        packer.unpack(table.filter(table["bucket"].to_numpy() == k)) for k in range(4)
    ]
    assert sorted(record for bucket in buckets for record in zip(*bucket)) == sorted(
        sum(batches, [])
    )
    assert sum(len(set(keys)) for keys, _ in buckets) == len(dict(sum(batches, [])))
