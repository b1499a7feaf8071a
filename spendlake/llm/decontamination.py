"""Detect and remove benchmark contamination in training documents (Brown et al., 2020).

Hashes of the benchmark's word windows (n-grams) are broadcast. Each task hashes every window of its
documents, probes the index, and verifies each hit word by word. The corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import (
    build_list_array,
    merge_intervals,
    concat_ranges,
    run_start_mask,
)
from spendlake.llm.corpus import nest_extra_columns, restore_columns
from spendlake.llm.words import (
    ALPHANUMERIC_WORDS,
    SPANS_TYPE,
    RollingHash,
    TokenizedTexts,
    iter_chunks,
    flatten_span_lists,
    build_span_lists,
)
from spendlake.sources.scratch import materialize_to_parquet

_SCAN_RESULT_TYPE = (
    f"struct<n_words:long,n_hit:long,item_ids:array<string>,hit_spans:{SPANS_TYPE}>"
)
_SCAN_RESULT_FIELDS = ["n_words", "n_hit", "item_ids", "hit_spans"]
_PREFILTER_BITS = 22


class _WindowIndex(NamedTuple):
    """Index of the distinct windows in a benchmark shard, sorted by hash."""

    sieve: (
        np.ndarray
    )  # Prefilter on the leading hash bits; avoids most binary searches.
    hashes: np.ndarray
    starts: np.ndarray  # Offsets into `words`.
    widths: np.ndarray
    items: pa.Array  # For each window, a list of indices into `item_ids`.
    words: pa.Array
    item_ids: pa.Array


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (64 - _PREFILTER_BITS)


def _windows_equal(
    words: TokenizedTexts,
    starts: np.ndarray,
    other_words: pa.Array,
    other_starts: np.ndarray,
    widths: np.ndarray,
) -> np.ndarray:
    is_match = np.ones(len(starts), bool)
    for k in range(widths.max(initial=0)):
        in_window = widths > k
        equal = pc.equal(
            words.spellings(starts[in_window] + k),
            other_words.take(other_starts[in_window] + k),
        )
        is_match[in_window] &= equal.to_numpy(zero_copy_only=False)
    return is_match


def _build_index(items: pa.Table, width: int) -> _WindowIndex:
    words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC_WORDS)
    word_strings = words.spellings(np.arange(len(words.owners)))
    starts, widths = words.shingles(width)
    hashes = RollingHash(words.hashes()).of(starts, widths)
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = starts[order]
    widths = widths[order]

    is_first = run_start_mask(hashes, widths)
    repeats = np.flatnonzero(~is_first)
    is_first[repeats] = ~_windows_equal(
        words, starts[repeats], word_strings, starts[repeats - 1], widths[repeats]
    )
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[_leading_bits(hashes)] = True
    return _WindowIndex(
        prefilter,
        hashes[is_first],
        starts[is_first].astype(np.int32),
        widths[is_first].astype(np.int32),
        build_list_array(np.cumsum(is_first) - 1, words.owners[starts], is_first.sum()),
        word_strings,
        items["item_id"].combine_chunks(),
    )


def _find_verified_matches(
    words: TokenizedTexts, index: _WindowIndex, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word offset and index entry of every occurrence of an indexed window."""
    rolling_hash = RollingHash(words.hashes())
    candidates = [np.empty((2, 0), np.int64)]
    for width in widths:
        starts = words.window_starts(width)
        hashes = rolling_hash.of(starts, width)
        may_match = index.sieve[_leading_bits(hashes)]
        lower_bounds = np.searchsorted(index.hashes, hashes[may_match])
        n_equal = (
            np.searchsorted(index.hashes, hashes[may_match], "right") - lower_bounds
        )
        hits = np.stack(
            [
                np.repeat(starts[may_match], n_equal),
                concat_ranges(lower_bounds, n_equal),
            ]
        )
        candidates.append(hits[:, index.widths[hits[1]] == width])
    starts, windows = np.concatenate(candidates, axis=1)
    is_match = _windows_equal(
        words, starts, index.words, index.starts[windows], index.widths[windows]
    )
    return starts[is_match], windows[is_match]


def _distinct_pairs(
    doc_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((doc_indices.astype(np.int64) << 32) + values), 1 << 32)


def _scan_chunk(
    chunk: pa.RecordBatch, index: _WindowIndex, widths: np.ndarray
) -> pa.Array:
    """Match each text against the index, merging in the `earlier` spans from previous shards."""
    words = TokenizedTexts(chunk["text"], ALPHANUMERIC_WORDS)
    starts, windows = _find_verified_matches(words, index, widths)
    doc_indices = words.owners[starts]
    positions = starts - words.first[doc_indices]
    spans = np.stack([doc_indices, positions, positions + index.widths[windows]])
    spans = merge_intervals(*np.hstack([spans, flatten_span_lists(chunk["earlier"])]))
    n_hit = np.bincount(spans[0], spans[2] - spans[1], len(chunk)).astype(np.int64)

    doc_indices, windows = _distinct_pairs(doc_indices, windows)
    items = index.items.take(windows)
    doc_indices, items = _distinct_pairs(
        doc_indices[pc.list_parent_indices(items).to_numpy()],
        items.flatten().to_numpy(),
    )
    item_ids = build_list_array(doc_indices, index.item_ids.take(items), len(chunk))
    result_arrays = [
        words.counts,
        n_hit,
        item_ids,
        build_span_lists(*spans, len(chunk)),
    ]
    return pa.StructArray.from_arrays(result_arrays, _SCAN_RESULT_FIELDS)


def _remove_matched_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for chunk in iter_chunks(map(pa.RecordBatch.from_struct_array, batches)):
        yield TokenizedTexts(chunk["text"], ALPHANUMERIC_WORDS).texts_without(
            chunk["hit_spans"]
        )


@dataclass(frozen=True)
class Decontaminator:
    """Detects overlap between documents and a `benchmark` with `item_id` and `text` columns.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `width` consecutive words of an item, or the whole item if it is shorter. A document's word is a
    hit if any matching window covers it. A document is contaminated if it has hits and they make up
    at least `max_share` of its words.

    The benchmark's size is computed first. At most `shard_bytes` of its text, or a single item, is
    broadcast at a time; a larger benchmark takes one corpus pass per shard, with the same result.

    Rows are evaluated independently, even with null or duplicate ids. Null text has no words, and
    long texts are not truncated. Duplicate item ids are reported once; items with a null id produce
    hits but are not listed. An empty benchmark matches nothing, and empty input gives empty output.
    """

    benchmark: DataFrame
    width: int = 13
    max_share: Fraction = Fraction(1, 20)
    shard_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if min(self.width, self.shard_bytes) < 1:
            raise ValueError("A window needs at least one word, and a shard one byte")

    def report(self, documents: DataFrame) -> DataFrame:
        """Add `n_words`, `n_hit`, `item_ids`, `hit_spans` and `contaminated` to the documents.

        Existing columns with these names are replaced. `item_ids` is a sorted array of strings.
        """
        result_columns = {name: F.col("found")[name] for name in _SCAN_RESULT_FIELDS}
        df = self._findings(documents)
        return restore_columns(
            df, documents, result_columns | {"contaminated": self._contaminated()}
        )

    def remove_documents(self, documents: DataFrame) -> DataFrame:
        """Drop contaminated documents and return the rest unchanged."""
        return restore_columns(
            self._findings(documents).filter(~self._contaminated()), documents
        )

    def remove_spans(self, documents: DataFrame) -> DataFrame:
        """Return all documents with matched spans and their trailing separators removed."""
        cleaned = F.arrow_udf(_remove_matched_spans, "string")(
            F.struct("text", "found.hit_spans")
        )
        return restore_columns(
            self._findings(documents).withColumn("text", cleaned), documents
        )

    def _contaminated(self) -> Column:
        n_hit = F.col("found.n_hit")
        n_words = F.col("found.n_words")
        threshold = Fraction(self.max_share).limit_denominator(10**6)
        return (n_hit > 0) & (
            n_hit * threshold.denominator >= n_words * threshold.numerator
        )

    def _shards(self, items: DataFrame, depth: int = 0) -> Iterator[pa.Table]:
        """Recursively hash-partition items until each shard fits `shard_bytes` or has one item."""
        item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
        n_items, n_bytes = items.agg(
            F.count("*"), F.zeroifnull(F.sum(item_bytes))
        ).first()
        if n_items <= 1 or n_bytes <= self.shard_bytes:
            yield items.toArrow()
            return
        n_shards = n_bytes * 9 // 8 // self.shard_bytes + 1
        for shard_id in range(n_shards):
            in_shard = (
                F.pmod(F.xxhash64(F.lit(depth), F.to_json(F.struct("*"))), n_shards)
                == shard_id
            )
            yield from filter(len, self._shards(items.filter(in_shard), depth + 1))

    def _findings(self, documents: DataFrame) -> DataFrame:
        """Return documents with extra columns nested and all shards' results merged in `found`."""
        items = self.benchmark.select(
            F.col("item_id").cast("string"), "text"
        ).distinct()
        df = nest_extra_columns(documents).withColumn(
            "found", F.lit(None).cast(_SCAN_RESULT_TYPE)
        )
        for n_scanned, shard in enumerate(self._shards(items)):
            df = self._scanned(
                materialize_to_parquet(df, "contamination") if n_scanned else df, shard
            )
        return df

    def _scanned(self, df: DataFrame, items: pa.Table) -> DataFrame:
        broadcast_index = df.sparkSession.sparkContext.broadcast(
            tuple(_build_index(items, self.width))
        )

        @F.arrow_udf(_SCAN_RESULT_TYPE)
        def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = _WindowIndex(*broadcast_index.value)
            widths = np.unique(index.widths)
            for chunk in iter_chunks(map(pa.RecordBatch.from_struct_array, batches)):
                yield _scan_chunk(chunk, index, widths)

        shard_result = scan(F.struct("text", F.col("found.hit_spans").alias("earlier")))
        item_ids = F.array_union(
            "new.item_ids", F.coalesce("found.item_ids", F.array())
        )
        merged = F.col("new").withField(
            "item_ids", F.sort_array(F.array_compact(item_ids))
        )
        return (
            df.withColumn("new", shard_result).withColumn("found", merged).drop("new")
        )
