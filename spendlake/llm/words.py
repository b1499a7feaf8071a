"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendlake.llm.arrays import (
    build_binary_array,
    get_binary_buffers,
    build_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from spendlake.llm.memory import release_freed_memory

# Bytes of text a task processes at a time. Bounds array sizes regardless of the batch size.
CHUNK_BYTES = 2 << 20

# Word spans within a text: `start` is zero-based and `end` is exclusive.
SPANS_TYPE = "array<struct<start:int,end:int>>"

# Odd multipliers for polynomial hashes modulo 2**64.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xC2B2AE3D27D4EB4D

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizationRule:
    """Words are split on ASCII `separators`, which must include space. `lower` lowercases A-Z."""

    separators: bytes
    lower: bool


EXACT_WORDS = TokenizationRule(b" \t\n\v\f\r", lower=False)
LOWER_WORDS = TokenizationRule(EXACT_WORDS.separators, lower=True)
ALPHANUMERIC_WORDS = TokenizationRule(
    bytes(b for b in range(128) if not chr(b).isalnum()), lower=True
)


def iter_chunks[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Batch]:
    """Slice text arrays, or record batches with a `text` column, into chunks.

    Each chunk holds about `chunk_bytes` bytes of text. Individual texts are never split.
    """
    for batch in batches:
        texts = batch if isinstance(batch, pa.Array) else batch["text"]
        byte_offsets = lengths_to_offsets(
            pc.binary_length(texts).fill_null(0).to_numpy()
        )[:-1]
        _, chunk_starts, row_counts = np.unique(
            byte_offsets // chunk_bytes, return_index=True, return_counts=True
        )
        yield from map(batch.slice, chunk_starts, row_counts)
        release_freed_memory()


class TokenizedTexts:
    """The words of a batch of texts, indexed from 0 across the batch. Null texts have no words."""

    def __init__(self, texts: pa.Array, rule: TokenizationRule):
        self._texts = texts
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self._raw, self._origins = get_binary_buffers(space_terminated)
        data = self._raw.tobytes()
        word_mask = data.translate(bytes(b not in rule.separators for b in range(256)))
        self._edges = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        self._data = np.frombuffer(
            (data.lower() if rule.lower else data) + bytes(8), np.uint8
        )
        self._starts, self._ends = self._edges[::2], self._edges[1::2]

        bounds = np.searchsorted(self._starts, self._origins)
        self.first = bounds[:-1]
        self.counts = np.diff(bounds)
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        lengths = self._ends - self._starts
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            values = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(values + remaining.astype(np.uint64) * np.uint64(BASE))

        hashes = hash_blocks(self._starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, n_extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_blocks)
        np.add.at(
            hashes,
            indices,
            hash_blocks(self._starts[indices] + offsets, lengths[indices] - offsets),
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within one text."""
        return concat_ranges(self.first, np.maximum(self.counts - width + 1, 0))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle starts and widths. A text of 1 to `width` words forms a single shingle."""
        n_windows = np.maximum(self.counts - width + 1, self.counts > 0)
        return concat_ranges(self.first, n_windows), np.repeat(
            np.minimum(self.counts, width), n_windows
        )

    def spellings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        if not len(word_indices):
            return pa.array([], pa.binary())
        return build_binary_array(self._data, self._edges).take(2 * word_indices)

    def texts_without(self, spans: pa.Array) -> pa.Array:
        """Return the texts with the given spans and their trailing separators removed."""
        text_indices, starts, ends = flatten_span_lists(spans)
        text_ends = self._origins[1:] - 1
        next_word_starts = np.append(self._starts, len(self._raw))[
            self.first[text_indices] + ends
        ]
        byte_starts = self._starts[self.first[text_indices] + starts]
        lengths = np.minimum(next_word_starts, text_ends[text_indices]) - byte_starts
        keep_mask = np.ones(len(self._raw), bool)
        keep_mask[concat_ranges(byte_starts, lengths)] = keep_mask[text_ends] = False
        n_removed = np.bincount(text_indices, lengths, len(spans)).astype(np.int64)
        filtered = build_binary_array(
            self._raw[keep_mask],
            lengths_to_offsets(text_ends - self._origins[:-1] - n_removed),
        )
        return pc.if_else(self._texts.is_valid(), filtered.view(pa.string()), None)


class RollingHash:
    """Rabin-Karp hashes of word n-grams, each computed in constant time from prefix sums."""

    def __init__(self, word_hashes: np.ndarray, base: int = BASE):
        def compute_powers(factor: int) -> np.ndarray:
            return np.cumprod(np.full(len(word_hashes), factor, np.uint64))

        self._sums = np.cumsum(np.insert(word_hashes * compute_powers(base), 0, 0))
        self._unshift = compute_powers(pow(base, -1, 1 << 64))

    def of(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        sums = self._sums[starts + widths] - self._sums[starts]
        return (sums * self._unshift[starts]).view(np.int64)


def build_span_lists(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_texts: int
) -> pa.Array:
    """Build a `SPANS_TYPE` column from spans sorted by text index."""
    bounds = [starts.astype(np.int32), ends.astype(np.int32)]
    return build_list_array(
        text_indices, pa.StructArray.from_arrays(bounds, ["start", "end"]), n_texts
    )


def flatten_span_lists(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, starts and ends, inverting `build_span_lists`. Skips null lists."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return pc.list_parent_indices(spans).to_numpy(), starts, ends
