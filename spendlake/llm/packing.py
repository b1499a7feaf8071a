"""Pack examples into training sequences under multiple capacity constraints.

Implements vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). A piece's
demand vector is its token count, one segment and its loss token count. Each sequence is filled
greedily: among the pieces that fit, pick the one whose demand has the largest weighted dot product
with the remaining capacity.

Each task packs its own partition using a bounded candidate pool that is refilled continuously.
Tokens are never shuffled, and only a task's last sequences are underfilled for lack of candidates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlake.llm.tokens import ID_BYTES, Batches, Vocabulary

_PLACEMENT_FIELDS = (
    "start",
    "length",
    "loss_tokens",
    "example_tokens",
    "sequence_id",
    "offset",
)
_PIECES_PER_BATCH = 250

# The dot product is divided by the demand's norm raised to this power. At 0, large pieces go first
# and the remaining small ones hit the segment limit; at 1, only the demand's direction matters and
# large pieces are left over.
_SIZE_DISCOUNT = 0.8
_TIGHTNESS_POWER = 4


@dataclass(frozen=True)
class Limits:
    """Capacity limits for a single sequence.

    An example that exceeds a limit on its own is split. If `max_padding` is set, examples are also
    split to fill gaps of more than that many tokens; leave it unset if examples must stay intact.
    """

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    max_padding: int | None = None

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1")


class Piece(NamedTuple):
    """A slice of an example's token `ids` from `start`. The first `n_free` are loss-masked."""

    example_id: object
    example_tokens: int
    start: int
    n_free: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    @property
    def demand(self) -> tuple[int, int, int]:
        return self.length, 1, self.length - self.n_free

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within both limits and the remainder."""
        n = min(self.length, max_tokens, self.n_free + max_loss_tokens)
        n_masked = min(self.n_free, n)
        split_at = n * ID_BYTES
        return (
            self._replace(n_free=n_masked, ids=self.ids[:split_at]),
            self._replace(
                start=self.start + n,
                n_free=self.n_free - n_masked,
                ids=self.ids[split_at:],
            ),
        )


def _pieces(batches: Iterator[pa.RecordBatch], limits: Limits) -> Iterator[Piece]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            example_id, ids, prompt_tokens = (value.as_py() for value in row)
            ids = memoryview(ids or b"")
            length = len(ids) // ID_BYTES
            remainder = Piece(
                example_id, length, 0, min(max(prompt_tokens or 0, 0), length), ids
            )
            while remainder.length:
                piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
                yield piece


class _CandidatePool:
    """A bounded pool of candidate pieces. Empty slots have an oversized demand and never fit."""

    def __init__(self, pieces: Iterator[Piece], limits: Limits, size: int):
        self._supply = pieces
        self._max_padding = limits.max_padding
        self._capacity = np.array(
            [limits.tokens, limits.segments, limits.loss_tokens], float
        )
        self._pieces: dict[int, Piece] = {}
        self._demands = np.zeros((3, size))
        self._total = np.zeros(3)
        for slot in range(size):
            self._put(slot, next(pieces, None))

    def __bool__(self) -> bool:
        return bool(self._pieces)

    def _put(self, slot: int, piece: Piece | None) -> None:
        if self._pieces.pop(slot, None):
            self._total -= self._demands[:, slot]
        self._demands[:, slot] = piece.demand if piece else self._capacity + 1
        if piece:
            self._pieces[slot] = piece
            self._total += self._demands[:, slot]

    def fill_sequence(self) -> Iterator[Piece]:
        """Yield one sequence's pieces, weighting limits by demand so the tightest dominates."""
        remaining = self._capacity.copy()
        weights = (self._total / self._capacity) ** _TIGHTNESS_POWER / self._capacity**2
        discounts = (weights @ self._demands**2) ** (-_SIZE_DISCOUNT / 2)
        while remaining[0] and remaining[1]:
            fits = (self._demands <= remaining[:, None]).all(axis=0)
            slot = int(
                ((weights * remaining) @ self._demands * discounts * fits).argmax()
            )
            if not fits[slot]:
                yield from self._fill_gap(int(remaining[0]), int(remaining[2]))
                return
            yield self._pieces[slot]
            remaining -= self._demands[:, slot]
            self._put(slot, next(self._supply, None))

    def _fill_gap(self, tokens: int, loss_tokens: int) -> Iterator[Piece]:
        if (
            self
            and loss_tokens
            and self._max_padding is not None
            and tokens > self._max_padding
        ):
            oldest_slot = next(iter(self._pieces))
            prefix, remainder = self._pieces[oldest_slot].cut(tokens, loss_tokens)
            self._put(oldest_slot, remainder)
            yield prefix


def _generate_placements(pool: _CandidatePool, sequence_id: int) -> Iterator[tuple]:
    while pool:
        offset = 0
        for piece in pool.fill_sequence():
            length, _, loss_tokens = piece.demand
            placement = (
                piece.start,
                length,
                loss_tokens,
                piece.example_tokens,
                sequence_id,
                offset,
            )
            # Copy to bytes because Arrow never releases a memoryview it has converted.
            yield piece.example_id, *placement, bytes(piece.ids)
            offset += length
        sequence_id += 1


def _pack_rows(
    df: DataFrame,
    tokenize: Callable[[Batches], Batches],
    limits: Limits,
    pool_size: int,
) -> DataFrame:
    if pool_size < 1:
        raise ValueError("The pool needs room for at least one piece")
    schema = StructType().add("example_id", df.schema["example_id"].dataType)
    for name in _PLACEMENT_FIELDS:
        schema.add(name, "long")
    arrow_schema = to_arrow_schema(schema.add("token_ids", "binary"))

    def pack_partition(batches: Batches) -> Batches:
        pool = _CandidatePool(_pieces(tokenize(batches), limits), limits, pool_size)
        placements = _generate_placements(pool, TaskContext.get().partitionId() << 32)
        for rows in batched(placements, _PIECES_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=arrow_schema
            )

    # Sort within partitions so that packing is deterministic across task retries.
    return df.sortWithinPartitions(*df.columns).mapInArrow(pack_partition, schema)


def pack(
    examples: DataFrame, limits: Limits = Limits(), pool_size: int = 1024
) -> DataFrame:
    """Pack tokenized examples, assigning every token to exactly one sequence.

    Reads `example_id`, `token_ids` and `prompt_tokens`; other columns are ignored. Returns one row
    per piece: `example_id`, `start` within the example, `length`, `loss_tokens` (counted from the
    end of the piece), `example_tokens`, `sequence_id`, `offset` within the sequence and
    `token_ids`. A sequence's pieces are contiguous in one partition, so a lost task is recomputed
    as a unit.

    Each row is a separate example, even if its id is null or duplicated. Examples without tokens
    produce no pieces, and a null `prompt_tokens` is treated as 0. Ties go to the first piece in the
    pool. Empty input produces empty output.
    """
    examples = examples.select("example_id", "token_ids", "prompt_tokens")
    return _pack_rows(examples, iter, limits, pool_size)


def pack_texts(
    df: DataFrame,
    vocabulary: Vocabulary,
    limits: Limits = Limits(),
    pool_size: int = 1024,
    *,
    example_id: Column | str = "doc_id",
    prompt: Column | str | None = None,
    response: Column | str = "text",
) -> DataFrame:
    """Tokenize and `pack` texts in the same task. Only prompt tokens are loss-masked.

    Null text is treated as empty and produces only the end token. Long texts are not truncated.
    """
    texts = df.select(example_id, F.lit("") if prompt is None else prompt, response)
    texts = texts.toDF("example_id", "prompt", "text")
    return _pack_rows(texts, vocabulary.tokenizing(df.sparkSession), limits, pool_size)


def build_sequences(
    pieces: DataFrame, length: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Assemble pieces into training rows: `sequence_id`, padded `token_ids` and sorted `segments`.

    Sequences whose token count is a power of two already fit a batch shape and are not padded.
    """
    segment = F.struct("offset", "length", "loss_tokens", "example_id", "token_ids")
    parts = F.sort_array(F.collect_list(segment))
    token_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, part: F.concat(acc, part.token_ids)
    )
    n_tokens = F.col("n_tokens")
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(length).cast("int")
    )
    padding = F.lit(padding_id.to_bytes(ID_BYTES, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(token_ids, padded_length * ID_BYTES, padding).alias("token_ids"),
            F.transform("parts", lambda part: part.dropFields("token_ids")).alias(
                "segments"
            ),
        )
    )
