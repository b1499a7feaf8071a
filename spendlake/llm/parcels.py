"""Batch small per-word records for a shuffle to avoid the overhead of one row per word.

Each task hash-partitions its records into buckets and emits one row (a parcel) per bucket. Fields
use frame-of-reference encoding: values are stored as deltas from the task's minimum, in the fewest
bytes that hold the largest delta. Spark shuffles the parcels and delivers one bucket at a time. The
bucket count scales with the corpus, so bucket size stays bounded.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendlake.llm.arrays import (
    build_binary_array,
    get_binary_buffers,
    mix64,
    concat_ranges,
    run_start_mask,
)
from spendlake.llm.memory import release_freed_memory

# About 650,000 words of prose, or two million in the worst case.
TEXT_BYTES_PER_BUCKET = 4 << 20


@dataclass(frozen=True)
class Parcels:
    """Bucketed shuffle encoding for records whose `fields` are all 64-bit integers."""

    fields: Sequence[str]
    n_buckets: int

    @classmethod
    def for_text(
        cls, fields: Sequence[str], text_bytes: int, n_tasks: int
    ) -> "Parcels":
        """Size the layout for one record per word of text, with at least one bucket per task."""
        return cls(fields, max(text_bytes // TEXT_BYTES_PER_BUCKET + 1, n_tasks))

    @property
    def schema(self) -> str:
        fields = (f"{name}_base long, {name} binary" for name in self.fields)
        return f"bucket int, n int, {', '.join(fields)}"

    def pack(self, keys: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
        """Hash-partition records by `keys` and encode one parcel per non-empty bucket."""
        buckets = (mix64(keys) % self.n_buckets).astype(
            np.min_scalar_type(self.n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(buckets))
        columns = {
            "bucket": buckets[offsets[:-1]].astype(np.int32),
            "n": np.diff(offsets).astype(np.int32),
        }
        for name, values in zip(self.fields, fields, strict=True):
            base = np.int64(values.min() if len(values) else 0)
            deltas = (values[order] - base).view("<u8")
            width = (int(deltas.max(initial=0)).bit_length() + 7) // 8
            packed_bytes = deltas.view(np.uint8).reshape(-1, 8)[:, :width].flatten()
            columns[f"{name}_base"] = np.full(len(offsets) - 1, base)
            columns[name] = build_binary_array(packed_bytes, offsets * width)
        return pa.record_batch(columns)

    def unpack(self, parcels: pa.Table) -> list[np.ndarray]:
        """Decode all records in the parcels into one array per field."""
        release_freed_memory()
        counts = parcels["n"].to_numpy().astype(np.int64)
        offsets = np.cumsum(counts) - counts
        fields = []
        for name in self.fields:
            column = parcels[name].combine_chunks()
            widths = pc.binary_length(column).to_numpy() // counts
            delta_bytes = np.zeros((counts.sum(), 8), np.uint8)
            for width in np.unique(widths[widths > 0]):
                mask = widths == width
                data, _ = get_binary_buffers(column.filter(mask))
                delta_bytes[concat_ranges(offsets[mask], counts[mask]), :width] = (
                    data.reshape(-1, width)
                )
            bases = np.repeat(parcels[f"{name}_base"].to_numpy(), counts)
            fields.append(delta_bytes.view("<i8").ravel() + bases)
        return fields
