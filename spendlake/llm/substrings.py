"""Exact substring deduplication: remove passages found in an earlier document (Lee et al., 2022).

Every fixed-width window of words gets a Rabin-Karp hash. The first shuffle groups windows by hash
and finds the earliest document for each. The second groups the duplicate windows by document and
merges them into maximal intervals.

A task sends each distinct window to its bucket once and resolves the other occurrences locally, so
even a passage shared by a third of the corpus causes no skew. Buckets are assigned by a second,
independent hash. A false match therefore requires a 64-bit collision within one bucket or chunk,
which affects about one window in 10**13 regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import merge_intervals, run_start_mask
from spendlake.llm.corpus import Corpus, nest_extra_columns, restore_columns
from spendlake.llm.parcels import Parcels
from spendlake.llm.words import (
    EXACT_WORDS,
    OTHER_BASE,
    SPANS_TYPE,
    RollingHash,
    TokenizedTexts,
    iter_chunks,
    build_span_lists,
)
from spendlake.sources.scratch import materialize_to_parquet

# Window states. _OPEN is unresolved and stores its hash in `value`. _ECHO duplicates an _OPEN
# window in the same document, stores that window's position in `value`, and is removed if it is.
_OPEN, _REPEATED, _ECHO = range(3)
_FIELDS = ("state", "value", "doc_id", "position")


def _hash_windows(
    parcels: Parcels, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash windows and flag duplicates within each chunk. Input must be sorted by `doc_id`."""
    for chunk in iter_chunks(batches):
        words = TokenizedTexts(chunk["text"], EXACT_WORDS)
        word_hashes = words.hashes()
        starts = words.window_starts(width)
        hashes = RollingHash(word_hashes).of(starts, width)
        doc_idx = words.owners[starts]
        ids = chunk["doc_id"].to_numpy()[doc_idx]
        positions = starts - words.first[doc_idx]

        _, unique_idx, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        first_idx = unique_idx[inverse]
        is_first = starts[first_idx] == starts
        is_repeated = doc_idx[first_idx] != doc_idx
        yield parcels.pack(
            np.where(
                is_first, RollingHash(word_hashes, OTHER_BASE).of(starts, width), ids
            ),
            np.select([is_first, is_repeated], [_OPEN, _REPEATED], _ECHO),
            np.select([is_first, is_repeated], [hashes, 0], positions[first_idx]),
            ids,
            positions,
        )


def _resolve_duplicate_windows(parcels: Parcels, bucket: pa.Table) -> pa.Table:
    """Drop unresolved windows not found in an earlier document and re-key the rest by `doc_id`."""
    states, values, ids, positions = parcels.unpack(bucket)
    pending = np.flatnonzero(states == _OPEN)
    pending = pending[np.argsort(values[pending])]
    is_start = run_start_mask(values[pending])
    min_ids = np.minimum.reduceat(ids[pending], np.flatnonzero(is_start))[
        np.cumsum(is_start) - 1
    ]
    repeated = pending[ids[pending] > min_ids]
    states[repeated], values[repeated] = _REPEATED, 0
    mask = states != _OPEN
    return pa.table(
        parcels.pack(ids[mask], states[mask], values[mask], ids[mask], positions[mask])
    )


def _merge_windows(parcels: Parcels, width: int, bucket: pa.Table) -> pa.Table:
    states, values, ids, positions = parcels.unpack(bucket)
    ids, doc_idx = np.unique(ids, return_inverse=True)
    removed = states == _REPEATED
    is_backref = states == _ECHO
    offsets = doc_idx << 32
    removed[is_backref] = np.isin(
        (offsets + values)[is_backref], (offsets + positions)[removed]
    )
    merged = merge_intervals(
        doc_idx[removed], positions[removed], positions[removed] + width
    )
    spans = pa.table(
        {"doc_id": ids, "removed_spans": build_span_lists(*merged, len(ids))}
    )
    return spans.take(np.unique(merged[0]))


def _find_repeated_spans(corpus: Corpus, width: int) -> DataFrame:
    n_tasks = corpus.rows.sparkSession.sparkContext.defaultParallelism
    parcels = Parcels.for_text(_FIELDS, corpus.size, n_tasks)
    return (
        corpus.texts_in_order()
        .mapInArrow(partial(_hash_windows, parcels, width), parcels.schema)
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _resolve_duplicate_windows(parcels, bucket), parcels.schema
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _merge_windows(parcels, width, bucket),
            f"doc_id long, removed_spans {SPANS_TYPE}",
        )
    )


def _remove_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for chunk in iter_chunks(map(pa.RecordBatch.from_struct_array, batches)):
        words = TokenizedTexts(chunk["text"], EXACT_WORDS)
        deduped_texts = words.texts_without(chunk["removed_spans"])
        yield pa.StructArray.from_arrays(
            [deduped_texts, words.counts], ["text", "n_words"]
        )


def remove_repeated_passages(documents: DataFrame, width: int = 13) -> DataFrame:
    """Remove every word in a `width`-word window that also occurs under a lower `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and passages repeated only within one document are kept. Returns the documents
    with the deduplicated `text`, `n_words` (before removal), `n_removed` and `removed_spans`,
    overwriting any columns with those names. Each span is removed with its trailing whitespace;
    all other bytes are preserved.

    Texts that are null, empty or shorter than `width` words are unchanged, and long texts are not
    truncated. Null and duplicate ids are handled as described in `spendlake.llm.corpus`. Empty
    input returns no rows.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    corpus = Corpus.of(documents, size=F.octet_length("text"))
    spans = materialize_to_parquet(
        _find_repeated_spans(corpus, width), "repeated-spans"
    )
    remove_spans_udf = F.arrow_udf(_remove_spans, "text string, n_words long")
    deduped = (
        nest_extra_columns(corpus.rows)
        .join(spans, "doc_id", "left")
        .withColumn("cut", remove_spans_udf(F.struct("text", "removed_spans")))
        .withColumn("text", F.col("cut.text"))
    )
    removed = F.coalesce("removed_spans", F.array().cast(SPANS_TYPE))
    n_removed = F.aggregate(
        removed, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]
    )
    new_cols = {
        "n_words": F.col("cut.n_words"),
        "n_removed": n_removed,
        "removed_spans": removed,
    }
    return restore_columns(deduped, documents, new_cols)
