"""Build the sparse document-shingle incidence matrix, omitting shingles unique to one document.

Unique shingles count towards set sizes but never intersections, and make up most of the matrix in a
real corpus. One shuffle groups by shingle to find them; a second regroups the rest by document.
Each task sends a distinct shingle to its bucket only once, as its other occurrences are already
known to be shared. This avoids bucket skew even if a shingle occurs in a third of the corpus.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import duplicate_run_mask, build_list_array, run_start_mask
from spendlake.llm.corpus import Corpus
from spendlake.llm.parcels import Parcels
from spendlake.llm.words import LOWER_WORDS, RollingHash, TokenizedTexts, iter_chunks

# Record kinds: `value` is a possibly shared shingle, a known shared one, or a document's set size.
_OPEN, _SHARED, _SIZE = range(3)
_FIELDS = ("kind", "value", "doc_id")


def _hash_shingles(
    parcels: Parcels, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = TokenizedTexts(chunk["text"], LOWER_WORDS)
        doc_ids = chunk["doc_id"].to_numpy()
        starts, widths = words.shingles(width)
        shingles = RollingHash(words.hashes()).of(starts, widths)
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        doc_indices = words.owners[starts][order]
        is_distinct = run_start_mask(shingles, doc_indices)
        shingles = shingles[is_distinct]
        doc_indices = doc_indices[is_distinct]

        is_first = run_start_mask(shingles)
        kinds = np.where(duplicate_run_mask(is_first), _SHARED, _OPEN)
        yield parcels.pack(
            np.where(is_first, shingles, doc_ids[doc_indices]),
            kinds,
            shingles,
            doc_ids[doc_indices],
        )
        sizes = np.bincount(doc_indices, minlength=len(doc_ids))
        yield parcels.pack(doc_ids, np.full(len(doc_ids), _SIZE), sizes, doc_ids)


def _drop_unique_shingles(parcels: Parcels, bucket: pa.Table) -> pa.Table:
    kinds, values, doc_ids = parcels.unpack(bucket)
    order = np.argsort(values)
    keep_mask = kinds != _OPEN
    keep_mask[order[duplicate_run_mask(run_start_mask(values[order]))]] = True
    kinds = np.maximum(kinds[keep_mask], _SHARED)
    return pa.table(
        parcels.pack(doc_ids[keep_mask], kinds, values[keep_mask], doc_ids[keep_mask])
    )


def _assemble_rows(
    parcels: Parcels, min_shared_ratio: Fraction, bucket: pa.Table
) -> pa.Table:
    kinds, values, doc_ids = parcels.unpack(bucket)
    is_size = kinds == _SIZE
    order = np.argsort(doc_ids[is_size])
    sorted_ids = doc_ids[is_size][order]
    sizes = values[is_size][order]
    doc_indices = np.searchsorted(sorted_ids, doc_ids[~is_size])
    shingles = values[~is_size]

    n_shared = np.bincount(doc_indices, minlength=len(sorted_ids))
    keep_mask = (
        n_shared * min_shared_ratio.denominator >= sizes * min_shared_ratio.numerator
    )[doc_indices]
    doc_indices = doc_indices[keep_mask]
    shingles = shingles[keep_mask]
    shared = build_list_array(
        doc_indices, shingles[np.lexsort((shingles, doc_indices))], len(sorted_ids)
    )
    return pa.table({"doc_id": sorted_ids, "n_shingles": sizes, "shared": shared})


def find_shared_shingles(
    documents: DataFrame, width: int, min_shared_ratio: Fraction
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and the sorted hashes it shares with other documents.

    `shared` is left empty if it would hold less than `min_shared_ratio` of the document's shingles.
    """
    corpus = Corpus.of(documents.select("doc_id", "text"), size=F.octet_length("text"))
    n_tasks = documents.sparkSession.sparkContext.defaultParallelism
    parcels = Parcels.for_text(_FIELDS, corpus.size, n_tasks)
    return (
        corpus.texts_in_order()
        .mapInArrow(partial(_hash_shingles, parcels, width), parcels.schema)
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _drop_unique_shingles(parcels, bucket), parcels.schema
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _assemble_rows(parcels, min_shared_ratio, bucket),
            "doc_id long, n_shingles long, shared array<long>",
        )
    )
