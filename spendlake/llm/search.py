"""Exact top-k inner product search over a table of M-tree pages.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors cause
no skew and task size is independent of table size. Each shard's tree is built once and persisted.
Each task then searches one tree for one block of queries. Nothing is broadcast, and only `k` rows
per query and shard reach the final merge.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.arrays import concat_ranges, run_start_mask
from spendlake.llm.corpus import Corpus
from spendlake.llm.mtree import NO_CHILD, BestFirstSearch, MTree, Page
from spendlake.sources.scratch import materialize_to_parquet

# One row per page entry. `child` is null for leaf entries.
INDEX_SCHEMA = """shard int, squared_radius double, page long, slot long, vec_id long,
    vector array<long>, parent_distance double, covering_radius double, child long"""

# The inner product of two vectors fits in 64 bits if both squared norms are below this limit.
_MAX_SQUARED_NORM = 9e18
_QUERY_BATCH_SIZE = 2048
_RESULT_COLUMNS = ["query_id", "vec_id", "score"]


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to `floor(scale * x)`.

    Returns null if the vector is null, has a null or non-finite component, or has a norm large
    enough for its inner products to overflow 64 bits.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(
        squared_norm < _MAX_SQUARED_NORM, F.transform(scaled, lambda x: F.floor(x))
    )


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, truncating or zero-padding them to the tree's width.

    Truncation is safe because the dropped components would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _index_shard(shard: pa.Table, page_size: int) -> pa.Table:
    width = pc.max(pc.list_value_length(shard["vector"])).as_py()
    tree = MTree.build(
        shard["vec_id"].to_numpy(), _matrix(shard["vector"], width), page_size
    )
    sizes = np.array([len(page.ids) for page in tree.pages])
    ids, vectors, parent_distances, radii, children = map(
        np.concatenate, zip(*tree.pages)
    )
    offsets = np.arange(len(ids) + 1, dtype=np.int32) * width
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(ids)),
            "squared_radius": np.full(len(ids), tree.squared_radius),
            "page": np.repeat(np.arange(len(sizes)), sizes),
            "slot": concat_ranges(np.zeros_like(sizes), sizes),
            "vec_id": ids,
            "vector": pa.ListArray.from_arrays(offsets, vectors.ravel()),
            "parent_distance": parent_distances,
            "covering_radius": radii,
            "child": pa.array(children, mask=children == NO_CHILD),
        }
    )


def _load_tree(entries: pa.Table) -> MTree:
    entries = entries.sort_by([("page", "ascending"), ("slot", "ascending")])
    fields = (
        entries["vec_id"].to_numpy(),
        _matrix(entries["vector"], len(entries["vector"][0])),
        entries["parent_distance"].to_numpy(),
        entries["covering_radius"].to_numpy(),
        entries["child"].fill_null(NO_CHILD).to_numpy(),
    )
    page_boundaries = np.flatnonzero(run_start_mask(entries["page"].to_numpy()))[1:]
    pages = map(Page, *(np.split(field, page_boundaries) for field in fields))
    return MTree(list(pages), entries["squared_radius"][0].as_py())


def _search_tree(pages: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(pages):
        tree = _load_tree(pages)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            ids = batch["vec_id"].to_numpy()
            vectors = _matrix(batch["vector"], tree.width)
            results.append(BestFirstSearch(tree, ids, vectors, k).run())
    return pa.table(list(np.hstack(results)), _RESULT_COLUMNS)


def _assign_partitions(
    df: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return valid vectors with a hash partition id in `partition_col`, and the partition count."""
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    corpus = Corpus.of(
        df.filter(F.forall("vector", lambda x: x.isNotNull())), "vec_id", "vector"
    )
    n_partitions = max(ceil(corpus.n_rows / rows_per_partition), 1)
    return (
        corpus.rows.withColumn(
            partition_col, F.pmod(F.xxhash64("vec_id"), n_partitions).cast("int")
        ),
        n_partitions,
    )


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def build_index(
    vectors: DataFrame, shard_rows: int = 16_384, page_size: int = 128
) -> DataFrame:
    """Build a sharded M-tree index as a regular table that can be persisted and reused.

    Expects a `vec_id` and an integer `vector`, as produced by `quantize`; other columns are
    ignored. Null vectors and vectors with a null component are dropped. Null and duplicate ids are
    handled as described in `spendlake.llm.corpus`. Empty input produces an empty index.
    `shard_rows` bounds per-task memory; neither it nor `page_size` affects search results.
    """
    if shard_rows < 1 or page_size < 2:
        raise ValueError(
            "A shard must hold at least one vector, and a page two entries"
        )
    shards, _ = _assign_partitions(vectors, "shard", shard_rows)
    return shards.groupBy("shard").applyInArrow(
        lambda shard: _index_shard(shard, page_size), INDEX_SCHEMA
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 16_384
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id`, `score`.

    `index` is a persisted result of `build_index`, whose input rules also apply to the queries. A
    vector with the query's own id is excluded, ties go to the smaller id, and a query with fewer
    than `k` candidates returns all of them. Shorter vectors are zero-padded. An empty index or
    query set produces empty output. `block_rows` bounds per-task memory without affecting results.
    """
    if min(k, block_rows) < 1:
        raise ValueError(
            "A search needs at least one result per query and one query per block"
        )
    blocks, n_blocks = _assign_partitions(queries, "block", block_rows)
    (n_shards,) = index.agg(F.zeroifnull(F.max("shard")) + 1).first()
    index_groups = index.withColumn("block", _explode_partition_ids(n_blocks)).groupBy(
        "shard", "block"
    )
    query_groups = blocks.withColumn("shard", _explode_partition_ids(n_shards)).groupBy(
        "shard", "block"
    )
    candidates = index_groups.cogroup(query_groups).applyInArrow(
        lambda pages, block: _search_tree(pages, block, k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Build an index in the shared scratch directory and run `search_index` on it."""
    return search_index(
        materialize_to_parquet(build_index(vectors), "vector-index"), queries, k
    )
