"""Exact Jaccard similarity self-join on word shingles, as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A times its transpose gives every intersection size.
Only tiles that can contain a link (a pair that meets the threshold) are computed:

1. Documents that share too few of their shingles with the rest of the corpus are pruned.
2. Documents with the same set size and shared shingles form an equivalence class: they are equally
   similar to any other document. Each class, and so each set of exact duplicates, is one row.
3. Prefix filtering: with shingles sorted rarest first, similar rows overlap within prefixes whose
   lengths depend on their set sizes (Bayardo et al., 2007). One prefix shingle serves as each row's
   blocking key (`family`), and families are split into blocks of bounded size.
4. Two families are multiplied, block by block, only if they pass the prefix and size filters.

Shingles are compared by 64-bit hash. Collisions matter only between the shingles of two rows being
multiplied, so the per-pair collision probability does not grow with the corpus.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spendlake.llm.corpus import Corpus, let
from spendlake.llm.incidence import find_shared_shingles
from spendlake.llm.tiles import spanning_forest_edges, find_similar_pairs_in_tile
from spendlake.operators.components import connected_components
from spendlake.operators.joins import Lookup, join_lookup
from spendlake.sources.scratch import materialize_to_parquet

_SHINGLES_PER_ROW = 1_000
_TILE_KEYS = ["family_a", "block_a", "family_b", "block_b"]


@dataclass(frozen=True)
class SimilarPairs:
    """All similar pairs, represented as links between equivalence classes.

    `members` has `doc_id`, `n_shingles`, `class_id` (the minimum id in the class) and `twins_link`
    (whether members of the class are similar to each other). `links` has the class ids `a < b`,
    plus `n_common` and `n_union`, which apply to every member of `a` paired with any member of `b`.
    """

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return each `doc_id` with its `class_id` and `n_links`, the number of similar documents.

        Counts are derived from class sizes, so duplicate groups are never expanded into pairs.
        """
        class_sizes = self.members.groupBy("class_id").agg(F.count("*").alias("size"))
        class_sizes = Lookup.of(class_sizes.filter("size > 1"), ["class_id"])
        size = F.ifnull("size", F.lit(1))
        directed_links = self.links.selectExpr(
            "stack(2, a, b, b, a) AS (class_id, partner)"
        )
        cross_class_counts = (
            class_sizes.join_to(materialize_to_parquet(directed_links, "link-ends"))
            .groupBy("partner")
            .agg(F.sum(size))
        )
        members = class_sizes.join_to(self.members)
        n_within_class = F.when(F.col("twins_link"), size - 1).otherwise(0)
        return join_lookup(
            members, cross_class_counts.toDF("class_id", "n_others"), ["class_id"]
        ).select(
            "doc_id",
            "class_id",
            (n_within_class + F.zeroifnull("n_others")).alias("n_links"),
        )


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than `width` words is one
    shingle. Null or blank text has no shingles and matches nothing; long texts are not truncated.
    Null and duplicate ids are handled as in `spendlake.llm.corpus`, other columns are ignored, and
    empty input gives empty output. `block_rows` bounds task memory without affecting results.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    block_rows: int = 512

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if min(self.width, self.block_rows) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1"
            )

    def pairs(self, documents: DataFrame) -> SimilarPairs:
        """Return all similar pairs. Unlike `groups`, output is quadratic in classes per group."""
        members, matrix = self._matrix(documents)
        matrix = self._in_blocks(matrix)
        threshold = self.threshold
        links = self._by_tile(matrix, self._tiles(matrix)).applyInArrow(
            lambda tile: find_similar_pairs_in_tile(tile, threshold),
            "a long, b long, n_common long, n_union long",
        )
        return SimilarPairs(members, links)

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each `doc_id` with `n_shingles` and `component_id`, its component's minimum id."""
        members, matrix = self._matrix(documents)
        matrix, known_links = self._settle_crowds(self._in_blocks(matrix))
        links = materialize_to_parquet(
            self._spanning_links(matrix, self._tiles(matrix)).union(known_links),
            "jaccard-links",
        )
        roots = self._roots(links).withColumnRenamed("id", "class_id")
        fallback_id = F.when(F.col("twins_link"), F.col("class_id")).otherwise(
            F.col("doc_id")
        )
        return join_lookup(members, roots, ["class_id"]).select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", fallback_id).alias("component_id"),
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the document with the minimum id in each group, preserving the input columns."""
        duplicates = (
            self.groups(documents).filter("doc_id > component_id").select("doc_id")
        )
        df = Corpus.of(documents).rows
        duplicates = materialize_to_parquet(duplicates, "near-copies")
        return df.join(duplicates, df["doc_id"] == duplicates["doc_id"], "left_anti")

    def _reaches(self, numerator: Column, denominator: Column) -> Column:
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

    def _matrix(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's class, and one matrix row per class that may have a link."""
        size = F.col("n_shingles")
        n_shared = F.array_size("shared").cast("long")
        signature_hashes = (F.xxhash64(F.lit(seed), size, "shared") for seed in (1, 2))
        incidence = find_shared_shingles(
            documents, self.width, self.threshold
        ).withColumns(
            {
                "signature": F.when(n_shared > 0, F.struct(*signature_hashes)),
                "twins_link": (n_shared > 0)
                & self._reaches(n_shared, 2 * size - n_shared),
            }
        )
        incidence = materialize_to_parquet(incidence, "incidence")
        candidates = incidence.filter("signature IS NOT NULL")
        classes = candidates.groupBy("signature", "n_shingles").agg(
            F.min("doc_id").alias("id"), F.first("shared").alias("shared")
        )
        classes = materialize_to_parquet(classes, "twins")

        members = (
            join_lookup(
                candidates.drop("shared"),
                classes.select("signature", "id"),
                ["signature"],
            )
            .unionByName(
                incidence.filter("signature IS NULL"), allowMissingColumns=True
            )
            .select(
                "doc_id",
                size,
                F.coalesce("id", "doc_id").alias("class_id"),
                "twins_link",
            )
        )
        return members, materialize_to_parquet(self._in_families(classes), "families")

    def _in_families(self, classes: DataFrame) -> DataFrame:
        """Sort each row's shingles by frequency tier, and assign its prefix length and family.

        The family key is the row's first shingle in the tier where its prefix ends. Near-duplicates
        usually get the same key despite their rarer edits, and boilerplate becomes the key only for
        rows that contain little else.
        """
        entries = classes.select(
            "id", "n_shingles", F.explode("shared").alias("shingle")
        )
        tiers = entries.groupBy("shingle").count().filter("count > 1")
        tiers = tiers.select(
            "shingle", F.floor(F.log2("count") / 3).cast("int").alias("tier")
        )
        ranked = F.col("ranked")
        n_prefix = F.col("n_prefix")
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = F.expr(
            f"int((n_shingles * {numerator} + {denominator - 1}) div {denominator})"
        )
        family_key = let(
            F.get(ranked, n_prefix - 1).tier,
            lambda tier: F.get(
                F.filter(ranked, lambda entry: entry.tier == tier), 0
            ).shingle,
        )
        return (
            join_lookup(entries, tiers, ["shingle"], "inner")
            .groupBy("id", "n_shingles")
            .agg(
                F.sort_array(F.collect_list(F.struct("tier", "shingle"))).alias(
                    "ranked"
                )
            )
            .withColumn("n_prefix", F.array_size(ranked) - min_overlap + 1)
            .filter(n_prefix > 0)
            .withColumns(
                {
                    "shingles": ranked.shingle,
                    "family": _family_struct(family_key, settled=False),
                }
            )
            .drop("ranked")
        )

    def _in_blocks(self, matrix: DataFrame) -> DataFrame:
        """Hash-partition each family into `n_blocks` blocks. Long rows count as multiple rows."""
        n_blocks = F.ceil(F.sum(_row_weight()) / self.block_rows).alias("n_blocks")
        large_families = matrix.groupBy("family").agg(n_blocks).filter("n_blocks > 1")
        return (
            join_lookup(matrix, large_families, ["family"])
            .fillna({"n_blocks": 1})
            .withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks"))
        )

    def _settle_crowds(self, matrix: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Move each large set of rows known to be connected into its own `settled` family.

        Each block of a large family is multiplied with the first block only, which takes linear
        time and connects most of a near-duplicate cluster. Tiles within a settled family cannot
        change the components. Returns the rows in their new blocks, and the links found so far.
        """
        large_family_rows = matrix.filter("n_blocks > 2")
        if large_family_rows.isEmpty():
            return matrix, matrix.select("id", "id").limit(0)
        blocks = large_family_rows.select("family", "block").distinct()
        tiles = blocks.select("family", F.lit(0).cast("long"), "family", "block").toDF(
            *_TILE_KEYS
        )
        roots = self._roots(self._spanning_links(large_family_rows, tiles))
        weights = (
            large_family_rows.join(roots, "id")
            .groupBy("root")
            .agg(F.sum(_row_weight()).alias("weight"))
        )
        large_components = weights.filter(F.col("weight") > self.block_rows).select(
            "root"
        )
        settled = F.when(
            F.col("root").isNotNull(), _family_struct(F.col("root"), settled=True)
        )
        reassigned = (
            matrix.join(
                join_lookup(roots, large_components, ["root"], "left_semi"),
                "id",
                "left",
            )
            .withColumn("family", F.coalesce(settled, "family"))
            .drop("root", "n_blocks", "block")
        )
        return self._in_blocks(materialize_to_parquet(reassigned, "families")), roots

    def _tiles(self, matrix: DataFrame) -> DataFrame:
        """Return the distinct block pairs that may contain a link."""
        size = F.col("n_shingles")
        prefix = F.explode(F.slice("shingles", 1, "n_prefix")).alias("shingle")
        prefix_index = (
            matrix.select("family", "n_blocks", size, prefix)
            .groupBy("shingle", "family", "n_blocks")
            .agg(F.min(size).alias("least"), F.max(size).alias("most"))
        )
        cross_family = (
            prefix_index.alias("a")
            .join(prefix_index.alias("b"), "shingle")
            .filter("a.family < b.family")
            .filter(self._reaches(F.col("a.most"), F.col("b.least")))
            .filter(self._reaches(F.col("b.most"), F.col("a.least")))
            .select("a.family", "a.n_blocks", "b.family", "b.n_blocks")
            .toDF(*_TILE_KEYS)
            .distinct()
        )
        within_family = (
            matrix.filter("NOT family.settled").groupBy("family", "n_blocks").count()
        )
        tiles = cross_family.union(
            within_family.filter("count > 1").select(*["family", "n_blocks"] * 2)
        )
        for block_col in ("block_a", "block_b"):
            tiles = tiles.withColumn(
                block_col, F.explode(F.sequence(F.lit(0), F.col(block_col) - 1))
            )
        return tiles.filter("family_a != family_b OR block_a <= block_b")

    @staticmethod
    def _by_tile(matrix: DataFrame, tiles: DataFrame) -> GroupedData:
        """Join each tile to the rows of its one or two blocks, and group by tile."""
        left, right = (
            F.struct(
                F.col(f"family_{side}").alias("family"),
                F.col(f"block_{side}").alias("block"),
            )
            for side in "ab"
        )
        block_key = F.struct("family", "block")
        return (
            tiles.select(*_TILE_KEYS, F.inline(F.array_distinct(F.array(left, right))))
            .withColumns({"on_left": block_key == left, "on_right": block_key == right})
            .join(matrix.drop("n_prefix", "n_blocks"), ["family", "block"])
            .groupBy(*_TILE_KEYS)
        )

    def _spanning_links(self, matrix: DataFrame, tiles: DataFrame) -> DataFrame:
        threshold = self.threshold
        return self._by_tile(matrix, tiles).applyInArrow(
            lambda tile: spanning_forest_edges(
                find_similar_pairs_in_tile(tile, threshold)
            ),
            "a long, b long",
        )

    @staticmethod
    def _roots(links: DataFrame) -> DataFrame:
        """Map each linked `id` to the `root` of its connected component."""
        non_roots = connected_components(links).toDF("id", "root")
        return non_roots.union(
            non_roots.select("root").distinct().select("root", "root")
        )


def _family_struct(key: Column, settled: bool) -> Column:
    return F.struct(key.alias("key"), F.lit(settled).alias("settled"))


def _row_weight() -> Column:
    return F.ceil(F.col("n_shingles") / _SHINGLES_PER_ROW)
