"""Detect license notices anywhere in a document using MinHash LSH and exact containment.

Uses built-in functions only. Text is split into word shingles, and those that appear in no template
are dropped map-side. Templates are grouped by span: their length rounded up to a power of two. For
each span, the text is split into sliding windows two spans long with a stride of one span, so any
template-length passage falls entirely within a window.

A template is a candidate for a window if they share a MinHash band. The number of bands is derived
from the minimum similarity of a window that contains a match. Each candidate pair is then verified
by counting the template's shingles in the window.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, log, log1p

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.corpus import Corpus
from spendlake.llm.notices import LICENSE_TEMPLATES, LicenseTemplate

# Limits the size of the template broadcast. The full SPDX list has fewer shingles than this.
MAX_TEMPLATE_SHINGLES = 1_000_000

_SEPARATORS = "[^0-9A-Za-z\x80-\U0010ffff]+"


def min_bands_required(
    similarity: float, rows_per_band: int, miss_chance: float
) -> int:
    """Return the fewest bands with a false negative rate <= `miss_chance` at this similarity."""
    return ceil(log(miss_chance) / log1p(-(similarity**rows_per_band)))


@dataclass(frozen=True)
class LicenseScanner:
    """Matches a template when a window has at least `min_containment` of its distinct shingles.

    Shingles are `width` words, lowercased and without ASCII punctuation. The LSH false negative
    rate is at most `miss_chance`, even for windows full of other license text.
    """

    notices: Sequence[LicenseTemplate] = LICENSE_TEMPLATES
    width: int = 3
    min_containment: Fraction = Fraction(4, 5)
    rows_per_band: int = 2
    miss_chance: float = 1e-4

    def __post_init__(self) -> None:
        if min(self.width, self.rows_per_band, len(self.notices)) < 1:
            raise ValueError(
                "A scan needs a notice, a word per shingle and a row per band"
            )
        if not (0 < self.min_containment <= 1 and 0 < self.miss_chance < 1):
            raise ValueError(
                "The containment and the chance of a miss lie between 0 and 1"
            )

    def scan(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `license`, `containment`, `start` and `end` per document and license.

        `start` and `end` are the zero-based, end-exclusive word offsets of the best match; ties go
        to the earliest. A match that lies mostly within a better match for another license, such as
        a different version, is dropped as a false positive.

        Null, empty and unlicensed texts produce no rows, and long texts are not truncated. Null and
        duplicate ids are handled as in `spendlake.llm.corpus`, and other columns are ignored.
        Empty input gives empty output.
        """
        vocabulary, templates, span_configs = self._tables(documents.sparkSession)
        documents = Corpus.of(documents.select("doc_id", "text")).rows
        windows = self._windows(
            self._shingles(documents).join(vocabulary, "words"), span_configs
        )
        return self._best(
            self._verified(self._retrieved(windows, templates), templates)
        )

    def _tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, Column]:
        """Build the shingle vocabulary, the template table and an array of per-span settings."""
        vocabulary: dict[str, int] = {}
        templates, bands_by_span, min_overlap_by_span = [], {}, {}
        for notice in self.notices:
            words = [
                word.lower() for word in re.split(_SEPARATORS, notice.text) if word
            ]
            shingles = list(map(" ".join, zip(*(words[k:] for k in range(self.width)))))
            if not shingles:
                raise ValueError(
                    f"A notice of {notice.license} has fewer than {self.width} words"
                )
            shingle_ids = sorted(
                {
                    vocabulary.setdefault(shingle, len(vocabulary))
                    for shingle in shingles
                }
            )
            span = 1 << (len(shingles) - 1).bit_length()
            min_overlap = ceil(
                Fraction(self.min_containment).limit_denominator(10**6)
                * len(shingle_ids)
            )
            min_similarity = min_overlap / (2 * span + len(shingle_ids) - min_overlap)
            n_bands = min_bands_required(
                min_similarity, self.rows_per_band, self.miss_chance
            )
            bands_by_span[span] = max(n_bands, bands_by_span.get(span, 0))
            min_overlap_by_span[span] = min(
                min_overlap, min_overlap_by_span.get(span, min_overlap)
            )
            templates.append(
                (len(templates), notice.license, span, shingle_ids, min_overlap)
            )
        if (
            sum(len(shingle_ids) for *_, shingle_ids, _ in templates)
            > MAX_TEMPLATE_SHINGLES
        ):
            raise ValueError(
                f"Scan for at most {MAX_TEMPLATE_SHINGLES} shingles at a time"
            )

        def create_broadcast_df(rows: list[tuple], *names: str) -> DataFrame:
            table = pa.table(list(map(list, zip(*rows, strict=True))), list(names))
            return F.broadcast(spark.createDataFrame(table))

        span_configs = (
            F.expr(
                f"struct({span}L AS span, {bands_by_span[span]}L AS n_bands, {n}L AS fewest)"
            )
            for span, n in min_overlap_by_span.items()
        )
        templates = [(*template, bands_by_span[template[2]]) for template in templates]
        return (
            create_broadcast_df(list(vocabulary.items()), "words", "shingle"),
            create_broadcast_df(
                templates, "template", "license", "span", "wanted", "needed", "n_bands"
            ),
            F.array(*span_configs),
        )

    def _shingles(self, documents: DataFrame) -> DataFrame:
        words = F.array_remove(F.split(F.lower("text"), _SEPARATORS), "")
        n_shingles = F.greatest(F.array_size("words") - (self.width - 1), F.lit(0))
        shifted = (
            F.slice("words", k + 1, n_shingles).alias(f"w{k}")
            for k in range(self.width)
        )
        shingle_text = F.concat_ws(" ", *(f"col.w{k}" for k in range(self.width)))
        return (
            documents.select("doc_id", words.alias("words"))
            .select("doc_id", F.posexplode_outer(F.arrays_zip(*shifted)))
            .select("doc_id", "pos", shingle_text.alias("words"))
        )

    @staticmethod
    def _windows(known_shingles: DataFrame, span_configs: Column) -> DataFrame:
        """Return the windows with enough in-vocabulary shingles to match a template of their span.

        The partition count is explicit because this data is small but expensive to hash downstream.
        """
        stride_index = F.expr("pos div span")
        n_partitions = int(
            known_shingles.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            known_shingles.repartition(n_partitions, "doc_id")
            .select("doc_id", "pos", "shingle", F.inline(span_configs))
            .withColumn(
                "window",
                F.explode(
                    F.sequence(F.greatest(stride_index - 1, F.lit(0)), stride_index)
                ),
            )
            .groupBy("doc_id", "span", "n_bands", "fewest", "window")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "shingle"))).alias("held"))
            .filter(F.array_size("held") >= F.col("fewest"))
        )

    def _bands(self, shingles_col: str) -> Column:
        def hash_band(band_index: Column) -> Column:
            def minhash(row: int) -> Column:
                return F.array_min(
                    F.transform(
                        shingles_col, lambda s: F.xxhash64(band_index, F.lit(row), s)
                    )
                )

            return F.xxhash64(
                "span", band_index, *map(minhash, range(self.rows_per_band))
            )

        return F.explode_outer(
            F.transform(F.sequence(F.lit(1), "n_bands"), hash_band)
        ).alias("band")

    def _retrieved(self, windows: DataFrame, templates: DataFrame) -> DataFrame:
        lsh_index = F.broadcast(templates.select("template", self._bands("wanted")))
        window_bands = windows.select("doc_id", "held", self._bands("held.shingle"))
        return window_bands.join(lsh_index, "band").drop("band").distinct()

    def _verified(self, candidates: DataFrame, templates: DataFrame) -> DataFrame:
        n_matched = F.array_size(F.array_intersect("held.shingle", "wanted"))
        match_positions = F.filter(
            "held", lambda entry: F.array_contains("wanted", entry.shingle)
        ).pos
        return (
            candidates.join(templates, "template")
            .filter(n_matched >= F.col("needed"))
            .select(
                "doc_id",
                "license",
                (n_matched / F.array_size("wanted")).alias("containment"),
                F.array_min(match_positions).alias("start"),
                (F.array_max(match_positions) + self.width).alias("end"),
            )
        )

    @staticmethod
    def _best(matches: DataFrame) -> DataFrame:
        def is_suppressed_by(match: Column, other: Column) -> Column:
            overlap = F.least(match.end, other.end) - F.greatest(
                match.start, other.start
            )
            return (other.containment > match.containment) & (
                2 * overlap > match.end - match.start
            )

        match = F.struct("license", "containment", "start", "end")
        rank_key = F.struct("containment", -F.col("start"), -F.col("end"))
        unsuppressed = F.filter(
            "matches",
            lambda m: ~F.exists("matches", lambda other: is_suppressed_by(m, other)),
        )
        return (
            matches.groupBy("doc_id", "license")
            .agg(F.max_by(match, rank_key).alias("match"))
            .groupBy("doc_id")
            .agg(F.collect_list("match").alias("matches"))
            .select("doc_id", F.inline(unsuppressed))
        )
