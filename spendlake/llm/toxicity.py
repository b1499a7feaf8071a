"""Toxicity scoring, trained only on confirmed toxic examples and unlabelled text.

Moderators label toxic texts, but there are no confirmed negatives, so the classifier is trained
with positive-unlabelled (PU) learning on two bounded samples. Its features are word densities
(length-normalized term frequencies). Spark counts the sampled words and selects the features,
NumPy fits their weights, and scoring is a single pass over the corpus with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import build_list_array
from spendlake.llm.corpus import Corpus
from spendlake.llm.pu_learning import SparseRows, fit_non_negative_risk, sigmoid
from spendlake.llm.words import (
    ALPHANUMERIC_WORDS,
    RollingHash,
    TokenizedTexts,
    iter_chunks,
)
from spendlake.sources.scratch import checkpoint, materialize_to_parquet

# Density is the count per _PER_WORDS words. Text length is smoothed by adding _ADDED_WORDS so that
# a single word in a very short text does not dominate the score.
_PER_WORDS, _ADDED_WORDS = 300, 120

# Feature selection thresholds: the log-likelihood ratio of a word's overrepresentation among the
# positives, and the estimated fraction of texts containing it that are toxic.
_LEAST_EVIDENCE, _LEAST_PRECISION = 3.0, 0.4

_SAMPLES = ("positive", "unlabelled")
_MINHASH_SHINGLE_WIDTH = 5
_BAG_OF_WORDS_SCHEMA = (
    "resemblance long, entries array<struct<word:long,density:float>>"
)


def _unit_densities(words: TokenizedTexts) -> np.ndarray:
    return _PER_WORDS / (words.counts + _ADDED_WORDS)


def _build_bags_of_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute each text's bag of words and a MinHash value that near-duplicates usually share."""
    for texts in iter_chunks(batches):
        words = TokenizedTexts(texts, ALPHANUMERIC_WORDS)
        hashes, (starts, widths) = words.hashes(), words.shingles(
            _MINHASH_SHINGLE_WIDTH
        )
        minhashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(
            minhashes, words.owners[starts], RollingHash(hashes).of(starts, widths)
        )

        occurrences = pa.table({"owner": words.owners, "word": hashes.view(np.int64)})
        word_counts = occurrences.group_by(["owner", "word"], use_threads=False)
        word_counts = word_counts.aggregate([([], "count_all")]).sort_by("owner")
        doc_idx, unique_words, counts = (
            column.to_numpy() for column in word_counts.columns
        )
        densities = (counts * _unit_densities(words)[doc_idx]).astype(np.float32)
        entries = pa.StructArray.from_arrays(
            [unique_words, densities], ["word", "density"]
        )
        bags = [minhashes, build_list_array(doc_idx, entries, len(texts))]
        yield pa.StructArray.from_arrays(bags, ["resemblance", "entries"])


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over word densities. `words` holds the word hashes in ascending order."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Score the full text from 0 to 1. Null and empty texts are scored on the bias alone."""

        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocab = np.append(self.words, 0)
            weights = np.append(self.weights, 0)
            for texts in iter_chunks(batches):
                words = TokenizedTexts(texts, ALPHANUMERIC_WORDS)
                hashes = words.hashes().view(np.int64)
                vocab_idx = np.searchsorted(self.words, hashes)
                word_weights = weights[vocab_idx] * (vocab[vocab_idx] == hashes)
                weight_sums = np.bincount(words.owners, word_weights, len(texts))
                yield pa.array(
                    sigmoid(self.bias + weight_sums * _unit_densities(words))
                )

        return scores(text)

    def remove_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return rows scoring below `threshold`, unchanged. Each is scored on its `text` alone."""
        return documents.filter(self.score() < threshold)


@dataclass(frozen=True)
class ToxicityLearner:
    """Trains on at most `max_positives` and `max_unlabelled` documents, sampled by id hash.

    The model uses at most `max_words` features. Each word's `ridge` penalty is divided by its
    log-likelihood ratio. Exact duplicates and most near-duplicates count once, so ordinary words in
    a frequently repeated text are not learned as toxic.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 50_000
    max_words: int = 4_096
    ridge: float = 0.15

    def fit(
        self, documents: DataFrame, positives: DataFrame, prior: float
    ) -> ToxicityModel:
        """Fit on the confirmed toxic `doc_id`s in `positives`, given the toxic fraction `prior`.

        All documents serve as unlabelled data. Null and duplicate ids are handled as described in
        `spendlake.llm.corpus`. Positive ids with no matching document and extra columns are
        ignored. If nothing can be learned (e.g. from empty input), every score equals the prior.
        """
        if not 0 <= prior <= 1:
            raise ValueError("The prior is a share between 0 and 1")
        prior = min(max(prior, 1e-6), 1 - 1e-6)
        examples = self._examples(
            Corpus.of(documents.select("doc_id", "text")).rows, positives
        )
        entries = examples.select(
            "doc_id", "positive", "unlabelled", F.inline("entries")
        )
        vocab = self._telling_words(entries, prior).toArrow().sort_by("word")
        words, llr = (column.to_numpy() for column in vocab.columns)
        if not len(words):
            return ToxicityModel(words, llr, float(np.log(prior / (1 - prior))))

        vocab_df = F.broadcast(documents.sparkSession.createDataFrame(vocab))
        triplets = entries.join(vocab_df, "word", "left_semi").select(
            "doc_id", "word", "density"
        )
        ids, is_positive, is_unlabelled = _ordered_columns(
            examples.drop("resemblance", "entries")
        )
        rows, columns, densities = _ordered_columns(triplets)
        features = SparseRows(
            ids.searchsorted(rows),
            words.searchsorted(columns),
            densities,
            (len(ids), len(words)),
        )
        fitted = fit_non_negative_risk(
            features, is_positive, is_unlabelled, prior, self.ridge / llr
        )
        return ToxicityModel(words, *fitted)

    def _examples(self, documents: DataFrame, positives: DataFrame) -> DataFrame:
        """Return bags of words for the deduplicated `positive` and `unlabelled` samples.

        The broadcast tables hold at most one small row per sampled document.
        """

        def sample_ids(ids: DataFrame, n: int, flag_col: str) -> DataFrame:
            return (
                ids.orderBy(F.xxhash64("doc_id"))
                .limit(n)
                .withColumn(flag_col, F.lit(True))
            )

        ids = documents.select("doc_id")
        toxic_ids = ids.join(
            positives.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        samples = sample_ids(toxic_ids, self.max_positives, "positive").join(
            sample_ids(ids, self.max_unlabelled, "unlabelled"), "doc_id", "full"
        )
        bags = (
            documents.join(F.broadcast(samples), "doc_id")
            .withColumn(
                "bag", F.arrow_udf(_build_bags_of_words, _BAG_OF_WORDS_SCHEMA)("text")
            )
            .select("doc_id", *_SAMPLES, "bag.*")
        )
        bags = materialize_to_parquet(bags, "toxicity-examples")
        canonical_ids = bags.groupBy("resemblance").agg(
            *(
                F.min(F.when(F.col(name), F.col("doc_id"))).alias(name)
                for name in _SAMPLES
            )
        )
        return (
            bags.drop(*_SAMPLES)
            .join(F.broadcast(checkpoint(canonical_ids)), "resemblance")
            .withColumns(
                {name: F.col(name).eqNullSafe(F.col("doc_id")) for name in _SAMPLES}
            )
            .filter("positive OR unlabelled")
        )

    def _telling_words(self, entries: DataFrame, prior: float) -> DataFrame:
        counts = [F.count_if("positive"), F.count_if("unlabelled"), F.count("*")]
        totals = entries.agg(*counts).first()
        n_positive, n_unlabelled, n_entries = (max(total, 1) for total in totals)
        observed = F.col("positive")
        expected = F.col("either") * (n_positive / n_entries)
        estimated_toxic = observed * (prior * n_unlabelled / n_positive)
        return (
            entries.groupBy("word")
            .agg(*counts)
            .toDF("word", "positive", "unlabelled", "either")
            .filter(observed > F.greatest(expected, F.lit(1)))
            .filter(estimated_toxic >= _LEAST_PRECISION * F.col("unlabelled"))
            .select(
                "word",
                (observed * F.log(observed / expected) - observed + expected).alias(
                    "evidence"
                ),
            )
            .filter(F.col("evidence") > _LEAST_EVIDENCE)
            .orderBy(F.desc("evidence"), "word")
            .limit(self.max_words)
        )


def _ordered_columns(df: DataFrame) -> list[np.ndarray]:
    table = df.toArrow().sort_by([(name, "ascending") for name in df.columns])
    return [column.to_numpy() for column in table.columns]
