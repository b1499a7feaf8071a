"""An n-gram text classifier stored as a table, where each n-gram votes for its most common label.

N-grams are one to three words long. Each vote is weighted by how reliably the n-gram predicts its
label, as in a decision list (Yarowsky, 1994). With one row per n-gram, training and prediction are
linear in the text size, regardless of the number of labels.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.hashes import digest
from spendlake.operators.joins import join_lookup

MAX_NGRAM_LENGTH = 3


def _extract_ngrams(texts_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each text into one row per distinct n-gram, with the n-gram's hash in `phrase`."""

    def hash_ngrams(length: int) -> Column:
        return F.expr(
            f"transform(words, (word, i) -> xxhash64(slice(words, i + 1, {length})))"
        )

    ngrams = F.array_distinct(
        F.concat(*map(hash_ngrams, range(1, MAX_NGRAM_LENGTH + 1)))
    )
    words = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+"), 0)
    return texts_df.withColumn("words", words).select(
        *passthrough_columns, F.explode(ngrams).alias("phrase")
    )


def _top_weighted_label() -> Column:
    """Select the label with the highest weight. Ties go to the smallest label for determinism."""
    return F.expr("min(struct(-weight, label)).label")


@dataclass(frozen=True)
class PhraseClassifier:
    """`votes` has a `label` and a `weight` per `phrase`; `fallback` is the most frequent label."""

    votes: DataFrame
    fallback: Column

    @classmethod
    def train(cls, train_df: DataFrame) -> "PhraseClassifier":
        """Train on rows of `text`, `label` and `weight`, where `weight` is the occurrence count."""
        total_weight = F.sum("weight").alias("weight")
        odds = F.max("weight") / (F.sum("weight") - F.max("weight") + 1)
        vote_weight = (odds * odds).cast("decimal(28,4)").alias("weight")
        votes_df = (
            _extract_ngrams(train_df, "label", "weight")
            .groupBy("phrase", "label")
            .agg(total_weight)
            .groupBy("phrase")
            .agg(_top_weighted_label().alias("label"), vote_weight)
        )
        top_label_df = (
            train_df.groupBy("label").agg(total_weight).agg(_top_weighted_label())
        )
        return cls(votes_df, top_label_df.scalar())

    def predict(self, texts_df: DataFrame) -> DataFrame:
        """Add `predicted` to rows with distinct `text`. It is null only if the model is empty."""
        keyed_df = texts_df.withColumn("_text", digest("text"))
        top_labels_df = (
            join_lookup(
                _extract_ngrams(keyed_df, "_text"), self.votes, ["phrase"], "inner"
            )
            .groupBy("_text", "label")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("_text")
            .agg(_top_weighted_label().alias("predicted"))
        )
        predictions_df = keyed_df.join(top_labels_df, "_text", "left").drop("_text")
        return predictions_df.withColumn(
            "predicted", F.coalesce("predicted", self.fallback)
        )
