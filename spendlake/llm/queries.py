"""Queries that run each operator on a full exported table with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.hashes import fingerprint
from spendlake.llm import recipe
from spendlake.llm.jaccard import JaccardJoin
from spendlake.llm.licenses import LicenseScanner
from spendlake.llm.lines import remove_repeated_lines
from spendlake.llm.pii import KEY_ENV_VAR, Pseudonymizer
from spendlake.llm.search import quantize, top_k
from spendlake.llm.substrings import remove_repeated_passages


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipe.table(spark, data_dir, "documents").select("doc_id", "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin().groups(_texts(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's placement and checksum."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return recipe.pack_documents(_texts(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates.

    The key is read from the `SPENDLAKE_SURROGATE_KEY` environment variable. It defaults to a
    fingerprint of all original texts, which is stable across runs but unknown to anyone who only
    has the output.
    """
    texts = _texts(spark, data_dir)
    key = (
        os.environ.get(KEY_ENV_VAR)
        or texts.agg(fingerprint(["text"]).cast("string")).first()[0]
    )
    kinds = F.array_join(F.sort_array(F.array_distinct("surrogates.kind")), ",")
    n_replaced = F.array_size("surrogates").alias("n_replaced")
    pseudonymized_df = Pseudonymizer(key.encode()).replace(texts)
    return pseudonymized_df.select("doc_id", "text", n_replaced, kinds.alias("kinds"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their match positions."""
    return LicenseScanner().scan(_texts(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a digest of the matched items."""
    return (
        recipe.build_decontaminator(spark, data_dir)
        .report(_texts(spark, data_dir))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.array_size("item_ids").cast("long").alias("n_items"),
            F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
            "contaminated",
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for every fiftieth embedding."""
    embeddings = recipe.table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the held-out labels."""
    score = recipe.train_toxicity_model(spark, data_dir).score()
    return (
        _texts(spark, data_dir)
        .select("doc_id", recipe.is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document repeats from earlier ones and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(F.ifnull("text", F.lit("")), r"[\x09-\x0D]\s*| \s+", " ")
    )
    return remove_repeated_passages(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line spans in the documents, keeping the first occurrence."""
    return remove_repeated_lines(_texts(spark, data_dir)).drop("removed_lines")
