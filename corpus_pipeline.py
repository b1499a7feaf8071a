"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the export directory, which
contains the labels and benchmark tables. All stages except the last preserve the input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from spendlake.llm import recipe
from spendlake.llm.jaccard import JaccardJoin
from spendlake.llm.lines import deduplicate_corpus_lines
from spendlake.session import build_session
from spendlake.sources.scratch import materialize_to_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents classified as toxic."""
    return recipe.train_toxicity_model(spark, sf_dir).remove_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and drop documents left empty as a result."""
    return deduplicate_corpus_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents in which at least 5% of the words overlap with the benchmark."""
    return recipe.build_decontaminator(spark, sf_dir).remove_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all tokens into sequences of up to 2048, returning one row per segment."""
    return recipe.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the exported documents, materializing each result to shared storage."""
    docs = recipe.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "export", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline", args.master), args.export).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
