"""One command per operator: it reads a Parquet folder and writes its result to a new one."""

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from spendlake.llm.decontamination import Decontaminator
from spendlake.llm.jaccard import JaccardJoin
from spendlake.llm.licenses import LicenseScanner
from spendlake.llm.lines import remove_repeated_lines
from spendlake.llm.memory import use_small_batches
from spendlake.llm.packing import Limits, pack_texts, build_sequences
from spendlake.llm.pii import KEY_ENV_VAR, Pseudonymizer
from spendlake.llm.search import build_index, quantize, search_index, top_k
from spendlake.llm.substrings import remove_repeated_passages
from spendlake.llm.tokens import Vocabulary
from spendlake.llm.toxicity import ToxicityLearner
from spendlake.llm.transcripts import TranscriptModel
from spendlake.session import build_session


def _read_table(beside: DataFrame, path: str) -> DataFrame:
    return beside.sparkSession.read.parquet(path)


def _with_quantized_vectors(rows: DataFrame) -> DataFrame:
    return rows.withColumn("vector", quantize("embedding"))


def near_dedup(rows: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return JaccardJoin(args.width, args.threshold).deduplicate(rows)


def near_links(rows: DataFrame, args: Namespace) -> DataFrame:
    """Count the near copies of each document."""
    return JaccardJoin(args.width, args.threshold).pairs(rows).link_counts()


def passage_dedup(rows: DataFrame, args: Namespace) -> DataFrame:
    """Remove the passages that an earlier document holds."""
    return remove_repeated_passages(rows, args.width)


def line_dedup(rows: DataFrame, args: Namespace) -> DataFrame:
    """Remove the runs of lines that occurred before."""
    return remove_repeated_lines(rows, args.width)


def decontaminate(rows: DataFrame, args: Namespace) -> DataFrame:
    """Remove the documents, or only the spans, that come from a benchmark."""
    cleaner = Decontaminator(_read_table(rows, args.benchmark), args.width)
    return cleaner.remove_spans(rows) if args.spans else cleaner.remove_documents(rows)


def toxicity(rows: DataFrame, args: Namespace) -> DataFrame:
    """Add a toxicity score, learned from a table of confirmed ids and the share of toxic texts."""
    model = ToxicityLearner().fit(
        rows, _read_table(rows, args.confirmed), float(args.prior)
    )
    return rows.withColumn("toxicity", model.score())


def pseudonymize(rows: DataFrame, args: Namespace) -> DataFrame:
    """Replace personal data, with the key in the environment's SPENDLAKE_SURROGATE_KEY."""
    return Pseudonymizer(os.environ.get(KEY_ENV_VAR, "").encode()).replace(rows)


def licenses(rows: DataFrame, args: Namespace) -> DataFrame:
    """List the licenses that documents declare."""
    return LicenseScanner().scan(rows)


def chats(rows: DataFrame, args: Namespace) -> DataFrame:
    """Parse transcripts and render them as ChatML, with a model fitted on labelled ones."""
    return TranscriptModel.fit(_read_table(rows, args.labelled)).format_chats(rows)


def index(rows: DataFrame, args: Namespace) -> DataFrame:
    """Build the M-trees of a table of embeddings, for later searches with --indexed."""
    return build_index(_with_quantized_vectors(rows))


def search(rows: DataFrame, args: Namespace) -> DataFrame:
    """Find each query's embeddings of the greatest inner product."""
    queries = _with_quantized_vectors(_read_table(rows, args.queries))
    if args.indexed:
        return search_index(rows, queries, args.k)
    return top_k(_with_quantized_vectors(rows), queries, args.k)


def pack(rows: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize with a vocabulary file and pack into padded training sequences."""
    vocabulary = Vocabulary.from_file(args.vocabulary, args.end_id, folder=".")
    limits = Limits(
        args.tokens, args.segments, args.loss_tokens or args.tokens, args.max_padding
    )
    return build_sequences(
        pack_texts(rows, vocabulary, limits, prompt=args.prompt), args.tokens
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m spendlake.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(job: Callable, *required: str, **defaults: object) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for argument in ("input", "output", *required):
            command.add_argument(argument)
        for option, default in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag, type=type(default), default=default, help="%(default)s"
            )
        return command

    add(near_dedup, width=5, threshold=Fraction(4, 5))
    add(near_links, width=5, threshold=Fraction(4, 5))
    add(passage_dedup, width=13)
    add(line_dedup, width=3)
    add(decontaminate, "benchmark", width=13).add_argument(
        "--spans", action="store_true"
    )
    add(toxicity, "confirmed", "prior")
    add(pseudonymize)
    add(licenses)
    add(chats, "labelled")
    add(index)
    searching = add(search, "queries", k=5)
    searching.add_argument(
        "--indexed", action="store_true", help="the input is a stored index"
    )
    packing = add(pack, "vocabulary", end_id=1, tokens=2048, segments=128)
    packing.add_argument("--loss-tokens", type=int, help="default: as many as tokens")
    packing.add_argument(
        "--max-padding", type=int, help="cut examples to fill longer gaps"
    )
    packing.add_argument(
        "--prompt", help="a column that precedes the text and bears no loss"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    spark = build_session(f"spendlake {args.job.__name__}", args.master)
    use_small_batches(spark)
    args.job(spark.read.parquet(args.input), args).write.parquet(args.output)
