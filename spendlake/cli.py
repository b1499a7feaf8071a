"""The command line: one command per job, for a scheduler or a person to start."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.clock import local_day
from spendlake.functions.money import row_count
from spendlake.model import SOURCE_COLUMNS
from spendlake.operators.star import Star
from spendlake.plans import chains
from spendlake.plans.chains import LAYERS, Lake
from spendlake.plans.reporting import OptionError, discover_reports, run_report
from spendlake.plans.staging import Layout, extract_to_bronze, load_folder
from spendlake.queries.directory import discover_queries
from spendlake.service import chat
from spendlake.service.deadline import TIME_LIMIT_SECONDS
from spendlake.service.desk import COMPLETED, QuestionDesk
from spendlake.service.follow_ups import IDLE_TIMEOUT_SECONDS
from spendlake.service.guard import DEFAULT_LIMIT
from spendlake.service.messages import VALUE_SEPARATOR, row_texts
from spendlake.session import build_session
from spendlake.sources.export import STAGING
from spendlake.sources.jdbc import JdbcTable
from spendlake.sources.parquet import parquet_writer
from spendlake.sources.tables import MissingTableError, VersionedTable
from spendlake.streaming import ingest, jobs

log = logging.getLogger(__name__)


class CommandError(Exception):
    """A command cannot do what it was asked, for a reason that needs no stack trace."""


def load(spark: SparkSession, args: Namespace) -> None:
    """Append the CSV files of a folder to staging."""
    target = _build_lake(args).staging
    _print_load_summary(
        load_folder(
            spark,
            args.folder,
            target,
            args.run_time,
            args.batch,
            _build_layout(args),
            _build_jdbc_table(args),
        )
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Stage each new CSV file of a folder exactly once."""
    staging = VersionedTable(spark, _build_lake(args).staging)
    layout = _build_layout(args)
    checkpoint = f"{staging.path}/_watcher"
    ingest.ingest_skipped_files(args.folder, staging, layout)
    ingest.watch_drop_folder(
        args.folder, staging, checkpoint, every=args.every, layout=layout
    ).awaitTermination()


def extract(spark: SparkSession, args: Namespace) -> None:
    """Copy all of staging into the bronze folder of the run's day."""
    lake = _build_lake(args)
    if database := _build_jdbc_table(args):
        staging = database.read(spark)
    elif args.parquet:
        staging = spark.read.parquet(args.parquet)
    else:
        staging = VersionedTable(spark, lake.staging).read()
    extract_to_bronze(staging, lake.bronze, args.run_time, args.replace_day)


def silver(spark: SparkSession, args: Namespace) -> None:
    """Replace silver with the typed extract of the run's day."""
    lake = _build_lake(args)
    lake.open_silver(spark).refresh(lake.bronze, args.run_time, args.quarantine)


def gold(spark: SparkSession, args: Namespace) -> None:
    """Model silver as the star."""
    lake = _build_lake(args)
    lake.open_gold(spark).refresh(
        lake.open_silver(spark), args.run_time, args.changed_only
    )


def daily(spark: SparkSession, args: Namespace) -> None:
    """Refresh silver and then gold."""
    chains.run_daily(spark, _build_lake(args), args.run_time, args.changed_only)


def run(spark: SparkSession, args: Namespace) -> None:
    """Carry the CSV files of a folder through all layers."""
    lake = _build_lake(args)
    layout = _build_layout(args)
    _print_load_summary(
        chains.run_from_files(spark, args.folder, lake, args.run_time, layout)
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from a folder in which Parquet files land."""
    jobs.start_job(
        spark, args.name, args.source, args.target, args.every
    ).awaitTermination()


def history(spark: SparkSession, args: Namespace) -> None:
    """List the versions of silver or of gold."""
    opened = (
        _build_lake(args).open_gold
        if args.layer == "gold"
        else _build_lake(args).open_silver
    )
    _output_result(opened(spark).history(), args.output)


def restore(spark: SparkSession, args: Namespace) -> None:
    """Bring all tables of gold back to an earlier version, as a new version."""
    _build_lake(args).open_gold(spark).restore(args.version)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the many small loads of staging as few large files."""
    VersionedTable(spark, _build_lake(args).staging).compact()


def unneeded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that the newest versions of the lake's tables do not read."""
    for table in _build_lake(args).versioned_tables(spark):
        for folder in table.unneeded_folders(args.keep):
            print(folder)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a read-only statement on gold."""
    limit = None if args.all else DEFAULT_LIMIT
    outcome = _build_question_service(spark, args).attempt(
        args.statement,
        lambda allowed: _output_result(allowed.limited(limit), args.output),
    )
    if outcome.status != COMPLETED:
        raise CommandError(f"{outcome.status}: {outcome.problem}")


def answer(spark: SparkSession, args: Namespace) -> None:
    """Reply to one request, given as JSON with its list of parameters."""
    print(_build_question_service(spark, args).answer(args.request).text)


def ask(spark: SparkSession, args: Namespace) -> None:
    """Answer a message in Portuguese, on its own or as the next one of a session."""
    if (args.messages is None) != (args.session is None):
        raise CommandError("--messages and --session go together")
    star = Star.from_catalog(spark, _get_registered_lake(spark, args).gold_database)
    earlier = None
    if args.messages:
        earlier = spark.read.parquet(args.messages).filter(
            F.col("session_id") == args.session
        )
    _print_lines(
        chat.ask(star, args.question, args.year, earlier, args.run_time, args.idle)
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on the stored layers."""
    options = {
        key: value for key, _, value in (each.partition("=") for each in args.options)
    }
    _output_result(
        run_report(spark, _get_registered_lake(spark, args), args.name, options),
        args.output,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on an export of the lake's inputs."""
    _output_result(discover_queries()[args.name](spark, args.export), args.output)


def _build_lake(args: Namespace) -> Lake:
    elsewhere = {
        layer: getattr(args, layer) for layer in LAYERS if getattr(args, layer)
    }
    return Lake.under(args.lake, **elsewhere)


def _build_layout(args: Namespace) -> Layout:
    return Layout((*SOURCE_COLUMNS, *args.extra_column), args.as_float)


def _build_jdbc_table(args: Namespace) -> JdbcTable | None:
    if args.jdbc is None:
        return None
    options = json.loads(args.jdbc.read_text())
    return JdbcTable(options.pop("url"), args.jdbc_table, options, args.jdbc_split)


def _get_registered_lake(spark: SparkSession, args: Namespace) -> Lake:
    """A catalog that does not outlive its session gets the stored star registered first."""
    lake = _build_lake(args)
    if not spark.catalog.databaseExists(lake.gold_database):
        lake.open_gold(spark).register()
    return lake


def _build_question_service(spark: SparkSession, args: Namespace) -> QuestionDesk:
    return QuestionDesk(
        spark, _get_registered_lake(spark, args).gold_database, args.time_limit
    )


def _print_load_summary(files: DataFrame) -> None:
    by_status = files.groupBy("status").agg(
        row_count("files"), F.sum("n_rows").alias("rows")
    )
    by_status.orderBy("status").show()


def _output_result(result: DataFrame, output: str | None) -> None:
    if output:
        parquet_writer(result).save(output)
    else:
        print(*result.columns, sep=VALUE_SEPARATOR)
        _print_lines(row_texts(result))


def _print_lines(lines: DataFrame) -> None:
    """All lines, fetched one partition at a time."""
    for (line,) in lines.toLocalIterator():
        print(line)


def _build_parser() -> ArgumentParser:
    shared = (ArgumentParser(add_help=False) for _ in range(8))
    lake, timed, files, jdbc, fact, polling, desk, output = shared
    now = datetime.now(UTC)

    lake.add_argument(
        "--lake", required=True, help="folder with one subfolder per layer"
    )
    for layer in LAYERS:
        lake.add_argument(
            f"--{layer}", metavar="FOLDER", help=f"another place for {layer}"
        )
    timed.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=now,
        help="ISO 8601; default: now",
    )
    files.add_argument("folder", help="where the CSV files lie")
    files.add_argument(
        "--extra-column",
        action="append",
        default=[],
        help="clean name of a further column",
    )
    files.add_argument(
        "--as-float", metavar="COLUMN", help="stage this column as a number"
    )
    jdbc.add_argument(
        "--jdbc", type=Path, help="JSON file with the url and login of a database"
    )
    jdbc.add_argument("--jdbc-table", default=STAGING, help="its staging table")
    jdbc.add_argument("--jdbc-split", help="column to read it in parallel by")
    fact.add_argument(
        "--changed-only", action="store_true", help="leave equal periods untouched"
    )
    polling.add_argument(
        "--every", help="keep polling, as in '1 minute'; default: stop when done"
    )
    desk.add_argument(
        "--time-limit", type=float, default=TIME_LIMIT_SECONDS, help="in seconds"
    )
    output.add_argument("--output", help="write all rows as Parquet to this new folder")

    parser = ArgumentParser(prog="spendlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument("--log-level", default="ERROR", help="of Spark's own log")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(job: Callable[[SparkSession, Namespace], None], *options) -> ArgumentParser:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__, parents=options
        )
        command.set_defaults(job=job)
        return command

    add(load, files, lake, timed, jdbc).add_argument(
        "--batch", help="load once under this name"
    )
    add(watch, files, lake, polling)
    extraction = add(extract, lake, timed, jdbc)
    extraction.add_argument(
        "--parquet", help="a plain Parquet table to take as staging"
    )
    extraction.add_argument(
        "--replace-day",
        action="store_true",
        help="replace an earlier extract of the same day",
    )
    add(silver, lake, timed).add_argument(
        "--quarantine", action="store_true", help="set unusable rows aside"
    )
    add(gold, lake, timed, fact)
    add(daily, lake, timed, fact)
    add(run, files, lake, timed)
    streaming = add(stream, polling)
    streaming.add_argument("name", choices=jobs.JOBS)
    streaming.add_argument(
        "source", help="bronze, staging rows or requests, as the job needs"
    )
    streaming.add_argument(
        "target", help="folder for the table and the stream's checkpoint"
    )
    add(history, lake, output).add_argument(
        "layer", nargs="?", choices=["silver", "gold"]
    )
    add(restore, lake).add_argument(
        "version", type=int, help="as 'history gold' numbers them"
    )
    add(compact, lake)
    add(unneeded, lake).add_argument(
        "--keep", type=int, default=7, help="versions per table"
    )
    statement = add(sql, lake, desk, output)
    statement.add_argument("statement")
    statement.add_argument(
        "--all", action="store_true", help="lift the default row limit"
    )
    add(answer, lake, desk).add_argument("request", type=json.loads)
    question = add(ask, lake, timed)
    question.add_argument("question")
    question.add_argument(
        "--year", type=int, default=local_day(now).year, help="if it names none"
    )
    question.add_argument(
        "--messages", help="Parquet log that holds the session's earlier messages"
    )
    question.add_argument("--session", help="the session that the message continues")
    question.add_argument(
        "--idle",
        type=float,
        default=IDLE_TIMEOUT_SECONDS,
        help="seconds that end a chain",
    )
    stored = add(report, lake, output)
    stored.add_argument(
        "name", choices=sorted(discover_reports()), metavar="name", help="%(choices)s"
    )
    stored.add_argument(
        "options", nargs="*", metavar="option=value", help="such as year=2025"
    )
    named = add(query, output)
    named.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    named.add_argument("export", help="folder with the exported tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session(f"spendlake {args.job.__name__}", args.master)
    spark.sparkContext.setLogLevel(args.log_level)
    try:
        args.job(spark, args)
    except (CommandError, MissingTableError, OptionError) as error:
        log.error("%s", error)
        return 1
    return 0
