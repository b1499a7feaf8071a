"""Tests for streaming jobs under restarts, crashes and late data. All input is synthetic."""

import os
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from spendlake.model import PAID
from spendlake.plans.staging import extract_to_bronze, load_history
from spendlake.session import session_settings
from spendlake.sources.export import BRONZE, REQUESTS, STAGING
from spendlake.sources.tables import VersionedTable
from spendlake.streaming import conversations, ingest, jobs, layers
from tests.compare import to_multiset, values
from tests.exports import (
    HEADER,
    NOON,
    drop_folder,
    make_df,
    make_raw_row,
    request,
    write_file,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes rows to a new source file and returns the folder's stream."""
    folder = tmp_path / "arrivals"

    def add_file(table, *rows):
        write_file(folder / f"{len(list(folder.glob('*')))}.parquet", rows, table)
        return spark.readStream.schema(make_df(spark, rows, table).schema).parquet(
            str(folder)
        )

    return add_file


@pytest.fixture
def run_through_crashes(monkeypatch):
    """Run a stream three times: crash before publishing a batch, crash after it, then succeed."""
    original_publish = VersionedTable._publish

    def crash(*_, **__):
        raise RuntimeError("killed")

    def publish_then_crash(*args, **kwargs):
        crash(original_publish(*args, **kwargs))

    def run(start_query):
        for failing_publish in (crash, publish_then_crash):
            with monkeypatch.context() as patch:
                patch.setattr(VersionedTable, "_publish", failing_publish)
                with pytest.raises(StreamingQueryException, match="killed"):
                    start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_csv_files_are_staged_exactly_once(
    spark, lake, tmp_path, checkpoint, run_through_crashes
):
    staging_table = VersionedTable(spark, lake.staging)
    csv_text = HEADER + "2025/01;1\n"
    folder = drop_folder(tmp_path / "drop 100%", {"a.csv": csv_text, "broken.csv": '"'})
    ingest.watch_drop_folder(folder, staging_table, checkpoint).awaitTermination()

    drop_folder(
        tmp_path / "drop 100%",
        {"old copy.csv": csv_text, "_a.csv": csv_text, "empty.csv": ""},
    )
    os.utime(f"{folder}/old copy.csv", (1, 1))
    run_through_crashes(
        lambda: ingest.watch_drop_folder(folder, staging_table, checkpoint)
    )
    for _ in range(2):
        ingest.ingest_skipped_files(folder, staging_table)

    assert values(staging_table.read(), "source_file_name") == [
        "_a.csv",
        "a.csv",
        "old copy.csv",
    ]
    assert values(load_history(staging_table), "status") == [
        "empty",
        *["loaded"] * 3,
        "malformed",
    ]


def test_append_to_silver_is_idempotent_on_batch_replay(spark, lake, checkpoint):
    def run_stream():
        bronze_stream = jobs.watch_bronze(spark, lake.bronze)
        layers.append_to_silver(
            bronze_stream, lake.silver, checkpoint
        ).awaitTermination()

    extract_to_bronze(make_df(spark, [make_raw_row(paid="1")] * 2), lake.bronze, NOON)
    run_stream()
    for commit_file in ("0", ".0.crc"):
        os.remove(f"{checkpoint}/commits/{commit_file}")
    extract_to_bronze(
        make_df(spark, [make_raw_row(paid="x")]), lake.bronze, NOON - timedelta(days=60)
    )
    run_stream()
    silver_df = spark.read.parquet(lake.silver).select("extract_date", PAID)
    assert to_multiset(silver_df) == {
        (date(2026, 1, 15), 1): 2,
        (date(2025, 11, 16), None): 1,
    }


def test_fact_table_keeps_latest_extract_per_period(
    spark, lake, arrive, checkpoint, run_through_crashes
):
    def make_row(day, period, paid):
        return make_raw_row(period, paid, extract_date=date(2026, 1, day))

    fact_table = layers.current_fact_table(spark, lake.gold)
    bronze_stream = arrive(
        BRONZE,
        make_row(15, "2025/01", "1"),
        make_row(15, "2025/02", "2"),
        make_row(15, None, "3"),
    )
    layers.keep_fact_current(bronze_stream, fact_table, checkpoint).awaitTermination()
    same_day = make_row(15, "2025/01", "4")
    older = make_row(9, "2025/02", "5")
    newer = make_row(16, None, "6")
    arrive(
        BRONZE,
        same_day,
        older,
        newer,
        make_row(15, None, "7"),
        make_row(9, "2025/03", "8"),
    )
    run_through_crashes(
        lambda: layers.keep_fact_current(bronze_stream, fact_table, checkpoint)
    )
    assert values(fact_table.read(), PAID) == [1, 2, 4, 6, 8]


def test_late_rows_update_event_month_totals(
    spark, lake, arrive, checkpoint, run_through_crashes
):
    totals_table = VersionedTable(spark, lake.gold)
    staging_stream = arrive(
        STAGING,
        make_raw_row("2022/01", "1"),
        make_raw_row("2025/01", "2"),
        make_raw_row(None, None),
    )
    layers.keep_monthly_totals(
        staging_stream, totals_table, checkpoint
    ).awaitTermination()
    arrive(STAGING, make_raw_row("2022/01", "-10"), make_raw_row(None, None))
    run_through_crashes(
        lambda: layers.keep_monthly_totals(staging_stream, totals_table, checkpoint)
    )
    expected = {(2022, 2, -9): 1, (2025, 1, 2): 1, (None, 2, None): 1}
    assert to_multiset(totals_table.read().select("ano", "n_rows", "paid")) == expected


def test_reload_after_one_year_appends_only_changed_rows(
    spark, lake, arrive, checkpoint, run_through_crashes
):
    deduped_table = VersionedTable(spark, lake.staging)
    reload_time = NOON + timedelta(days=365)
    staging_stream = arrive(
        STAGING, make_raw_row(paid="1"), make_raw_row(paid="1"), make_raw_row(paid=None)
    )
    ingest.drop_reloaded_rows(
        staging_stream, deduped_table, checkpoint
    ).awaitTermination()
    reloaded_rows = (
        make_raw_row(paid=paid, load_timestamp=reload_time)
        for paid in ("1", None, "", "null")
    )
    arrive(
        STAGING, *reloaded_rows, make_raw_row(paid="1", source_file_name="other.csv")
    )
    run_through_crashes(
        lambda: ingest.drop_reloaded_rows(staging_stream, deduped_table, checkpoint)
    )
    assert values(deduped_table.read(), "valor_pago_r") == [None, "", "1", "1", "null"]


def test_late_request_merges_sessions_and_duplicates_count_once(
    spark, lake, arrive, checkpoint, run_through_crashes
):
    def make_request(seconds, statement="SELECT 1"):
        return request(
            int(seconds), statement, requested_at=NOON + timedelta(seconds=seconds)
        )

    def get_session_sizes():
        sessions_df = conversations.sessionize_activity(activity_table.read()).orderBy(
            "started_at"
        )
        return sessions_df.select("n_requests", "n_without_sql").collect()

    activity_table = VersionedTable(spark, lake.gold)
    request_stream = arrive(
        REQUESTS,
        make_request(0),
        make_request(0),
        make_request(1_200),
        make_request(1_800.000001),
    )
    conversations.track_activity(
        request_stream, activity_table, checkpoint
    ).awaitTermination()
    assert get_session_sizes() == [(1, 0), (1, 0), (1, 0)]
    arrive(
        REQUESTS, make_request(600, None), make_request(0), request(9, session_id=None)
    )
    run_through_crashes(
        lambda: conversations.track_activity(request_stream, activity_table, checkpoint)
    )
    assert get_session_sizes() == [(3, 1), (1, 0)]
