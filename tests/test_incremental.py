from datetime import date, timedelta

from spendlake.model import PAID
from spendlake.operators.silver import to_silver
from spendlake.plans import incremental
from spendlake.sources.tables import VersionedTable
from tests.compare import get_file_mtimes, values
from tests.exports import NOON, make_df, make_raw_row


def test_only_added_and_changed_periods_are_written(spark, lake):
    def make_silver_df(amounts_by_month):
        rows = (
            make_raw_row(f"2025/{month}", str(amount))
            for month, amounts in amounts_by_month.items()
            for amount in amounts
        )
        return to_silver(make_df(spark, rows))

    gold = lake.open_gold(spark)
    gold.write_changed_periods(
        make_silver_df({1: [1], 2: [1, 2], 3: [1, 1, 3, 3], None: [1]}), NOON
    )
    initial_files = set(gold.fact.read().inputFiles())
    batch_df = make_silver_df({2: [2, 1], 3: [2, 2, 2, 2], 4: [4], None: [1, 1]})

    outcomes_df = gold.write_changed_periods(batch_df, NOON)
    expected = {
        1: "kept",
        2: "unchanged",
        3: "rewritten",
        4: "added",
        None: "rewritten",
    }
    assert dict(outcomes_df.select("mes", "outcome").collect()) == expected
    assert values(gold.fact.read(), PAID) == [1, 1, 1, 1, 2, 2, 2, 2, 2, 4]
    mtimes_before_rerun = get_file_mtimes(gold.fact.path)
    retained_files = initial_files & set(gold.fact.read().inputFiles())
    assert {path.split("/")[-2] for path in retained_files} == {"mes=1", "mes=2"}

    gold.write_changed_periods(batch_df, NOON)
    assert get_file_mtimes(gold.fact.path) == mtimes_before_rerun


def test_adding_or_dropping_measure_rewrites_periods(spark, lake):
    gold = lake.open_gold(spark)
    silver_df = to_silver(make_df(spark, [make_raw_row(paid="7")]))
    gold.write_fact(silver_df.drop(PAID), NOON)
    for batch_df, expected_paid in ((silver_df, 7), (silver_df.drop(PAID), None)):
        assert values(gold.write_changed_periods(batch_df, NOON), "outcome") == [
            "rewritten"
        ]
        assert values(gold.fact.read(), PAID) == [expected_paid]


def test_merge_keeps_latest_load_per_file_regardless_of_arrival_order(spark, lake):
    def make_load(file_name, offset_days, *amounts):
        audit_columns = {
            "source_file_name": file_name,
            "load_timestamp": NOON + timedelta(days=offset_days),
        }
        return [make_raw_row(paid=amount, **audit_columns) for amount in amounts]

    table = incremental.latest_loads_table(spark, lake.silver)
    initial_rows = (
        make_load("a", 0, "1", "2") + make_load("b", 1, "3") + make_load("c", -100, "4")
    )
    newer_rows = make_load("a", 40, "5") + make_load("a", 80, "6", "6")
    for rows in (initial_rows, newer_rows):
        incremental.merge_latest_loads(table, to_silver(make_df(spark, rows)))
    assert values(table.read(), PAID) == [3, 4, 6, 6]
    assert len(set(table.version(0).folders) & set(table.version(1).folders)) == 1

    for rows in (newer_rows, initial_rows + make_load("b", -5, "9")):
        incremental.merge_latest_loads(table, to_silver(make_df(spark, rows)))
    assert len(table.history()) == 2


def test_dimension_merge_retains_inactive_members_and_ignores_stale_names(spark, lake):
    names_by_day = {
        12: [("1", "Antiga"), ("2", "Extinta")],
        15: [("1", "Nova"), ("1", "Nova"), ("1", "Erro")],
        16: [("1", None), ("3", None)],
        13: [("1", "Atrasada")],
    }
    table = VersionedTable(spark, lake.gold)
    for day in (12, 15, 16, 16, 13):
        rows = (
            make_raw_row(codigo_gestao=id, nome_gestao=name)
            for id, name in names_by_day[day]
        )
        silver_df = to_silver(make_df(spark, rows))
        incremental.merge_dimension_members(table, silver_df, date(2026, 1, day))
    members_df = table.read().filter("dimension = 'gestao'")
    actual_df = members_df.selectExpr(
        "id", "nome", "day(first_seen)", "day(last_seen)", "is_active"
    )
    assert sorted(actual_df.collect()) == [
        (1, "Nova", 12, 16, True),
        (2, "Extinta", 12, 12, False),
        (3, None, 16, 16, True),
    ]
