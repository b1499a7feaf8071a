"""Tests for column expressions, using explicit cases and random text checked against a Python reference."""

import random
import re
import unicodedata
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendlake.functions import clock
from spendlake.functions.codes import parse_code, parse_text_code
from spendlake.functions.hashes import fingerprint
from spendlake.functions.money import format_money, parse_float, parse_money
from spendlake.functions.periods import (
    year_pushdown_filter,
    parse_period,
    semester,
    year_start,
)
from spendlake.functions.text import normalize_text


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression on a `text` column and maps each input to its result."""

    def evaluate(expression, texts):
        df = spark.createDataFrame(
            pa.table({"text": pa.array(list(texts), pa.string())})
        )
        return dict(df.select("text", expression).collect())

    return evaluate


def generate_random_texts(tokens, longest=7):
    rng = random.Random(1)
    return {
        "".join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(20_000)
    }


def reference_parse_money(text):
    normalized = text.replace("R$", "").replace(".", "").replace(",", ".").strip(" ")
    match = re.fullmatch(
        r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))(?:[eE]([+-]?[0-9]+))?", normalized
    )
    if not match:
        return None
    amount = Decimal(f"{match[1]}e{max(-999, min(999, int(match[2] or 0)))}")
    if amount.copy_abs() >= Decimal("9999999999999999.995"):
        return None
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def code_by_rule(text):
    match = re.fullmatch(r" *([+-]?[0-9]+)(\.[0-9]*)? *", text)
    return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None


def test_parse_money_handles_common_formats_and_edge_cases(apply):
    valid_cases = {
        "R$ 1.500,00": "1500.00",
        "R$ -1,00": "-1.00",
        "1.234.567,895": "1234567.90",
        "-0,005": "-0.01",
        "12.5": "125.00",
        "1,5E3": "1500.00",
        "0e99999999999": "0.00",
        "1e-999999999": "0.00",
        "9.999.999.999.999.999,99": "9999999999999999.99",
    }
    invalid_inputs = (
        None,
        "",
        " ",
        "nan",
        "(1,00)",
        "-R$ 1,00",
        "R$ 1,00",
        "1" + "0" * 16,
    )
    expected = {text: Decimal(amount) for text, amount in valid_cases.items()}
    expected |= dict.fromkeys(invalid_inputs)
    assert apply(parse_money("text"), expected) == expected


def test_parse_money_matches_reference_on_random_text(apply):
    texts = generate_random_texts(
        [*"0011559,,.. -+eE", "R$", "R", "99999999", "\t", "\n", "٣", "d"]
    )
    assert apply(parse_money("text"), texts) == {
        text: reference_parse_money(text) for text in texts
    }


def test_formatted_money_round_trips(apply):
    texts = (
        "R$ 0,00",
        "R$ -0,50",
        "R$ 999,99",
        "R$ 1.234,56",
        "R$ -9.007.199.254.740.993,01",
    )
    assert apply(format_money(parse_money("text")), texts) == {
        text: text for text in texts
    }


def test_parse_float_preserves_decimals_and_rejects_currency_symbol(apply):
    expected = {
        "1.500,255": 1500.255,
        " -1e2 ": -100.0,
        "R$ 1,00": None,
        "NaN": None,
        "1d": None,
    }
    assert apply(parse_float("text"), expected) == expected


def test_parse_code_matches_reference(apply):
    texts = generate_random_texts(
        [*"00012. -+E", "2147483647", "2147483648", "\t", "\n", "٣"], longest=5
    )
    texts |= {"0032", " 5 ", "12.7", "21QX", "1E03", "-2147483648", "0" * 30 + "7"}
    assert apply(parse_code("text"), texts) == {
        text: code_by_rule(text) for text in texts
    }


def test_parse_text_code_preserves_letters_and_leading_zeros(apply):
    expected = {" 20rp ": "20RP", "0181": "0181", "  ": None, None: None}
    assert apply(parse_text_code("text"), expected) == expected


def test_parse_period_matches_reference_on_random_text(apply):
    texts = generate_random_texts(
        ["2025", "01", "13", "/", "/", " ", ".", "-", "0", "x", "\n"], longest=5
    )
    expected = {
        text: tuple(map(code_by_rule, f"{text}/".split("/")[:2])) for text in texts
    }
    assert apply(F.struct(*parse_period("text").values()), texts) == expected

    periods_in_2025 = [text for text, (year, _) in expected.items() if year == 2025]
    assert all(apply(year_pushdown_filter("text", 2025), periods_in_2025).values())


def test_semester_and_year_start(spark):
    expected = {
        (2025, 6): (1, date(2025, 1, 1)),
        (2025, 7): (2, date(2025, 1, 1)),
        (9999, 13): (2, date(9999, 1, 1)),
        (999, 0): (1, None),
        (202503, None): (None, None),
    }
    periods_df = spark.createDataFrame(list(expected), "ano int, mes int")
    rows = periods_df.select("*", semester(), year_start()).collect()
    assert {row[:2]: row[2:] for row in rows} == expected


def test_normalize_text_ignores_case_accents_and_extra_spaces(apply):
    variants = (
        "Ação  Única ",
        " AÇÃO ÚNICA",
        unicodedata.normalize("NFD", "Ação Única"),
    )
    expected = dict.fromkeys(variants, "acao unica") | {
        "  ": None,
        None: None,
        "a\tb": "a\tb",
    }
    assert apply(normalize_text("text"), expected) == expected


def test_local_day_rolls_over_at_3am_utc(spark):
    day_end = datetime(2026, 1, 1, 2, 59, 59, 999_999, tzinfo=UTC)
    day_start = datetime(2026, 1, 1, 12, tzinfo=timezone(timedelta(hours=9)))
    expected = (date(2025, 12, 31), date(2026, 1, 1))
    df = (
        spark.range(1)
        .select(clock.timestamp_literal(day_end), clock.timestamp_literal(day_start))
        .toDF("a", "b")
    )
    assert (clock.local_day(day_end), clock.local_day(day_start)) == expected
    assert (
        df.select(clock.local_day_of("a"), clock.local_day_of("b")).first() == expected
    )


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    groups = {
        "plain": [(1, None), (2, 3)],
        "reordered": [(2, 3), (1, None)],
        "null moved": [(None, 1), (2, 3)],
        "values swapped": [(1, 3), (2, None)],
        "pair of copies": [(1, None), (2, 3), (2, 3), (2, 3)],
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    df = spark.createDataFrame(rows, "name string, a int, b int")
    fingerprints = dict(
        df.groupBy("name").agg(fingerprint(["a", "b"]).cast("string")).collect()
    )
    assert fingerprints.pop("reordered") == fingerprints["plain"]
    assert len(set(fingerprints.values())) == len(fingerprints)
