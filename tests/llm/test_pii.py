"""Every name, address, number and credential here is made up for the tests."""

import hmac
import re

import pytest
import regex
from pyspark.sql import functions as F

from spendlake.llm.entities import GIVEN_NAMES
from spendlake.llm.pii import Pseudonymizer
from spendlake.llm.surrogates import hmac_sha256
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df

TEST_KEY = b"a key made up for the tests"
REPLACEMENT_PATTERNS = {
    "Jo.Doe7@Mail.example.org": r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@[A-Z][a-z]{3}\.[a-z]{7}\.org",
    "+1 (555) 555-0142": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "555.555.0142": r"\d{3}\.\d{3}\.\d{4}",
    "+33 1 23 45 67 89": r"\+33 \d( \d\d){4}",
    "4000 1234 5678 9010": r"4\d{3}( \d{4}){3}",
    "4000123456789010": r"4\d{15}",
    "000-12-3456": r"\d{3}-\d\d-\d{4}",
    "123.456.789-09": r"\d{3}\.\d{3}\.\d{3}-\d\d",
    "GB00 MADE 0000 1111 2222 33": r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d",
    "GB00MADE00001111222233": r"GB\d\d[A-Z]{4}\d{14}",
    "2001:db8::8a2e:7334": r"2001:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{4}",
    "2001:DB8:0:1:2:3:4:FF": r"2001:[A-F]{2}\d(:\d){5}:[A-F]{2}",
    "192.0.2.17": r"[12]\d\d\.\d\.\d\.\d\d",
    'token = "00ff00ff00ff00ff00ff"': r'token = "[0-9a-f]{20}"',
    "ghp_MadeUpMadeUpMadeUp00": r"ghp_(?:[A-Z][a-z]+){6}\d\d",
}
PERSON_NAMES_TEXT = (
    "Maria Quelle met Dr. John Oster. Ms Quelle paid; OSTER thanked Maria."
)
CYRILLIC_NAMES_TEXT = "Ольга Петрова и Иван Петров"
NO_PII_TEXT = (
    "Version 1.2.3.4.5 of 2024-01-02 cost 1,234.56 in New York. The key: none. See a@b."
)
NO_PII_TEXT += " At 12:30:45 face::add ran, see 2024:12:31 and EU27 DATA."
SAMPLE_TEXTS = [
    *REPLACEMENT_PATTERNS,
    "jo.doe7@mail.example.org",
    PERSON_NAMES_TEXT,
    CYRILLIC_NAMES_TEXT,
    NO_PII_TEXT,
    *EDGE_CASE_TEXTS,
]
SAMPLE_TEXTS.append("word " * 100_000 + "192.0.2.17")


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, str]:
    rows = [*enumerate(SAMPLE_TEXTS), (0, SAMPLE_TEXTS[0]), (None, SAMPLE_TEXTS[0])]
    result_df = Pseudonymizer(TEST_KEY).replace(
        samples.with_clashing_columns(create_documents_df(spark, rows))
    )
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows) and all(
        map(samples.kept_clashing_columns, result_rows)
    )
    assert len({row.text for row in result_rows if not row.doc_id}) == 1
    assert "Python" not in samples.get_executed_plan(result_df)
    return {SAMPLE_TEXTS[row.doc_id or 0]: row.text for row in result_rows}


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("original", REPLACEMENT_PATTERNS)
def test_surrogate_differs_from_original_and_preserves_format(replaced, original):
    assert replaced[original] != original and re.fullmatch(
        REPLACEMENT_PATTERNS[original], replaced[original]
    )


def test_entity_variants_map_to_same_surrogate_across_documents(replaced):
    assert (
        replaced["Jo.Doe7@Mail.example.org"].lower()
        == replaced["jo.doe7@mail.example.org"]
    )
    assert extract_digits(replaced["+1 (555) 555-0142"]) == "1" + extract_digits(
        replaced["555.555.0142"]
    )
    assert (
        extract_digits(replaced["4000 1234 5678 9010"]) == replaced["4000123456789010"]
    )
    assert replaced[SAMPLE_TEXTS[-1]] == "word " * 100_000 + replaced["192.0.2.17"]


def test_surrogate_card_number_passes_luhn_check(replaced):
    digits = map(int, reversed(replaced["4000123456789010"]))
    assert (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def test_surrogate_iban_and_cpf_have_valid_check_digits(replaced):
    iban = replaced["GB00MADE00001111222233"]
    assert iban == replaced["GB00 MADE 0000 1111 2222 33"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1

    cpf_digits = list(map(int, extract_digits(replaced["123.456.789-09"])))
    for position in (9, 10):
        remainder = (
            sum(
                digit * (position + 1 - i)
                for i, digit in enumerate(cpf_digits[:position])
            )
            % 11
        )
        assert cpf_digits[position] == (11 - remainder if remainder > 1 else 0)


def test_surrogate_names_preserve_gender_and_coreference(replaced):
    pattern = r"(\w+) (\w+) met Dr\. (\w+) (\w+)\. Ms \2 paid; (\w+) thanked \1\."
    match = re.fullmatch(pattern, replaced[PERSON_NAMES_TEXT])
    female_given, female_surname, male_given, male_surname, uppercase_surname = (
        match.groups()
    )
    assert (
        female_given in GIVEN_NAMES["latin", "female"]
        and male_given in GIVEN_NAMES["latin", "male"]
    )
    assert uppercase_surname == male_surname.upper()
    assert not {female_given, female_surname, male_given, male_surname} & {
        "Maria",
        "Quelle",
        "John",
        "Oster",
    }


def test_surrogate_names_preserve_script_and_gendered_suffixes(replaced):
    match = regex.fullmatch(
        r"(\w+) (\p{Cyrillic}{4})ова и (\w+) \2ов", replaced[CYRILLIC_NAMES_TEXT]
    )
    assert match[1] in GIVEN_NAMES["cyrillic", "female"] and match[2] != "Петр"
    assert match[3] in GIVEN_NAMES["cyrillic", "male"]


def test_text_without_pii_is_unchanged(replaced):
    assert all(replaced[text] == text for text in [NO_PII_TEXT, *EDGE_CASE_TEXTS])


def test_surrogates_are_unique_and_disjoint_from_originals_when_format_space_is_exhausted(
    spark,
):
    names = [consonant + vowel for consonant in "BCDFGHKLMN" for vowel in "aeiou"]
    corpus_df = create_documents_df(spark, enumerate(f"Mr {name}" for name in names))
    surrogates = {
        row.text.removeprefix("Mr ")
        for row in Pseudonymizer(TEST_KEY).replace(corpus_df).collect()
    }
    assert len(surrogates) == len(names) and not surrogates & set(names)


def test_surrogate_is_deterministic_per_key(spark, replaced):
    corpus_df = create_documents_df(spark, [(77, SAMPLE_TEXTS[0])])
    assert (
        Pseudonymizer(TEST_KEY).replace(corpus_df).first().text
        == replaced[SAMPLE_TEXTS[0]]
    )
    assert (
        Pseudonymizer(b"another").replace(corpus_df).first().text
        != replaced[SAMPLE_TEXTS[0]]
    )


@pytest.mark.parametrize("key", [TEST_KEY, TEST_KEY * 5])
def test_hmac_sha256_matches_stdlib(spark, key):
    (actual,) = spark.range(1).select(hmac_sha256(key, F.lit("olá"))).first()
    assert actual == hmac.digest(key, "olá".encode(), "sha256").hex()


def test_empty_input_returns_no_rows(spark):
    assert (
        Pseudonymizer(TEST_KEY).replace(create_documents_df(spark, [])).collect() == []
    )
