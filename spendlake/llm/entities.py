"""Detecting personal data and secrets with built-in regular expressions."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.llm.corpus import let

# Common given names by script and gender. A deployment passes its own, longer lists.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Ana Anna Beatriz Camille Carmen Claire Elizabeth Emily Emma Fernanda Hannah Isabel "
        "Jane Jennifer Jessica Julia Katharina Laura Linda Lucía Maria Marie Mary Olivia Patricia "
        "Sarah Sofia Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Andreas Antonio Carlos Charles Daniel David Diego Francisco George Hans Jacques James "
        "Javier João John José Joseph Juan Klaus Lucas Michael Miguel Paul Pedro Peter Pierre "
        "Richard Robert Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Ελένη Ιωάννα Μαρία Σοφία".split(),
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Forms of address, after which a capitalised word is a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Sr Sra Herr Frau Mme".split()

# Endings of family names that tell their bearer's gender.
GENDERED_ENDING = r"(?<=..)(?:ова?|ева?|ина?|ский|ская|ος|ου|ης|η|ski|ska|ová)$"

# The fixed beginnings of well-known kinds of access keys.
KEY_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-)"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_KEY_CHAR = r"[\w+/\-]"

# Where two kinds match at one place, the first listed wins.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+\-]{0,255}+@(?:[\p{L}\p{N}\-]{1,63}\.){1,8}\p{L}{2,24}",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "ipv6_address": (
        r"(?i:[23]\p{XDigit}{3}|f[cd]\p{XDigit}{2}|fe80)"
        rf"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})"
    ),
    "card": r"\d{4}(?:[ \-]?\d{4}){3}|3[47]\d\d[ \-]?\d{6}[ \-]?\d{5}",
    "national_id": r"\d{3}-\d\d-\d{4}|\d{3}\.\d{3}\.\d{3}-\d\d",
    "ip_address": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "phone": (
        r"(?:\+\d{1,3}[ .\-]?)?(?:\(\d{2,4}\) ?\d{3,5}[ .\-]?|\d{3}[.\-]\d{3}[.\-])\d{4}"
        r"|\+\d(?:[ .\-]?\d){7,13}"
    ),
}
_NUMERIC_KINDS = ("card", "national_id", "ip_address", "phone")
_SECRET_PATTERN = (
    rf"(?={_KEY_CHAR}{{12}})(?:{KEY_PREFIX}{_KEY_CHAR}{{16}}"
    r"""|(?<=(?i:token|secret|password|key)["']? {0,3}[=:] {0,3}["']?))"""
    rf"{_KEY_CHAR}*+"
)
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_CAPITALISED_WORD = r"\p{Lu}\p{L}{1,63}+"


@dataclass(frozen=True)
class PiiDetector:
    """Finds the mentions in a text and tells which entity each one stands for.

    A person is a title or a known given name followed by a capitalised word. Once a text has named
    someone like that, each word of the name is a mention wherever it stands in that text.
    """

    given_names: Mapping[tuple[str, str], Sequence[str]] = field(
        default_factory=GIVEN_NAMES.copy
    )

    @property
    def _given(self) -> list[str]:
        return [name for names in self.given_names.values() for name in names]

    def pattern(self, text: Column) -> Column:
        """The regular expression that matches each mention of this text."""
        given = "|".join(map(re.escape, self._given))
        titles = "|".join(TITLES)
        person = (
            rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){_START}(?:(?:{titles})\.? |(?=(?:{given}) ))"
            rf"((?:(?:{given}) ){{0,4}}{_CAPITALISED_WORD}(?:-{_CAPITALISED_WORD})?)"
        )
        persons = F.array_join(F.regexp_extract_all(text, F.lit(person)), " ")
        names = F.array_join(F.array_distinct(F.split(persons, "[ -]")), "|")
        anyone = let(names, lambda n: F.when(n != "", F.concat_ws("|", n, F.upper(n))))
        numbers = "|".join(PATTERNS[kind] for kind in _NUMERIC_KINDS)
        others = "|".join(
            pattern for kind, pattern in PATTERNS.items() if kind not in _NUMERIC_KINDS
        )
        fixed = rf"{others}|(?=[\d+(])(?:{numbers})|{_SECRET_PATTERN}"
        return F.format_string(
            f"{_START}(?:%s){_END}", F.concat_ws("|", F.lit(fixed), anyone)
        )

    def entity(self, mention: Column) -> Column:
        """The `kind` and the `value` that all spellings of one entity share."""
        kind = F.when(
            F.lower(mention).isin([name.lower() for name in self._given]), "given_name"
        )
        for name, pattern in PATTERNS.items():
            kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
        is_name = mention.rlike(r"^(?:(?:\p{Lu}\p{Ll}+){1,2}|\p{Lu}+)$")
        kind = kind.when(
            is_name & ~mention.rlike(f"^{KEY_PREFIX}.{{16}}"), "family_name"
        )

        def with_value(kind: Column) -> Column:
            digits = F.regexp_replace(mention, r"^\+\d{1,3}(?=\D)|\D", "")
            stem = F.regexp_replace(F.lower(mention), GENDERED_ENDING, "")
            value = (
                F.when(kind == "secret", mention)
                .when(kind == "phone", F.right(digits, F.lit(10)))
                .when(kind.isin("card", "national_id"), digits)
                .when(kind == "iban", F.replace(mention, F.lit(" ")))
                .when(kind == "family_name", stem)
                .otherwise(F.lower(mention))
            )
            return F.struct(kind.alias("kind"), value.alias("value"))

        return let(kind.otherwise("secret"), with_value)
