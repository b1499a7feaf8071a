"""Derive column names and types from headers by convention instead of an explicit schema.

header            staged name       clean name      silver name   silver type
Valor Pago (R$)   valor_pago_(r$)   valor_pago_r    vl_pago_r     decimal(18,2)
Código Gestão     código_gestão     codigo_gestao   cd_gestao     int
Nome Gestão       nome_gestão       nome_gestao     nm_gestao     unchanged
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.functions.text import lower_unaccented, remove_accents
from spendlake.model import MONEY_TYPE, PERIOD_TEXT

# Abbreviations for silver column names, applied in order as substring replacements.
ABBREVIATIONS = {"codigo": "cd", "nome": "nm", "valor": "vl"}

MONEY_PREFIX = "vl_"
CODE_PREFIX = "cd_"
TYPE_BY_PREFIX = {MONEY_PREFIX: MONEY_TYPE, CODE_PREFIX: "int"}

# Keywords that identify a period column with a nonstandard name, most specific first.
PERIOD_KEYWORDS = (("ano", "mes", "lancamento"), ("ano", "mes"))


def staged_name(header: str) -> str:
    return header.replace(" ", "_").lower().strip()


def clean_name(header: str) -> str:
    sanitized = "".join(re.findall("[a-z0-9_]", remove_accents(staged_name(header))))
    return "_".join(word for word in sanitized.split("_") if word)


def silver_name(header: str) -> str:
    name = clean_name(header)
    for word, abbreviation in ABBREVIATIONS.items():
        name = name.replace(word, abbreviation)
    return name


def infer_silver_type(name: str) -> str | None:
    """Infer a silver column's data type from its prefix, or return None if no cast is needed."""
    return next(
        (dtype for prefix, dtype in TYPE_BY_PREFIX.items() if name.startswith(prefix)),
        None,
    )


def find_period_column(names: Sequence[str]) -> str | None:
    """Find the period column among cleaned column names, or return None."""
    candidates = (
        name
        for keywords in PERIOD_KEYWORDS
        for name in names
        if all(word in name for word in keywords)
    )
    return PERIOD_TEXT if PERIOD_TEXT in names else next(candidates, None)


def describe_headers(raw_headers: Column) -> Column:
    """Map a Latin-1 header array to structs of `raw`, `staged`, `clean`, `silver` and `type`."""

    def normalize_header(header: Column) -> Column:
        lowercased = F.lower(F.translate(header, " ", "_"))
        trimmed = F.btrim(
            lowercased, F.lit("".join(filter(str.isspace, map(chr, range(256)))))
        )
        sanitized = F.regexp_replace(
            F.regexp_replace(lower_unaccented(trimmed), "[^a-z0-9_]", ""), "_+", "_"
        )
        clean = F.btrim(sanitized, F.lit("_"))
        return F.struct(
            header.alias("raw"), trimmed.alias("staged"), clean.alias("clean")
        )

    def add_silver_name(header: Column) -> Column:
        name = header.clean
        for word, abbreviation in ABBREVIATIONS.items():
            name = F.replace(name, F.lit(word), F.lit(abbreviation))
        return header.withField("silver", name)

    def add_silver_type(header: Column) -> Column:
        type_cases = (
            F.when(header.silver.startswith(prefix), dtype)
            for prefix, dtype in TYPE_BY_PREFIX.items()
        )
        return header.withField("type", F.coalesce(*type_cases, F.lit("string")))

    return F.transform(
        F.transform(F.transform(raw_headers, normalize_header), add_silver_name),
        add_silver_type,
    )


def find_period_column_expr(names: Column) -> Column:
    """Apply the `find_period_column` logic to an array column of cleaned names."""

    def find_first_match(pattern: str) -> Column:
        return F.get(F.filter(names, lambda name: name.rlike(pattern)), 0)

    patterns = (
        "^" + "".join(f"(?=.*{word})" for word in keywords)
        for keywords in PERIOD_KEYWORDS
    )
    return F.coalesce(
        find_first_match(f"^{PERIOD_TEXT}$"), *map(find_first_match, patterns)
    )
