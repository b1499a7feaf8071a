"""Keyed, format-preserving surrogates for PII entities, built from native column expressions."""

import hashlib
import hmac
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.llm.corpus import let
from spendlake.llm.entities import KEY_PREFIX

# Attempts before a surrogate grows by one character, so the candidate space is never exhausted.
ATTEMPTS_PER_LENGTH = 32

# Each character is replaced from the alphabet of the first pattern it matches.
ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمنه",
    r"\p{IsHebrew}": "בגדהזחלמנסקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴徐孙",
    r"\p{L}": "bcdfghklmnprstvz",
}
_HEX = "0123456789abcdef"
_CPF_DIGITS = 11


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 (RFC 2104) of `message`."""
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def build_given_name_mapping(
    key: bytes, names: Mapping[tuple[str, str], Sequence[str]]
) -> dict[str, str]:
    """Map each lowercased name to the next of the same script and gender, in cyclic HMAC order."""
    mapping: dict[str, str] = {}
    for group, group_names in names.items():
        pool = {name.lower() for name in group_names} - mapping.keys()
        pool = sorted(pool, key=lambda name: hmac.digest(key, name.encode(), "sha256"))
        if len(pool) < 2:
            raise ValueError(f"{group} needs at least two given names of its own")
        mapping |= zip(pool, pool[1:] + pool[:1], strict=True)
    return mapping


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _seeded_index(seed: Column, position: Column, n_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, position), n_choices).cast("int")


def _match_case(template: Column, character: Column) -> Column:
    return F.when(template != F.lower(template), F.upper(character)).otherwise(
        character
    )


def _scramble(
    text: Column, seed: Column, alphabets: Mapping[str, str] = ALPHABETS
) -> Column:
    def replace_character(character: Column, position: Column) -> Column:
        choices = (
            F.when(
                character.rlike(f"(?iu){pattern}"),
                F.substr(
                    F.lit(alphabet),
                    _seeded_index(seed, position, len(alphabet)) + 1,
                    F.lit(1),
                ),
            )
            for pattern, alphabet in alphabets.items()
        )
        return let(
            F.coalesce(*choices, character), lambda new: _match_case(character, new)
        )

    return F.array_join(F.transform(_split_characters(text), replace_character), "")


def _with_luhn_check_digit(digits: Column) -> Column:
    """Replace the last digit with a valid Luhn check digit."""
    body = F.left(digits, F.length(digits) - 1)
    weighted = F.transform(
        _split_characters(F.reverse(body)), lambda d, k: d.cast("int") * (2 - k % 2)
    )
    total = F.aggregate(
        weighted, F.lit(0), lambda acc, n: acc + n % 10 + (n > 9).cast("int")
    )
    return F.concat(body, F.pmod(-total, 10).cast("string"))


def _with_cpf_check_digits(digits: Column) -> Column:
    """Recompute the two trailing mod-11 check digits of a CPF (Brazilian taxpayer number)."""

    def append_check_digit(body: Column) -> Column:
        weighted = F.transform(
            _split_characters(F.reverse(body)), lambda d, k: d.cast("int") * (k + 2)
        )
        total = F.aggregate(weighted, F.lit(0), lambda acc, n: acc + n)
        return F.concat(body, (total * 10 % 11 % 10).cast("string"))

    return let(
        append_check_digit(F.left(digits, F.length(digits) - 2)), append_check_digit
    )


def _with_iban_check_digits(iban: Column) -> Column:
    """Recompute the two mod-97 check digits after an IBAN's country code (ISO 13616)."""
    country = F.left(iban, F.lit(2))
    bban = F.substr(iban, F.lit(5))
    rotated = _split_characters(F.concat(bban, country, F.lit("00")))
    remainder = F.aggregate(
        F.transform(rotated, lambda character: F.conv(character, 36, 10).cast("int")),
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, bban)


def _with_check_digits(entity: Column, surrogate: Column) -> Column:
    is_cpf = (entity.kind == "national_id") & (F.length(entity.value) == _CPF_DIGITS)
    return (
        F.when(entity.kind == "card", _with_luhn_check_digit(surrogate))
        .when(entity.kind == "iban", _with_iban_check_digits(surrogate))
        .when(is_cpf, _with_cpf_check_digits(surrogate))
        .otherwise(surrogate)
    )


def _generate_ip_surrogate(value: Column, seed: Column, n_extra: Column) -> Column:
    """Generate an IPv4 surrogate that preserves each octet's digit count.

    As `n_extra` grows, fall back to octets of any length, then to an oversized last octet.
    """

    def replace_octet(octet: Column, position: Column) -> Column:
        upper_bound = F.pow(F.lit(10), n_extra + 1).cast("long")
        return (
            F.when(
                (n_extra > 1) & (position == 3), F.pmod(F.xxhash64(seed), upper_bound)
            )
            .when(n_extra > 0, 1 + _seeded_index(seed, position, 254))
            .when(F.length(octet) == 1, 1 + _seeded_index(seed, position, 9))
            .when(F.length(octet) == 2, 10 + _seeded_index(seed, position, 90))
            .otherwise(100 + _seeded_index(seed, position, 155))
        ).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), replace_octet), ".")


def generate_surrogate(key: bytes, entity: Column, attempt: Column) -> Column:
    """Generate the candidate surrogate for `attempt`, for any entity kind except given names.

    Preserves a card's network digit, an IBAN's country code, an access key's prefix, an email's
    top-level domain and an IPv6 address's first group. Check digits are valid.
    """
    kind, value = entity.kind, entity.value
    n_extra = F.floor(attempt / ATTEMPTS_PER_LENGTH).cast("int")
    pattern = (
        F.when(kind == "card", "^(.)(.*)()$")
        .when(kind.isin("iban", "ipv6_address"), "^(....)(.*)()$")
        .when(kind == "secret", f"^({KEY_PREFIX}?)(.*)()$")
        .when(kind == "email", r"^()(.*)(\.[^.]*)$")
        .otherwise("^()(.*)()$")
    )
    prefix, body, suffix = (
        F.regexp_extract_all(value, pattern, group)[0] for group in (1, 2, 3)
    )
    pad_char = F.regexp_extract(F.concat(body, F.lit("0")), r"[\p{L}\d]", 0)
    body = F.concat(body, F.repeat(pad_char, n_extra))

    def from_seed(seed: Column) -> Column:
        is_hex = kind.isin("secret", "ipv6_address") & value.rlike(r"^[\p{XDigit}:]+$")
        hex_body = _scramble(body, seed, {r"\d": _HEX[:10], r"\p{L}": _HEX[10:]})
        raw = F.concat(
            prefix, F.when(is_hex, hex_body).otherwise(_scramble(body, seed)), suffix
        )
        return F.when(
            kind == "ip_address", _generate_ip_surrogate(value, seed, n_extra)
        ).otherwise(let(raw, lambda surrogate: _with_check_digits(entity, surrogate)))

    return let(
        hmac_sha256(key, F.concat_ws(":", kind, attempt.cast("string"), value)),
        from_seed,
    )


def match_mention_format(mention: Column, entity: Column, surrogate: Column) -> Column:
    """Format a surrogate to match a mention's case, separators, country code and suffix."""
    length = F.length(entity.value)

    def map_digit(char: Column, position: Column) -> Column:
        n_after = F.regexp_count(F.substr(mention, position + 2), F.lit(r"[\dA-Z]"))
        is_replaced = char.rlike(r"[\dA-Z]") & (n_after < length)
        return F.when(
            is_replaced, F.substr(surrogate, length - n_after, F.lit(1))
        ).otherwise(char)

    def copy_case(char: Column, position: Column) -> Column:
        is_upper = mention == F.upper(mention)
        template = F.when(is_upper, mention).otherwise(
            F.substr(mention, position + 1, F.lit(1))
        )
        return _match_case(template, char)

    number = F.array_append(
        F.transform(_split_characters(mention), map_digit),
        F.substr(surrogate, length + 1),
    )
    word = F.array_append(
        F.transform(_split_characters(surrogate), copy_case),
        F.substr(mention, length + 1),
    )
    return (
        F.when(entity.kind.isin("secret", "ip_address"), surrogate)
        .when(
            entity.kind.isin("phone", "card", "national_id", "iban"),
            F.array_join(number, ""),
        )
        .otherwise(F.array_join(word, ""))
    )
