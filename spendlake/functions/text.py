"""Text normalization for matching that ignores case, accents and extra spaces."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode blocks containing precomposed Latin, Greek and Cyrillic letters.
_ALPHABET_BLOCKS = (range(0x00C0, 0x0530), range(0x1E00, 0x2000))


def remove_accents(text: str) -> str:
    """Apply NFD normalization to a Python string and strip combining marks."""
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(char for char in decomposed if not unicodedata.combining(char))


_BASE_LETTERS = {
    letter: remove_accents(letter)
    for block in _ALPHABET_BLOCKS
    for letter in map(chr, block)
    if letter.islower()
    and len(remove_accents(letter)) == 1
    and remove_accents(letter) != letter
}


def quoted(name: str) -> str:
    """Quote and escape a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def lower_unaccented(text: Column | str) -> Column:
    """Lowercase text and strip accents from both precomposed and decomposed characters."""
    accented_chars = "".join(_BASE_LETTERS)
    base_chars = "".join(_BASE_LETTERS.values())
    return F.regexp_replace(
        F.translate(F.lower(text), accented_chars, base_chars), r"\p{M}", ""
    )


def normalize_text(text: Column | str) -> Column:
    """Lowercase, strip accents, and trim and collapse spaces; null if the result is empty."""
    return F.nullif(normalize_join_key(text), F.lit(""))


def normalize_join_key(text: Column | str) -> Column:
    """Normalize a join key like `normalize_text`, but return an empty string instead of null."""
    return F.coalesce(
        F.trim(F.regexp_replace(lower_unaccented(text), " {2,}", " ")), F.lit("")
    )


def one_edit_keys(text: Column) -> Column:
    """Build fuzzy join keys by hashing the text with a wildcard at each character and each gap.

    Two distinct strings share a key exactly when their Levenshtein distance is 1 (barring rare
    hash collisions), so an equi-join finds all such pairs.
    """
    length = F.length(text)

    def hash_wildcard_variants(width: int) -> Column:
        return F.transform(
            F.sequence(F.lit(0), length - width),
            lambda prefix_len: F.xxhash64(
                F.left(text, prefix_len), F.substr(text, prefix_len + (width + 1))
            ),
        )

    return F.concat(hash_wildcard_variants(1), hash_wildcard_variants(0))
