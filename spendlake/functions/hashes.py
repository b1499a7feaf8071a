"""Hash digests for long strings and fingerprints for groups of rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.functions.text import quoted


def digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle in place of the full text."""
    return F.unhex(F.sha2(text, 256))


def fingerprint(columns: Iterable[str]) -> Column:
    """Aggregate a 128-bit fingerprint that is equal for groups with the same multiset of rows.

    Row hashes are summed, so the result is order-independent and duplicates do not cancel out.
    `xxhash64` skips nulls, so a null indicator is hashed with each column.
    """
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    hash_sums = (
        f"sum(cast(xxhash64({seed}, {hash_inputs}) AS decimal(28,0)))"
        for seed in (1, 2)
    )
    return F.array(*map(F.expr, hash_sums))
