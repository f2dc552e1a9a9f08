"""Deterministic random values that are independent of partitioning.

``rand(seed)`` can return different values on different clusters. Hashing the seed, purpose and
row number makes the values reproducible across clusters and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import element_at, lit, pmod, xxhash64


def random_int_between(
    low: int, high: int, *, seed: int, purpose: str, row: Column
) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    row_hash = xxhash64(lit(f"{seed}/{purpose}"), row)
    return (pmod(row_hash, lit(high - low + 1)) + low).cast("int")


def random_choice(
    choices: Sequence[str], *, seed: int, purpose: str, row: Column
) -> Column:
    """Select one of ``choices`` uniformly at random."""
    position = random_int_between(1, len(choices), seed=seed, purpose=purpose, row=row)
    return element_at(lit(list(choices)), position)
