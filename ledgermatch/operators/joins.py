"""Skew-tolerant joins that stay parallel when one key accounts for a large share of the rows.

Every join matches on a hash of the key as well as the key itself. This lets the sort compare
numbers first, where ids with a long common prefix would tie.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)

from ledgermatch.session import estimated_bytes, shuffle_partitions

# A key is salted if a sample suggests it has at least this many rows and a disproportionate share.
HOT_KEY_ROWS = 10_000
SAMPLE_FRACTION = 0.001

# Target number of salt buckets (shares) per shuffle partition, and the minimum target overall.
SHARES_PER_PARTITION = 4
MIN_SHARES = 1024

# Fact tables below this size fit easily in a single task and aren't sampled.
SMALL_BYTES = 4 * 1024 * 1024

# Tables of at least this size are filtered by broadcasting up to this many 8-byte key hashes.
LARGE_BYTES = 1024**3
MAX_BROADCAST_HASHES = 10_000_000

# Bloom filter sizing: keys per 64-bit word. Past the word limit, the false positive rate rises.
KEYS_PER_WORD = 5
MAX_FILTER_WORDS = 8_000_000

_FILTERS = ("left_semi", "left_anti")
_ROUTE = "_route"
_SALT = "_salt"
_HAS_FACT = "_has_fact"


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``dimension`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed shuffle partition across tasks, but only if both
    sides come directly from a shuffle and no later step relies on the join's partitioning. An
    aggregation on the same key, before or after, silently disables this. Adding the hash to the
    join condition gives the join its own shuffles, so it can always be split.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = _resolve_join_keys(facts, dimension, on)
    dim_keys = [f"_their_{key}" for key in keys]
    # Compute the hash inline: as a column it would be shuffled too, and it doesn't compress.
    key_pairs = [(_key_hash_sql(keys), _key_hash_sql(dim_keys)), *zip(keys, dim_keys)]
    condition = expr(
        " AND ".join(f"{fact_key} = {dim_key}" for fact_key, dim_key in key_pairs)
    )
    joined = facts.join(
        dimension.withColumnsRenamed(dict(zip(keys, dim_keys))), condition, how
    )
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, dim_key) for key, dim_key in key_pairs[1:]}
        )
    dim_cols = [
        name for name in dimension.columns if name not in keys and how not in _FILTERS
    ]
    return joined.selectExpr(*facts.columns, *dim_cols)


def semi_join(facts: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of ``facts`` whose key appears in ``other``. Both sides may be skewed."""
    keys = _resolve_join_keys(facts, other, on)
    return lookup(facts, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(
    dimension: DataFrame, facts: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows of ``dimension`` whose key does not appear in ``facts``.

    The keys of ``facts`` are deduplicated before the shuffle, which reduces a hot key to one row
    per task.
    """
    keys = _resolve_join_keys(dimension, facts, on)
    distinct_keys = _with_key_hash(facts.select(*keys), keys).distinct()
    unmatched = _with_key_hash(dimension, keys).join(
        distinct_keys, [_ROUTE, *keys], "left_anti"
    )
    return unmatched.selectExpr(*dimension.columns)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str,
    fact_id: str,
) -> DataFrame:
    """Join like ``lookup``, but salt the hot keys. ``how`` may also be ``full``.

    The fact rows of each hot key are distributed by ``fact_id`` over a number of salts that scales
    with the key's size, and its dimension row is replicated for each salt. This does not rely on
    AQE, which never splits a full outer join.

    ``facts`` should be cheap to sample. The sample affects only partitioning, never the result,
    even if the tables have changed since it was taken.
    """
    keys = _resolve_join_keys(facts, dimension, on)
    num_salts = _salt_counts(facts, keys)
    if num_salts is None:
        return lookup(facts, dimension, keys, how)

    fact_salt = coalesce(pmod(F.hash(fact_id), num_salts), lit(-1))
    all_salts = coalesce(sequence(lit(0), num_salts - 1), lit([-1]))
    salted_dimension = dimension.withColumn(_SALT, explode(all_salts))
    salted_facts = facts.withColumns({_SALT: fact_salt, _HAS_FACT: lit(True)})
    joined = lookup(salted_facts, salted_dimension, [_SALT, *keys], how)
    if how != "full":
        return joined.drop(_SALT, _HAS_FACT)
    # An unmatched replica may still match under another salt, so anti join the hot keys separately.
    filtered = joined.filter(f"{_SALT} < 0 OR {_HAS_FACT}").drop(_SALT, _HAS_FACT)
    unmatched = anti_join(
        dimension.filter(num_salts.isNotNull()),
        facts.filter(num_salts.isNotNull()),
        keys,
    )
    return filtered.unionByName(unmatched, allowMissingColumns=True)


def has_hot_key(facts: DataFrame, on: str | Sequence[str]) -> Column:
    """Return whether a row's key is hot in a sample of ``facts``. The result is never null."""
    num_salts = _salt_counts(facts, _resolve_join_keys(facts, facts, on))
    return lit(False) if num_salts is None else num_salts.isNotNull()


def splittable_full_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Build a full outer join, without sampling, from a left and an anti join that AQE can split.

    This shuffles the dimension twice, so prefer ``salted_join`` if the result is always evaluated.
    """
    unmatched = anti_join(dimension, facts, on)
    return lookup(facts, dimension, on).unionByName(unmatched, allowMissingColumns=True)


class KeyBloomFilter:
    """Broadcast Bloom filter on the keys of ``df``, applied at scan time to reduce shuffled rows.

    Each key sets four bits in one word, giving a false positive rate of about 1%. ``df`` is read
    several times, so it should be cheap to read.
    """

    def __init__(self, df: DataFrame, on: str | Sequence[str]) -> None:
        self._rows = df
        self._keys = _resolve_join_keys(df, df, on)

    def candidates(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` with a matching key, and all rows of false positive keys."""
        return table if estimated_bytes(table) < SMALL_BYTES else self._split(table)[0]

    def lookup(self, table: DataFrame, how: str) -> DataFrame:
        """Return the same result as ``lookup(table, df, on, how)``, joining only the candidates."""
        if estimated_bytes(table) < SMALL_BYTES:
            return lookup(table, self._rows, self._keys, how)
        candidates, unmatched = self._split(table)
        joined = lookup(candidates, self._rows, self._keys, how)
        keep_unmatched = how in ("left", "left_anti")
        return (
            joined.unionByName(unmatched, allowMissingColumns=True)
            if keep_unmatched
            else joined
        )

    @cached_property
    def _words(self) -> int:
        return min(self._rows.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)

    def _with_bits(self, df: DataFrame) -> DataFrame:
        bits = (
            f"shiftleft(1L, int(shiftright({_ROUTE}, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
        return _with_key_hash(
            df, _resolve_join_keys(df, self._rows, self._keys)
        ).selectExpr(
            *df.columns,
            f"pmod(shiftright({_ROUTE}, 24), {self._words}) AS _word",
            f"{' | '.join(bits)} AS _bits",
        )

    def _split(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        bitmap = (
            self._with_bits(self._rows)
            .groupBy("_word")
            .agg(bit_or("_bits").alias("_set"))
        )
        # Use a left join: the optimizer would push a later semi join below an inner join.
        probed = self._with_bits(table).join(broadcast(bitmap), "_word", "left")
        is_candidate = expr("(_bits & zeroifnull(_set)) = _bits")
        return tuple(
            probed.filter(condition).select(table.columns)
            for condition in (is_candidate, ~is_candidate)
        )


def prefilter_by_keys(
    table: DataFrame, included_keys: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Prefilter ``table`` before a join, keeping at least the rows that match ``included_keys``.

    When a micro-batch or change set is joined to a large table, filtering during the scan avoids
    shuffling the whole table. If there are too many keys, ``table`` is returned unchanged.
    """
    keys = _resolve_join_keys(table, included_keys, on)
    hashes = _broadcast_hashes(table, included_keys, keys)
    return (
        table if hashes is None else _join_on_key_hash(table, hashes, keys, "left_semi")
    )


def exclude_keys(
    table: DataFrame, excluded_keys: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Remove the rows of ``table`` that match the distinct ``excluded_keys``.

    If there are few such keys, the remaining rows aren't shuffled.
    """
    keys = _resolve_join_keys(table, excluded_keys, on)
    hashes = _broadcast_hashes(table, excluded_keys, keys)
    if hashes is None:
        return lookup(table, excluded_keys, keys, "left_anti")
    hash_collisions = lookup(
        _join_on_key_hash(table, hashes, keys, "left_semi"),
        excluded_keys,
        keys,
        "left_anti",
    )
    return _join_on_key_hash(table, hashes, keys, "left_anti").union(hash_collisions)


def _broadcast_hashes(
    table: DataFrame, df: DataFrame, keys: list[str]
) -> DataFrame | None:
    """Broadcast the key hashes of ``df`` if ``table`` is large and ``df.count()`` is low enough."""
    if estimated_bytes(table) < LARGE_BYTES or df.count() > MAX_BROADCAST_HASHES:
        return None
    return broadcast(_with_key_hash(df, keys).select(_ROUTE).distinct())


def _join_on_key_hash(
    table: DataFrame, hashes: DataFrame, keys: list[str], how: str
) -> DataFrame:
    return _with_key_hash(table, keys).join(hashes, _ROUTE, how).drop(_ROUTE)


def _salt_counts(facts: DataFrame, keys: list[str]) -> Column | None:
    """Return a column with each key's salt count (null unless hot), or None if no key is hot.

    A key outside the ``num_buckets`` most frequent has less than one bucket's share of the rows, so
    the number of hot keys and their total salt count are bounded by session settings, not the data.
    """
    if facts.isStreaming or estimated_bytes(facts) < SMALL_BYTES:
        return None
    num_buckets = max(SHARES_PER_PARTITION * shuffle_partitions(facts), MIN_SHARES)
    hot_keys = (
        _with_key_hash(facts.select(*keys).sample(SAMPLE_FRACTION, seed=0), keys)
        .groupBy(_ROUTE)
        .count()
        .filter(col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
        .orderBy(desc("count"))
        .take(num_buckets)
    )
    total = sum(count for _, count in hot_keys)
    hashes_by_salt_count: dict[int, list[str]] = {}
    for key_hash, count in hot_keys:
        hashes_by_salt_count.setdefault(
            2 << (count * num_buckets // total).bit_length(), []
        ).append(str(key_hash))
    cases = " ".join(
        f"WHEN xxhash64({', '.join(keys)}) IN ({', '.join(key_hashes)}) THEN {num_salts}"
        for num_salts, key_hashes in hashes_by_salt_count.items()
    )
    return expr(f"CASE {cases} END") if hot_keys else None


def _key_hash_sql(keys: list[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _with_key_hash(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.selectExpr(f"{_key_hash_sql(keys)} AS {_ROUTE}", "*")


def _resolve_join_keys(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> list[str]:
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(
                f"Both sides must give {key} the same type, or it hashes differently"
            )
    return keys
