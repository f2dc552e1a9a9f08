"""Running totals and row numbers over groups of any size.

A window function sorts each group in one task, which fails on skewed data where one customer,
currency or collective invoice holds a third of a ledger. This module range-partitions the rows into
slices of about equal size, windows each slice separately, then applies each group's carry-over from
its preceding slices.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ledgermatch.functions.positions import index_in_partition
from ledgermatch.session import shuffle_partitions
from ledgermatch.sources.scratch import checkpoint

ROWS_PER_SLICE = 10_000
SLICES_PER_PARTITION = 4
SLICES_IN_ANY_SESSION = 1024
SAMPLED_KEYS_PER_SLICE = 20

_KEY = "_sort_key"
_SLICE = "_slice"
_PIECE = "_piece"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows that are grouped ``by`` some non-null columns and sorted by ``order`` in each group."""

    sliced: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: Column

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        slice_rows: int | None = None,
    ) -> OrderedGroups:
        """Range-partition ``df`` into slices. Ascending ``order`` must have no ties within a group.

        ``df`` is read several times, so it should be a table scan or materialized. For wide rows,
        set ``slice_rows`` below the default ``ROWS_PER_SLICE``.
        """
        group_hash = f"xxhash64({', '.join(['0', *by])})"
        sort_key = struct(expr(group_hash).alias("_group"), *order)
        row_count = df.count()
        max_slices = max(
            SLICES_PER_PARTITION * shuffle_partitions(df), SLICES_IN_ANY_SESSION
        )
        num_slices = min(row_count // (slice_rows or ROWS_PER_SLICE), max_slices)
        boundaries = RangeBoundaries.of(df, sort_key, row_count, num_slices)

        # Most groups fall between two boundaries, so their rows can skip the binary search.
        split_groups = sorted(
            {str(json.loads(boundary)["_group"]) for boundary in boundaries.keys}
        )
        is_cut = expr(
            f"{group_hash} IN ({', '.join(split_groups)})" if split_groups else "false"
        )
        sliced_df = boundaries.number(df, when(is_cut, sort_key), _SLICE)
        # Sorting on a hash first separates (slice, group) pairs without comparing their columns.
        hashed_df = sliced_df.withColumn(_PIECE, xxhash64(_SLICE, *by))
        return cls(hashed_df, tuple(by), tuple(order), is_cut)

    def accumulate(
        self,
        *,
        sums: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
    ) -> OrderedGroups:
        """Add running aggregate columns. Calls can be chained and share one shuffle of the rows.

        Args:
            sums: sums of non-null values up to and including each row. Sum 1 to get row numbers.
            latest: the last non-null value up to and including each row.
            previous: the last non-null value before each row.
        """
        sums, latest, previous = sums or {}, latest or {}, previous or {}
        fill_cols = [*latest, *previous]
        input_df = self.sliced.withColumns({**sums, **latest, **previous})

        slice_window = Window.partitionBy(_PIECE, _SLICE, *self.by).orderBy(*self.order)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        windowed_df = input_df.withColumns(
            {c: F.sum(c).over(running_window) for c in sums}
            | {c: last(c, ignorenulls=True).over(running_window) for c in latest}
            | {c: last(c, ignorenulls=True).over(preceding_window) for c in previous}
        )

        carryover_df = broadcast(self._carried(input_df, list(sums), fill_cols))
        sum_exprs = {
            c: (col(c) + zeroifnull(f"_carried.{c}")).cast(
                windowed_df.schema[c].dataType
            )
            for c in sums
        }
        fill_exprs = {c: coalesce(c, f"_carried.{c}") for c in fill_cols}
        joined_df = windowed_df.join(carryover_df, [_SLICE, *self.by], "left")
        return replace(
            self, sliced=joined_df.withColumns(sum_exprs | fill_exprs).drop("_carried")
        )

    def rows(self) -> DataFrame:
        """Return the rows with their running aggregates, dropping the internal columns."""
        return self.sliced.drop(_PIECE, _SLICE)

    def _carried(
        self, input_df: DataFrame, sums: list[str], fill_cols: list[str]
    ) -> DataFrame:
        """Compute the carry-over from preceding slices for each slice of a split group.

        Each boundary splits one group, so the result has at most two rows per slice for any input.
        """
        sort_key = struct(*self.order)
        slice_aggregates_df = (
            input_df.filter(self.is_cut)
            .groupBy(_SLICE, *self.by)
            .agg(
                *(F.sum(c).alias(c) for c in sums),
                *(max_by(c, when(isnotnull(c), sort_key)).alias(c) for c in fill_cols),
            )
        )
        preceding_window = (
            Window.partitionBy(*self.by)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover = struct(
            *(F.sum(c).over(preceding_window).alias(c) for c in sums),
            *(
                last(c, ignorenulls=True).over(preceding_window).alias(c)
                for c in fill_cols
            ),
        )
        return slice_aggregates_df.select(_SLICE, *self.by, carryover.alias("_carried"))


@dataclass(frozen=True)
class RangeBoundaries:
    """Ascending JSON-encoded boundary keys that split a sort order into slices of about equal size.

    The choice of boundaries does not affect the results. Because they are literals, slice
    assignment is also deterministic across task retries.
    """

    keys: tuple[str, ...]
    key_type: str

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, row_count: int, num_slices: int
    ) -> RangeBoundaries:
        """Sample boundaries for a struct ``key``. Sample size depends only on ``num_slices``."""
        key_type = df.select(key).schema[0].dataType.simpleString()
        if num_slices < 2 or row_count == 0:
            return cls((), key_type)
        fraction = min(1.0, SAMPLED_KEYS_PER_SLICE * num_slices / row_count)
        sorted_keys_expr = (
            "transform(sort_array(collect_list(key)), key -> to_json(key))"
        )
        sampled_keys_df = df.sample(fraction, seed=0).select(key.alias("key"))
        ((sample,),) = sampled_keys_df.selectExpr(sorted_keys_expr).collect()
        boundaries = (
            sample[len(sample) * i // num_slices]
            for i in range(1, num_slices)
            if sample
        )
        return cls(tuple(dict.fromkeys(boundaries)), key_type)

    def number(self, df: DataFrame, key: Column, name: str) -> DataFrame:
        """Add a slice index: the number of boundaries at or below ``key``, or 0 for a null key.

        This is a binary search with one projection per level, which stays in generated code.
        """
        df = df.withColumns({_KEY: key.cast(self.key_type), name: lit(0)})
        for height in reversed(range(len(self.keys).bit_length())):
            pivots = self.keys[(1 << height) - 1 :: 2 << height]
            pivot_array = from_json(
                lit(f"[{','.join(pivots)}]"), f"array<{self.key_type}>"
            )
            branch_bit = when(get(pivot_array, name) <= col(_KEY), 1).otherwise(0)
            df = df.withColumn(name, expr(f"2 * {name}") + branch_bit)
        return df.drop(_KEY)


def with_row_number(sorted_df: DataFrame, name: str) -> DataFrame:
    """Prepend a 1-based row number column to a sorted DataFrame, preserving row order.

    The sort is checkpointed because recomputing it could sample different partition boundaries.
    Each row number is the row's position in its partition plus the sizes of preceding partitions.
    """
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {"_partition": spark_partition_id(), "_index": index_in_partition()}
        )
    )
    counts = dict(indexed_df.groupBy("_partition").count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=1
    )
    partition_offset = get(
        from_json(lit(str(list(offsets))), "array<bigint>"), "_partition"
    )
    return indexed_df.select(
        (partition_offset + col("_index")).alias(name), *sorted_df.columns
    )
