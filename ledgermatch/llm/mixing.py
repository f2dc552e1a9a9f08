"""Interleave sources at target weights with Pfair scheduling, using only Spark expressions.

Each source's rows are ordered by hash and split into blocks. Block i (zero-based) of a source with
weight w is released at slot floor(i / w) and is due before slot ceil((i + 1) / w). Each slot goes
to the released block with the earliest deadline. This meets every deadline, so after t slots a
source's block count differs from w * t by less than one (Baruah, Cohen, Plaxton and Varvel, 1996).

Weights are integer slot counts within a period, after which the schedule repeats. The period may be
as long as the corpus. It is scheduled in parallel (``deadlines``), and then joined to the blocks.
Sources are also stored in a table, so any number of them can have their own scheduling windows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    get,
    least,
    lit,
    sha2,
    struct,
    when,
    xxhash64,
)

from ledgermatch.llm.deadlines import (
    Stream,
    deadline,
    earliest_deadline_first,
    long_array_literal,
    compute_period,
    integer_divide,
    release,
    widen_count,
)
from ledgermatch.operators.joins import lookup
from ledgermatch.operators.ordered import OrderedGroups
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import create_local_dataframe

BLOCK_ROWS = 2

# A period of this many slots is allowed regardless of corpus size.
SHORT_PERIOD = 10_000

# Broadcast up to this many slots or sources (about 10 MB) to avoid shuffling the documents.
BROADCAST_ROWS = 65_536

# Documents are wide rows, so they are numbered in small slices.
_SLICE_ROWS = 100

# Keyed by source name. The None key covers all rows whose source is null or not listed.
Weights = Mapping[str | None, float]


def pfair_schedule(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = BLOCK_ROWS,
    max_period: int | None = None,
) -> DataFrame:
    """Assign each row of ``docs`` a slot in the mix. Requires ``doc_id`` and ``source`` columns.

    Adds or replaces ``weight``, ``block``, ``release``, ``deadline`` and ``slot``. Order by slot to
    read the mix. ``weight`` is the effective weight: exact if the ratios fit a period of
    ``max_period`` slots, otherwise rounded to whole slots. The default allows one slot per row, so
    rounding error shrinks as the corpus grows. A source's last block may be partial. Once a source
    is exhausted, its slots stay empty and the other sources keep their proportions.

    Rows without a positive weight get nulls. Null and duplicate ids get no special handling.
    Deadline ties are broken by higher weight, then by name. Row numbering is parallel regardless of
    source size.
    """
    quotas = slots_per_period(weights, max_period or max(docs.count(), SHORT_PERIOD))
    targets = create_local_dataframe(
        docs.sparkSession, quotas.items(), "source string, target bigint"
    )
    source = col("source").cast("string")
    weight_key = when(
        source.isin([name for name in weights if name is not None]), source
    )
    return _schedule_blocks(docs, weight_key, *_assign_streams(targets), block_rows)


def mix_sources(
    docs: DataFrame, targets: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Build the Pfair schedule from a ``target`` block count per ``source``, and add ``in_mix``.

    Adds the same columns as ``pfair_schedule``. The mix length is the sum of the targets, and each
    source with enough blocks contributes exactly its target. Surplus blocks and sources without a
    positive target are not ``in_mix``. Null is a valid source, and multiple targets for the same
    source are summed.
    """
    assignments, streams = _assign_streams(targets)
    schedule = _schedule_blocks(
        docs, col("source").cast("string"), assignments, streams, block_rows
    )
    in_mix = coalesce(col("slot") < compute_period(streams), lit(False))
    return schedule.withColumn("in_mix", in_mix)


def compute_damped_targets(
    docs: DataFrame, exponent: float = 0.5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute a ``target`` block count per ``source`` so that none dominates or is oversampled.

    Sources up to the mean source size are kept in full. Larger ones are downsampled to
    ``mean * (size / mean) ** exponent``.
    """
    size = col("count")
    counts = materialize(
        docs.groupBy(col("source").cast("string").alias("source")).count()
    )
    ((mean,),) = counts.select(coalesce(avg(size), lit(1.0))).collect()
    target_rows = least(size, ceil(mean * (size / mean) ** exponent))
    return counts.select(
        "source",
        integer_divide(target_rows + block_rows - 1, block_rows).alias("target"),
    )


def slots_per_period(
    weights: Weights, max_period: int = SHORT_PERIOD
) -> dict[str | None, int]:
    """Convert positive ``weights`` to slots per period, at least one each, sorted by name."""
    if not all(math.isfinite(weight) and weight >= 0 for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    names = sorted(filter(weights.get, weights), key=lambda name: (name is None, name))
    if len(names) > max_period:
        raise ValueError(f"At most {max_period} sources can have a weight of their own")
    exact_weights = [Fraction(str(weights[name])) for name in names]
    total = sum(exact_weights)
    shares = [weight / total for weight in exact_weights]
    period = min(math.lcm(*(share.denominator for share in shares)), max_period)

    quotas = [max(1, round(share * period)) for share in shares]
    while quotas and (surplus := sum(quotas) - period):
        step = 1 if surplus < 0 else -1
        candidates = (i for i, quota in enumerate(quotas) if quota + step > 0)
        quotas[
            max(candidates, key=lambda i: step * (shares[i] * period - quotas[i]))
        ] += step
    return dict(zip(names, quotas))


def _assign_streams(targets: DataFrame) -> tuple[DataFrame, list[Stream]]:
    """Group sources into streams by quota, and return the assignments and the streams.

    Each assignment maps a source's ``key`` to its ``stream`` and zero-based index in it (``seat``).
    Only distinct quotas are collected to the driver. They sum to at most the period, so there are
    fewer than sqrt(2 * period) of them.
    """
    quotas = materialize(
        targets.groupBy(col("source").cast("string").alias("source"))
        .agg(F.sum("target").cast("bigint").alias("quota"))
        .filter("quota > 0")
    )
    counts = quotas.groupBy("quota").count().collect()
    streams = sorted((Stream(*row) for row in counts), reverse=True)
    numbered = OrderedGroups.of(quotas, ["quota"], ["source"]).accumulate(
        sums={"nth": lit(1)}
    )
    position = array_position(
        long_array_literal([stream.quota for stream in streams]), col("quota")
    )
    assignments = numbered.rows().select(
        _source_join_key(col("source")),
        (position - 1).cast("int").alias("stream"),
        (col("nth") - 1).alias("seat"),
    )
    return materialize(assignments), streams


def _schedule_blocks(
    docs: DataFrame,
    source: Column,
    assignments: DataFrame,
    streams: list[Stream],
    block_rows: int,
) -> DataFrame:
    """Split the rows of each ``source`` into blocks, and assign each its source's next slot."""
    if block_rows < 1:
        raise ValueError("block_rows must be at least 1")
    sort_hash = xxhash64("doc_id").alias("draw")
    keyed = docs.select(struct("*").alias("row"), _source_join_key(source), sort_hash)
    sliced = OrderedGroups.of(keyed, ["key"], ["draw"], _SLICE_ROWS)
    numbered = sliced.accumulate(sums={"nth": lit(1)}).rows()
    assignments = _with_join_hint(assignments, sum(stream.size for stream in streams))
    blocks = lookup(numbered, assignments, "key").withColumns(
        {
            "block": integer_divide(col("nth") - 1, block_rows),
            "quota": get(
                long_array_literal([stream.quota for stream in streams]), "stream"
            ),
            "size": get(
                long_array_literal([stream.size for stream in streams]), "stream"
            ),
        }
    )
    period = compute_period(streams)
    block = col("block")
    quota = col("quota")
    period_schedule = _with_join_hint(
        earliest_deadline_first(docs.sparkSession, streams), period
    )
    turn = block % quota * col("size") + col("seat")
    scheduled = blocks.withColumn("turn", turn).join(
        period_schedule, ["stream", "turn"], "left"
    )
    added_cols = {
        "weight": quota / period,
        "block": when(quota.isNotNull(), block),
        "release": release(widen_count(block), quota, period),
        "deadline": deadline(widen_count(block), quota, period),
        "slot": integer_divide(block, quota) * period + col("phase"),
    }
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return scheduled.select(
        *passthrough_cols, *(value.alias(name) for name, value in added_cols.items())
    )


def _source_join_key(source: Column) -> Column:
    """Hash the source name into a non-null join key of bounded length."""
    return coalesce(sha2(source, 256), lit("")).alias("key")


def _with_join_hint(table: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast or merge hint to a narrow table whose row count the optimizer lacks."""
    return table.hint("broadcast" if n_rows <= BROADCAST_ROWS else "merge")
