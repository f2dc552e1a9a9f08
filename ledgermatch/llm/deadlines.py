"""Parallel earliest-deadline-first (EDF) scheduling of the sources in a data mix.

A source with a quota of q slots in a period of P releases its turn i at slot floor(i * P / q), and
the turn is due before slot ceil((i + 1) * P / q). Each slot is assigned to the released turn with
the earliest deadline. That rule is sequential, but the period can be split into segments that are
scheduled in parallel, because the turns waiting at a segment boundary can be computed without
assigning the preceding slots:

- The backlog at a slot, the number of turns released but not served, depends only on the quotas.
- Only a turn whose window spans the boundary can be waiting there, so at most one per source.
- Among the turns released up to a given slot, the number waiting is bounded by the minimum backlog
  since that slot, and the waiting turns are those with the lowest priority.

The result matches a sequential pass over the whole period, for any segment length.

Sources with equal quotas have the same windows, so they are served round-robin as one stream. The
cost per slot therefore depends on the number of distinct quotas, not on the number of sources.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    call_function,
    col,
    collect_list,
    concat,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    rtrim,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from ledgermatch.session import shuffle_partitions

SEGMENT_SLOTS = 4096


class Stream(NamedTuple):
    """A group of ``size`` sources, each with the same positive ``quota`` of slots per period."""

    quota: int
    size: int = 1


def earliest_deadline_first(
    spark: SparkSession, streams: Sequence[Stream]
) -> DataFrame:
    """Return one row per ``phase`` of the period, with its ``stream`` and zero-based ``turn``.

    Turn i of source s within a stream is the stream's turn ``i * size + s``. Streams are identified
    by index, and deadline ties go to the lower index.
    """
    period = compute_period(streams)
    starts = spark.range(0, period, SEGMENT_SLOTS).toDF("start")
    # Segments are small but expensive to compute, so partitions must not be coalesced by size.
    num_partitions = min(period // SEGMENT_SLOTS + 1, shuffle_partitions(starts))
    waiting_counts = _count_waiting_at_boundaries(
        _with_segment_state(starts, streams), period
    )
    segments = starts.join(waiting_counts.hint("merge"), "start", "left").repartition(
        num_partitions, "start"
    )
    return _assign_slots(_with_segment_state(segments, streams), period)


def compute_period(streams: Sequence[Stream]) -> int:
    """Return the period length in slots: the sum of all source quotas."""
    return sum(quota * size for quota, size in streams)


def release(
    turn: Column, quota: Column, period: int, earned: Column | int = 0
) -> Column:
    """Return a turn's earliest slot, given an initial credit of ``earned / period`` turns."""
    return integer_divide(turn * period - earned, quota)


def deadline(
    turn: Column, quota: Column, period: int, earned: Column | int = 0
) -> Column:
    """Return a turn's exclusive deadline slot, with the same initial credit as in ``release``."""
    return integer_divide((turn + 1) * period - earned + quota - 1, quota)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers without floating-point error, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def widen_count(count: Column) -> Column:
    """Cast ``count`` to decimal so that multiplying it by another count cannot overflow."""
    return count.cast("decimal(19, 0)")


def long_array_literal(values: Sequence[int]) -> Column:
    """Return ``values`` as an ``array<bigint>`` literal."""
    return lit(list(values)).cast("array<bigint>")


def _with_segment_state(segments: DataFrame, streams: Sequence[Stream]) -> DataFrame:
    """Add each segment's ``length`` and the state of all ``streams`` at its ``start``.

    At that slot, each source has ``due`` turns already due and a credit of ``earned / period``
    towards the next. Counting from this offset keeps the values within a segment small.
    """
    period = compute_period(streams)
    start = col("start")
    quotas = long_array_literal([stream.quota for stream in streams])
    sizes = long_array_literal([stream.size for stream in streams])

    def build_stream_state(quota: Column, size: Column) -> Column:
        credit = widen_count(start) * quota
        earned = (credit % period).cast("bigint")
        return _named_struct(
            quota=quota, size=size, due=integer_divide(credit, period), earned=earned
        )

    return segments.withColumns(
        {
            "length": least(period - start, lit(SEGMENT_SLOTS)).cast("int"),
            "streams": zip_with(quotas, sizes, build_stream_state),
        }
    )


def _count_waiting_at_boundaries(segments: DataFrame, period: int) -> DataFrame:
    """Count each stream's sources ``waiting`` on a released turn at each segment's ``start``."""
    length, quota, earned, turn = map(col, ("length", "quota", "earned", "turn"))

    def compute_backlog(elapsed: Column) -> Column:
        def add_released(acc: Column, stream: Column) -> Column:
            released = integer_divide(
                stream.earned + elapsed * stream.quota + (period - 1), period
            )
            return acc + stream.size * (stream.due + released)

        return aggregate("streams", -col("start") - elapsed, add_released)

    earned_by_end = earned + length * quota
    release_position = greatest(col("release") - col("start"), lit(0)).cast("int") + 1
    turn_window = Window.partitionBy("stream", "turn").orderBy("start")
    arrival = struct(
        "deadline", "stream", "release", "room", col("size").alias("waiting")
    )
    return (
        segments.withColumn(
            "backlogs", transform(sequence(lit(1), length), compute_backlog)
        )
        .select(
            "start",
            length,
            "backlogs",
            posexplode("streams").alias("stream", "standing"),
        )
        .select("start", length, "backlogs", "stream", "standing.*")
        .filter(earned_by_end % period > 0)
        .withColumn("turn", col("due") + integer_divide(earned_by_end, period))
        .withColumn("release", release(widen_count(turn), quota, period))
        .withColumn("deadline", deadline(widen_count(turn), quota, period))
        .withColumn("room", array_min(F.slice("backlogs", release_position, length)))
        .withColumn("room", F.min("room").over(turn_window))
        .groupBy((col("start") + length).alias("start"))
        .agg(sort_array(collect_list(arrival), asc=False).alias("arrivals"))
        .withColumn(
            "arrivals", aggregate("arrivals", "arrivals", _admit_waiting_sources)
        )
        .select(
            "start",
            map_from_arrays("arrivals.stream", "arrivals.waiting").alias("waiting"),
        )
    )


def _admit_waiting_sources(arrivals: Column, lowest_priority: Column) -> Column:
    """Mark a stream's sources as waiting, up to the minimum backlog capacity since its release."""

    def is_same_or_later_release(arrival: Column) -> Column:
        return arrival.release >= lowest_priority.release

    def reserve_capacity(count: Column) -> Column:
        def update_arrival(arrival: Column) -> Column:
            remaining = when(
                is_same_or_later_release(arrival), arrival.room - count
            ).otherwise(arrival.room)
            waiting = when(arrival.stream == lowest_priority.stream, count).otherwise(
                arrival.waiting
            )
            return arrival.withField("room", remaining).withField("waiting", waiting)

        return transform(arrivals, update_arrival)

    capacity = array_min(F.filter(arrivals, is_same_or_later_release).room)
    return _let(least(lowest_priority.waiting, capacity), reserve_capacity)


def _assign_slots(segments: DataFrame, period: int) -> DataFrame:
    """Assign each segment's slots sequentially, starting from its initial state."""
    streams = col("streams")

    def count_served_early(stream: Column, i: Column) -> Column:
        return when(stream.earned > 0, stream.size - col("waiting")[i]).otherwise(0)

    def assign_slot(state: Column, slot: Column) -> Column:
        def build_candidate(served: Column, i: Column) -> Column:
            window_args = (
                integer_divide(served, streams[i].size),
                streams[i].quota,
                period,
                streams[i].earned,
            )
            return when(
                release(*window_args) <= slot,
                _named_struct(deadline=deadline(*window_args), stream=i),
            )

        def update_state(selected: Column) -> Column:
            served = transform(
                state.had, lambda n, i: n + (i == selected.stream).cast("bigint")
            )
            order = concat(state.order, selected.stream.cast("string"), lit(" "))
            return _named_struct(had=served, order=order)

        return _let(array_min(transform(state.had, build_candidate)), update_state)

    # Accumulate the selected streams in a string, which is far cheaper to append to than an array.
    initial_state = _named_struct(
        had=transform(streams, count_served_early), order=lit("")
    )
    final_state = aggregate(
        sequence(lit(0), col("length") - 1), initial_state, assign_slot
    )
    assignments = split(rtrim(final_state.order), " ").cast("array<int>")
    prior_turns = zip_with(
        streams,
        initial_state.had,
        lambda stream, served_early: stream.due * stream.size + served_early,
    )
    turn_offset = (
        row_number().over(Window.partitionBy("start", "stream").orderBy("slot")) - 1
    )
    return (
        segments.withColumn("before", prior_turns)
        .select("start", "before", posexplode(assignments).alias("slot", "stream"))
        .withColumn("before", get("before", "stream"))
        .withColumns(
            {"phase": col("start") + col("slot"), "turn": col("before") + turn_offset}
        )
        .select("phase", "stream", "turn")
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
