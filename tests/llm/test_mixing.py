import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from ledgermatch.llm import deadlines, mixing, queries
from ledgermatch.llm.frames import materialize_to_storage
from ledgermatch.llm.mixing import (
    compute_damped_targets,
    mix_sources,
    pfair_schedule,
    slots_per_period,
)
from ledgermatch.sources.tables import create_local_dataframe
from tests.llm.support import get_physical_plan, has_python_operators, add_extra_columns
from tests.support import as_if_large, collect_tuples


def create_source_docs_df(spark, source_sizes):
    rows = enumerate(Counter(source_sizes).elements())
    return materialize_to_storage(
        create_local_dataframe(spark, rows, "doc_id bigint, source string")
    )


def create_targets_df(spark, targets):
    return create_local_dataframe(spark, targets, "source string, target bigint")


def earliest_deadline_first(weights, n_slots):
    total = sum(weights.values())
    counts = Counter()
    order = []
    for slot in range(n_slots):
        released = [
            source
            for source in weights
            if counts[source] * total // weights[source] <= slot
        ]
        source = min(
            released,
            key=lambda source: (
                -(-(counts[source] + 1) * total // weights[source]),
                source,
            ),
        )
        order.append((source, counts[source]))
        counts[source] += 1
    return order


def assert_within_one_block(order, weights):
    total, counts = sum(weights.values()), Counter()
    for elapsed, source in enumerate(order, 1):
        counts[source] += 1
        assert all(
            abs(counts[s] - Fraction(w * elapsed, total)) < 1
            for s, w in weights.items()
        )


# In the first case, sorting by deadline alone would schedule the high-weight source far too early.
@pytest.mark.parametrize(
    "weights",
    [{"a": 20, **dict.fromkeys("bcdefghi", 1)}, {"a": 7, "b": 5, "c": 3, "d": 2}],
)
def test_schedule_is_earliest_deadline_first_and_fair(spark, weights):
    docs_df = create_source_docs_df(
        spark, {source: 3 * 4 * weight for source, weight in weights.items()}
    )
    with as_if_large():
        schedule_df = pfair_schedule(docs_df, weights, block_rows=3)
    rows = schedule_df.orderBy("slot").collect()

    assert [row.slot for row in rows] == [i // 3 for i in range(len(rows))]
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert [(row.source, row.block) for row in rows[::3]] == earliest_deadline_first(
        weights, len(rows) // 3
    )
    assert_within_one_block([row.source for row in rows[::3]], weights)
    assert not has_python_operators(schedule_df)


@pytest.mark.parametrize("segment_slots", [1, 2, 7, 64])
def test_segmented_schedule_matches_single_pass(spark, monkeypatch, segment_slots):
    monkeypatch.setattr(deadlines, "SEGMENT_SLOTS", segment_slots)
    rng = random.Random(segment_slots)
    quotas = [
        1,
        700,
        5,
        5,
        *(rng.randint(1, rng.choice([3, 20, 200])) for _ in range(20)),
    ]
    sizes = [rng.choice([1, 1, 2, 1 + 30 // quota]) for quota in quotas]
    streams = list(map(deadlines.Stream, quotas, sizes))
    rows = deadlines.earliest_deadline_first(spark, streams).collect()
    weights = {
        (i, source_idx): quota
        for i, quota in enumerate(quotas)
        for source_idx in range(sizes[i])
    }
    expected = earliest_deadline_first(weights, sum(weights.values()))

    assert sorted(map(tuple, rows)) == [
        (phase, i, block * sizes[i] + source_idx)
        for phase, ((i, source_idx), block) in enumerate(expected)
    ]


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_large_mix_meets_targets_exactly(spark, monkeypatch, is_broadcast):
    if not is_broadcast:
        monkeypatch.setattr(mixing, "BROADCAST_ROWS", 0)
    targets = {"hot": 20_011, "middling": 9_973, "rare": 4, "single": 1}
    docs_df = create_source_docs_df(spark, {**targets, "hot": 21_000})
    mixed_df = mix_sources(
        docs_df, create_targets_df(spark, targets.items()), block_rows=1
    )
    assert ("SortMergeJoin [stream" not in get_physical_plan(mixed_df)) == is_broadcast
    slots, order = zip(
        *sorted((row.slot, row.source) for row in mixed_df.collect() if row.in_mix)
    )

    assert Counter(order) == targets
    assert slots == tuple(range(len(order)))
    assert_within_one_block(order, targets)


def test_release_and_deadline_do_not_overflow_for_large_period(spark):
    block = 20_000_000_011
    quota = 30_000_000_001
    period = 90_000_000_019
    window_args = deadlines.widen_count(lit(block)), lit(quota), period
    bounds_df = spark.range(1).select(
        deadlines.release(*window_args), deadlines.deadline(*window_args)
    )

    assert tuple(bounds_df.first()) == (
        block * period // quota,
        -(-(block + 1) * period // quota),
    )


def test_converts_weights_to_integer_slot_counts():
    rounded = slots_per_period({"a": 2**0.5, "b": 1, "c": 1e-9})

    assert slots_per_period({"b": 0.3, None: 0.1, "a": 0.6, "z": 0}) == {
        "a": 6,
        "b": 3,
        None: 1,
    }
    assert rounded == {"a": 5857, "b": 4142, "c": 1}
    with pytest.raises(ValueError, match="not negative"):
        slots_per_period({"a": -1})


def test_damping_downsamples_only_large_sources(spark):
    docs_df = create_source_docs_df(
        spark, {"hot": 289, "b": 60, "c": 47, "rare": 1, None: 3}
    )
    targets_df = compute_damped_targets(docs_df, block_rows=1)
    mixed_df = mix_sources(docs_df, targets_df, block_rows=1).filter("in_mix")

    # The five sources have a mean size of 80, and sqrt(80 * 289) is just over 152.
    assert dict(collect_tuples(targets_df)) == {
        "hot": 153,
        "b": 60,
        "c": 47,
        "rare": 1,
        None: 3,
    }
    assert dict(collect_tuples(mixed_df.groupBy("source").count())) == dict(
        collect_tuples(targets_df)
    )


def test_per_source_targets_and_deadlines_hold_with_many_sources(spark, monkeypatch):
    monkeypatch.setattr(deadlines, "SEGMENT_SLOTS", 500)
    targets = {f"site {i:03d}": 2 + 300 // i for i in range(1, 601)}
    docs_df = create_source_docs_df(
        spark, {source: target + 1 for source, target in targets.items()}
    )
    with as_if_large():
        mixed_df = mix_sources(
            docs_df, create_targets_df(spark, targets.items()), block_rows=1
        )
    rows = sorted(
        (row for row in mixed_df.collect() if row.in_mix), key=lambda row: row.slot
    )

    assert Counter(row.source for row in rows) == targets
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert [(row.source, row.block) for row in rows] == earliest_deadline_first(
        targets, len(rows)
    )


def test_handles_edge_case_targets(spark):
    docs_df = create_source_docs_df(
        spark, {"twice": 4, None: 2, "": 2, "null": 1, "negative": 1, "unnamed": 1}
    )
    targets = [
        ("twice", 1),
        ("twice", 2),
        (None, 1),
        ("", 2),
        ("null", None),
        ("negative", -1),
    ]
    mixed_rows = mix_sources(
        docs_df, create_targets_df(spark, [*targets, ("absent", 5)]), block_rows=1
    ).collect()

    assert len(mixed_rows) == 11
    assert Counter(row.source for row in mixed_rows if row.in_mix) == {
        "twice": 3,
        None: 1,
        "": 2,
    }


def test_small_sources_are_not_downsampled_as_a_group(spark):
    docs_df = create_source_docs_df(
        spark, {"hot": 1002, **{f"site {i}": 1 for i in range(1000)}}
    )
    mixed_df = mix_sources(
        docs_df, compute_damped_targets(docs_df, block_rows=1), block_rows=1
    ).filter("in_mix")
    source_counts = Counter(source for (source,) in collect_tuples(mixed_df, "source"))

    assert source_counts.pop("hot") == 45
    assert len(source_counts) == 1000


def test_handles_edge_case_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, "unnamed"), (3, None), (4, "muted")]
    docs_df = create_local_dataframe(spark, rows, "doc_id bigint, source string")
    docs_df = add_extra_columns(docs_df, ["slot", "row", "stream", "a.b"])
    scheduled_rows = collect_tuples(
        pfair_schedule(docs_df, {"a": 1, "muted": 0}, 1), "source", "slot", "row"
    )
    empty_df = docs_df.limit(0)

    assert Counter(scheduled_rows) == Counter(
        [("a", slot, "extra") for slot in range(3)]
        + [(source, None, "extra") for source in ("unnamed", None, "muted")]
    )
    assert mix_sources(empty_df, compute_damped_targets(empty_df)).isEmpty()
    assert collect_tuples(pfair_schedule(docs_df, {}).select("slot").distinct()) == [
        (None,)
    ]


def test_query_assigns_contiguous_slots(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).orderBy("slot").collect()
    source_by_slot = {row.slot: row.source for row in rows if row.in_mix}

    assert len({row.doc_id for row in rows}) == len(rows) == 1000
    assert list(source_by_slot) == list(range(len(source_by_slot)))
    assert_within_one_block(source_by_slot.values(), Counter(source_by_slot.values()))
