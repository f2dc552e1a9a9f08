"""Bin-pack token pieces into sequences using an island-model grouping genetic algorithm.

Pieces are ranked by length and assigned round-robin to fixed-size pools, so each pool matches the
corpus's length distribution. Each pool is optimized by a ring of islands, one Spark group each.
After every epoch, each island's best packing migrates to the next island. The pool's best packing
is selected at the end. The algorithm operates only on lengths and bin indices.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from ledgermatch.llm.frames import materialize_to_storage
from ledgermatch.llm.genetic import Island
from ledgermatch.llm.tokens import SEQUENCE_LENGTH
from ledgermatch.operators.ordered import OrderedGroups
from ledgermatch.session import shuffle_partitions

_PACKINGS_SCHEMA = "pool bigint, island int, lengths array<int>, bins array<int>, n_bins int, evenness bigint"


@dataclass(frozen=True)
class EvolutionSettings:
    """Genetic algorithm parameters. Packing is deterministic for the same settings."""

    pool_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    births_per_epoch: int = 16
    seed: int = 0


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    settings: EvolutionSettings = EvolutionSettings(),
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, so that no sequence exceeds ``capacity``.

    ``pieces`` needs a ``length`` column. Offsets are contiguous from 0, and sequence ids are
    arbitrary. No pool uses more sequences than best-fit decreasing would. All columns go through
    the shuffle, so omit the token ids and add them afterwards with ``assemble_sequences``.

    Rows whose length is null, below 1 or above ``capacity`` get nulls. Rows of equal length and
    duplicate rows each get their own placement.
    """
    is_valid_length = col("length").between(1, capacity)
    items = materialize_to_storage(
        pieces.select(
            struct("*").alias("row"),
            when(is_valid_length, -col("length"))
            .otherwise(0)
            .cast("int")
            .alias("shortness"),
            xxhash64(to_json(struct("*"))).alias("tie_break"),
        )
    )
    n_pools = max(1, -(-items.filter("shortness < 0").count() // settings.pool_pieces))
    ranked = OrderedGroups.of(items, [], ["shortness", "tie_break"])
    pooled_items = materialize_to_storage(
        ranked.accumulate(sums={"nth": lit(1)})
        .rows()
        .selectExpr(
            "row",
            "-shortness AS length",
            f"(nth - 1) % {n_pools} AS pool",
            f"int((nth - 1) div {n_pools}) AS item",
        )
    )
    placements = _compute_placements(
        _find_best_packings(pooled_items.filter("length > 0"), capacity, settings),
        settings,
    )
    added_cols = ("sequence_id", "offset")
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in added_cols
    ]
    return pooled_items.join(placements, ["pool", "item"], "left").select(
        *passthrough_cols, *added_cols
    )


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Build training sequences with ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths`` columns.

    ``pieces`` is the output of ``tokenize_into_pieces`` for documents with distinct ids, and
    ``placements`` is the output of ``pack_pieces``. Pieces with a null ``doc_id`` are dropped.
    """
    join_keys = ["doc_id", "piece"]
    member = struct("offset", "doc_id", "length", "ids")
    return (
        pieces.select(*join_keys, "length", "ids")
        .join(placements.select(*join_keys, "sequence_id", "offset"), join_keys)
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(member)).alias("members"))
        .select(
            "sequence_id",
            aggregate("members.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("members.doc_id").alias("doc_ids"),
            col("members.length").alias("lengths"),
        )
    )


def _find_best_packings(
    pooled_items: DataFrame, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Return the item ``lengths`` and ``bins`` of the best packing found for each ``pool``."""
    packings = (
        pooled_items.groupBy("pool")
        .agg(sort_array(collect_list("length"), asc=False).alias("lengths"))
        .withColumn("island", explode(lit(list(range(settings.islands)))))
        .withColumn("bins", lit(None).cast("array<int>"))
    )
    for epoch in range(settings.epochs):
        packings = _run_epoch(packings, epoch, capacity, settings)
    best_bins = F.min(struct("n_bins", "evenness", "bins")).bins
    return packings.groupBy("pool").agg(
        F.max("lengths").alias("lengths"), best_bins.alias("bins")
    )


def _run_epoch(
    packings: DataFrame, epoch: int, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Evolve each island and migrate a copy of its best packing to the next island."""

    def evolve_island(group: pa.Table) -> pa.Table:
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"].drop_null()[0].values.to_numpy()
        rng = np.random.default_rng([settings.seed, pool_id, island_id, epoch])
        island = Island(lengths.astype(np.int64), capacity, rng)
        population = [bins.values.to_numpy() for bins in group["bins"].drop_null()]
        population = island.evolve(
            population or island.founders(settings.population),
            settings.population,
            settings.births_per_epoch,
        )
        output_packings = [*population, population[0]]
        target_islands = [island_id] * len(population) + [
            (island_id + 1) % settings.islands
        ]
        n_bins, evenness = zip(*map(island.cost, output_packings))
        return pa.table(
            {
                "pool": [pool_id] * len(output_packings),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": pa.array(
                    [lengths] + [None] * len(population), pa.list_(pa.int32())
                ),
                "bins": pa.array(output_packings, pa.list_(pa.int32())),
                "n_bins": pa.array(n_bins, pa.int32()),
                "evenness": evenness,
            }
        )

    # Islands are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    repartitioned = packings.repartition(shuffle_partitions(packings), "pool", "island")
    return repartitioned.groupBy("pool", "island").applyInArrow(
        evolve_island, _PACKINGS_SCHEMA
    )


def _compute_placements(packings: DataFrame, settings: EvolutionSettings) -> DataFrame:
    """Compute the ``sequence_id`` and ``offset`` of each ``item`` in each ``pool``."""
    items = packings.select(
        "pool", posexplode(arrays_zip("bins", "lengths")).alias("item", "place")
    ).selectExpr("pool", "item", "place.bins AS bin", "place.lengths AS length")
    cumulative_length = F.sum("length").over(
        Window.partitionBy("pool", "bin").orderBy("item")
    )
    return items.select(
        "pool",
        "item",
        (col("pool") * settings.pool_pieces + col("bin")).alias("sequence_id"),
        (cumulative_length - col("length")).alias("offset"),
    )
