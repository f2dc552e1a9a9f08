"""Skew-safe operators match native Spark results and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, last, lit, spark_partition_id

from ledgermatch.operators import components, joins, ordered
from ledgermatch.operators.joins import lookup, salted_join
from ledgermatch.operators.ordered import OrderedGroups
from ledgermatch.sources.tables import create_local_dataframe
from tests.support import as_if_large, to_multiset

NUM_ROWS = 120_000


@pytest.fixture
def facts(spark, configure):
    """Return a skewed fact table where the keys ``hot`` and ``stray`` each have a third of the rows."""
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN 'stray' ELSE string(id) END AS key"
    )
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", "id % 2 AS run", key_expr
    )


def get_max_partition_share(df):
    partition_sizes = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return partition_sizes.agg(F.max("count") / F.sum("count")).first()[0]


@pytest.mark.parametrize("how", ["full", "left", "inner", "left_anti"])
def test_salted_join_matches_native_join_with_balanced_partitions(
    spark, facts, monkeypatch, how
):
    monkeypatch.setattr(joins, "SMALL_BYTES", 0)
    dimension = spark.range(0, NUM_ROWS + 600, 5).selectExpr(
        "if(id < 15, id % 3, id % 2) AS run",
        "if(id < 15, 'hot', string(id)) AS key",
        "id AS value",
    )
    salted = salted_join(facts, dimension, ["run", "key"], how, "id")

    assert to_multiset(salted) == to_multiset(
        facts.join(dimension, ["run", "key"], how).select(salted.columns)
    )
    assert get_max_partition_share(salted) < 0.125


def test_salted_join_keeps_unmatched_row_for_stale_hot_key(spark, tmp_path):
    def overwrite_facts(df):
        df.write.mode("overwrite").insertInto("changing_facts")

    table_ddl = "changing_facts (id bigint, key bigint)"
    spark.sql(f"CREATE TABLE {table_ddl} USING parquet LOCATION '{tmp_path}/facts'")
    overwrite_facts(spark.range(500).selectExpr("id", "7"))
    with as_if_large():
        dimension = spark.range(7, 9).selectExpr("id AS key")
        joined = salted_join(
            spark.table("changing_facts"), dimension, "key", "full", "id"
        )
    joined.createOrReplaceTempView("changing_view")
    overwrite_facts(spark.range(1).selectExpr("id", "8"))

    assert to_multiset(spark.table("changing_view")) == {(None, 7): 1, (0, 8): 1}


@as_if_large()
def test_salted_join_distributes_many_hot_keys_across_partitions(spark, facts):
    hot_key_facts = facts.selectExpr("id", "id % 300 AS key")
    joined = salted_join(
        hot_key_facts, spark.range(300).toDF("key"), "key", "full", "id"
    )
    partitions_per_key = (
        joined.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )

    assert partitions_per_key.filter("count > 1").count() == 300


def test_lookup_splits_hot_key_when_joining_to_aggregate(facts, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined = lookup(facts, facts.groupBy("key").agg(F.max("id").alias("last")), "key")

    assert get_max_partition_share(joined.filter("id <= last")) < 0.125


@as_if_large()
@pytest.mark.parametrize(("limit", "kept"), [(3, 3), (2, 100)])
def test_keys_are_broadcast_only_within_limit(spark, monkeypatch, limit, kept):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", limit)
    table, keys = spark.range(100), spark.range(3)

    assert to_multiset(joins.prefilter_by_keys(table, keys, "id")) == to_multiset(
        spark.range(kept)
    )
    assert to_multiset(joins.exclude_keys(table, keys, "id")) == to_multiset(
        spark.range(3, 100)
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup(spark.range(1), spark.range(1).selectExpr("int(id)"), "id")


def test_running_totals_split_skewed_group_across_partitions(facts, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", NUM_ROWS // 64)
    totals = (
        OrderedGroups.of(facts, ["key"], ["id"]).accumulate(sums={"n": lit(1)}).rows()
    )

    assert get_max_partition_share(totals.filter("n > 0")) < 0.2


@pytest.mark.parametrize("by", [["key"], []], ids=["grouped", "whole"])
@pytest.mark.parametrize("size", [0, 3, 3000])
@as_if_large()
def test_accumulate_matches_native_window_functions(spark, by, size):
    df = spark.range(size).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 40)) AS key",
        "if(id = 0, NULL, timestamp_micros(id * 7919 % 900)) AS time",
        "id",
        "CAST(id % 11 - 5 AS decimal(12,2)) AS amount",
        "if(id % 500 = 2, id, NULL) AS rare",
    )
    actual = (
        OrderedGroups.of(df, by, ["time", "id"])
        .accumulate(
            sums={"total": col("amount")},
            latest={"latest": col("rare")},
            previous={"previous": col("id")},
        )
        .accumulate(sums={"total_of_totals": col("total")})
    )
    window = Window.partitionBy(*by).orderBy("time", "id")
    expected = df.select(
        "*",
        F.sum("amount").over(window).alias("total"),
        last("rare", ignorenulls=True).over(window).alias("latest"),
        lag("id").over(window).alias("previous"),
    ).withColumn("total_of_totals", F.sum("total").over(window))

    assert to_multiset(actual.rows().select(expected.columns)) == to_multiset(expected)


def test_connected_components_handles_chain_star_and_pairs(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 200)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    edges = [(node, node + 1) for node in range(999)]
    edges += [(2000, node) for node in range(2001, 2500)]
    edges += [(node, node + 1) for node in range(3000, 3100, 2)] * 2
    random.Random(0).shuffle(edges)

    labels = components.connected_components(
        create_local_dataframe(spark, edges, "a int, b int")
    )
    component_stats = labels.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )

    assert sorted(row[1:] for row in component_stats.collect()) == [
        (0, 999, 1000),
        (2000, 2499, 500),
        *((node, node + 1, 2) for node in range(3000, 3100, 2)),
    ]


@as_if_large()
@pytest.mark.parametrize(
    ("words", "most"), [(1000, 700), (2, 10_000)], ids=["roomy", "full"]
)
def test_bloom_filter_has_no_false_negatives_and_preserves_join_results(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    table = spark.range(10_000).selectExpr("nullif(string(id), '0') AS key", "id")
    dimension = table.filter("id % 20 = 0").selectExpr("key", "-id AS value")
    bloom_filter = joins.KeyBloomFilter(dimension, "key")

    assert 500 <= bloom_filter.candidates(table).count() <= most
    for how in ("left", "inner", "left_anti"):
        assert to_multiset(bloom_filter.lookup(table, how)) == to_multiset(
            table.join(dimension, "key", how)
        )
