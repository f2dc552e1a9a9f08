"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors are sharded by a hash that includes their id, so heavily duplicated vectors do not cause
skew. Each block of queries is replicated to every shard, where candidates within a Hamming radius
are retrieved and reranked by exact distance. The radius is calibrated to reach a target recall of
the exact neighbours of a sample of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from ledgermatch.llm.binary_codes import (
    KEYS_PER_TABLE,
    SUBSTRING_BITS,
    MultiIndex,
    Quantizer,
    hamming_distance,
)
from ledgermatch.llm.frames import materialize_to_storage, sample_by_hash
from ledgermatch.session import shuffle_partitions
from ledgermatch.sources.tables import create_local_dataframe

# A shard has about one row per hash table key, capped at this many vector components in total.
SHARD_COMPONENTS = 1 << 22

_RESULT = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexSettings:
    """``bits`` must be a multiple of 64. The driver collects at most ``sample_rows`` vectors."""

    bits: int = 128
    sample_rows: int = 8192
    calibration_queries: int = 200
    target_recall: float = 0.98
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (one-based),
    ``vec_id`` and ``score``, the Euclidean distance in double precision. Ties go to the smaller id.
    A query never matches its own id, and gets fewer than ``k`` rows only if candidates run out.

    Rows are dropped if their id or vector is null, or the vector is zero, has a null or non-finite
    component, or does not have the most common dimension. Matches are deduplicated by id, keeping
    the minimum distance. Other columns are ignored.
    """
    if k < 1 or settings.bits < 64 or settings.bits % 64:
        raise ValueError("k must be positive, and bits a positive multiple of 64")
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    dimension_counts = vectors.groupBy(size("embedding").alias("length")).count()
    most_common = dimension_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return create_local_dataframe(vectors.sparkSession, [], _RESULT)
    dimension, n_vectors = most_common
    vectors, queries = (
        df.filter(size("embedding") == dimension) for df in (vectors, queries)
    )

    sample_hash = xxhash64(lit(settings.seed), "vec_id", "embedding")
    sampled_vectors = sample_by_hash(
        vectors, sample_hash, settings.sample_rows
    ).withColumn("draw", sample_hash)
    sample = sampled_vectors.orderBy("draw").limit(settings.sample_rows).toArrow()
    quantizer = Quantizer.fit(
        _to_embedding_matrix(sample), settings.bits, settings.seed
    )
    probes = sample[: settings.calibration_queries]
    radius = _radius_for_recall(settings.target_recall, probes, vectors, quantizer, k)

    block_rows = max(1, min(KEYS_PER_TABLE, SHARD_COMPONENTS // dimension))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    search = _ShardedSearch(
        quantizer, radius, k, max(parallelism, -(-n_vectors // block_rows)), block_rows
    )
    neighbours = materialize_to_storage(search.run(vectors, queries, at_least=0))
    complete_ids = neighbours.filter(col("rank") == k).select("query_id")
    incomplete_queries = materialize_to_storage(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return neighbours
    return neighbours.join(complete_ids, "query_id", "left_semi").union(
        search.run(vectors, incomplete_queries, k)
    )


@dataclass(frozen=True)
class _ShardedSearch:
    quantizer: Quantizer
    radius: int
    k: int
    n_shards: int
    block_rows: int

    def run(self, vectors: DataFrame, queries: DataFrame, at_least: int) -> DataFrame:
        """Search every shard, widening the radius until the shard returns ``at_least`` vectors."""
        n_blocks = max(1, -(-queries.count() // self.block_rows))

        def bucket_and_replicate(
            df: DataFrame,
            bucket_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ):
            bucket = pmod(F.hash("vec_id", "embedding"), lit(n_buckets)).alias(
                bucket_col
            )
            replica = explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col)
            replicated = df.select("*", bucket, replica).toDF(
                *df.columns, bucket_col, replica_col
            )
            repartitioned = replicated.repartition(
                shuffle_partitions(df), "shard", "block"
            )
            return repartitioned.groupBy("shard", "block")

        shards = bucket_and_replicate(
            vectors, "shard", self.n_shards, "block", n_blocks
        )
        blocks = bucket_and_replicate(
            queries, "block", n_blocks, "shard", self.n_shards
        )
        quantizer = self.quantizer
        radius = self.radius
        k = self.k
        pairs = shards.cogroup(blocks).applyInArrow(
            lambda shard, block: _probe_shard(
                shard, block, quantizer, radius, k, at_least
            ),
            "query_id bigint, vec_id bigint, score double",
        )
        grouped_pairs = pairs.repartition("query_id").groupBy("query_id", "vec_id")
        nearest = _select_top_k(grouped_pairs.agg(F.min("score").alias("score")), k)
        return nearest.select("query_id", "rank", "vec_id", "score")


def _probe_shard(
    shard: pa.Table,
    block: pa.Table,
    quantizer: Quantizer,
    radius: int,
    k: int,
    at_least: int,
) -> pa.Table:
    """Return the ``k`` nearest candidates from the shard's index for each query in ``block``."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        ids = shard["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(shard)
        queries = _to_embedding_matrix(block)
        index = MultiIndex(quantizer.encode(vectors))
        codes = quantizer.encode(queries)
        bits = 64 * codes.shape[1]
        for query_id, query, code in zip(block["vec_id"].to_numpy(), queries, codes):
            for search_radius in [*range(radius, bits, bits // SUBSTRING_BITS), bits]:
                candidates = index.within(code, search_radius)
                candidates = candidates[ids[candidates] != query_id]
                scores = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
                top_k = _top_k_distinct_indices(ids[candidates], scores, k)
                if len(top_k) >= at_least:
                    break
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        [*map(np.concatenate, zip(*results))], names=["query_id", "vec_id", "score"]
    )


def _radius_for_recall(
    recall: float, probes: pa.Table, vectors: DataFrame, quantizer: Quantizer, k: int
) -> int:
    """Return the Hamming radius that reaches ``recall`` on the probes' exact ``k`` neighbours."""
    probe_ids = probes["vec_id"].to_numpy()
    probe_vectors = _to_embedding_matrix(probes)
    codes = quantizer.encode(probe_vectors)

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["vec_id"].to_numpy()
            matrix = _to_embedding_matrix(batch)
            # Squared distance minus the probe's squared norm, which does not affect the ranking.
            scores = np.square(matrix).sum(axis=1) - 2 * probe_vectors @ matrix.T
            n_candidates = min(k + 1, len(ids))
            candidates = np.argpartition(scores, n_candidates - 1)[
                :, :n_candidates
            ].ravel()
            probe_idx = np.repeat(np.arange(len(probe_vectors)), n_candidates)
            bits = hamming_distance(
                codes[probe_idx], quantizer.encode(matrix[candidates])
            )
            columns = [
                probe_ids[probe_idx],
                ids[candidates],
                scores[probe_idx, candidates],
                bits,
            ]
            yield pa.record_batch(
                columns, names=["query_id", "vec_id", "score", "bits"]
            )

    pairs = vectors.mapInArrow(
        find_exact_neighbours, "query_id bigint, vec_id bigint, score double, bits int"
    )
    nearest = _select_top_k(pairs.filter("query_id != vec_id"), k)
    distances = [row.bits for row in nearest.select("bits").collect()]
    return int(np.quantile(distances or [0], recall, method="higher"))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return df.select(col("vec_id").cast("bigint"), "embedding").filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    )


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return pairs.withColumn("rank", rank).filter(col("rank") <= k)


def _top_k_distinct_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` lowest scores, deduplicated by id."""
    order = np.lexsort((ids, scores))
    _, first_indices = np.unique(ids[order], return_index=True)
    return order[np.sort(first_indices)[:k]]


def _to_embedding_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(batch["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
