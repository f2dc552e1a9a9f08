from collections import defaultdict

import numpy as np
import pytest

from ledgermatch.llm import neighbours, queries
from ledgermatch.llm.binary_codes import MultiIndex, Quantizer, hamming_distance
from ledgermatch.llm.neighbours import IndexSettings, nearest_neighbours
from ledgermatch.sources.tables import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import read_rows, add_extra_columns


def create_vectors_df(spark, rows):
    vectors_df = create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>"
    )
    return add_extra_columns(vectors_df, ["shard", "rank", "score"])


def group_neighbours_by_query(neighbours_df):
    neighbours_by_query = defaultdict(list)
    for row in neighbours_df.orderBy("rank").collect():
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def recall(actual, expected):
    return np.mean(
        [
            vec_id in dict(actual[query_id])
            for query_id in expected
            for vec_id, _ in expected[query_id]
        ]
    )


def test_probing_retrieves_every_code_within_the_radius():
    rng = np.random.default_rng(0)
    bit_flips = rng.random((3000, 128)) < rng.random((3000, 1))
    codes = np.packbits(bit_flips ^ (rng.random(128) < 0.5), axis=1).view(np.uint64)
    index = MultiIndex(codes)
    query = codes[bit_flips.sum(axis=1).argmin()]

    for radius in [*range(20), 57, 127, 128]:
        expected = np.flatnonzero(hamming_distance(codes, query) <= radius)
        assert index.within(query, radius).tolist() == expected.tolist()


def test_learned_rotation_reduces_quantization_error():
    sample = np.random.default_rng(0).normal(size=(500, 80)) * np.linspace(0.1, 3, 80)

    def compute_rotated_l1_norm(iterations):
        quantizer = Quantizer.fit(sample, 64, iterations=iterations)
        assert quantizer.rotation.T @ quantizer.rotation == pytest.approx(np.eye(64))
        return np.abs((sample - quantizer.centre) @ quantizer.rotation).sum()

    assert compute_rotated_l1_norm(20) > 1.05 * compute_rotated_l1_norm(1)


def test_searches_across_shards_and_blocks_with_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_COMPONENTS", 16 * 25)
    points = np.random.default_rng(1).normal(size=(600, 16)).astype(np.float32)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_vectors_df(spark, vectors.items())
    actual = group_neighbours_by_query(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 10 = 0"))
    )

    assert recall(actual, brute_force.nearest(vectors, range(0, 600, 10))) >= 0.9
    assert actual[30] == [(vec_id, 0.0) for vec_id in range(0, 30, 3)]


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        *[(1, [1.0, -2.0])] * 2,
        (3, [-9.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0] * 3,
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    actual = group_neighbours_by_query(
        nearest_neighbours(
            vectors_df, vectors_df, settings=IndexSettings(target_recall=0)
        )
    )

    assert actual.keys() == {0, 1, 2, 3}
    assert actual[0] == [(1, 2.0), (2, 2.0), (3, 10.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert nearest_neighbours(
        create_vectors_df(spark, rows), create_vectors_df(spark, rows)
    ).isEmpty()


def test_query_recall_and_exact_scores(spark, large_dir):
    vectors = dict(read_rows(large_dir, "embeddings", "vec_id", "embedding"))
    expected = brute_force.nearest(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    actual = group_neighbours_by_query(queries.embedding_neighbours(spark, large_dir))

    assert actual.keys() == expected.keys()
    assert recall(actual, expected) >= 0.95
    for query_id, top_k in actual.items():
        diffs = np.array([vectors[vec_id] for vec_id, _ in top_k]) - vectors[query_id]
        assert [score for _, score in top_k] == pytest.approx(
            np.linalg.norm(diffs, axis=1), 1e-14
        )
        assert len(top_k) == 10
