import random

import pytest

from ledgermatch.llm import queries, simhash
from ledgermatch.llm.simhash import (
    anchor_offsets,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
    find_spanning_edges,
)
from ledgermatch.sources.tables import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import create_docs_df, make_edge_case_documents, prose, read_rows
from tests.support import collect_tuples


def create_fingerprints_df(spark, fingerprints):
    signed_rows = [
        (doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in fingerprints.items()
    ]
    return create_local_dataframe(
        spark, signed_rows, "doc_id bigint, fingerprint bigint"
    )


def test_every_word_has_an_anchor_within_the_covering_radius():
    offsets = anchor_offsets(2)

    assert all(
        patterns[0].bit_count() <= simhash.COVERING_RADIUS for patterns in offsets
    )
    assert sum(map(len, offsets)) == 1 + 32 + 32 * 31 // 2


@pytest.mark.parametrize(("max_distance", "tile_rows"), [(3, 4096), (3, 2), (4, 4096)])
def test_connected_components_match_brute_force(
    spark, monkeypatch, max_distance, tile_rows
):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    rng, values = random.Random(2), []
    for _ in range(150):
        values.append(rng.getrandbits(64))
        for _ in range(6):
            flipped_bits = rng.sample(
                range(64), rng.choice([0, 1, 2, 3, 3, 3, 4, 4, 5])
            )
            values.append(values[-1] ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = dict(zip(rng.sample(range(10_000), len(values)), values))
    components_df = group_fingerprints(
        create_fingerprints_df(spark, fingerprints), max_distance
    )

    assert dict(
        collect_tuples(components_df, "doc_id", "component_id")
    ) == brute_force.find_connected_components(fingerprints, max_distance)


def test_edge_count_is_linear_in_dense_component_size(spark):
    # Each fingerprint is within Hamming distance 3 of 298 others.
    dense_df = create_fingerprints_df(spark, {bits: bits for bits in range(1 << 12)})

    assert find_spanning_edges(dense_df, 3).count() < 33 * (1 << 12)


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_documents(), (20, "Two\x0bWORDS"), (21, "É a b c")]
    actual = near_duplicate_groups(
        create_docs_df(spark, rows, ["fingerprint", "component_id"])
    ).collect()

    assert sorted(row.fingerprint % 2**64 for row in actual) == sorted(
        brute_force.simhash(text) for _, text in rows
    )
    assert {(row.doc_id, row.component_id) for row in actual} >= {
        (2, 1),
        (3, 1),
        (None, None),
    }
    assert near_duplicate_groups(create_docs_df(spark, [])).isEmpty()


def test_deduplication_keeps_one_row_per_component(spark):
    text = prose("long", 40_000)
    rows = [*make_edge_case_documents(), (30, text.encode().upper().decode() + " end")]
    docs_df = create_docs_df(spark, rows, ["fingerprint", "row", "copy"])
    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        doc_id for (doc_id,) in collect_tuples(deduplicated_df, "doc_id")
    ) == [-8, 1, 4, 5, 6, 6]


def test_query_matches_brute_force(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in rows}
    components = brute_force.find_connected_components(fingerprints)

    assert set(collect_tuples(queries.near_duplicates(spark, small_dir))) == {
        (doc_id, f"{bits:016x}", components[doc_id])
        for doc_id, bits in fingerprints.items()
    }
