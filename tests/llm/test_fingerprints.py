import pytest
from pyspark.sql import functions as F

from ledgermatch.llm import fingerprints
from ledgermatch.llm.fingerprints import fingerprint_similarity, weighted_fingerprints
from ledgermatch.sources.tables import create_local_dataframe
from tests.llm.brute_force import weighted_jaccard
from tests.llm.support import (
    create_docs_df,
    make_edge_case_documents,
    get_physical_plan,
    prose,
    has_python_operators,
)
from tests.support import collect_tuples

TEXT_PAIRS = [
    ("a " * 10, "a " * 30),
    ("a " * 50 + "b", "a " + "b " * 50),
    ("a b c d", "c d e f"),
    ("a a a b b c", "A a b b b d"),
    (prose(1, 300) + " the" * 200, prose(1, 200) + " the" * 40),
    ("left only", "nothing shared"),
]


def test_collision_rate_approximates_weighted_jaccard(spark):
    # Suffix each word with the trial number so that trials get independent hash samples.
    rows = [
        (pair, trial, side, " ".join(f"{word}{trial}" for word in text.split()))
        for pair, texts in enumerate(TEXT_PAIRS)
        for trial in range(150)
        for side, text in enumerate(texts)
    ]
    texts_df = create_local_dataframe(
        spark, rows, "pair int, trial int, side int, text string"
    )
    grouped = weighted_fingerprints(texts_df, ["pair", "trial", "side"]).groupBy(
        "pair", "trial"
    )
    rates_df = grouped.agg(
        fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint")).alias("rate")
    )

    for pair, rate in rates_df.groupBy("pair").avg("rate").collect():
        assert rate == pytest.approx(weighted_jaccard(*TEXT_PAIRS[pair]), abs=0.02)


def test_term_pruning_preserves_fingerprints(spark, monkeypatch):
    docs_df = create_docs_df(
        spark, [(seed, prose(seed, 20 * seed) + " the" * seed) for seed in range(60)]
    )
    pruned = dict(collect_tuples(weighted_fingerprints(docs_df)))
    monkeypatch.setattr(fingerprints, "_REACH", 1e18)

    assert dict(collect_tuples(weighted_fingerprints(docs_df.repartition(3)))) == pruned


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_documents(),
        (20, "One"),
        (21, prose("long", 40_000) + " tail" * 40_000),
    ]
    docs_df = create_docs_df(spark, rows, ["fingerprint", "sample", "key_0", "a.b"])
    actual = dict(collect_tuples(weighted_fingerprints(docs_df)))

    assert actual.keys() == {doc_id for doc_id, _ in rows}
    assert actual[1] == actual[2] == actual[3] != actual[4] == actual[20]
    assert actual[5] != actual[21]
    assert set(map(len, actual.values())) == {256}
    assert weighted_fingerprints(docs_df.limit(0)).isEmpty()


def test_runs_in_the_jvm_with_one_shuffle(spark):
    fingerprints_df = weighted_fingerprints(create_docs_df(spark, [(1, "a"), (2, "b")]))

    assert not has_python_operators(fingerprints_df)
    assert get_physical_plan(fingerprints_df).count("Exchange") == 1
