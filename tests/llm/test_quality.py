import zlib
from itertools import product

import numpy as np
import pytest

from ledgermatch.llm import queries
from ledgermatch.llm.crf import LinearChainCRF
from ledgermatch.llm.quality import fit_quality_model, score_quality
from ledgermatch.sources.tables import create_local_dataframe
from tests.llm.support import create_docs_df, make_edge_case_documents, prose, read_rows
from tests.support import to_multiset, collect_tuples


def junk(seed, n_words):
    """Generate deliberately corrupted text to use as a low-quality sample."""
    return " ".join(f"{word}###" for word in prose(seed, n_words).upper().split())


def make_labelled_docs(spark, n_docs=80):
    rows = [
        (
            doc_id,
            "\n".join(
                (prose if doc_id % 3 else junk)(f"{doc_id} {line}", 30)
                for line in range(4)
            ),
        )
        for doc_id in range(n_docs)
    ]
    return create_docs_df(spark, rows), [
        (doc_id, int(doc_id % 3 > 0)) for doc_id in range(n_docs)
    ]


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df, labels = make_labelled_docs(spark)
    edge_case_labels = [(None, 1), (1, None), (1, 1), (2, 0), (4, 7), (999, 0)]
    return fit_quality_model(
        docs_df, create_labels_df(spark, labels + edge_case_labels)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    sequence_lengths = np.array([4, 0, 1, 6])
    features = rng.normal(size=(sequence_lengths.sum(), 3))
    marginals, log_partition = [], 0.0
    for scores in filter(
        len, np.split(features @ crf.weights, np.cumsum(sequence_lengths))
    ):
        paths = np.array(list(product([0, 1], repeat=len(scores))))
        potentials = np.exp(
            paths @ scores + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += list(potentials @ paths / potentials.sum())
        log_partition += np.log(potentials.sum())
    actual = crf.posterior(features, sequence_lengths)

    assert actual.marginals == pytest.approx(marginals)
    assert actual.log_partition == pytest.approx(log_partition)


def test_lines_are_labelled_and_weighted_by_length(spark, model):
    lines = [prose("a", 60), prose("b", 60), junk("c", 30), junk("d", 30)]
    (row,) = score_quality(
        create_docs_df(spark, [(1, "\n\n".join(lines))]), model
    ).collect()
    lengths = [len(line.encode()) for line in lines]

    assert [round(score) for score in row.line_scores] == [1, 1, 0, 0]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))
    assert not row.accepted


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_documents(), (20, "Short line.\n" * 20_000)]
    docs_df = create_docs_df(spark, rows, ["score", "accepted", "a.b"])
    scores = collect_tuples(score_quality(docs_df, model), "doc_id", "score")

    assert [doc_id for doc_id, _ in scores] == [doc_id for doc_id, _ in rows]
    assert [score for _, score in scores[:3]] == [0, 0, 0]
    assert all(0 <= score <= 1 for _, score in scores)
    assert score_quality(docs_df.limit(0), model).isEmpty()


def test_score_is_one_half_without_labels(spark):
    docs_df = create_docs_df(spark, [(1, "Some\ntext")])

    assert collect_tuples(
        queries.train_and_score_quality(docs_df, create_labels_df(spark, [])), "score"
    ) == [(0.5,)]


def test_held_out_labels_do_not_leak_into_training(spark):
    docs_df, labels = make_labelled_docs(spark)
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(b"%d" % doc_id) % 4 == 2))
        for doc_id, label in labels
    ]
    baseline_df, flipped_df = (
        queries.train_and_score_quality(docs_df, create_labels_df(spark, x))
        for x in (labels, flipped_labels)
    )

    assert labels != flipped_labels
    assert to_multiset(baseline_df.select("doc_id", "score")) == to_multiset(
        flipped_df.select("doc_id", "score")
    )


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, medium_dir).collect()

    assert len(rows) == 1000
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.95
