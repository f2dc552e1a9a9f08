import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermatch.llm import queries, repeats, shared_passages
from ledgermatch.llm.bwt import compute_bounded_lcp, sort_rotations
from ledgermatch.llm.repeats import remove_repeats
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.support import create_docs_df, make_edge_case_documents, prose, read_rows
from tests.support import collect_tuples


@settings(deadline=None, max_examples=300)
@given(st.text("ab\0", min_size=1, max_size=40), st.integers(1, 5), st.integers(1, 60))
def test_bounded_lcp_matches_brute_force(pattern, n_copies, limit):
    text = (pattern * n_copies + pattern[::2]).encode()
    array = np.frombuffer(text, np.uint8)
    order = sort_rotations(array, limit)
    prefixes = [(text * (limit + 1))[offset : offset + limit] for offset in order]

    assert prefixes == sorted(prefixes)
    assert compute_bounded_lcp(array[order - 1], limit)[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


def make_overlapping_corpus():
    """Build rows with exact and near duplicates, overlaps, periodic text and a common line."""
    rng = random.Random(5)
    source = prose("source", 500)
    shared_line = prose("line", 10)
    texts = [source, source, "ab" * 300, "x" + "ab" * 40, "a" * 49, "a" * 50, "a" * 51]
    for i in range(60):
        start = rng.randrange(len(source) - 300)
        excerpt = source[start : start + rng.randint(35, 300)]
        texts.append(f"{prose(i, 12)}{excerpt} {shared_line} {prose(-i, 5)}")
    texts += [
        source[:offset] + "#" + source[offset:] for offset in range(100, 2000, 170)
    ]
    doc_ids = rng.sample(range(100, 400), len(texts))
    return [
        *zip(doc_ids, texts),
        *make_edge_case_documents(),
        (None, source),
        (7, prose("same id", 30)),
    ]


@pytest.mark.parametrize(("length", "crowded"), [(50, False), (50, True), (11, False)])
def test_remove_repeats_matches_brute_force(spark, monkeypatch, length, crowded):
    if crowded:
        monkeypatch.setattr(repeats, "CROWDED_BYTES", 300)
        monkeypatch.setattr(repeats, "BLOCK_BYTES", 100)
        monkeypatch.setattr(shared_passages, "PART_BYTES", 200)
        monkeypatch.setattr(shared_passages, "CHUNK_BYTES", 20_000)
    rows = make_overlapping_corpus()
    docs_df = create_docs_df(spark, rows, ["row", "cuts", "spans", "text_key", "a.b"])
    actual = remove_repeats(docs_df, length).collect()

    assert Counter(
        (row.doc_id, row.kept_bytes, len(row.spans)) for row in actual
    ) == Counter(remove_repeated_spans(rows, length))
    assert {(row["row"], row.cuts, row.text_key, row["a.b"]) for row in actual} == {
        ("extra",) * 4
    }


def test_drops_partial_utf8_character_from_text(spark):
    shared_text = "x" * 20 + prose(1, 10)
    cleaned_df = remove_repeats(
        create_docs_df(spark, [(1, shared_text + "é"), (2, "é " + shared_text + "è!")])
    )
    (row,) = cleaned_df.filter("doc_id = 2").collect()

    assert row.spans == [(3, len(shared_text.encode()) + 1)]
    assert (row.kept_bytes, row.kept_text) == ("é ".encode() + b"\xa8!", "é !")


def test_handles_empty_input(spark):
    assert remove_repeats(create_docs_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}

    assert sorted(collect_tuples(queries.repeated_passages(spark, small_dir))) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, n_spans in sorted(remove_repeated_spans(rows))
    ]
