import os
import zlib
from collections import defaultdict
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgermatch.llm import queries
from ledgermatch.llm.genetic import Island
from ledgermatch.llm.packing import EvolutionSettings, assemble_sequences, pack_pieces
from ledgermatch.llm.tokens import CachingEncoder, tokenize_into_pieces
from ledgermatch.sources.tables import create_local_dataframe
from tests.llm.brute_force import best_fit_decreasing
from tests.llm.support import (
    create_docs_df,
    make_edge_case_documents,
    prose,
    read_rows,
    add_extra_columns,
)
from tests.support import as_if_large, to_multiset, collect_tuples

# Each triplet fills a bin exactly, but best-fit decreasing pairs the longest items instead.
TRIPLET_LENGTHS = [44, 31, 25, 40, 33, 27, 38, 36, 26] * 8

TEXT_FRAGMENTS = [
    *"aZ.,' \n\x0b\x1c ́İΣß7😀",
    "'s",
    "<|endoftext|>",
    "<|EndOfText|>",
    " The",
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def iter_token_chunks(tokenizer, rows, max_tokens):
    for doc_id, text in rows:
        token_ids = np.array([*encode_text(tokenizer, text), 0], "<u4")
        for start in range(0, len(token_ids), max_tokens):
            chunk = token_ids[start : start + max_tokens]
            yield doc_id, start // max_tokens, start, len(chunk), chunk.tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, texts):
    encoder = CachingEncoder(tokenizer, {})
    token_ids, offsets = encoder.encode(pa.array(texts))

    assert encoder.works_by_word
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_encoding_matches_tokenizer_for_initials_with_combining_accents(tokenizer):
    accents = map(chr, range(0x300, 0x370))
    text = "".join(
        f" {initial}{accent}a" for accent in accents for initial in ascii_uppercase
    )
    token_ids, _ = CachingEncoder(tokenizer, {}).encode(pa.array([text]))

    assert token_ids.tolist() == encode_text(tokenizer, text)


def test_whitespace_preserving_tokenizer_encodes_full_text():
    bpe_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    token_ids, _ = CachingEncoder(bpe_tokenizer, {}).encode(pa.array(["Two  Words."]))

    assert token_ids.tolist() == encode_text(bpe_tokenizer, "Two  Words.")


def test_splits_edge_case_documents_into_chunks(spark, tokenizer, tokenizer_path):
    rows = [*make_edge_case_documents(), (20, "a " * 63), (21, "a " * 64)]
    chunks_df = tokenize_into_pieces(
        create_docs_df(spark, rows, ["ids", "length"]), tokenizer_path, 64
    )

    assert sorted(collect_tuples(chunks_df), key=repr) == sorted(
        iter_token_chunks(tokenizer, rows, 64), key=repr
    )
    assert queries.build_packing_plan(create_docs_df(spark, [])).isEmpty()


def test_crossover_assigns_every_item_once_within_capacity():
    lengths = np.array(sorted(TRIPLET_LENGTHS, reverse=True))
    island = Island(lengths, 100, np.random.default_rng(0))
    parent_a, parent_b = island.founders(2)
    for _ in range(50):
        parent_a, parent_b = parent_b, island.crossover(parent_a, parent_b)
        bin_loads = np.bincount(parent_b, lengths)
        assert (
            bin_loads.sum() == lengths.sum()
            and 0 < bin_loads.min()
            and bin_loads.max() <= 100
        )


def test_genetic_packing_beats_best_fit_decreasing_and_is_deterministic(spark):
    chunks_df = create_local_dataframe(
        spark, enumerate(TRIPLET_LENGTHS * 2), "doc_id bigint, length bigint"
    )
    evolution_settings = EvolutionSettings(
        pool_pieces=len(TRIPLET_LENGTHS), births_per_epoch=300
    )
    with as_if_large():
        packed_df = pack_pieces(chunks_df, 100, evolution_settings)

    assert validate_and_count_sequences(packed_df.collect(), 100) < best_fit_decreasing(
        TRIPLET_LENGTHS * 2, 100
    )
    assert to_multiset(
        pack_pieces(chunks_df.repartition(5), 100, evolution_settings)
    ) == to_multiset(packed_df)


def test_handles_edge_case_lengths(spark):
    rows = [(1, 6), (1, 6), (None, 4), (2, 10), (3, None), (4, 0), (5, 11)]
    chunks_df = create_local_dataframe(spark, rows, "doc_id bigint, length bigint")
    packed_rows = pack_pieces(
        add_extra_columns(chunks_df, ["offset", "pool", "row"]), 10
    ).collect()

    assert sorted(row.doc_id for row in packed_rows if row.offset is None) == [3, 4, 5]
    assert (
        validate_and_count_sequences(
            [row for row in packed_rows if row.offset is not None], 10
        )
        == 3
    )
    assert {row.pool for row in packed_rows} == {"extra"}


def test_sequences_concatenate_chunk_token_ids(spark, tokenizer, tokenizer_path):
    texts = {doc_id: prose(doc_id, doc_id) for doc_id in range(12)}
    chunks_df = tokenize_into_pieces(
        create_docs_df(spark, texts.items()), tokenizer_path, 64
    )

    for row in assemble_sequences(
        chunks_df, pack_pieces(chunks_df.drop("ids"), 64)
    ).collect():
        expected_chunks = [
            [*encode_text(tokenizer, texts.pop(doc_id)), 0] for doc_id in row.doc_ids
        ]
        assert np.frombuffer(row.ids, "<u4").tolist() == sum(expected_chunks, [])
    assert not texts


def test_query_packs_all_tokens_no_worse_than_best_fit_decreasing(
    spark, medium_dir, tokenizer
):
    docs = read_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in iter_token_chunks(tokenizer, docs, 2048)
    ]
    rows = queries.packed_sequences(spark, medium_dir).collect()

    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert validate_and_count_sequences(rows, 2048) <= best_fit_decreasing(
        [row.length for row in rows], 2048
    )
