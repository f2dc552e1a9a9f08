"""Tokenize documents and split them into pieces that each fit one training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from ledgermatch.llm.arrays import (
    to_binary_array,
    byte_lengths,
    split_by_size,
    flatten_bytes,
    expand_ranges,
)
from ledgermatch.llm.frames import SLICE_BYTES, repartition_if_small, text_or_empty

SEQUENCE_LENGTH = 2048
ID_TYPE = np.dtype("<u4")

# Maximum number of words whose token ids are cached per worker process.
WORD_CACHE_SIZE = 1_000_000

_WORD_BATCH_SIZE = 20_000

# Used to check whether a tokenizer ignores case, whitespace and a space before a comma or period.
_PROBE_TEXT = " The  QUICK fox's\tden, e.g. No.7,\r\nis 3.14 km.\x0b\x0c\nÉté, naïve... (yes,no).!! "


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and split into pieces of up to ``max_length`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``, which holds
    little-endian unsigned 32-bit integers. ``tokenizer_path`` is a ``tokenizers`` file on the
    driver. The tokenizer adds no special tokens.

    A null or empty text yields one piece containing only ``eos_id``. Rows are processed
    independently, regardless of ``doc_id``. Other columns are ignored.
    """
    # Workers reuse broadcast values across tasks, so the word cache persists with the tokenizer.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (Tokenizer.from_file(tokenizer_path), {})
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = CachingEncoder(*broadcast_state.value)
        for batch in batches:
            for start, end in split_by_size(byte_lengths(batch["text"]), SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][start:end])
                with_eos = np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                    len(offsets)
                )
                yield _split_into_pieces(
                    batch["doc_id"][start:end], *with_eos, max_length
                )

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return repartition_if_small(texts).mapInArrow(
        tokenize, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when doing so does not change the output."""

    def __init__(self, tokenizer: Tokenizer, cache: dict[str, bytes]) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known = cache
        probe_ids, _ = self._encode_words(pa.array([_PROBE_TEXT]))
        self.works_by_word = [probe_ids.tobytes()] == self._ask([_PROBE_TEXT])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts, and their start offsets plus the end offset."""
        if self.works_by_word:
            return self._encode_words(texts)
        return _unpack_token_ids(
            pa.array(self._ask(texts.to_pylist()), pa.large_binary())
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(_normalize_texts(texts))
        dict_array = words.flatten().dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, distinct_words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses, self._ask([distinct_words[i] for i in cache_misses])
        ):
            encoded[i] = ids
            if len(self._known) < WORD_CACHE_SIZE:
                self._known[distinct_words[i]] = ids
        ids, word_offsets = _unpack_token_ids(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices)
        )
        return ids, word_offsets[words.offsets.to_numpy()]

    def _ask(self, texts: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode_batch_fast
        return [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for start in range(0, len(texts), _WORD_BATCH_SIZE)
            for encoding in encode(
                texts[start : start + _WORD_BATCH_SIZE], add_special_tokens=False
            )
        ]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial capitals and insert a space between a letter and a comma or period.

    This greatly reduces the number of distinct words to cache. Other capitals are unchanged, since
    lowercasing them could produce a special token or let them combine with a following accent.
    """
    data, offsets = flatten_bytes(texts)
    capitals = np.flatnonzero((data[1:-1] >= ord("A")) & (data[1:-1] <= ord("Z"))) + 1
    initials = capitals[(data[capitals - 1] == ord(" ")) & (data[capitals + 1] < 0x80)]
    data = data.copy()
    data[initials] += ord("a") - ord("A")
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    insert_at = (
        before_punct[
            (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
        ]
        + 1
    )
    normalized = to_binary_array(
        np.insert(data, insert_at, ord(" ")),
        offsets + np.searchsorted(insert_at, offsets),
    )
    return normalized.view(pa.string())


def _unpack_token_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(encoded)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-np.diff(offsets) // max_length)
    doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
    piece_indices = expand_ranges(np.zeros_like(n_pieces), n_pieces)
    piece_offsets = np.append(
        offsets[doc_indices] + piece_indices * max_length, len(ids)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(ids, piece_offsets),
        }
    )
