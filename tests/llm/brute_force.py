"""Brute-force reference implementations of the corpus operators."""

from collections import Counter

import numpy as np
import xxhash


def weighted_jaccard(left, right):
    left = Counter(left.lower().split())
    right = Counter(right.lower().split())
    return (left & right).total() / (left | right).total()


def remove_repeated_spans(rows, min_length=50):
    """Return the ``doc_id``, retained bytes and number of removed spans for each row."""
    docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_span = {}
    for doc_id, text in sorted(row for row in docs if row[0] is not None):
        for start in range(len(text) - min_length + 1):
            first_doc_by_span.setdefault(text[start : start + min_length], doc_id)
    results = []
    for doc_id, text in docs:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_by_span[text[start : start + min_length]] < doc_id
            ):
                removed_mask[start : start + min_length] = True
        retained_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            (
                doc_id,
                retained_bytes,
                int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum()),
            )
        )
    return results


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance=3):
    """Map each id to the smallest id in its connected component.

    Fingerprints must be unsigned. Those within Hamming distance ``max_distance`` share an edge.
    """
    ids = sorted(fingerprints)
    bits = np.array([fingerprints[doc_id] for doc_id in ids], np.uint64)
    component_by_id = {}
    for start, doc_id in enumerate(ids):
        stack = [start]
        while stack:
            if ids[node := stack.pop()] not in component_by_id:
                component_by_id[ids[node]] = doc_id
                is_adjacent = np.bitwise_count(bits ^ bits[node]) <= max_distance
                stack += np.flatnonzero(is_adjacent).tolist()
    return component_by_id


def nearest(vectors, query_ids, k=10):
    """Return the ids and L2 distances of each query's ``k`` nearest neighbours, excluding itself."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    neighbours_by_query = {}
    for query_id in query_ids:
        distances = np.linalg.norm(
            matrix - np.array(vectors[query_id], np.float64), axis=1
        )
        order = [i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id]
        neighbours_by_query[query_id] = [(ids[i], distances[i]) for i in order[:k]]
    return neighbours_by_query


def best_fit_decreasing(lengths, capacity):
    """Return the number of bins used by best-fit decreasing bin packing."""
    bins_by_free_space = np.zeros(capacity + 1, int)
    bins_by_free_space[capacity] = len(lengths)
    for length in sorted(lengths, reverse=True):
        free_space = length + np.flatnonzero(bins_by_free_space[length:])[0]
        bins_by_free_space[free_space] -= 1
        bins_by_free_space[free_space - length] += 1
    return bins_by_free_space[:capacity].sum()


def lcs_length(left, right):
    """Return the length of the longest common subsequence."""
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for i, right_item in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_item == right_item
                else max(prev_row[i + 1], row[-1])
            )
    return row[-1]
