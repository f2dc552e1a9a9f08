"""Near-duplicate detection with SimHash, using the anchor points of a covering code as buckets.

Every bit string lies within the covering radius of some anchor, called its home anchor. If each
fingerprint is replicated to all anchors within that radius plus the distance threshold, then its
home anchor receives every fingerprint within the threshold (Afrati, Das Sarma, Rajaraman, Rule,
Salihoglu and Ullman, 2014). All rows sent to an anchor are its visitor rows (``is_visitor``), and
those for which it is the home anchor are also its home rows (``is_home``).

A code on all 64 bits would need about ten thousand copies of each fingerprint. But two fingerprints
that differ in d bits differ in at most d // 2 bits of one half, so each half is covered separately.
The code is the Hamming code of length 31 with one free bit: it has covering radius 1 and 2^27
anchors, and at d = 3 a fingerprint is replicated to 33 anchors on average. No match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    from_json,
    get,
    inline,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgermatch.llm.arrays import (
    run_start_mask,
    split_by_size,
    expand_ranges,
    runs,
    rebatch_by_key,
)
from ledgermatch.llm.frames import (
    repartition_if_small,
    materialize_to_storage,
    text_or_empty,
    with_computed_columns,
)
from ledgermatch.operators.components import connected_components
from ledgermatch.operators.joins import lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

HALF_BITS = 32
COVERING_RADIUS = 1

# An anchor with more rows is split into tiles of about this many home rows and visitor rows each.
TILE_ROWS = 4096

_COMPARISONS_AT_ONCE = 1_000_000
_SHINGLES_AT_ONCE = 65_536


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of each row's full ``text``.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle, and a null or blank text has fingerprint zero.
    """
    return with_computed_columns(
        docs,
        "fingerprint bigint",
        lambda texts: [[_simhash(text, shingle_words) for text in texts.to_pylist()]],
        text_or_empty().cast("binary"),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Null and blank texts are
    duplicates of each other. Duplicate rows are preserved. Rows with a null id can connect other
    rows, but a component with only null ids has a null ``component_id``. Other columns are ignored.
    """
    hashed = with_simhash(
        repartition_if_small(docs.select("doc_id", "text")), shingle_words
    )
    return group_fingerprints(materialize_to_storage(hashed.drop("text")), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the ``near_duplicate_groups``, unchanged.

    If several rows in a group share that id, only one is kept. Rows with a null id are dropped.
    """
    text_key = xxhash64(text_or_empty()).alias("text_key")
    hashed = with_simhash(
        repartition_if_small(docs.select("doc_id", "text", text_key)), shingle_words
    )
    representatives = (
        group_fingerprints(materialize_to_storage(hashed.drop("text")), max_distance)
        .filter("doc_id = component_id")
        .groupBy("doc_id", "fingerprint")
        .agg(F.min("text_key").alias("text_key"))
    )
    dedup_keys = ["doc_id", "text_key"]
    row_number = F.row_number().over(Window.partitionBy(*dedup_keys).orderBy("doc_id"))
    return (
        docs.select(struct("*").alias("row"), "doc_id", text_key)
        .join(representatives, dedup_keys, "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )


def group_fingerprints(
    hashed: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    fingerprints = materialize_to_storage(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    )
    components = connected_components(find_spanning_edges(fingerprints, max_distance))
    members = lookup(
        fingerprints,
        components.toDF("fingerprint", "component"),
        "fingerprint",
        "inner",
    )
    min_doc_ids = members.groupBy("component").agg(
        F.min("first_doc").alias("first_linked")
    )
    labeled = lookup(members, min_doc_ids, "component", "inner").select(
        "fingerprint", "first_linked"
    )
    component_ids = lookup(fingerprints, labeled, "fingerprint").select(
        "fingerprint", coalesce("first_linked", "first_doc").alias("component_id")
    )
    return lookup(hashed, component_ids, "fingerprint", "inner")


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that span each near-duplicate component of the distinct ``fingerprint`` values.

    Each anchor emits at most one edge per fingerprint, however many are within ``max_distance``.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError("max_distance must be between 0 and 5")
    anchor_rows = _expand_to_anchors(
        fingerprints.select("fingerprint"), max_distance // 2
    )
    return (
        _assign_tiles(anchor_rows)
        .repartition("tile")
        .sortWithinPartitions("tile", "is_visitor")
        .mapInArrow(
            lambda batches: _link_within_tiles(batches, max_distance),
            "left bigint, right bigint",
        )
    )


def anchor_offsets(radius: int) -> list[list[int]]:
    """Return, for each syndrome, the XOR masks of at most ``radius`` bits that yield an anchor.

    The syndrome of a word is the XOR of the positions of its set bits, and anchors are the words
    with syndrome zero. The first mask in each list has the fewest set bits and yields the home anchor.
    """
    offsets: list[list[int]] = [[] for _ in range(HALF_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(HALF_BITS), weight):
            offsets[reduce(xor, bits, 0)].append(sum(1 << bit for bit in bits))
    return offsets


def _syndrome(word: Column) -> Column:
    def compute_parity(check_bit: int) -> Column:
        mask = sum(1 << bit for bit in range(HALF_BITS) if bit & check_bit)
        return bit_count(word.bitwiseAND(mask)) % 2

    check_bits = [1 << position for position in range((HALF_BITS - 1).bit_length())]
    return reduce(
        add, (compute_parity(check_bit) * check_bit for check_bit in check_bits)
    )


def _expand_to_anchors(fingerprints: DataFrame, threshold: int) -> DataFrame:
    """Replicate each fingerprint to every ``anchor`` within the covering radius plus ``threshold``."""
    offsets_json = lit(str(anchor_offsets(COVERING_RADIUS + threshold)))
    offsets = get(
        from_json(offsets_json, "array<array<bigint>>"), _syndrome(col("word"))
    )
    word_expr = f"shiftright(fingerprint, {HALF_BITS} * half) & {(1 << HALF_BITS) - 1}"
    return (
        fingerprints.withColumn("half", explode(lit([0, 1])))
        .withColumn("word", expr(word_expr))
        .select("*", posexplode(offsets).alias("nth", "offset"))
        .selectExpr(
            "fingerprint", "2 * (word ^ offset) + half AS anchor", "nth = 0 AS is_home"
        )
    )


def _assign_tiles(anchor_rows: DataFrame) -> DataFrame:
    """Assign rows to tiles so that each home row shares a tile with each visitor row of its anchor.

    Most anchors fit in one tile. A skewed anchor is salted into a grid of tiles: each home row is
    replicated across one grid row, and each visitor row across one grid column.
    """
    skewed_anchors = materialize_to_storage(
        anchor_rows.groupBy("anchor")
        .agg(
            ceil(count_if("is_home") / TILE_ROWS).alias("n_rows"),
            ceil(count("*") / TILE_ROWS).alias("n_columns"),
        )
        .filter("n_columns > 1")
    )

    def assign_tile(
        row: Column, column: Column, is_home: Column | bool, is_visitor: bool
    ) -> Column:
        role_flags = lit(is_home).alias("is_home"), lit(is_visitor).alias("is_visitor")
        return struct(xxhash64("anchor", row, column).alias("tile"), *role_flags)

    def get_salt(count_col: str) -> Column:
        return pmod(xxhash64("fingerprint"), count_col)

    def list_salts(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    single_tile = array(assign_tile(lit(0), lit(0), col("is_home"), True))
    visitor_tiles = transform(
        list_salts("n_rows"),
        lambda i: assign_tile(i, get_salt("n_columns"), False, True),
    )
    home_tiles = transform(
        list_salts("n_columns"),
        lambda i: assign_tile(get_salt("n_rows"), i, True, False),
    )
    assignments = (
        when(isnull("n_rows"), single_tile)
        .when(col("is_home"), concat(visitor_tiles, home_tiles))
        .when(col("n_rows") > 0, visitor_tiles)
    )
    return lookup(anchor_rows, skewed_anchors, "anchor").select(
        "fingerprint", inline(assignments)
    )


def _link_within_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges by comparing each tile's home rows with its visitor rows, which must sort last."""
    for tiles in rebatch_by_key(batches, "tile"):
        fingerprints = tiles["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        starts, sizes = runs(run_start_mask(tiles["tile"].to_numpy()))
        home_indices = np.flatnonzero(tiles["is_home"].to_numpy())
        tile_indices = np.searchsorted(starts, home_indices, "right") - 1
        n_visitors = np.add.reduceat(
            tiles["is_visitor"].to_numpy().astype(np.int64), starts
        )[tile_indices]
        visitor_starts = (starts + sizes)[tile_indices] - n_visitors

        roots = np.arange(len(tiles))
        for start, end in split_by_size(n_visitors, _COMPARISONS_AT_ONCE):
            left = np.repeat(home_indices[start:end], n_visitors[start:end])
            right = expand_ranges(visitor_starts[start:end], n_visitors[start:end])
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            roots = _union_sets(roots, left[is_match], right[is_match])
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {
                "left": fingerprints[is_non_root],
                "right": fingerprints[roots[is_non_root]],
            }
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair with a vectorized union-find and return each element's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
