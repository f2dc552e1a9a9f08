"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages on the same host with similar paths share a template. Pages are sorted by host and path, each
is aligned line by line with its closer neighbour, and the shared lines are removed. Neighbours that
are versions of the same article are skipped, with no limit on how many.

Diffing misses adverts, menus and comments that vary between pages, and would remove sentences that
two articles happen to share. In those cases, markup heuristics take precedence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b
from itertools import batched, chain
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    explode,
    expr,
    lower,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgermatch.llm.alignment import longest_common_subsequence
from ledgermatch.llm.frames import materialize_to_storage, text_or_empty
from ledgermatch.llm.html_lines import Line, extract_text_lines
from ledgermatch.operators.joins import lookup
from ledgermatch.operators.ordered import RangeBoundaries, OrderedGroups
from ledgermatch.session import shuffle_partitions

MIN_SLICE_PAGES = 16
SLICES_PER_PARTITION = 4

_PAGES_PER_BATCH = 256
_URL = r"^\s*(?:[A-Za-z][\w+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)"
_RESULT = "page_id bigint, url string, text string, paired_with bigint, n_shared int"
_OUTLINE = (
    "place bigint, page_id bigint, host string, path string, is_waiting boolean, "
    "is_offered boolean, hashes array<bigint>, lengths array<int>, url string, html string"
)


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    slice: int
    is_guest: bool
    host: str
    path: str
    html: str
    lines: list[Line]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from a DataFrame with ``page_id``, ``url`` and ``html`` columns.

    Returns ``page_id``, ``url``, ``text`` (one line per block), ``paired_with`` (the id of the
    partner page it was diffed against) and ``n_shared`` (the number of lines the diff removed).

    A null ``html`` produces empty text. A page has no partner if its URL is null or has no host,
    or if no page on its host has a different article; extraction then relies on markup alone. Rows
    with null ids and duplicate rows each produce an output row. Other columns are ignored.
    """
    url = text_or_empty("url")
    address = struct(
        lower(regexp_extract(url, _URL, 1)).alias("host"),
        regexp_extract(url, _URL, 2).alias("path"),
        xxhash64("page_id", url).alias("tie_break"),
    ).alias("address")

    # Assign slices round-robin. With so few slices, hash partitioning would cause skew.
    sorted_pages = (
        _partition_by_address(
            pages.select(col("page_id").cast("bigint"), "url", "html", address)
        )
        .repartitionById(shuffle_partitions(pages), "slice")
        .sortWithinPartitions("slice", "address", "html")
        .select(
            "page_id",
            "url",
            "slice",
            "is_guest",
            "address.host",
            "address.path",
            "html",
        )
    )
    # Parse pages twice: storing their text on top of the shuffle files would use too much disk.
    outlines = materialize_to_storage(
        _map_partitions(sorted_pages, _build_page_outlines, _OUTLINE)
    )
    extracted = _map_partitions(sorted_pages, _extract_with_neighbours, _RESULT)
    pending = outlines.where("is_waiting").select("place", "page_id", "url", "html")
    if pending.isEmpty():
        return extracted
    paired = lookup(pending, _find_distant_partners(outlines), "place").drop("place")
    return extracted.union(
        _map_partitions(paired, _extract_with_distant_partners, _RESULT)
    )


def _map_partitions(
    rows: DataFrame, map_fn: Callable[[Iterator], Iterator], fields: str
) -> DataFrame:
    """Stream each partition through ``map_fn``, which consumes and yields rows as tuples."""
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_rows = chain.from_iterable(zip(*batch.columns) for batch in batches)
        input_rows = (tuple(value.as_py() for value in row) for row in arrow_rows)
        for results in batched(map_fn(input_rows), _PAGES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    return rows.mapInArrow(map_batches, schema)


def _partition_by_address(pages: DataFrame) -> DataFrame:
    """Range-partition pages by ``address`` into evenly sized slices, regardless of host skew.

    The first and last page of each ``slice`` are replicated to the adjacent slice and flagged
    ``is_guest``, so that every page is co-located with both of its neighbours.
    """
    addresses = pages.select("address")
    address = col("address")
    home_slice = col("home")
    n_pages = addresses.count()
    n_slices = min(
        n_pages // MIN_SLICE_PAGES, SLICES_PER_PARTITION * shuffle_partitions(pages)
    )
    boundaries = RangeBoundaries.of(addresses, address, n_pages, n_slices)
    # Safe to broadcast: one row per slice, so the session config bounds its size for any input.
    slice_bounds = (
        boundaries.number(addresses, address, "home")
        .groupBy("home")
        .agg(F.min(address).alias("first"), F.max(address).alias("last"))
    )
    is_first = address == col("first")
    is_last = address == col("last")
    slices = array_compact(
        array(home_slice, when(is_first, home_slice - 1), when(is_last, home_slice + 1))
    )
    return (
        boundaries.number(pages, address, "home")
        .join(broadcast(slice_bounds), "home", "left")
        .withColumn("slice", explode(slices))
        .select(*pages.columns, "slice", (col("slice") != home_slice).alias("is_guest"))
    )


def _extract_with_neighbours(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield an output row for each page that does not need a distant partner."""
    for page, neighbours in _with_neighbours(rows):
        partner, shared_indices = _find_partner(page, neighbours)
        if not _needs_distant_partner(page, neighbours, partner):
            text, n_shared = _build_main_text(page.lines, shared_indices)
            yield page.page_id, page.url, text, partner and partner.page_id, n_shared


def _build_page_outlines(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield an outline row for each page eligible for the distant partner search.

    In a run of versions of the same article, only the first and last page are candidate partners
    (``is_offered``).
    """
    for row_index, (page, neighbours) in enumerate(_with_neighbours(rows)):
        if page.lines and neighbours:
            is_pending = _needs_distant_partner(
                page, neighbours, _find_partner(page, neighbours)[0]
            )
            versions = (
                n for n in neighbours if n.lines and not _find_partner(n, [page])[0]
            )
            is_run_interior = is_pending and len(list(versions)) == 2
            yield (
                *(page.slice << 32 | row_index, page.page_id, page.host, page.path),
                is_pending,
                not is_run_interior,
                [_hash(line.text) for line in page.lines],
                *(
                    (_content_lengths(page.lines), page.url, page.html)
                    if is_pending
                    else [None] * 3
                ),
            )


def _needs_distant_partner(
    page: _Page, neighbours: list[_Page], partner: _Page | None
) -> bool:
    """Return whether the partner search must extend beyond the page's immediate neighbours."""
    return bool(page.lines and neighbours and not partner)


def _with_neighbours(rows: Iterator[tuple]) -> Iterator[tuple[_Page, list[_Page]]]:
    """Yield each non-replica page with its neighbours, holding only three pages in memory."""
    pages = (
        _Page(*metadata, html, extract_text_lines(html or ""))
        for *metadata, html in rows
    )
    prev_page, page = None, next(pages, None)
    for next_page in chain(pages, [None]):
        if page and not page.is_guest:
            yield page, _filter_same_host(page, [prev_page, next_page])
        prev_page, page = page, next_page


def _filter_same_host(page: _Page, neighbours: list[_Page | None]) -> list[_Page]:
    return [
        other
        for other in neighbours
        if other and page.host and (other.slice, other.host) == (page.slice, page.host)
    ]


def _find_partner(
    page: _Page, neighbours: list[_Page]
) -> tuple[_Page | None, set[int]]:
    """Return the nearest neighbour with a different article and the indices of the shared lines."""
    texts = [line.text for line in page.lines]
    for other in sorted(
        neighbours, key=lambda other: _path_distance(page.path, other.path)
    ):
        shared_indices = set(
            longest_common_subsequence(texts, [line.text for line in other.lines])
        )
        if other.lines and not _is_same_article(
            _content_lengths(page.lines), shared_indices
        ):
            return other, shared_indices
    return None, set()


def _find_distant_partners(outlines: DataFrame) -> DataFrame:
    """Return the ``partner`` and ``shared`` lines of each matched pending page, keyed by ``place``.

    Each page searches same-host candidates in both directions, expanding the radius until one has a
    different article or none remain. The first pass reaches just past the ends of the page's own
    run of article versions.
    """
    positions = outlines.select("host", "place", "is_offered")
    host_groups = OrderedGroups.of(positions, by=["host"], order=["place"])
    running_counts = host_groups.accumulate(
        sums={"nth": expr("int(is_offered)")}
    ).rows()
    numbered = outlines.drop("url", "html").join(
        materialize_to_storage(running_counts.select("place", "nth")), "place"
    )
    candidates = numbered.where("is_offered").selectExpr(
        "host",
        "nth AS offer",
        "page_id AS partner",
        "path AS its_path",
        "hashes AS its_hashes",
    )
    candidate_counts = candidates.groupBy("host").agg(F.max("offer").alias("n_offers"))
    pending = lookup(numbered.where("is_waiting"), candidate_counts, "host", "inner")
    matches, min_radius, max_radius = [], 1, 2
    while True:
        steps_sql = f"concat(sequence({-max_radius}, {-min_radius}), sequence({min_radius}, {max_radius}))"
        probes = pending.withColumn("step", explode(expr(steps_sql))).withColumn(
            "offer", expr("nth + step + int(step < 0 AND NOT is_offered)")
        )
        pairs = lookup(
            probes.where("offer BETWEEN 1 AND n_offers"),
            candidates,
            ["host", "offer"],
            "inner",
        ).select(
            "place",
            "step",
            "partner",
            "path",
            "its_path",
            "hashes",
            "its_hashes",
            "lengths",
        )
        fields = "place bigint, rank array<int>, partner bigint, shared array<int>"
        nearest = F.min(struct("rank", "partner", "shared")).alias("nearest")
        best_matches = (
            _map_partitions(pairs, _rank_partner_candidates, fields)
            .groupBy("place")
            .agg(nearest)
        )
        matches.append(
            materialize_to_storage(
                best_matches.select("place", "nearest.partner", "nearest.shared")
            )
        )
        pending = pending.where(f"greatest(nth, n_offers - nth) > {max_radius}")
        pending = pending.join(matches[-1], "place", "left_anti")
        if pending.isEmpty():
            return reduce(DataFrame.union, matches)
        min_radius = max_radius + 1
        max_radius = 4 * max_radius


def _rank_partner_candidates(pairs: Iterator[tuple]) -> Iterator[tuple]:
    """Yield candidates with a different article, ranked by path distance and then by proximity."""
    for (
        position,
        step,
        partner_id,
        path,
        partner_path,
        hashes,
        partner_hashes,
        lengths,
    ) in pairs:
        shared_indices = longest_common_subsequence(hashes, partner_hashes)
        if not _is_same_article(lengths, set(shared_indices)):
            yield position, [
                _path_distance(path, partner_path),
                abs(step),
                step,
            ], partner_id, shared_indices


def _extract_with_distant_partners(rows: Iterator[tuple]) -> Iterator[tuple]:
    for page_id, url, html, partner_id, shared_indices in rows:
        text, n_shared = _build_main_text(
            extract_text_lines(html), set(shared_indices or ())
        )
        yield page_id, url, text, partner_id, n_shared


def _build_main_text(lines: list[Line], shared_indices: set[int]) -> tuple[str, int]:
    """Return the page's main text and the number of shared lines removed."""
    retained_lines = _remove_template_lines(lines, shared_indices)
    return "\n".join(line.text for line in _select_article_lines(retained_lines)), len(
        lines
    ) - len(retained_lines)


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def _path_distance(path: str, other_path: str) -> int:
    return -len(commonprefix([path, other_path]))


def _content_lengths(lines: list[Line]) -> list[int]:
    return [0 if line.is_furniture else len(line.text) for line in lines]


def _is_same_article(lengths: list[int], shared_indices: set[int]) -> bool:
    """Return whether shared lines cover most non-boilerplate text, including its longest line."""
    is_mostly_shared = 2 * sum(lengths[i] for i in shared_indices) > sum(lengths)
    return is_mostly_shared and lengths.index(max(lengths)) in shared_indices


def _remove_template_lines(lines: list[Line], shared_indices: set[int]) -> list[Line]:
    """Remove shared lines unless they are body text of an article declared in the markup.

    Body text is identified by element path: the path holding the most article text, and the path
    of the article's first line.
    """
    chars_by_path: Counter[int] = Counter()
    for line in _select_article_lines(lines):
        if line.declared:
            chars_by_path[line.path] += len(line.text)
    body_paths = {*list(chars_by_path)[:1], *dict(chars_by_path.most_common(1))}
    return [
        line
        for i, line in enumerate(lines)
        if i not in shared_indices or line.path in body_paths
    ]


def _select_article_lines(lines: list[Line]) -> list[Line]:
    """Return the declared article's lines, falling back to all lines that aren't mostly links."""
    lines = [line for line in lines if not line.is_furniture]
    if declared := max((line.declared for line in lines), default=0):
        return [line for line in lines if line.declared == declared]
    return [line for line in lines if not line.mostly_links]
