"""Exact Hamming-distance self-join of 64-bit fingerprints, using a hierarchical index in Gray code order.

Fingerprints with adjacent Gray ranks share many bits. Each index node stores the bits common to all
fingerprints in its subtree that no ancestor already stores. A search accumulates the distance as it
descends and prunes a subtree once the distance exceeds the limit (Tang et al., "Efficient
Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

A single ordering would replicate every fingerprint to thousands of partitions. Instead, the bits are split
into blocks, some of which must be identical in any matching pair, and there is one permutation, a *layout*,
for each choice of leading blocks. Every matching pair then shares a *prefix* (``lead``) in some layout.
Spark sorts the layouts and splits them into pages of bounded size, regardless of prefix boundaries. Only a
page's first and last prefix can span other pages, so only those runs are compared across pages.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    expr,
    inline,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from blockweir.llm.groups import UnionFind
from blockweir.llm.workers import map_batches
from blockweir.sources.scratch import materialized

PAGE_ROWS = 1 << 17

# More blocks give longer prefixes and fewer fingerprints per prefix, but require more layouts.
_ROWS_PER_PREFIX = 2048
_MAX_LAYOUTS = 128
_FANOUT = 4
_VISITS_PER_STEP = 1 << 16

_LONG_LIST_TYPE = pa.list_(pa.int64())
_LINKS_TYPE = pa.struct({"one": _LONG_LIST_TYPE, "other": _LONG_LIST_TYPE})
_NODE_FIELDS = dict.fromkeys(["layout", "lead", "mask", "pattern"], pa.int64())
_RUN_TYPE = pa.struct(
    {**_NODE_FIELDS, "bits": _LONG_LIST_TYPE, "fingerprints": _LONG_LIST_TYPE}
)
_PAGE_TYPE = pa.struct([*_LINKS_TYPE, ("borders", pa.list_(_RUN_TYPE))])


@dataclass(frozen=True)
class Layout:
    """A permutation of bit blocks, each given as (lowest bit, width). The first ``lead_bits`` bits must match."""

    blocks: tuple[tuple[int, int], ...]
    lead_bits: int

    @property
    def lead_mask(self) -> int:
        return -1 << (64 - self.lead_bits)

    def arrange(self, fingerprint: Column) -> Column:
        """Permute the fingerprint's bits into this layout. Hamming distances are preserved."""
        permuted = lit(0).cast("long")
        for low, width in self.blocks:
            block = shiftrightunsigned(
                shiftleft(fingerprint, 64 - low - width), 64 - width
            )
            permuted = shiftleft(permuted, width).bitwiseOR(block)
        return permuted


def plan_layouts(fingerprint_count: int, max_distance: int) -> list[Layout]:
    """Choose layouts so that any two fingerprints within ``max_distance`` share a prefix in at least one."""
    num_blocks = max_distance + 1
    while (
        fingerprint_count / 2 ** (64 * (num_blocks - max_distance) / num_blocks)
        > _ROWS_PER_PREFIX
        and math.comb(num_blocks + 1, max_distance) <= _MAX_LAYOUTS
    ):
        num_blocks += 1
    blocks = [
        (low, high - low)
        for low, high in pairwise(64 * i // num_blocks for i in range(num_blocks + 1))
    ]
    return [
        Layout(
            (*prefix, *(block for block in blocks if block not in prefix)),
            sum(width for _, width in prefix),
        )
        for prefix in combinations(blocks, num_blocks - max_distance)
    ]


class GrayTree:
    """A hierarchical index over one page. ``bits`` holds signed 64-bit values in Gray code order."""

    def __init__(self, bits: np.ndarray):
        self.size = len(bits)
        # Node masks and patterns for each level, from the leaves up, with one row per parent.
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        ones, zeros = bits, ~bits
        while True:
            is_top = len(ones) <= _FANOUT
            padding = -len(ones) % _FANOUT
            ones, zeros = (
                np.pad(masks, (0, padding), "edge").reshape(-1, _FANOUT)
                for masks in (ones, zeros)
            )
            parent_ones, parent_zeros = (
                np.bitwise_and.reduce(masks, axis=1) for masks in (ones, zeros)
            )
            ancestor_mask = 0 if is_top else (parent_ones | parent_zeros)[:, None]
            self.levels.append(((ones | zeros) & ~ancestor_mask, ones & ~ancestor_mask))
            if is_top:
                return
            ones, zeros = parent_ones, parent_zeros

    def search(
        self, queries: np.ndarray, ends: np.ndarray, max_distance: int, lead_mask: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, position) pairs that share a prefix and are within ``max_distance``.

        Query ``i`` searches only the positions below ``ends[i]``.
        """
        query_ids = np.arange(len(queries))
        stack = [
            (
                len(self.levels) - 1,
                query_ids,
                np.zeros_like(query_ids),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            level, *frontier = stack.pop()
            if len(frontier[0]) > _VISITS_PER_STEP:
                stack.append(
                    (level, *(column[_VISITS_PER_STEP:] for column in frontier))
                )
            query, parent, distance = (column[:_VISITS_PER_STEP] for column in frontier)
            masks, patterns = self.levels[level]
            diff = (queries[query, None] ^ patterns[parent]) & masks[parent]
            distance = distance[:, None] + np.bitwise_count(diff.view(np.uint64))
            node = parent[:, None] * _FANOUT + np.arange(_FANOUT)
            is_match = (
                (distance <= max_distance)
                & (diff & lead_mask == 0)
                & (node * _FANOUT**level < ends[query, None])
            )
            query = query[is_match.nonzero()[0]]
            if level == 0:
                yield query, node[is_match]
            elif len(query):
                stack.append((level - 1, query, node[is_match], distance[is_match]))


def find_hamming_links(
    fingerprints_df: DataFrame,
    max_distance: int,
    folder: str,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Return links (``one``, ``other``) that connect the distinct ``fingerprint`` values into components.

    The components are the same as if every pair within ``max_distance`` were linked.
    The result reads from ``folder``, which must exist for as long as the result is used.
    """
    layouts = plan_layouts(fingerprints_df.count(), max_distance)
    permuted = array(*(layout.arrange(col("fingerprint")) for layout in layouts))
    entries_df = _with_gray_rank(
        fingerprints_df.select(
            "fingerprint", posexplode(permuted).alias("layout", "bits")
        )
    )
    entries_df = (
        entries_df.repartitionByRange("layout", "rank")
        .sortWithinPartitions("layout", "rank")
        .drop("rank")
    )
    search = partial(
        _search_pages, layouts=layouts, max_distance=max_distance, page_rows=page_rows
    )
    pages_df = materialized(
        map_batches(entries_df, search, _PAGE_TYPE), f"{folder}/pages"
    )

    search = partial(_search_run_pairs, layouts=layouts, max_distance=max_distance)
    cross_page_df = map_batches(
        _find_candidate_run_pairs(pages_df.select(inline("borders")), max_distance),
        search,
        _LINKS_TYPE,
    )
    return (
        pages_df.drop("borders")
        .unionByName(cross_page_df)
        .select(inline(arrays_zip("one", "other")))
    )


def _with_gray_rank(df: DataFrame) -> DataFrame:
    """Add ``rank``, the position of ``bits`` in the Gray code, offset to sort correctly as a signed integer."""
    df = df.withColumn("rank", col("bits"))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    return df.withColumn("rank", col("rank").bitwiseXOR(lit(-(2**63))))


def _find_candidate_run_pairs(runs_df: DataFrame, max_distance: int) -> DataFrame:
    """Pair same-prefix runs whose shared bits are within ``max_distance``. This is the top level of the index."""
    runs_df = runs_df.withColumn("start", col("bits")[0])
    nodes_df = runs_df.select("layout", "lead", "start", "mask", "pattern")
    later_df = nodes_df.toDF(
        "layout", "lead", "later_start", "later_mask", "later_pattern"
    )
    min_distance = expr("bit_count((pattern ^ later_pattern) & mask & later_mask)")
    members_df = runs_df.select("layout", "start", "bits", "fingerprints")
    return (
        nodes_df.join(later_df, ["layout", "lead"])
        .filter((col("start") < col("later_start")) & (min_distance <= max_distance))
        .join(members_df, ["layout", "start"])
        .join(
            members_df.toDF(
                "layout", "later_start", "later_bits", "later_fingerprints"
            ),
            ["layout", "later_start"],
        )
        .select(
            "layout",
            "bits",
            "later_bits",
            concat("fingerprints", "later_fingerprints").alias("fingerprints"),
        )
    )


def _search_pages(
    batches: Iterable[pa.RecordBatch],
    layouts: list[Layout],
    max_distance: int,
    page_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per page with its internal links and the runs of its first and last prefix."""
    for layout_id, bits, fingerprints in _split_into_pages(batches, page_rows):
        lead_mask = layouts[layout_id].lead_mask
        forest = UnionFind(len(bits))
        for pairs in GrayTree(bits).search(
            bits, np.arange(len(bits)), max_distance, lead_mask
        ):
            forest.join(*pairs)
        boundary_runs = _get_boundary_runs(
            layout_id, bits & lead_mask, bits, fingerprints
        )
        yield _forest_to_links(forest, fingerprints).append_column(
            "borders", boundary_runs
        )


def _search_run_pairs(
    batches: Iterable[pa.RecordBatch], layouts: list[Layout], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for layout_id, *lists in zip(*batch.columns):
            bits, queries, fingerprints = (scalar.values.to_numpy() for scalar in lists)
            forest = UnionFind(len(fingerprints))
            ends = np.full(len(queries), len(bits))
            for query, match in GrayTree(bits).search(
                queries, ends, max_distance, layouts[layout_id.as_py()].lead_mask
            ):
                forest.join(len(bits) + query, match)
            yield _forest_to_links(forest, fingerprints)


def _split_into_pages(
    batches: Iterable[pa.RecordBatch], page_rows: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split sorted entries into (layout, bits, fingerprints) pages with one layout and at most ``page_rows`` rows."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [
                buffer,
                [batch[name].to_numpy() for name in ("layout", "bits", "fingerprint")],
            ]
        )
        while (
            buffer.size
            and (
                end := min(page_rows, np.searchsorted(buffer[0], buffer[0, 0], "right"))
            )
            < buffer.shape[1]
        ):
            yield buffer[0, 0], buffer[1, :end], buffer[2, :end]
            buffer = buffer[:, end:]
    if buffer.size:
        yield buffer[0, 0], buffer[1], buffer[2]


def _get_boundary_runs(
    layout_id: int, prefixes: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray
) -> pa.Array:
    """Return the runs of the page's first and last prefix, each with the bits common to its members."""
    runs = []
    for prefix in {prefixes[0], prefixes[-1]}:
        in_run = prefixes == prefix
        ones = np.bitwise_and.reduce(bits[in_run])
        zeros = np.bitwise_and.reduce(~bits[in_run])
        runs.append(
            (layout_id, prefix, ones | zeros, ones, bits[in_run], fingerprints[in_run])
        )
    return pa.array([runs], pa.list_(_RUN_TYPE))


def _forest_to_links(forest: UnionFind, fingerprints: np.ndarray) -> pa.RecordBatch:
    endpoints = [
        pa.array([fingerprints[indices]], _LONG_LIST_TYPE) for indices in forest.edges()
    ]
    return pa.record_batch(endpoints, names=["one", "other"])
