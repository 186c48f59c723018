"""Near-duplicate embedding detection: an inverted multi-index finds candidates and exact cosines verify them."""

from collections.abc import Iterable, Iterator
from functools import partial
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    first,
    forall,
    lit,
    lpad,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from blockweir.errors import ConfigurationError
from blockweir.llm.frames import bounded_sample
from blockweir.llm.groups import UnionFind, with_component_minimum
from blockweir.llm.multi_index import MultiIndex, fit_multi_index
from blockweir.llm.workers import make_arrow_udf, map_batches
from blockweir.operators.joins import lookup_join
from blockweir.sources.scratch import materialized, scratch_folder

MIN_COSINE = 0.98
TARGET_RECALL = 0.999
SAMPLE_ROWS = 32_768
TILE_ROWS = 1024
REGION_CELLS = 32
RECALL_QUERIES = 4096

_MATCHES_SCHEMA = "node binary, links long, root binary"


def cluster_embeddings(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    min_cosine: float = MIN_COSINE,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near-duplicate vectors and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they share a label (ignored if ``label_column`` is None) and their double-precision
    cosine similarity is at least ``min_cosine``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the minimum id in the connected component, and ``kept`` flags the row with that id.
    There are no false positives, identical vectors are always linked, and recall on other pairs is about
    ``target_recall`` or higher. The index is fitted on at most ``sample_rows`` distinct vectors, but all vectors
    are indexed. Oversized cells are compared in tiles of about ``tile_rows`` by ``tile_rows``.

    A row is never linked if its label is null, or its vector is null, empty, zero, or has a null or non-finite
    element. Vectors of different lengths are never linked to each other. Duplicate rows link to each other and
    tie for ``kept``. A null id is never kept or used as the ``component_id``. Empty input returns no rows.
    Other columns are ignored.
    """
    if not (0 < min_cosine < 1 and 0 < target_recall <= 1):
        raise ConfigurationError(
            "min_cosine must be above 0 and below 1, and target_recall above 0 and at most 1"
        )
    spark = vectors.sparkSession
    keyed_df = _with_node_key(vectors, id_column, vector_column, label_column)
    distinct_df = (
        keyed_df.filter(_is_valid_vector())
        .groupBy("node", "label")
        .agg(
            first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("id").alias("component_id"),
        )
    )
    with scratch_folder(spark, "embeddings") as folder:
        distinct_df = materialized(distinct_df, f"{folder}/distinct")
        index = _fit_index(distinct_df, min_cosine, target_recall, sample_rows)
        cells_udf = make_arrow_udf(
            spark, partial(_assign_cells, index=index), "array<long>"
        )
        cells_df = distinct_df.select(
            "node",
            "label",
            size("vector").alias("width"),
            cells_udf("vector").alias("cells"),
        )
        assignments_df = _assign_regions(
            materialized(cells_df, f"{folder}/placed"), tile_rows, folder
        )
        regions = assignments_df.join(
            distinct_df.select("node", "vector", "copies"), "node"
        ).groupBy("region")
        matches_df = regions.applyInArrow(
            lambda region: _find_region_links(region, index, min_cosine),
            _MATCHES_SCHEMA,
        )
        matches_df = materialized(matches_df, f"{folder}/found")

        links_df = matches_df.filter("node != root").select(
            col("node").alias("one"), col("root").alias("other")
        )
        duplicate_counts_df = distinct_df.select(
            "node", "component_id", (col("copies") - 1).alias("links")
        )
        nodes = duplicate_counts_df.unionByName(
            matches_df.drop("root"), allowMissingColumns=True
        ).groupBy("node")
        nodes = nodes.agg(
            F.sum("links").alias("n_links"), F.min("component_id").alias("component_id")
        )
        clusters_df = materialized(
            with_component_minimum(nodes, links_df, "component_id")
        )
    component_id = coalesce("component_id", "id")
    valid_df = lookup_join(
        keyed_df.filter(_is_valid_vector()).select("id", "node"), clusters_df, "node"
    )
    return valid_df.unionByName(
        keyed_df.filter(~_is_valid_vector()).select("id"), allowMissingColumns=True
    ).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


def estimate_link_recall(
    vectors: DataFrame,
    clusters_df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    min_cosine: float = MIN_COSINE,
    max_queries: int = RECALL_QUERIES,
) -> float | None:
    """Estimate the mean per-vector link recall of ``clusters_df`` against an exact search. Ids must be unique.

    Compares up to ``max_queries`` vectors with all rows in one pass. Returns None if no query has a true link.
    """
    valid_df = _with_node_key(vectors, id_column, vector_column, label_column).filter(
        _is_valid_vector()
    )
    valid_df = valid_df.select(
        "id", xxhash64("label", size("vector")).alias("kind"), "vector"
    )
    counts_df = clusters_df.select(col(id_column).alias("id"), "n_links")
    queries = (
        counts_df.join(broadcast(bounded_sample(valid_df, max_queries, "id")), "id")
        .toArrow()
        .combine_chunks()
    )
    if not len(queries):
        return None
    search = partial(_count_exact_matches, queries=queries, min_cosine=min_cosine)
    matches_df = map_batches(valid_df, search, "query long, rows long")
    true_links = (
        matches_df.groupBy("query")
        .agg((F.sum("rows") - 1).alias("links"))
        .filter("links > 0")
        .collect()
    )
    return (
        fmean(queries["n_links"][query].as_py() / count for query, count in true_links)
        if true_links
        else None
    )


def _count_exact_matches(
    batches: Iterable[pa.RecordBatch], queries: pa.Table, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Count each query's matching rows in the partition, including the self-match."""
    dim = pc.max(pc.list_value_length(queries["vector"])).as_py()
    query_vectors = _normalize_vectors(queries["vector"].chunk(0), dim)
    query_keys = queries["kind"].to_numpy()[:, None]
    counts = np.zeros(len(queries), np.int64)
    for block in (
        batch.slice(start, TILE_ROWS)
        for batch in batches
        for start in range(0, len(batch), TILE_ROWS)
    ):
        is_similar = (
            query_vectors @ _normalize_vectors(block["vector"], dim).T >= min_cosine
        )
        counts += (is_similar & (query_keys == block["kind"].to_numpy())).sum(axis=1)
    yield pa.record_batch({"query": counts.nonzero()[0], "rows": counts[counts > 0]})


def _with_node_key(
    vectors: DataFrame, id_column: str, vector_column: str, label_column: str | None
) -> DataFrame:
    label = col(label_column) if label_column else lit(0)
    df = vectors.select(
        col(id_column).alias("id"),
        label.alias("label"),
        col(vector_column).alias("vector"),
    )
    return df.withColumn(
        "node", _digest(col("label"), array_size("vector"), col("vector"))
    )


def _is_valid_vector() -> Column:
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    is_normalizable = is_finite & exists("vector", lambda x: x != 0)
    return col("label").isNotNull() & coalesce(is_normalizable, lit(False))


def _digest(*columns: Column) -> Column:
    """Hash the columns into a 128-bit join key, so that joins need not carry whole vectors."""
    return unhex(
        concat(
            *(lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (0, 1))
        )
    )


def _fit_index(
    distinct_df: DataFrame, min_cosine: float, target_recall: float, sample_rows: int
) -> MultiIndex:
    sample = (
        bounded_sample(distinct_df.select("node", "vector"), sample_rows, "node")
        .toArrow()["vector"]
        .combine_chunks()
    )
    if not len(sample):
        sample = pa.array([[1.0]])
    dim = pc.max(pc.list_value_length(sample)).as_py()
    return fit_multi_index(
        _normalize_vectors(sample, dim), distinct_df.count(), min_cosine, target_recall
    )


def _assign_cells(vectors: pa.Array, index: MultiIndex) -> pa.Array:
    return pa.array(
        index.cells(_normalize_vectors(vectors, index.width)), pa.list_(pa.int64())
    )


def _assign_regions(cells_df: DataFrame, tile_rows: int, folder: str) -> DataFrame:
    """Return one row per ``node`` and ``region``, with its primary cell (``lives``) and probed cells (``visits``).

    Consecutive cells in the grid share the codeword of one subspace, so many of the same vectors probe them.
    Normal-sized cells are grouped into regions of ``REGION_CELLS``, and a vector is shuffled once per region.
    An oversized cell is tiled: its members are hashed into rows, and its queries (the vectors that probe it,
    members included) into columns. Each tile is a region, so every query-member pair is still compared exactly once.
    """
    cell_keys = ["label", "width", "cell"]
    probes_df = cells_df.select(
        "node", "label", "width", posexplode("cells").alias("step", "cell")
    )
    is_primary = col("step") == 0
    grids_df = (
        probes_df.groupBy(cell_keys)
        .agg(count_if(is_primary).alias("residents"), F.count("*").alias("visitors"))
        .filter("residents > 0 AND visitors > 1")
        .select(
            *cell_keys,
            *(ceil(col(name) / tile_rows) for name in ("residents", "visitors")),
        )
        .toDF(*cell_keys, "rows", "columns")
    )
    num_rows, num_cols, cell, tile = map(col, ("rows", "columns", "cell", "tile"))
    row_idx, col_idx = (pmod(xxhash64("node"), count) for count in (num_rows, num_cols))
    member_tiles = when(
        is_primary, sequence(row_idx * num_cols, (row_idx + 1) * num_cols - 1)
    ).otherwise(array())
    tiles = array_union(
        member_tiles, sequence(col_idx, num_rows * num_cols - 1, num_cols)
    )
    tiled_df = probes_df.join(
        materialized(grids_df, f"{folder}/grids"), cell_keys
    ).withColumn("tile", explode(tiles))
    first_cell = when(num_cols > 1, cell).otherwise(cell - cell % REGION_CELLS)
    region = struct(
        "label",
        "width",
        first_cell.alias("cell"),
        when(num_cols > 1, tile).alias("tile"),
    )
    primary_cell = F.max(
        when(is_primary & (call_function("div", tile, num_cols) == row_idx), cell)
    )
    probed_cells = collect_list(when(tile % num_cols == col_idx, cell))
    by_node = tiled_df.repartition("node").groupBy("node", region.alias("region"))
    return by_node.agg(primary_cell.alias("lives"), probed_cells.alias("visits"))


def _find_region_links(
    region: pa.Table, index: MultiIndex, min_cosine: float
) -> pa.Table:
    """Return the link count and union-find root of each vector linked within this region."""
    vectors, probes = (region[name].combine_chunks() for name in ("vector", "visits"))
    primary_cells = region["lives"].fill_null(-1).to_numpy()
    copy_counts = region["copies"].to_numpy()
    probed_cells = probes.flatten().to_numpy()
    probe_rows = pc.list_parent_indices(probes).to_numpy()
    link_counts = np.zeros(len(region), np.int64)
    forest = UnionFind(len(region))
    for cell in np.intersect1d(primary_cells, probed_cells):
        query_rows, member_rows = probe_rows[probed_cells == cell], np.flatnonzero(
            primary_cells == cell
        )
        queries, members = (
            _normalize_vectors(vectors.take(rows), len(vectors[0]))
            for rows in (query_rows, member_rows)
        )
        query_idx, member_idx = (
            (queries @ members.T >= min_cosine) & (query_rows[:, None] != member_rows)
        ).nonzero()
        if len(query_idx):
            query_idx = query_rows[query_idx]
            member_idx = member_rows[member_idx]
            np.add.at(link_counts, query_idx, copy_counts[member_idx])
            # Avoid double counting: a member that probes the query's primary cell counts this link there.
            np.add.at(
                link_counts,
                member_idx,
                copy_counts[query_idx]
                * ~_is_reciprocal_probe(vectors, index, query_idx, member_idx),
            )
            forest.join(query_idx, member_idx)
    return pa.table(
        {
            "node": region["node"],
            "links": link_counts,
            "root": region["node"].take(forest.roots),
        }
    ).filter((link_counts > 0) | (forest.roots != np.arange(len(region))))


def _is_reciprocal_probe(
    vectors: pa.Array, index: MultiIndex, query_idx: np.ndarray, member_idx: np.ndarray
) -> np.ndarray:
    """Return, for each linked pair, whether the member also probes the query's primary cell.

    Recomputing cells for the few linked vectors avoids shuffling the cells of every vector.
    """
    is_linked = np.zeros(len(vectors), bool)
    is_linked[query_idx] = is_linked[member_idx] = True
    cells = _assign_cells(vectors.filter(is_linked), index)
    positions = np.cumsum(is_linked) - 1
    unique_cells, cell_codes = np.unique(
        cells.flatten().to_numpy(), return_inverse=True
    )
    is_probed = np.zeros((len(unique_cells), len(cells)), bool)
    is_probed[cell_codes, pc.list_parent_indices(cells).to_numpy()] = True
    return is_probed[
        cell_codes[cells.offsets.to_numpy()[positions[query_idx]]],
        positions[member_idx],
    ]


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, then zero-pad or truncate them to ``dim``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Scale by the largest component first so that squaring extreme values does not overflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dim]
