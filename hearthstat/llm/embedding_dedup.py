"""Group near-duplicate embeddings using a tiled similarity join along the principal axes.

Unit vectors are rotated so that the leading dimensions carry most of their energy. Each dot product is then
accumulated one block of dimensions at a time. The contribution of the remaining dimensions is bounded by the product
of their norms, so most pairs are pruned after the first block. All tile pairs within a label are compared, so the
result is exact at any scale. If a lower recall is acceptable, large labels can be partitioned into overlapping cells,
and tiles are then compared only within a cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.learning.batches import aggregate_batches
from hearthstat.llm.components import connected_components
from hearthstat.llm.frames import AliasedInput, digest
from hearthstat.llm.joins import attach
from hearthstat.llm.staging import StagingArea, store
from hearthstat.llm.vector_cells import SINGLE_CELL, CellGrid, fit_grids
from hearthstat.operators.columns import derive_columns
from hearthstat.runtime import get_task_count
from hearthstat.workers import tune_worker_memory

GROUP_KEYS = ("label", "width")
SAMPLE_ROWS = 20_000
TILE_ROWS = 2048
# Each vector is shuffled once per tile in its cell. Past SMALL_LABEL_TILES tiles, the tile size grows by up to a
# factor of MAX_TILE_GROWTH before more tiles are added.
SMALL_LABEL_TILES = 4
MAX_TILE_GROWTH = 8
STRIP_ROWS = 256
STRIP_COLUMNS = 2048
DIMENSION_BLOCKS = 4
# Tiles are compared in single precision. Pairs within this margin of the threshold are rechecked in double precision.
MARGIN = 1e-3


def group_similar_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    tile_rows: int = TILE_ROWS,
    recall: float = 1.0,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` vectors have a cosine similarity of at least ``threshold``.

    Adds ``n_links`` (number of directly linked rows), ``component_id`` (smallest reachable ``vec_id``) and ``kept``.
    Identical vectors are deduplicated before comparison, and each tile pair emits link counts and a spanning forest
    rather than every matching pair.

    There are no false positives, and by default every link is found, at a cost quadratic in the size of a label. With
    ``recall`` below 1, a label is partitioned into cells if that shuffles less data than comparing all of its tiles.
    Cells are fitted on at most ``sample_rows`` vectors, cover every row, and overlap enough to reach the requested
    recall for pairs exactly at the threshold.

    A row is never linked if its label is null or its vector is null, empty, all zeros, or has a null or non-finite
    component. Vectors of different lengths are not linked. Duplicate rows are linked to each other. A component's id
    is null only if all of its ids are null. Empty input gives empty output, and input columns with the same name as
    an output column are overwritten. Each task holds two tiles in memory.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    if not 0 < recall <= 1:
        raise ValueError("a recall lies above 0 and is at most 1")
    spark = vectors_df.sparkSession
    inputs = AliasedInput(vectors_df)
    vector = inputs["embedding"]
    label = inputs["label"]
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    hashed_df = inputs.rows.withColumn(
        "digest", F.when(is_valid, digest(F.to_json(F.struct(label, vector))))
    )
    distinct_df = hashed_df.filter("digest IS NOT NULL").groupBy(
        "digest", label.alias("label"), vector.alias("vector")
    )
    distinct_df = distinct_df.agg(
        F.min(inputs["vec_id"]).alias("first_id"), F.count("*").alias("copies")
    )

    with StagingArea(spark) as staging:
        points_df = staging.store(
            derive_columns(
                distinct_df, width="size(vector)", point="monotonically_increasing_id()"
            )
        )
        basis = _compute_principal_axes(points_df)
        assigned_df = _assign_cells(
            points_df, basis, threshold, tile_rows, recall, sample_rows, staging
        )
        compare = partial(_compare_tiles, basis=basis, threshold=threshold)
        matches_df = staging.store(
            _explode_tile_pairs(assigned_df, tile_rows, staging)
            .repartition(get_task_count(spark), "pair")
            .groupBy("pair")
            .applyInArrow(
                lambda tiles: compare(tiles), "point long, links long, root long"
            )
        )
        staging.discard(assigned_df)
        components_df = connected_components(
            matches_df.select("point", "root"), staging
        ).toDF("point", "root")
        degrees_df = matches_df.groupBy("point").agg(F.sum("links").alias("links"))
        linked_df = (
            points_df.drop("vector")
            .join(degrees_df, "point", "left")
            .join(components_df, "point", "left")
        )
        linked_df = derive_columns(
            linked_df,
            links="coalesce(links, 0) + copies - 1",
            root="coalesce(root, point)",
        )
        linked_df = staging.store(linked_df.filter("links > 0"))
        component_ids_df = linked_df.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        results_df = store(
            attach(linked_df, component_ids_df, ["root"]).select(
                "digest", "links", "component_id"
            )
        )

    component_id = F.coalesce("component_id", inputs["vec_id"])
    return inputs.restore(
        attach(hashed_df, results_df, ["digest"]),
        n_links=F.coalesce("links", F.lit(0)),
        component_id=component_id,
        kept=inputs["vec_id"].eqNullSafe(component_id),
    )


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, min_similarity: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and dot products of unit vector pairs with a dot product of at least ``min_similarity``.

    After each block of dimensions, vectors with no remaining candidate pair are pruned.
    """
    rows = np.arange(len(left))
    columns = np.arange(len(right))
    dot_products = np.zeros((len(left), len(right)), left.dtype)
    block_size = math.ceil(left.shape[1] / DIMENSION_BLOCKS)
    while left.size and right.size:
        dot_products += left[:, :block_size] @ right[:, :block_size].T
        left = left[:, block_size:]
        right = right[:, block_size:]
        is_candidate = (
            dot_products + np.outer(_row_norms(left), _row_norms(right))
            >= min_similarity
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        dot_products = dot_products[row_mask][:, column_mask]
        left = left[row_mask]
        rows = rows[row_mask]
        right = right[column_mask]
        columns = columns[column_mask]
    row_idx, column_idx = np.nonzero(dot_products >= min_similarity)
    return rows[row_idx], columns[column_idx], dot_products[row_idx, column_idx]


def _compute_principal_axes(points_df: DataFrame) -> np.ndarray:
    """Return the principal axes of the vectors with the most common length, as columns in descending eigenvalue order."""
    most_common = (
        points_df.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    )
    if not most_common:
        return np.zeros((0, 0))
    vectors_df = points_df.filter(F.col("width") == most_common.width).select("vector")
    moments = aggregate_batches(
        vectors_df,
        lambda matrix: (unit_vectors := _normalize_rows(matrix)).T @ unit_vectors,
    )
    return np.linalg.eigh(moments).eigenvectors[:, ::-1].copy()


def _assign_cells(
    points_df: DataFrame,
    basis: np.ndarray,
    threshold: float,
    tile_rows: int,
    recall: float,
    sample_rows: int,
    staging: StagingArea,
) -> DataFrame:
    """Add ``cells`` to each point and stage the result. Small labels and vectors of an uncommon length get one cell."""
    points_df = points_df.select(*GROUP_KEYS, "point", "copies", "vector")
    large_labels_df = (
        points_df.groupBy(*GROUP_KEYS)
        .count()
        .filter(f"width = {len(basis)} AND count > {tile_rows}")
    )
    total_rows, max_label_rows = large_labels_df.select(
        F.sum("count"), F.max("count")
    ).first()
    if recall == 1 or not total_rows:
        return staging.store(derive_columns(points_df, cells="array(0)"))

    large_labels_df = staging.store(large_labels_df)
    means_df = staging.store(
        _compute_label_means(
            attach(
                points_df, large_labels_df, GROUP_KEYS, "inner", sizes=large_labels_df
            )
        )
    )
    with_means_df = attach(points_df, means_df, GROUP_KEYS, sizes=large_labels_df)
    sample_df = derive_columns(
        with_means_df.filter("mean IS NOT NULL"), lot="xxhash64(vector)"
    )
    sample_df = (
        sample_df.filter(f"pmod(lot, {total_rows}) < {sample_rows}")
        .orderBy("lot")
        .limit(sample_rows)
    )
    sample, grids = sample_df.select("vector", "mean").toArrow(), [SINGLE_CELL]
    if len(sample):
        unit_vectors = _project_onto_axes(_to_matrix(sample["vector"]), basis)
        projected_means = _to_matrix(sample["mean"]) @ basis
        grids = fit_grids(
            unit_vectors,
            projected_means.astype(np.float32),
            threshold,
            recall,
            tile_rows / max_label_rows,
        )

    @F.arrow_udf("array<int>")
    def cells_udf(
        vectors: pa.Array, label_means: pa.Array, label_counts: pa.Array
    ) -> pa.Array:
        costs = [
            grid.copies(label_counts.fill_null(0).to_numpy(), tile_rows)
            for grid in grids
        ]
        return _compute_cells(
            vectors, label_means, basis, grids, np.argmin(costs, axis=0)
        )

    return staging.store(
        with_means_df.select(
            *points_df.columns, cells_udf("vector", "mean", "count").alias("cells")
        )
    )


def _compute_label_means(points_df: DataFrame) -> DataFrame:
    """Compute the ``mean`` of each label's unit vectors. Components are scaled first so their squares cannot overflow."""
    max_abs_df = derive_columns(
        points_df, peak="double(greatest(array_max(vector), -array_min(vector)))"
    )
    norms_df = derive_columns(
        max_abs_df,
        norm="sqrt(aggregate(vector, 0D, (total, part) -> total + (part / peak) * (part / peak)))",
    )
    exploded_df = norms_df.select(
        *GROUP_KEYS,
        "count",
        "peak",
        "norm",
        F.posexplode("vector").alias("place", "part"),
    )
    means_df = exploded_df.groupBy(*GROUP_KEYS, "count", "place").agg(
        F.expr("float(avg(part / peak / norm)) AS part")
    )
    return means_df.groupBy(*GROUP_KEYS, "count").agg(
        F.expr("sort_array(collect_list((place, part))).part AS mean")
    )


def _compute_cells(
    vectors: pa.Array,
    means: pa.Array,
    basis: np.ndarray,
    grids: Sequence[CellGrid],
    grid_ids: np.ndarray,
) -> pa.Array:
    """Return each vector's cells in the grid selected by ``grid_ids``. The first grid contains only cell 0."""
    probes = np.array([grid.probes for grid in grids])[grid_ids]
    cells = np.zeros(probes.sum(), np.int32)
    probe_grid_ids = np.repeat(grid_ids, probes)
    for grid_id in np.unique(grid_ids[grid_ids > 0]):
        mask = pa.array(grid_ids == grid_id)
        residuals = (
            _normalize_rows(_to_matrix(vectors.filter(mask)))
            - _to_matrix(means.filter(mask))
        ) @ basis
        cells[probe_grid_ids == grid_id] = (
            grids[grid_id].cells(residuals.astype(np.float32)).ravel()
        )
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(probes)), cells)


def _explode_tile_pairs(
    points_df: DataFrame, tile_rows: int, staging: StagingArea
) -> DataFrame:
    """Replicate each point for every tile ``pair`` that includes its ``tile``, with its lower cell ids as ``earlier``.

    Each cell is hash-partitioned into tiles of bounded size regardless of skew, and all of its tiles are paired.
    """
    keys = [*GROUP_KEYS, "cell"]
    members_df = points_df.withColumn("cell", F.explode("cells"))
    large_cells_df = staging.store(
        members_df.groupBy(keys).count().filter(F.col("count") > tile_rows)
    )
    base_tiles_sql = f"least(ceil(count / {tile_rows}), {SMALL_LABEL_TILES})"
    min_tiles_sql = f"ceil(count / {tile_rows * MAX_TILE_GROWTH})"
    sized_df = derive_columns(
        attach(members_df, large_cells_df, keys, sizes=large_cells_df),
        earlier="filter(cells, other -> other < cell)",
        tiles=f"IF(count IS NULL, 1, greatest({base_tiles_sql}, {min_tiles_sql}))",
    )
    tiled_df = derive_columns(
        sized_df,
        tile="pmod(xxhash64(point), tiles)",
        partner="explode(sequence(0, tiles - 1))",
    )
    pair_expr = "to_json(struct(label, width, cell, least(tile, partner), greatest(tile, partner))) AS pair"
    return tiled_df.selectExpr(
        pair_expr, "tile", "partner", "earlier", "point", "copies", "vector"
    )


def _compare_tiles(tiles: pa.Table, basis: np.ndarray, threshold: float) -> pa.Table:
    """Return the number of linked rows and the local component ``root`` for each linked point in one tile pair."""
    tune_worker_memory()
    point_ids = tiles["point"].to_numpy()
    copies = tiles["copies"].to_numpy()
    link_counts = np.zeros(len(point_ids), np.int64)
    roots = np.arange(len(point_ids))
    for src, dst in _iter_edges(tiles, basis, threshold):
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = _union_pairs(roots, src, dst)
    return pa.table(
        {"point": point_ids, "links": link_counts, "root": point_ids[roots]}
    ).filter(link_counts > 0)


def _iter_edges(
    tiles: pa.Table, basis: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the edges of a tile pair block by block. An edge is emitted only in the first cell its endpoints share."""
    vectors = _to_matrix(tiles["vector"])
    earlier_cells = _to_padded_matrix(tiles["earlier"])
    projected = _project_onto_axes(vectors, basis)
    side = np.sign(tiles["tile"].to_numpy() - tiles["partner"].to_numpy())
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    blocks = (
        (
            left[row_start : row_start + STRIP_ROWS],
            right[column_start : column_start + STRIP_COLUMNS],
        )
        for row_start in range(0, len(left), STRIP_ROWS)
        for column_start in range(
            0 if side.any() else row_start, len(right), STRIP_COLUMNS
        )
    )
    for left_idx, right_idx in blocks:
        rows, columns, similarities = find_similar_pairs(
            projected[left_idx], projected[right_idx], threshold - MARGIN
        )
        src, dst = left_idx[rows], right_idx[columns]
        is_match = similarities >= threshold + MARGIN
        if not is_match.all():
            is_match = (
                _cosine_similarities(vectors[left_idx], vectors[right_idx])[
                    rows, columns
                ]
                >= threshold
            )
        is_match &= side.any() | (src < dst)
        src, dst = src[is_match], dst[is_match]
        for src_cells, dst_cells in product(earlier_cells, repeat=2):
            no_shared_cell = (src_cells[src] != dst_cells[dst]) | (src_cells[src] < 0)
            src = src[no_shared_cell]
            dst = dst[no_shared_cell]
        yield src, dst


def _union_pairs(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each pair of nodes and return the union-find forest with full path compression."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_padded_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert variable-length lists to the columns of a matrix, padded with -1."""
    lengths = pc.list_value_length(lists).to_numpy()
    padded = np.full((len(lists), lengths.max()), -1, np.int32)
    padded[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return padded.T.copy()


def _project_onto_axes(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Normalize vectors and project them onto the principal axes as float32. Those of an uncommon length are not rotated."""
    unit_vectors = _normalize_rows(vectors)
    return (
        unit_vectors @ basis if unit_vectors.shape[1] == len(basis) else unit_vectors
    ).astype(np.float32)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left, right = _scaled(left), _scaled(right)
    return left @ right.T / np.outer(_row_norms(left), _row_norms(right))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = _scaled(matrix)
    return scaled / _row_norms(scaled)[:, None]


def _scaled(matrix: np.ndarray) -> np.ndarray:
    """Rescale rows to float64 with a maximum magnitude near 1. Power-of-two scaling is exact and keeps squares from overflowing."""
    doubles = matrix.astype(np.float64)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
