"""Tests for embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from hearthstat.llm.embedding_dedup import find_similar_pairs, group_similar_vectors
from hearthstat.llm.queries import embedding_duplicates
from hearthstat.llm.vector_cells import fit_grids
from tests.llm.corpus import (
    to_multiset,
    collect_checking_passthrough,
    sample,
    smallest_reachable,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def brute_force(rows, threshold):
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= threshold) & (
        labels[:, None] == labels
    )
    roots = smallest_reachable(ids, ids[np.argwhere(adjacency)])
    return {
        (vec_id, degree - 1, roots[vec_id], vec_id == roots[vec_id]): 1
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    }


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * np.sum(unit_vectors * noise, axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_early_pruning_keeps_all_similar_pairs():
    vectors = np.random.default_rng(0).normal(size=(400, 10)) * 0.6 ** np.arange(10)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, columns, similarities = find_similar_pairs(vectors[:150], vectors[150:], 0.98)
    expected = vectors[:150] @ vectors[150:].T
    assert len(rows) and np.array_equal([rows, columns], np.nonzero(expected >= 0.98))
    np.testing.assert_allclose(similarities, expected[rows, columns])


def test_groups_chains_clusters_and_duplicates_across_tiles(with_clashes, either_join):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(300, 6))
    cluster = base_vectors[0] + rng.normal(size=(150, 6)) * 0.05
    chain = [[0, 0, 0, 0, math.cos(step / 4), math.sin(step / 4)] for step in range(12)]
    vectors = np.vstack([base_vectors, cluster, chain, base_vectors[[1] * 20]])
    rows = [
        (1000 - n, vector.tolist(), n % 2 if n < 300 else 1)
        for n, vector in enumerate(vectors)
    ]
    result = collect_checking_passthrough(
        group_similar_vectors(
            with_clashes(EMBEDDINGS_SCHEMA, rows), 0.93, tile_rows=40, recall=1
        )
    )
    assert to_multiset(result, *RESULT_COLUMNS) == brute_force(rows, 0.93)


def test_approximate_search_has_high_recall_and_no_false_or_duplicate_edges(
    with_clashes, either_join
):
    rng = np.random.default_rng(2)
    labels = np.arange(1500) % 2
    base_vectors = normalize_rows(
        rng.normal(size=(1500, 24)) + 0.7 * rng.normal(size=(2, 24))[labels]
    )
    above = vectors_at_cosine(base_vectors[:600], 0.931, rng)
    below = vectors_at_cosine(base_vectors[600:900], 0.929, rng)
    cluster = base_vectors[0] + rng.normal(size=(70, 24)) * 0.01
    vectors = np.vstack(
        [
            base_vectors,
            above,
            below,
            cluster,
            base_vectors[[1] * 5],
            base_vectors[:3],
            above[:3],
        ]
    )
    labels = [*labels, *labels[:900], *[0] * 70, *[1] * 5, *[2] * 6]
    rows = [
        (n, vector.tolist(), int(label))
        for n, (vector, label) in enumerate(zip(vectors, labels))
    ]
    df = with_clashes(EMBEDDINGS_SCHEMA, rows)
    result = collect_checking_passthrough(
        group_similar_vectors(df, 0.93, tile_rows=60, recall=0.98, sample_rows=1500)
    )
    actual = np.array(sorted(to_multiset(result, *RESULT_COLUMNS)))
    expected = np.array(sorted(brute_force(rows, 0.93)))
    assert np.array_equal(actual[:, 0], expected[:, 0]) and np.array_equal(
        actual[-6:], expected[-6:]
    )
    assert (actual[:, 1] <= expected[:, 1]).all() and np.array_equal(
        expected[actual[:, 2], 2], expected[:, 2]
    )
    assert (
        actual[2:600, 1].sum() >= 0.95 * expected[2:600, 1].sum()
        and actual[2400:2470, 1].min() >= 69
    )


def test_default_recall_is_exact_for_label_spanning_many_tiles(table):
    rng = np.random.default_rng(4)
    base_vectors = normalize_rows(rng.normal(size=(1500, 24)))
    vectors = np.vstack([base_vectors, vectors_at_cosine(base_vectors, 0.9301, rng)])
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    result = group_similar_vectors(
        table(EMBEDDINGS_SCHEMA, rows), 0.93, tile_rows=60
    ).collect()
    assert to_multiset(result, *RESULT_COLUMNS) == brute_force(rows, 0.93)


def test_counts_each_edge_once_when_tile_exceeds_strip_size(table):
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(np.random.default_rng(5).normal(size=(4600, 8)))
    ]
    result = group_similar_vectors(
        table(EMBEDDINGS_SCHEMA, rows), 0.93, tile_rows=2300
    ).collect()
    assert to_multiset(result, *RESULT_COLUMNS) == brute_force(rows, 0.93)


def test_grids_maintain_recall_with_low_replication():
    rng = np.random.default_rng(3)
    train, holdout = (
        normalize_rows(rng.normal(size=(num_rows, 64))).astype(np.float32)
        for num_rows in (8000, 2000)
    )
    grids = fit_grids(train, 0 * train, 0.93, 0.98, 2048 / 500_000)
    neighbors = vectors_at_cosine(holdout, 0.93, rng)
    for grid in grids:
        assert (grid.cells(holdout)[:, :, None] == grid.cells(neighbors)[:, None]).any(
            axis=(1, 2)
        ).mean() >= 0.96
    replication = np.array(
        [grid.copies(np.array([2000, 50_000, 500_000]), 2048) for grid in grids]
    )
    assert (
        replication[0].tolist() == [1, 25, 245]
        and (replication.min(axis=0) <= [1, 8, 12]).all()
    )


@pytest.mark.parametrize("tile_rows", [2, 2048])
def test_edge_case_vectors_and_threshold_boundary(with_clashes, tile_rows):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [3.0, -4.0000001], 1),
    ]
    singletons = {(vec_id, 0, vec_id, True): 1 for vec_id, *_ in rows}
    rows += [
        (30, [2.0**900, 0.0], 1),
        (31, [3.0, 4.0], 1),
        (31, [3.0, 4.0], 1),
        (None, [0.0, 1.0], 1),
    ]
    connected = {(30, 2, 30, True): 1, (31, 3, 30, False): 2, (None, 2, 30, False): 1}
    result = collect_checking_passthrough(
        group_similar_vectors(with_clashes(EMBEDDINGS_SCHEMA, rows), 0.6, tile_rows)
    )
    assert to_multiset(result, *RESULT_COLUMNS) == singletons | connected


def test_handles_empty_input(table):
    assert group_similar_vectors(table(EMBEDDINGS_SCHEMA, [])).collect() == []


def test_sample_embeddings(spark, data_dir):
    expected = brute_force(
        sample(data_dir, "embeddings", "vec_id", "embedding", "label"), 0.93
    )
    assert (
        to_multiset(embedding_duplicates(spark, data_dir).collect(), *RESULT_COLUMNS)
        == expected
    )
