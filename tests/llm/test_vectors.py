"""Top-k search and embedding deduplication match a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import reference_connected_components, with_conflicting_columns
from tidymart.llm.ball_tree import NO_SCORE, Search, build_tree
from tidymart.llm.binary_codes import encode, error_bound, estimate, normalize_rows
from tidymart.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    find_embedding_duplicate_groups,
)
from tidymart.llm.search import quantize, top_inner_products
from tidymart.operators.frames import create_small_df

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<double>, label int")
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 50, "block_rows": 30}])
def test_top_inner_products_match_brute_force_and_break_ties_by_lowest_id(
    spark_at_scale, sizes
):
    points = np.random.default_rng(0).integers(-3, 4, (900, 5)) / 200
    points[::3] = points[1]
    points[-1] *= 1e8
    vectors = quantize(
        embeddings(
            spark_at_scale, [(i, point, 0) for i, point in enumerate(points.tolist())]
        )
    )
    quantized = np.floor(points * 256).astype(int)
    expected = []
    for query in range(9, 900, 10):
        ranked = sorted(
            (-int(score), vec_id)
            for vec_id, score in enumerate(quantized @ quantized[query])
            if vec_id != query
        )
        expected += [
            (query, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:5], 1)
        ]
    assert_same_rows(
        top_inner_products(vectors, vectors.where("vec_id % 10 = 9"), **sizes), expected
    )


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_rows = [
        (0, [1.0, -0.001], None),
        (1, [2.0], 0),
        (1, [1.0], 0),
        (2, [], 0),
        (None, [9.0, 9.0], 0),
    ]
    vectors = quantize(
        embeddings(
            spark,
            valid_rows
            + [(i, v, 0) for i, v in enumerate([*INVALID_VECTORS, [1e300, 1.0]], 3)],
        )
    )
    actual = top_inner_products(vectors, vectors.where("vec_id NOT IN (1, 2)"))
    assert_same_rows(actual, [(0, 1, 1, 256 * 512), (0, 2, 2, 0)])


def test_ball_tree_prunes_distant_nodes_and_shared_lower_bound_prunes_more():
    rng = np.random.default_rng(0)
    centers = normalize_rows(rng.normal(size=(40, 8))) * 256
    points = rng.normal(centers.repeat(100, axis=0), 3).astype(int)
    tree = build_tree(np.arange(4000), points, leaf_size=32)
    ids = np.arange(0, 4000, 50)
    baseline = Search(ids, points[ids], np.full(len(ids), NO_SCORE), 5).run(tree)
    bounded = Search(ids, points[ids], baseline.floors + 2000, 5).run(tree)
    assert bounded.n_products < baseline.n_products < 0.25 * len(ids) * len(points)


def test_binary_code_estimates_are_unbiased_and_within_error_bound():
    target, query = normalize_rows(np.random.default_rng(0).normal(1, 0.5, (2, 64)))
    errors = []
    for seed in range(400):
        codes = encode(query[None], seed), encode(target[None], seed)
        errors.append(estimate(*codes, 64).item() - target @ query)
        assert (
            abs(errors[-1]) <= error_bound(*codes, 64, target @ query, 5.0).item() < 0.4
        )
    assert abs(np.mean(errors)) < 4 * np.std(errors) / 20


@pytest.mark.parametrize(
    ("session", "slice_rows"), [("spark", 1024), ("spark_at_scale", 64)]
)
def test_duplicate_groups_match_brute_force_near_threshold(
    request, session, slice_rows
):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(60, 24))[
        np.r_[np.zeros(250, int), rng.integers(60, size=450)]
    ]
    points = (normalize_rows(centers) + rng.normal(0, 0.032, (700, 24))) * rng.uniform(
        0.1, 9, (700, 1)
    )
    points[600:], labels = points[300], rng.integers(2, size=700)
    adjacency = (
        (normalize_rows(points) @ normalize_rows(points).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(700, dtype=bool)
    )
    groups = reference_connected_components(range(700), np.argwhere(adjacency).tolist())
    df = embeddings(
        request.getfixturevalue(session),
        zip(range(700), points.tolist(), labels.tolist(), strict=True),
    )
    expected = [
        (i, int(adjacency[i].sum()), group_id, i == group_id)
        for i, group_id in groups.items()
    ]
    assert_same_rows(
        find_embedding_duplicate_groups(
            df, EmbeddingDedupConfig(slice_rows=slice_rows)
        ),
        expected,
    )


def test_invalid_vectors_and_null_labels_form_singleton_groups(spark):
    unmatched = [
        *[(vector, 0) for vector in [*INVALID_VECTORS, [], [0.0, 0.0]]],
        ([1.0, 1.0], None),
    ] * 2 + [([1.0, 1.0, 0.0], 0)]
    duplicates = [
        (1, [1e-200, 1e-200], 0),
        (2, [1e200, 1e200], 0),
        (2, [1e200, 1e200], 0),
        (None, [1.0, 1.0], 0),
    ]
    groups = find_embedding_duplicate_groups(
        embeddings(
            spark, duplicates + [(i, *row) for i, row in enumerate(unmatched, 10)]
        )
    )
    singletons = [(i, 0, i, True) for i in [None, *range(10, 10 + len(unmatched))]]
    assert_same_rows(groups, [(1, 1, 1, True), (2, 1, 1, False), *singletons])
