"""Test the pruned inner product search against a brute-force search."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadlake.llm import vector_search
from roadlake.llm.queries import NEAREST_BY_INNER_PRODUCT_SQL, nearest_by_inner_product
from roadlake.llm.vector_search import quantize, top_inner_products
from tests.comparison import assert_same_table, get_physical_plan, run_sql
from tests.llm.corpora import collect_row_counts


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").selectExpr(
        "*", "'x' AS length", "1 AS block"
    )


def find_top_k_brute_force(
    queries, candidates, k: int, skip_own_id: bool = True
) -> Counter:
    def filter_valid(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id is not None and vector is not None and None not in vector
        ]

    matches = Counter()
    for query_id, query in filter_valid(queries):
        eligible = [
            row
            for row in filter_valid(candidates)
            if not skip_own_id or row[0] != query_id
        ]
        scores = [
            (
                -max(min(sum(map(int.__mul__, query, vector)), 2**63 - 1), -(2**63)),
                vec_id,
            )
            for vec_id, vector in eligible
        ]
        matches.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        )
    return matches


def generate_anisotropic_vectors(count: int, width: int = 12) -> np.ndarray:
    """Generate vectors with widely varying norms and a few dominant directions."""
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(size=(count, width))
        * 0.7 ** np.arange(width)
        @ rng.normal(size=(width, width))
    )
    return (vectors * rng.lognormal(3, 1, (count, 1))).astype(int)


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_skewed_input_matches_brute_force_across_blocks_and_batches(spark, skip_own_id):
    rows = list(
        enumerate([*generate_anisotropic_vectors(900).tolist(), *[[200] * 12] * 450])
    )
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::27]),
        make_vectors_df(spark, rows),
        7,
        skip_own_id,
        2000,
        20,
    )
    assert collect_row_counts(result_df) == find_top_k_brute_force(
        rows[::27], rows, 7, skip_own_id
    )
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin")
        if operator in get_physical_plan(result_df)
    ]


def test_waves_cover_all_blocks(spark):
    rows = list(enumerate(np.random.default_rng(5).choice([-9, 9], (700, 12)).tolist()))
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::50]),
        make_vectors_df(spark, rows),
        15,
        block_terms=120,
    )
    assert collect_row_counts(result_df) == find_top_k_brute_force(rows[::50], rows, 15)
    assert list(vector_search._iter_wave_ranges(69)) == [
        (0, 0),
        (1, 7),
        (8, 63),
        (64, 69),
    ]


def test_waves_avoid_cartesian_and_nested_loop_joins(spark, monkeypatch):
    plans = []
    original_materialize = vector_search.materialize
    monkeypatch.setattr(
        vector_search,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    vectors_df = make_vectors_df(
        spark, list(enumerate(generate_anisotropic_vectors(40).tolist()))
    )
    plans.append(
        get_physical_plan(
            top_inner_products(vectors_df, vectors_df, 3, block_terms=120)
        )
    )
    assert sum("FlatMapCoGroupsInArrow" in plan for plan in plans) >= 2
    assert not [
        plan for plan in plans if "CartesianProduct" in plan or "NestedLoopJoin" in plan
    ]


def test_block_search_excludes_ties_ranked_below_current_matches():
    block = pa.table(
        {"vec_id": range(100, 200), "vector": [[3, 4]] * 100, "length": [5.0] * 100}
    )
    probes = pa.table(
        {
            "vec_id": [0],
            "vector": [[3, 4]],
            "query": [0],
            "floor": [25],
            "floor_id": [101],
        }
    )
    matches = vector_search._search_block(
        vector_search._SearchParams(5, True, np.eye(2), [0, 1]), probes, block
    )
    assert matches["vec_id"].to_pylist() == [100, 101]


def test_duplicate_rows_do_not_skew_block_sizes(spark):
    rows = [
        *enumerate(generate_anisotropic_vectors(400).tolist()),
        *[(7, [200] * 12)] * 400,
    ]
    blocks_df = vector_search._assign_blocks(
        vector_search._with_norm(make_vectors_df(spark, rows)), 8
    )
    assert max(collect_row_counts(blocks_df, "block").values()) < 200


def test_scores_clamped_to_min_long_tie_across_blocks(spark):
    query = [(0, [2**62])]
    rows = [(9, [-100, 10**6]), (1, [-50])]
    result_df = top_inner_products(
        make_vectors_df(spark, query), make_vectors_df(spark, rows), 1, block_terms=2
    )
    assert collect_row_counts(result_df) == find_top_k_brute_force(query, rows, 1)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, None),
        (3, [None, 1]),
        (None, [5, 5]),
        (4, []),
        (5, [0, 0]),
        (6, [-3, -1]),
    ]
    rows += [(7, [1, 1, 9]), (8, [2**62, 2**62]), (9, [-(2**62), 1]), (10, [2**53 + 1])]
    for k in (3, 20):
        assert collect_row_counts(
            top_inner_products(
                make_vectors_df(spark, rows), make_vectors_df(spark, rows), k
            )
        ) == find_top_k_brute_force(rows, rows, k)


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1]), (2, [2])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_inner_products(vectors_df, empty_df, 3).collect()
        == top_inner_products(empty_df, vectors_df, 3).collect()
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.0001],),
        ([1.0, None],),
        ([float("nan")],),
        ([float("-inf")],),
        (None,),
        ([],),
    ]
    actual = (
        spark.createDataFrame(rows, "embedding array<float>")
        .select(quantize("embedding", 1024))
        .collect()
    )
    assert [row[0] for row in actual] == [[512, -1], None, None, None, None, []]


def test_bounds_prune_nearly_all_exact_inner_products(monkeypatch):
    matrix = generate_anisotropic_vectors(5000)
    scored_counts = []
    original_exact_scores = vector_search._exact_scores
    block = pa.table(
        {
            "vec_id": range(5000),
            "vector": matrix.tolist(),
            "length": np.linalg.norm(matrix, axis=1),
        }
    )
    probes = (
        block[:50]
        .append_column("query", [range(50)])
        .append_column("floor", [[-(2**63)] * 50])
    )
    probes = probes.append_column("floor_id", [[2**63 - 1] * 50])
    monkeypatch.setattr(
        vector_search,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[2]))
        or original_exact_scores(*args),
    )
    params = vector_search._SearchParams(
        5, True, np.linalg.svd(matrix.T @ matrix)[0], [0, 2, 5]
    )
    assert len(vector_search._search_block(params, probes, block)) == 50 * 5
    assert sum(scored_counts) < 0.01 * 50 * 5000


def test_query_matches_reference_sql(spark, samples):
    data_dir = samples / "sf0.1"
    assert_same_table(
        nearest_by_inner_product(spark, str(data_dir)),
        run_sql(data_dir, NEAREST_BY_INNER_PRODUCT_SQL),
    )
