import math

import duckdb
import numpy as np
import pytest

from tapemill.llm.embedding_dedup import (
    find_candidate_block_pairs,
    cluster_duplicate_embeddings,
    compute_principal_axes,
)
from tapemill.llm.queries import near_duplicate_vectors
from tapemill.plans import get_reference_sql
from tests.llm.graphs import reference_connected_components
from tests.llm.samples import frame, add_extra_columns

VECTOR_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


def collect_components_by_id(result):
    rows = result.collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    assert len(rows) == len({row.vec_id for row in rows})
    return {row.vec_id: (row.n_links, row.component_id) for row in rows}


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(get_reference_sql(near_duplicate_vectors)).fetchall()
    assert sorted(near_duplicate_vectors(spark, corpus_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("width", "count", "block_rows"), [(6, 1500, 8192), (5, 600, 25)]
)
def test_random_and_clustered_vectors_match_brute_force(
    spark, width, count, block_rows
):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(count, width))
    vectors[: count // 3] = vectors[0] + 0.3 * rng.normal(size=(count // 3, width))
    vectors[-20:] = vectors[-21]
    vectors = rng.permutation(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95).tolist()
    expected = reference_connected_components(
        {n: n for n in range(count)}, lambda a, b: adjacency[a][b]
    )
    df = frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert (
        collect_components_by_id(
            cluster_duplicate_embeddings(df, block_rows=block_rows)
        )
        == expected
    )


def test_assigns_components_to_edge_case_vectors(spark):
    def make_unit_vector(cosine):
        return [cosine, 0.0, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[
            (20, [1.0, 1.0]),
            (20, [1.0, 1.0]),
            (21, [1e300, 1e300]),
            (22, [1e-310, 1e-310]),
        ],
        *[
            (23, [1.0, 1.0, 0.0]),
            (24, [-1.0, -1.0]),
            (25, [1.0] * 3000),
            (None, [1.0, 1.0]),
        ],
        *[
            (30, [1.0, 0.0, 0.0]),
            (31, make_unit_vector(0.95 + 1e-12)),
            (32, make_unit_vector(0.95 - 1e-12)),
        ],
    ]
    result = cluster_duplicate_embeddings(
        add_extra_columns(frame(spark, rows, VECTOR_SCHEMA), "id vector digest kept")
    )
    assert collect_components_by_id(result) == {
        **{
            vec_id: (0, vec_id) for vec_id in (*range(len(invalid_vectors)), 23, 24, 25)
        },
        **{vec_id: (2, 20) for vec_id in (20, 21, 22)},
        **{30: (1, 30), 31: (2, 30), 32: (1, 30)},
    }


def test_empty_input_returns_no_components(spark):
    assert cluster_duplicate_embeddings(frame(spark, [], VECTOR_SCHEMA)).collect() == []


def test_first_principal_axis_has_highest_variance(spark):
    vectors = np.random.default_rng(0).normal([9, 0, 0], [0.1, 0.2, 3], size=(300, 3))
    df = frame(spark, zip(vectors.tolist()), "vector ARRAY<DOUBLE>")
    assert abs(compute_principal_axes(df, 3, 1)[:, 0]) == pytest.approx(
        [0, 0, 1], abs=0.1
    )


def test_distant_block_pairs_are_pruned(spark):
    bounding_boxes = [(n, [n + 0.0], [n + 0.9]) for n in range(300)]
    bounding_boxes = frame(
        spark, bounding_boxes, "block LONG, least ARRAY<DOUBLE>, most ARRAY<DOUBLE>"
    )
    expected_pairs = [
        (left, right)
        for left in range(300)
        for right in (left, left + 1)
        if right < 300
    ]
    assert (
        sorted(
            find_candidate_block_pairs(
                bounding_boxes, 300, axes=1, reach=0.25
            ).collect()
        )
        == expected_pairs
    )
