from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus
from tests.support import rows_of
from txnwatch.llm.embedding_duplicates import cosine_upper_bounds, embedding_components
from txnwatch.llm.queries import SIMILAR_EMBEDDINGS_SQL, similar_embeddings

NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_ROWS = [
    *[(-1, None, 0), (-2, None, 0), (-3, [], 0), (-4, [0, 0], 0), (-5, [0, 0], 0)],
    *[(-6, [1, None], 0), (-7, [1, None], 0), (-8, [1, NAN], 0), (-9, [1, NAN], 0)],
    *[
        (-10, [1, INFINITY], 0),
        (-11, [1, 1], None),
        (-12, [1, 1], None),
        (-13, [1, 1, 0], 0),
    ],
    *[(-14, [1, 1], 1), (-15, [1, 1], 0), (-16, [1, 1], 0), (-17, [3e38, 3e38], 0)],
    *[(-18, [1e-44, 1e-44], 0), (-19, [-1, -1], 0)],
]


def embeddings(spark, rows):
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    return corpus.table(spark, rows, **types)


def make_clustered_vectors(count: int) -> list[tuple]:
    """Generate vectors with cosine similarities near the threshold, including exact duplicates."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 24))[rng.integers(12, size=count)]
    vectors += rng.normal(scale=0.17, size=vectors.shape)
    vectors[::5] = vectors[rng.integers(30, size=count // 5)]
    columns = (
        rng.permutation(count),
        vectors.astype(np.float32),
        rng.integers(2, size=count),
    )
    return list(zip(*(column.tolist() for column in columns)))


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norms = (np.linalg.norm(vectors, axis=1) for vectors in (left, right))
    return left @ right.T / np.outer(*norms)


@pytest.mark.parametrize("size", [1, 2, 64, 2_000])
def test_quantised_cosine_upper_bound_is_valid_and_tight(size):
    rng = np.random.default_rng(size)
    gaussian = rng.normal(size=(200, size))
    heavy_tailed = rng.standard_cauchy(size=(200, size))
    vectors = np.vstack([gaussian, heavy_tailed, np.sign(gaussian)])
    margins = cosine_upper_bounds(vectors, vectors) - cosine_similarities(
        vectors, vectors
    )
    assert margins.min() >= 0
    assert margins[:200, :200].max() < 0.03


@pytest.mark.parametrize("block_rows", [20, 1024])
def test_degrees_and_components_match_brute_force(spark, block_rows):
    rows = sorted(make_clustered_vectors(600))
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (cosine_similarities(vectors, vectors) >= 0.98) & (
        labels == labels[:, None]
    )
    np.fill_diagonal(adjacency, False)
    components = corpus.connected_components(
        ids.tolist(), np.argwhere(adjacency).tolist()
    )
    assert 50 < len(set(components.values())) < 450
    expected = [
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in ids.tolist()
    ]
    result_df = embedding_components(embeddings(spark, rows), block_rows=block_rows)
    assert sorted(rows_of(result_df)) == expected


def test_similar_embeddings_matches_reference_sql(spark, tmp_path):
    input_table = embeddings(
        spark, make_clustered_vectors(200) + EDGE_CASE_ROWS
    ).toArrow()
    pq.write_table(input_table, tmp_path / "embeddings.parquet")
    with duckdb.connect() as conn:
        expected = (
            conn.register("embeddings", input_table)
            .sql(SIMILAR_EMBEDDINGS_SQL)
            .fetchall()
        )
    assert sorted(rows_of(similar_embeddings(spark, str(tmp_path)))) == sorted(expected)


def test_handles_edge_case_rows(spark):
    input_df = embeddings(spark, [*EDGE_CASE_ROWS, *EDGE_CASE_ROWS, (None, [1, 1], 0)])
    actual = rows_of(embedding_components(corpus.with_clashing_columns(input_df)))
    assert sorted(actual) == [
        (n, 3, -18, n == -18) if -18 <= n <= -15 else (n, 0, n, True)
        for n in range(-19, 0)
    ]


def test_handles_empty_input(spark):
    assert embedding_components(embeddings(spark, [])).isEmpty()
