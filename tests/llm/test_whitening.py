"""Test whitening against a reference SVD of the full table. All vectors are synthetic."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from signalframe.llm.whitening import Whitening, leading_components, whiten_embeddings
from tests.llm.corpus import make_embeddings_df, with_conflicting_columns
from tests.support import get_physical_plan, rows

RNG = np.random.default_rng(1)
# The large offset exposes precision loss if the covariance is computed without centering first.
VECTORS = np.float32(
    RNG.normal(size=(200, 6)) @ RNG.normal(size=(6, 6)) * 0.2 + [0, 0, 0, 0, 0, 3000]
)
VECTORS_WITH_DUPLICATES = [*VECTORS, *[VECTORS[0]] * 100, *VECTORS[:20]]
INVALID_VECTORS = [None, [1.0, None], [math.nan] * 6, [-math.inf]]


def reference_whitening(
    fit_vectors, input_vectors, actual: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whitened vectors and explained variance ratios, matching the component count and signs of `actual`."""
    fit_vectors = np.array(fit_vectors, float)
    input_vectors = np.array(input_vectors, float)
    _, stddevs, components = np.linalg.svd(
        (fit_vectors - fit_vectors.mean(axis=0)) / math.sqrt(len(fit_vectors)),
        full_matrices=False,
    )
    whitened = ((input_vectors - fit_vectors.mean(axis=0)) @ components.T / stddevs)[
        :, : actual.shape[1]
    ]
    return (
        whitened * np.sign((whitened * actual).sum(axis=0)),
        (stddevs**2 / (stddevs**2).sum())[: actual.shape[1]],
    )


def collect_whitened(df) -> list:
    return [whitened for _, whitened in rows(df, "vec_id", "whitened")]


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_matches_reference_with_and_without_duplicate_weighting(
    spark, as_if_large, count_copies
):
    result = whiten_embeddings(
        make_embeddings_df(spark, enumerate(VECTORS_WITH_DUPLICATES + INVALID_VECTORS)),
        count_copies=count_copies,
    )
    whitened = collect_whitened(result.rows)
    valid_vectors = np.array(whitened[: len(VECTORS_WITH_DUPLICATES)])
    expected, expected_ratios = reference_whitening(
        VECTORS_WITH_DUPLICATES if count_copies else VECTORS,
        VECTORS_WITH_DUPLICATES,
        valid_vectors,
    )
    np.testing.assert_allclose(valid_vectors, expected, atol=1e-8)
    np.testing.assert_allclose(result.model.explained, expected_ratios)
    assert (
        valid_vectors.shape[1] == 6
        and result.model.n == (320 if count_copies else 200)
        and result.identity_error < 1e-9
    )
    assert whitened[200:300] == whitened[:1] * 100 and whitened[
        len(VECTORS_WITH_DUPLICATES) :
    ] == [None] * len(INVALID_VECTORS)
    assert "_salt" in get_physical_plan(result.rows)


def test_saved_model_whitens_new_vectors_and_reports_drift(spark, tmp_path):
    whiten_embeddings(
        make_embeddings_df(spark, enumerate(VECTORS)), n_components=2
    ).model.save(spark, str(tmp_path))
    new_vectors = np.float32(VECTORS[:50] * 2)
    embeddings_df = make_embeddings_df(
        spark, enumerate([*new_vectors, [*new_vectors[0], 9.0]])
    )
    result = whiten_embeddings(
        embeddings_df, model=Whitening.load(spark, str(tmp_path))
    )
    whitened = np.array(collect_whitened(result.rows))
    np.testing.assert_allclose(
        whitened,
        reference_whitening(VECTORS, [*new_vectors, new_vectors[0]], whitened)[0],
        rtol=1e-9,
    )
    assert result.identity_error == pytest.approx(
        np.abs(np.cov(whitened.T, bias=True) - np.eye(2)).max()
    )


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        ([None], [None]),
        ([[], []], [[], []]),
        ([[0.0, 2.0], [-0.0, 2.0]], [[], []]),
        ([[], [4.0, 0.0, 0.0]], [[-1.0], [1.0]]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    result = whiten_embeddings(make_embeddings_df(spark, enumerate(vectors)))
    assert collect_whitened(result.rows) == expected and result.identity_error == 0


def test_handles_tied_eigenvalues_duplicate_rows_and_conflicting_columns(spark):
    unit_vectors = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [0.0, 1.0]),
        (None, [0.0, -1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, unit_vectors)
    ).selectExpr("*", "1 AS vector", "2 AS Whitened")
    result = whiten_embeddings(embeddings_df)
    assert (
        result.rows.columns == [*embeddings_df.columns[:-1], "whitened"]
        and result.identity_error < 1e-12
    )
    assert rows(result.rows, *embeddings_df.columns[:-1]) == rows(
        embeddings_df, *embeddings_df.columns[:-1]
    )
    np.testing.assert_allclose(
        np.linalg.norm(collect_whitened(result.rows), axis=1), [math.sqrt(2)] * 5
    )


@pytest.fixture
def odd_embeddings(spark, tmp_path) -> str:
    # Two distinct vectors that become identical after quantization.
    near_duplicates = [[0.5] * 6, [0.501] * 6]
    pq.write_table(
        make_embeddings_df(
            spark,
            enumerate(INVALID_VECTORS + VECTORS_WITH_DUPLICATES + near_duplicates),
        ).toArrow(),
        tmp_path / "embeddings.parquet",
    )
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["small", "odd_embeddings"])
def test_leading_components_match_reference(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    input_rows = rows(
        pq.read_table(f"{input_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    valid_rows = [
        (i, vector)
        for i, vector in input_rows
        if vector and np.isfinite(np.array(vector, float)).all()
    ]
    quantized = {
        i: tuple(math.floor(256 * value) for value in vector)
        for i, vector in valid_rows
    }
    distinct = list(set(quantized.values()))
    n = len(distinct)
    sums = [sum(column) for column in zip(*distinct)]
    deviations = {
        i: sum((n * x - total) ** 2 for x, total in zip(vector, sums))
        for i, vector in quantized.items()
    }

    actual = rows(leading_components(spark, input_dir))
    assert [row[:4] for row in actual] == [
        (i, k, n, deviations[i]) for i in quantized for k in (1, 2, 3, 4)
    ]
    whitened, explained, errors = np.array([row[4:] for row in actual]).T.reshape(
        3, -1, 4
    )
    expected, expected_ratios = reference_whitening(
        distinct, list(quantized.values()), whitened
    )
    np.testing.assert_allclose(whitened, expected, atol=1e-7)
    np.testing.assert_allclose(explained, [expected_ratios] * len(quantized))
    assert errors.min() == errors.max() < 1e-8
