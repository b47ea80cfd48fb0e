import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from supplymart.llm import jacobi_davidson, jobs, whitening
from tests.llm.support import add_conflicting_columns
from tests.support import make_df, settings, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None],
    [math.nan, 1.0],
    [1.0, math.inf],
    [-math.inf, 1.0],
    [1e300, 1.0],
    [1.0, 2.0, 3.0],
]
SPECTRA = {
    "decaying": 1 / np.arange(1, 401),
    "nearly flat": np.linspace(1, 0.9, 400),
    "tied across the cut": np.append(np.repeat([5.0, 3.0], 6), np.linspace(1, 0, 288)),
    "of rank three": np.append([7.0, 2.0, 1e-6], np.zeros(97)),
    "one towering": np.append(1e8, np.linspace(2, 1, 199)),
    "smaller than asked": np.array([3.0, 2.0]),
}


def vectors(spark, embeddings):
    return make_df(spark, VECTOR_SCHEMA, enumerate(embeddings))


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    ).Q
    return rotation * eigenvalues @ rotation.T


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_converge_to_double_precision_with_bounded_block_size(name):
    spectrum = SPECTRA[name]
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    block_sizes = []

    def multiply(block):
        block_sizes.append(block.shape[1])
        return matrix @ block

    eigenpairs = jacobi_davidson.leading_eigenpairs(multiply, len(matrix), 8)
    assert eigenpairs.values == pytest.approx(spectrum[:8], abs=1e-13 * spectrum[0])
    assert (
        np.linalg.norm(
            matrix @ eigenpairs.vectors - eigenpairs.vectors * eigenpairs.values, axis=0
        ).max()
        < 1e-13 * spectrum[0]
    )
    assert eigenpairs.vectors.T @ eigenpairs.vectors == pytest.approx(
        np.eye(len(eigenpairs.values)), abs=1e-13
    )
    assert max(block_sizes) <= 16 and len(block_sizes) < 250


def test_minres_solves_indefinite_system_with_multiple_right_hand_sides():
    matrix = make_matrix_with_spectrum(
        np.append(np.linspace(-3, -1, 10), np.linspace(1, 4, 20))
    )
    rhs = np.random.default_rng(2).standard_normal((30, 3)) * [1, 0, 1e9]
    solution = jacobi_davidson.minres(lambda block: matrix @ block, rhs, 1e-13, 200)
    assert solution == pytest.approx(np.linalg.solve(matrix, rhs), rel=1e-9)


def test_fit_with_large_mean_matches_dense_pca(spark):
    noise = np.random.default_rng(4).standard_normal((700, 30)) * np.linspace(3, 1, 30)
    data = noise + 1e9
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        model = whitening.fit(
            vectors(spark, data.tolist()).repartition(3), n_components=3
        )
        whitened_df = whitening.whiten(vectors(spark, data.tolist()), model)
        assert whitening.identity_error(whitened_df) < 1e-10
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov((data - 1e9).T, bias=True))
    assert model.explained == pytest.approx(
        eigenvalues[:-4:-1] / eigenvalues.sum(), rel=1e-10
    )
    assert np.abs(model.components.T @ eigenvectors[:, :-4:-1]) == pytest.approx(
        np.eye(3), abs=1e-9
    )


def test_invalid_vectors_return_null_and_zero_variance_components_are_dropped(spark):
    collinear_vectors = [[0.0, 0.0], [0.0, 0.0], [6.0, 8.0], [6.0, 8.0]]
    df = add_conflicting_columns(
        vectors(spark, [*collinear_vectors, *INVALID_VECTORS]), "whitened", "vector"
    )
    model = whitening.fit(df)
    assert (model.count, model.sums, model.total_variance) == (4, [12, 16], 25)
    assert model.components == pytest.approx(np.array([[0.6], [0.8]]))
    whitened_rows = collect_tuples(
        whitening.whiten(df, model), "vec_id", "whitened", "vector"
    )
    assert [row[1] for row in whitened_rows] == [
        pytest.approx([value]) for value in (-1, -1, 1, 1)
    ] + [None] * len(INVALID_VECTORS)
    assert {row[2] for row in whitened_rows} == {"theirs"}


def test_report_handles_equal_variances_and_null_or_duplicate_ids(spark):
    valid_rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (None, [-1.0, 1.0]),
        (2, [-1.0, -1.0]),
    ]
    report_df = jobs.build_whitening_report(
        add_conflicting_columns(
            make_df(spark, VECTOR_SCHEMA, [*valid_rows, *enumerate(INVALID_VECTORS)]),
            "n",
            "pos",
        )
    )
    assert collect_tuples(report_df, "vec_id", "component") == [
        (None, 1),
        (None, 2),
        *[(1, 1)] * 2,
        *[(1, 2)] * 2,
        (2, 1),
        (2, 2),
    ]
    for row in report_df.collect():
        assert (row.n, row.deviation, row.explained) == (
            4,
            2 * 4096**2,
            pytest.approx(0.5),
        )
        assert row.identity_error < 1e-14


@pytest.mark.parametrize("rows", [[], [None], [[0.1, 0.7]], [[0.1, 0.7]] * 3])
def test_zero_variance_input_has_no_components(spark, rows):
    assert whitening.fit(vectors(spark, rows)).components.size == 0
    assert jobs.build_whitening_report(vectors(spark, rows)).collect() == []


def test_full_table_matches_numpy_reference(spark, small):
    table = pq.read_table(f"{small}/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(1024 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 100_000
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (
        (x - x.mean(axis=0)) @ eigenvectors[:, :-9:-1] / np.sqrt(eigenvalues[:-9:-1])
    )
    report = (
        jobs.whitened_embeddings(spark, small).orderBy("vec_id", "component").toArrow()
    )
    actual = {
        name: report[name].to_numpy().reshape(len(x), 8) for name in report.column_names
    }
    assert (actual["n"] == len(x)).all() and (
        actual["component"] == np.arange(1, 9)
    ).all()
    assert (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["whitened"] == pytest.approx(
        expected * np.sign(expected[0] * actual["whitened"][0]), abs=1e-10
    )
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-9:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert actual["identity_error"].max() < 1e-12
