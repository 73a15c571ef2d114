"""Compute the leading eigenvectors of a Gram matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, lit, posexplode, sqrt, xxhash64

from termsieve.operators.gram import collect_symmetric
from termsieve.runtime import checkpoint

MAX_LOCAL_FEATURES = 512

_OVERSAMPLING_VECTORS = 10
_TOLERANCE = 1e-13
_RESIDUAL_TOLERANCE = 1e-10


def compute_leading_eigenvectors(
    cells: DataFrame,
    known_vector: DataFrame,
    k: int,
    max_local_features: int = MAX_LOCAL_FEATURES,
) -> DataFrame:
    """Compute the ``k`` largest eigenpairs of a Gram matrix after deflating a known eigenpair.

    ``cells`` comes from ``compute_gram_matrix``. ``known_vector`` is a unit eigenvector with
    eigenvalue 1, given as a ``known`` value per zero-based ``feature``. The result has an
    ``eigenvalue`` and ``loading`` per one-based ``axis`` and feature. Matrices with up to
    ``max_local_features`` rows are decomposed on the driver and larger ones with distributed
    joins, with the same result. Each vector's sign is aligned with a fixed, hash-derived direction.
    """
    loadings = dict(
        known_vector.select("feature", "known").take(max_local_features + 1)
    )
    if len(loadings) > max_local_features:
        eigenpairs = _solve_by_subspace_iteration(cells, known_vector, k)
    else:
        eigenpairs = _solve_on_driver(cells, loadings, k)
    sign = expr("if(sum(loading * xxhash64(bigint(feature))) < 0, -1, 1) AS sign")
    signed = eigenpairs.join(eigenpairs.groupBy("axis").agg(sign), "axis")
    return signed.selectExpr(
        "feature", "axis", "eigenvalue", "sign * loading AS loading"
    )


def _solve_on_driver(cells: DataFrame, loadings: dict[int, float], k: int) -> DataFrame:
    known_vector = np.array([loadings[feature] for feature in range(len(loadings))])
    deflated = collect_symmetric(cells, len(known_vector)) - np.outer(
        known_vector, known_vector
    )
    eigenvalues, eigenvectors = np.linalg.eigh(deflated)
    top_indices = np.argsort(-eigenvalues)[:k]
    feature, axis = np.indices((len(known_vector), len(top_indices)), np.int32).reshape(
        2, -1
    )
    table = {
        "feature": feature,
        "axis": axis + 1,
        "eigenvalue": eigenvalues[top_indices[axis]],
        "loading": eigenvectors[feature, top_indices[axis]],
    }
    return cells.sparkSession.createDataFrame(pa.table(table))


def _solve_by_subspace_iteration(
    cells: DataFrame, known_vector: DataFrame, k: int
) -> DataFrame:
    """Multiply a basis by the matrix and orthonormalize it until the leading vectors converge."""
    lower_triangle = cells.filter("i < j").selectExpr("j AS i", "i AS j", "product")
    matrix = checkpoint(cells.select("i", "j", "product").unionByName(lower_triangle))
    num_vectors = k + _OVERSAMPLING_VECTORS
    random_init = [
        xxhash64("feature", lit(seed)) / 2.0**63 for seed in range(num_vectors)
    ]
    basis, singular_values = _orthonormalize(
        known_vector.withColumn("vector", array(*random_init)), num_vectors
    )
    while len(top_values := singular_values[:k]):
        product = checkpoint(
            _multiply(matrix, basis, len(singular_values)).join(known_vector, "feature")
        )
        if (
            _compute_residual(basis, product, top_values)
            <= _RESIDUAL_TOLERANCE * top_values[0] + _TOLERANCE
        ):
            break
        basis, singular_values = _orthonormalize(product, len(singular_values))
    eigenvalues = lit(top_values.tolist()).cast("array<double>")
    axes = basis.select(
        "feature", "vector", posexplode(eigenvalues).alias("i", "eigenvalue")
    )
    return axes.selectExpr(
        "feature", "i + 1 AS axis", "eigenvalue", "vector[i] AS loading"
    )


def _compute_residual(
    basis: DataFrame, product: DataFrame, eigenvalues: np.ndarray
) -> float:
    """Return the Frobenius norm of ``product - basis * eigenvalues`` over the leading vectors."""
    indexed_values = enumerate(eigenvalues.tolist())
    squared_errors = [
        F.pow(get("product", i) - value * get("vector", i), 2)
        for i, value in indexed_values
    ]
    joined = basis.join(product.selectExpr("feature", "vector AS product"), "feature")
    return joined.agg(sqrt(F.sum(sum(squared_errors)))).first()[0]


def _multiply(matrix: DataFrame, basis: DataFrame, num_vectors: int) -> DataFrame:
    sums_sql = ", ".join(f"sum(product * vector[{i}])" for i in range(num_vectors))
    joined = matrix.join(basis.selectExpr("feature AS j", "vector"), "j")
    return joined.groupBy(col("i").alias("feature")).agg(
        expr(f"array({sums_sql}) AS vector")
    )


def _orthonormalize(
    vectors: DataFrame, num_vectors: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the singular vectors and values of ``vector`` after projecting out ``known``.

    Only the pairwise inner products of the columns are collected to the driver.
    """
    columns = ["known", *(f"vector[{i}]" for i in range(num_vectors))]
    sums_sql = ", ".join(
        f"sum({left} * {right})" for left in columns for right in columns
    )
    gram = np.reshape(
        vectors.selectExpr(f"array({sums_sql})").first()[0],
        (num_vectors + 1, num_vectors + 1),
    )
    projections = gram[0, 1:]
    eigenvalues, rotation = np.linalg.eigh(
        gram[1:, 1:] - np.outer(projections, projections)
    )
    nonzero_indices = [
        i
        for i in np.argsort(-eigenvalues)
        if eigenvalues[i] > _TOLERANCE * gram[1:, 1:].trace()
    ]
    singular_values = np.sqrt(eigenvalues[nonzero_indices])
    coefficients = (
        np.vstack([-projections, np.eye(num_vectors)])
        @ rotation[:, nonzero_indices]
        / singular_values
    )
    basis_exprs = (
        " + ".join(map("{}D * {}".format, weights, columns))
        for weights in coefficients.T.tolist()
    )
    basis_array = expr(f"array({', '.join(basis_exprs)})").cast("array<double>")
    return vectors.withColumn("vector", basis_array), singular_values
