"""3x3 linear algebra as SQL expressions, for models fitted from grouped covariances."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

Vector = Sequence[str]
Matrix = Sequence[Vector]


def covariance_column_name(first: str, second: str) -> str:
    """Return the name that `build_moment_aggregates` gives the covariance of two columns."""
    return "_".join(["cov", *sorted([first, second])])


def build_moment_aggregates(columns: Vector) -> dict[str, str]:
    """Build aggregates for the means (`mean_<column>`) and population covariances of `columns`."""
    means = {f"mean_{column}": f"avg({column})" for column in columns}
    pairs = combinations_with_replacement(columns, 2)
    return means | {
        covariance_column_name(a, b): f"covar_pop({a}, {b})" for a, b in pairs
    }


def covariance_matrix(columns: Vector) -> list[list[str]]:
    return [
        [covariance_column_name(row, column) for column in columns] for row in columns
    ]


def dot(left: Vector, right: Vector) -> str:
    return (
        "("
        + " + ".join(f"({a}) * ({b})" for a, b in zip(left, right, strict=True))
        + ")"
    )


def quadratic_form(matrix: Matrix, vector: Vector) -> str:
    return dot(vector, [dot(row, vector) for row in matrix])


def cofactors(matrix: Matrix) -> list[list[str]]:
    """Return the cofactor matrix; for a symmetric matrix, its inverse times its determinant."""
    minor_indices = [(1, 2), (2, 0), (0, 1)]
    return [
        [
            f"{matrix[a][c]} * {matrix[b][d]} - {matrix[a][d]} * {matrix[b][c]}"
            for c, d in minor_indices
        ]
        for a, b in minor_indices
    ]


def determinant(matrix: Matrix) -> str:
    return dot(matrix[0], cofactors(matrix)[0])
