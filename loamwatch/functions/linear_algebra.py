"""Column expressions for solving one small symmetric linear system per row.

A group's normal equations or covariance matrix fit in one row, so each system can be solved where
it was aggregated. Expressions grow quickly with matrix size, so use this only for a few unknowns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TriangularMatrix = Sequence[Sequence[Column]]

# A variable is treated as linearly dependent on earlier ones if its pivot is at most this fraction
# of its diagonal entry. A relative tolerance makes the check scale-invariant.
SINGULARITY_TOLERANCE = 1e-10


def lower_triangular_columns(prefix: str, size: int) -> TriangularMatrix:
    """Return the ``<prefix>_<i>_<j>`` columns of a lower triangular matrix."""
    return [[F.col(f"{prefix}_{i}_{j}") for j in range(i + 1)] for i in range(size)]


def dot(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Compute the dot product, truncating to the shorter vector."""
    return sum((a * b for a, b in zip(left, right)), F.lit(0.0))


def with_cholesky(df: DataFrame, matrix: TriangularMatrix, prefix: str) -> DataFrame:
    """Add the Cholesky factor ``L`` of ``matrix = L L^T`` as columns named with ``prefix``.

    See :func:`lower_triangular_columns` for the layout. For a singular matrix, the last diagonal
    entry is null, as is any solution computed from it.
    """
    size = len(matrix)
    factor = lower_triangular_columns(prefix, size)
    for j in range(size):
        pivot = matrix[j][j] - dot(factor[j][:j], factor[j][:j])
        diagonal = F.when(pivot > matrix[j][j] * SINGULARITY_TOLERANCE, F.sqrt(pivot))
        below_diagonal = {
            f"{prefix}_{i}_{j}": (matrix[i][j] - dot(factor[i][:j], factor[j][:j]))
            / factor[j][j]
            for i in range(j + 1, size)
        }
        df = df.withColumn(f"{prefix}_{j}_{j}", diagonal).withColumns(below_diagonal)
    return df


def solve_lower(factor: TriangularMatrix, rhs: Sequence[Column]) -> list[Column]:
    """Solve ``L x = rhs`` by forward substitution."""
    solution: list[Column] = []
    for row, value in zip(factor, rhs):
        solution.append((value - dot(row, solution)) / row[-1])
    return solution


def solve_upper(factor: TriangularMatrix, rhs: Sequence[Column]) -> list[Column]:
    """Solve ``L^T x = rhs`` by back substitution."""
    last = len(factor) - 1
    flipped = [
        [factor[last - j][last - i] for j in range(i + 1)] for i in range(last + 1)
    ]
    return solve_lower(flipped, rhs[::-1])[::-1]
