"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Spark computes the mean and then sums the centred outer products over all vectors. Only that matrix,
whose size depends on the dimension alone, is collected, and `spectrum` finds its leading eigenpairs.
"""

from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    floor,
    forall,
    lit,
    posexplode,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)
from pyspark.sql.types import IntegralType

from lendlake.llm.sharing import share
from lendlake.llm.spectrum import leading_eigenpairs
from lendlake.operators.batches import Batches

N_COMPONENTS = 32
MAX_DIMENSIONS = 4_096

# Beyond this, sums of squares could overflow a double.
_MAX_ABS_VALUE = 1e140


class Moments(NamedTuple):
    """Vector count `n`, per-dimension `sums`, and population `covariance` (divisor n).

    The sums of integer vectors are exact.
    """

    n: int
    sums: list[Decimal] | list[float]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums], float)


class Whitening(NamedTuple):
    """A fitted whitening model: descending `eigenvalues` and unit-length `components` as rows."""

    moments: Moments
    eigenvalues: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / np.trace(self.moments.covariance)


def fit_whitening(
    df: DataFrame, column: str = "embedding", n_components: int = N_COMPONENTS
) -> Whitening:
    """Fit a whitening model with the top `n_components` principal components of the valid vectors.

    A vector is invalid if it is null or empty, contains a null or non-finite element (or one beyond
    1e140), or does not have the most common length; ties go to the longest length. Duplicate rows
    are all counted. Zero-variance components cannot be scaled and are dropped, so an empty table,
    or one whose vectors are all equal, has no components. Components of equal variance form an
    arbitrary orthogonal basis of their eigenspace. Other columns are ignored.
    """
    moments = compute_moments(df, column)
    return Whitening(moments, *leading_eigenpairs(moments.covariance, n_components))


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Filter to valid vectors of the model's dimension and add the array column `whitened`.

    An existing `whitened` column is overwritten. Other columns and duplicate rows are preserved.
    """
    scaled_components = model.components.T / np.sqrt(model.eigenvalues)
    shared_params = share(df.sparkSession, (model.moments.mean, scaled_components))

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, projection = shared_params.value
        projected = (_as_matrix(vectors, len(mean)) - mean) @ projection
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projection.shape[1]
        return pa.ListArray.from_arrays(offsets, projected.ravel())

    valid_rows = df.filter(_is_valid_vector(column, len(model.moments.sums)))
    return valid_rows.withColumn("whitened", project(column))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute entry of covariance minus identity, or 0 with no valid vectors."""
    covariance = compute_moments(whitened, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_moments(df: DataFrame, column: str) -> Moments:
    """Compute the valid vectors' moments, centring first to avoid precision loss on large means."""
    length_counts = (
        df.filter(_is_valid_vector(column))
        .groupBy(size(column).alias("length"))
        .count()
    )
    dimensions, n = length_counts.orderBy(desc("count"), desc("length")).first() or (
        0,
        0,
    )
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"the covariance of {dimensions} dimensions is too large to decompose"
        )
    covariance = np.zeros((dimensions, dimensions))
    if not n:
        return Moments(0, [], covariance)
    vectors = df.filter(_is_valid_vector(column, dimensions)).select(
        col(column).alias("vector")
    )
    moments = Moments(n, _sum_by_position(vectors).to_pylist(), covariance)
    mean = moments.mean

    def sum_outer_products(batches: Batches) -> Batches:
        products = np.zeros((dimensions, dimensions))
        for batch in batches:
            centred = _as_matrix(batch["vector"], dimensions) - mean
            products += centred.T @ centred
        yield pa.record_batch({"vector": [products[np.triu_indices(dimensions)]]})

    upper_indices = np.triu_indices(dimensions)
    products = _sum_by_position(
        vectors.mapInArrow(sum_outer_products, "vector array<double>")
    )
    covariance[upper_indices] = covariance.T[upper_indices] = products.to_numpy() / n
    return moments


def quantize(vector: Column, steps: int, offset: int) -> Column:
    """Quantize each element c to floor(steps * c) + offset, or null if non-finite or too large."""

    def quantize_element(value: Column) -> Column:
        scaled = value.cast("double") * steps
        return when(F.abs(scaled) < 2.0**63, try_add(floor(scaled), lit(offset)))

    return transform(vector, quantize_element)


def scaled_deviation(vector: Column, moments: Moments) -> Column:
    """Return n^2 times an integer vector's exact squared distance to the mean; null on long overflow."""

    def squared_difference(element: Column, total: Column) -> Column:
        difference = try_subtract(try_multiply(element, lit(moments.n)), total)
        return try_multiply(difference, difference)

    sums = lit([str(total) for total in moments.sums]).try_cast("array<long>")
    squares = zip_with(vector, sums, squared_difference)
    return aggregate(squares, lit(0).cast("long"), lambda acc, x: try_add(acc, x))


def _is_valid_vector(column: str, dimensions: int | None = None) -> Column:
    in_range = forall(column, lambda x: F.abs(x.cast("double")) <= _MAX_ABS_VALUE)
    is_valid = (size(column) > 0) & in_range
    return is_valid if dimensions is None else is_valid & (size(column) == dimensions)


def _as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), dimensions)


def _sum_by_position(vectors: DataFrame) -> pa.ChunkedArray:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    total = F.sum(col("col").cast("decimal(38, 0)" if is_integral else "double")).alias(
        "total"
    )
    sums = vectors.select(posexplode("vector")).groupBy("pos").agg(total)
    return sums.toArrow().sort_by("pos")["total"]
