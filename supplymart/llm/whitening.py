"""PCA whitening of embeddings, without materialising their covariance matrix.

Vectors are centred once and persisted. Each product of the covariance with a block of directions is then a Spark job
in which every task sums X'(XB) over its partition, and ``jacobi_davidson`` finds the components from these products
alone. A job therefore transfers one block per task, and nothing scales quadratically with the dimension.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    col,
    desc,
    exists,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import IntegralType

from supplymart.llm import jacobi_davidson, tasks
from supplymart.workspace import scratch_tables

N_COMPONENTS = 8
# Sums of squares of larger values could overflow a double.
MAX_ABS_VALUE = 1e60


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model fitted on ``count`` vectors.

    ``sums`` are per dimension, and exact for integer vectors. ``components`` has a unit-length column for each of the
    ``variances``, in descending order. ``total_variance`` is the trace of the population covariance (divisor ``count``).
    """

    count: int
    sums: list[int | float]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit(
    df: DataFrame, column: str = "embedding", n_components: int = N_COMPONENTS
) -> WhiteningModel:
    """Compute the leading principal components of the vectors in ``column`` to double precision.

    A vector is skipped if it is null or empty, contains a null, a non-finite value or one beyond ``MAX_ABS_VALUE``,
    or does not have the most common length (ties go to the greater length). Rows are not deduplicated, and no other
    column is read. Zero-variance directions are dropped, so there may be fewer components than requested, and none
    for identical vectors or empty input. Tied variances get an arbitrary orthonormal basis of their eigenspace. Each
    component's largest-magnitude entry is positive.
    """
    if n_components < 1:
        raise ValueError("Ask for one component at least")
    with scratch_tables(df.sparkSession, "whitening") as materialise:
        covariance = _Covariance.of(df, column, materialise)
        if not covariance.trace:
            return WhiteningModel(
                covariance.count,
                covariance.sums,
                np.zeros((len(covariance.sums), 0)),
                np.zeros(0),
                0.0,
            )
        eigenpairs = jacobi_davidson.leading_eigenpairs(
            covariance.times, len(covariance.sums), n_components
        )
    has_variance = eigenpairs.values > covariance.noise
    components = eigenpairs.vectors[:, has_variance]
    signs = np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(components.shape[1])]
    )
    return WhiteningModel(
        covariance.count,
        covariance.sums,
        components * signs,
        eigenpairs.values[has_variance],
        covariance.trace,
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column: each vector centred, projected onto the components and scaled to unit variance.

    Preserves all rows and needs no shuffle. Vectors that ``fit`` would skip yield null, and an existing
    ``whitened`` column is overwritten.
    """
    tasks.prepare_session(df.sparkSession)
    mean = _compute_mean_vector(model.sums, model.count)
    projection = model.components / np.sqrt(model.variances)

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        whitened = (
            vectors.flatten().to_numpy().reshape(is_valid.sum(), len(mean)) - mean
        ) @ projection
        offsets = np.append(0, np.cumsum(is_valid)) * projection.shape[1]
        return pa.ListArray.from_arrays(
            offsets, whitened.ravel(), mask=vectors.is_null()
        )

    vector = tasks.column_named(column).cast("array<double>")
    return df.withColumn(
        "whitened",
        project(when(_is_valid_vector(vector) & (size(vector) == len(mean)), vector)),
    )


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and the identity; 0 if there are no vectors."""
    with scratch_tables(df.sparkSession, "whitening") as materialise:
        covariance = _Covariance.of(df, column, materialise)
        identity = np.eye(len(covariance.sums))
        return (
            float(np.abs(covariance.times(identity) - identity).max())
            if covariance.count
            else 0.0
        )


@dataclass(frozen=True)
class _Covariance:
    """An implicit covariance matrix, backed by the ``centred`` vectors stored as one row of packed doubles each."""

    count: int
    sums: list[int | float]
    centred: DataFrame | None = None
    trace: float = 0.0

    @classmethod
    def of(
        cls, df: DataFrame, column: str, materialise: Callable[[DataFrame], DataFrame]
    ) -> "_Covariance":
        tasks.prepare_session(df.sparkSession)
        valid_vectors = df.select(tasks.column_named(column).alias("vector")).filter(
            _is_valid_vector(col("vector"))
        )
        dimension_counts = valid_vectors.groupBy(
            size("vector").alias("dimension")
        ).count()
        most_common = dimension_counts.orderBy(desc("count"), desc("dimension")).first()
        if most_common is None:
            return cls(0, [])
        dimension, count = most_common
        vectors = valid_vectors.filter(size("vector") == dimension)
        sums = _sum_by_dimension(vectors)
        mean = _compute_mean_vector(sums, count)

        def centre_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = batch[0].flatten().to_numpy().reshape(-1, dimension) - mean
                packed = pa.Array.from_buffers(
                    pa.binary(8 * dimension), len(matrix), [None, pa.py_buffer(matrix)]
                )
                yield pa.record_batch(
                    {
                        "doubles": packed.cast(pa.binary()),
                        "square": (matrix * matrix).sum(axis=1),
                    }
                )

        double_vectors = vectors.select(col("vector").cast("array<double>"))
        centred = materialise(
            double_vectors.mapInArrow(centre_batches, "doubles binary, square double")
        )
        return cls(
            count,
            sums,
            centred.select("doubles"),
            centred.agg(F.sum("square")).first()[0] / count,
        )

    @property
    def noise(self) -> float:
        """The noise floor: spurious variance that round-off in the products or the mean can introduce."""
        tolerance = jacobi_davidson.roundoff_tolerance(len(self.sums))
        return (
            tolerance * self.trace
            + float(
                np.linalg.norm(tolerance * _compute_mean_vector(self.sums, self.count))
            )
            ** 2
        )

    def times(self, block: np.ndarray) -> np.ndarray:
        """Multiply the covariance by ``block`` in a single pass over the vectors."""

        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            product = np.zeros(block.shape)
            for batch in filter(len, batches):
                packed = batch[0].cast(pa.binary(8 * len(block)))
                matrix = np.frombuffer(
                    packed.buffers()[1], count=len(packed) * len(block)
                ).reshape(len(packed), -1)
                product += matrix.T @ (matrix @ block)
            yield pa.record_batch(
                {"cell": np.arange(product.size), "part": product.ravel()}
            )

        cell_sums = (
            self.centred.mapInArrow(multiply_partition, "cell bigint, part double")
            .groupBy("cell")
            .sum("part")
        )
        return (
            cell_sums.toArrow().sort_by("cell")[1].to_numpy().reshape(block.shape)
            / self.count
        )


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above every number, so the upper bound rejects it.
    in_range = (array_min(vector) >= -MAX_ABS_VALUE) & (
        array_max(vector) <= MAX_ABS_VALUE
    )
    return in_range & ~exists(vector, lambda x: x.isNull())


def _sum_by_dimension(vectors: DataFrame) -> list[int | float]:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    element = col("col").cast("decimal(19, 0)" if is_integral else "double")
    totals = vectors.select(posexplode("vector")).groupBy("pos").agg(F.sum(element))
    return [
        int(total) if is_integral else total for _, total in sorted(totals.collect())
    ]


def _compute_mean_vector(sums: list[int | float], count: int) -> np.ndarray:
    return np.array([total / count for total in sums])
