"""PCA whitening for embeddings: project onto the principal components and scale each to unit variance.

The model is fitted in a single scan. Each task centres its vectors before multiplying them, so a large common offset
does not lose precision, and the partial scatter matrices are merged in a two-level tree aggregation. Only the merged
matrix is collected to the driver, where ``eigen`` decomposes it. Its size depends only on the number of dimensions,
and the vectors are never shuffled.
"""

import pickle
from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from ledgerloom.llm.batches import Columns, map_batches, map_partitions, chunk_slices
from ledgerloom.llm.eigen import eigenpairs

DEFAULT_COMPONENTS = 32
# A scatter matrix with this many dimensions takes 128 MiB.
MAX_DIMENSIONS = 4096
_ENTRIES_PER_BATCH = 1 << 20
_MAX_MERGE_TASKS = 256


class Moments(NamedTuple):
    """Mergeable vector statistics: ``count``, ``sums`` as exact Python numbers, and the centred ``scatter`` matrix."""

    count: int = 0
    sums: np.ndarray = np.zeros(0, object)
    scatter: np.ndarray = np.zeros((0, 0))

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        """Compute the moments of the rows of a matrix."""
        if matrix.dtype == np.int64:
            sums = ((matrix >> 32).sum(axis=0).astype(object) << 32) + (
                matrix & 0xFFFFFFFF
            ).sum(axis=0).astype(object)
        else:
            shifted_sums = zip(
                matrix[0].tolist(), (matrix - matrix[0]).sum(axis=0).tolist()
            )
            sums = np.array(
                [
                    Fraction(shift) * len(matrix) + Fraction(residual)
                    for shift, residual in shifted_sums
                ],
                object,
            )
        centred = cls(len(matrix), sums).centre(matrix)
        return cls(len(matrix), sums, centred.T @ centred)

    def centre(self, matrix: np.ndarray) -> np.ndarray:
        """Subtract the mean from each row, in two parts because a single double would round it."""
        means = [Fraction(total, self.count) for total in self.sums]
        rounded_means = np.array(means, np.float64)
        return (
            matrix
            - rounded_means
            - np.array(
                [
                    mean - Fraction(rounded)
                    for mean, rounded in zip(means, rounded_means)
                ],
                np.float64,
            )
        )

    def merge(self, other: "Moments") -> "Moments":
        """Combine the moments of two sets of vectors, zero-padding the shorter vectors."""
        if not (self.count and other.count):
            return self if self.count else other
        width = max(len(self.sums), len(other.sums))
        count = self.count + other.count
        self_sums, other_sums = (
            np.append(moments.sums, np.zeros(width - len(moments.sums), object))
            for moments in (self, other)
        )
        mean_delta = (
            (other_sums * self.count - self_sums * other.count)
            / (self.count * other.count)
        ).astype(np.float64)
        scatter = np.outer(mean_delta, mean_delta) * (self.count * other.count / count)
        for moments in (self, other):
            scatter[: len(moments.sums), : len(moments.sums)] += moments.scatter
        return Moments(count, self_sums + other_sums, scatter)

    def covariance(self) -> np.ndarray:
        """Return the population covariance: the scatter matrix divided by the vector count."""
        return self.scatter / max(self.count, 1)


class WhiteningModel(NamedTuple):
    """The fitted ``moments``, the leading ``eigenvalues`` of their covariance, and the principal ``components`` as columns."""

    moments: Moments
    eigenvalues: np.ndarray
    components: np.ndarray

    def explained(self) -> np.ndarray:
        """Return the explained variance ratio of each component."""
        return self.eigenvalues / self.moments.covariance().trace()


def fit_whitening(
    embeddings: DataFrame,
    num_components: int = DEFAULT_COMPONENTS,
    max_dimensions: int = MAX_DIMENSIONS,
) -> WhiteningModel:
    """Fit a whitening model to the ``embedding`` column, an array of integers or floats.

    Vectors that are null or contain a null or non-finite element are skipped. Shorter vectors, including empty ones,
    are zero-padded, and a vector longer than ``max_dimensions`` raises an error before it can exhaust memory. Rows are
    not deduplicated, and other columns are never read. Zero-variance directions cannot be whitened, so the number of
    components is capped at the rank of the centred vectors, which is zero for an empty table. Components with equal
    eigenvalues form an arbitrary orthonormal basis of their eigenspace.
    """
    if num_components < 1:
        raise ValueError("at least one component is needed")
    moments = compute_moments(embeddings, max_dimensions)
    eigenvalues, eigenvectors = eigenpairs(moments.scatter)
    return WhiteningModel(
        moments,
        eigenvalues[:num_components] / max(moments.count, 1),
        eigenvectors[:, :num_components],
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, the whitened ``embedding`` and ``deviation`` for every row that ``fit_whitening`` would use.

    Rows with a null or duplicate id are kept. Elements beyond the model's dimensions had no variance and are ignored.
    ``deviation`` is the squared distance from the mean times the squared number of fitted vectors, which is an exact
    integer for integer vectors. It is null for float vectors and when it would overflow a long.
    """
    mean = model.moments._replace(scatter=Moments().scatter)
    project = partial(
        _project_batch, mean, model.components / np.sqrt(model.eigenvalues)
    )
    return map_batches(
        _typed(embeddings),
        project,
        "vec_id BIGINT, embedding ARRAY<DOUBLE>, deviation BIGINT",
    )


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the embeddings' covariance and the identity matrix; 0 if empty."""
    covariance = compute_moments(whitened_df).covariance()
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def whitening_report(
    embeddings: DataFrame, num_components: int = DEFAULT_COMPONENTS
) -> DataFrame:
    """Fit and apply a model, returning the ``whitened`` value for each valid vector and 1-based ``component``.

    Each row also has the number of fitted vectors ``n``, the vector's ``deviation``, the component's ``explained``
    variance ratio, and the overall ``identity_error``. Invalid and irregular rows are handled as in ``fit_whitening``.
    """
    model = fit_whitening(embeddings, num_components)
    whitened_df = whiten(embeddings, model)
    variance_ratios_sql = ", ".join(
        f"{ratio!r}D" for ratio in model.explained().tolist()
    )
    return whitened_df.selectExpr(
        "vec_id", "deviation", "posexplode(embedding) AS (place, whitened)"
    ).selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{model.moments.count}L AS n",
        "deviation",
        "whitened",
        f"CAST(get(array({variance_ratios_sql}), place) AS DOUBLE) AS explained",
        f"{identity_error(whitened_df)!r}D AS identity_error",
    )


def compute_moments(
    embeddings: DataFrame, max_dimensions: int = MAX_DIMENSIONS
) -> Moments:
    """Compute the moments of all valid vectors in a single scan."""
    partials_df = map_partitions(
        _typed(embeddings),
        partial(_compute_partial_moments, max_dimensions),
        "moments BINARY",
    )
    for num_partitions in (
        min(embeddings.sparkSession.sparkContext.defaultParallelism, _MAX_MERGE_TASKS),
        1,
    ):
        partials_df = map_partitions(
            partials_df.repartition(num_partitions), _merge_moments, "moments BINARY"
        )
    return reduce(
        Moments.merge,
        (_deserialize_moments(row.moments) for row in partials_df.collect()),
        Moments(),
    )


def _typed(embeddings: DataFrame) -> DataFrame:
    element_type = embeddings.select("embedding").schema[0].dataType.elementType
    target_type = "BIGINT" if isinstance(element_type, IntegralType) else "DOUBLE"
    return embeddings.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        f"CAST(embedding AS ARRAY<{target_type}>) AS embedding",
    )


def _filter_valid_vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
    batch = batch.filter(batch["embedding"].is_valid())
    is_finite = pc.is_finite(batch["embedding"].flatten()).fill_null(False)
    end_offsets = np.cumsum(batch["embedding"].value_lengths().to_numpy())
    valid_mask = np.ones(len(batch), bool)
    valid_mask[
        np.searchsorted(
            end_offsets,
            np.flatnonzero(~is_finite.to_numpy(zero_copy_only=False)),
            side="right",
        )
    ] = False
    return batch.filter(valid_mask)


def _iter_matrices(
    batch: pa.RecordBatch, width: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield ``(ids, matrix)`` chunks with one vector per row, padded or truncated to ``width`` columns."""
    for row_slice in chunk_slices(np.full(len(batch), width + 1), _ENTRIES_PER_BATCH):
        vectors = batch["embedding"][row_slice]
        if (vectors.value_lengths().to_numpy() != width).any():
            vectors = pa.array(
                [(vector + [0] * width)[:width] for vector in vectors.to_pylist()],
                vectors.type,
            )
        yield batch["vec_id"][row_slice], vectors.flatten().to_numpy().reshape(
            len(vectors), width
        )


def _compute_partial_moments(
    max_dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    moments = Moments()
    for batch in map(_filter_valid_vectors, batches):
        width = int(batch["embedding"].value_lengths().to_numpy().max(initial=0))
        if width > max_dimensions:
            raise ValueError(
                f"a vector has {width} dimensions; raise max_dimensions if their square fits the memory"
            )
        moments = reduce(
            Moments.merge,
            (Moments.of(matrix) for _, matrix in _iter_matrices(batch, width)),
            moments,
        )
    yield _serialize_moments(moments)


def _merge_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    yield _serialize_moments(
        reduce(
            Moments.merge,
            (
                _deserialize_moments(row.as_py())
                for batch in batches
                for row in batch["moments"]
            ),
            Moments(),
        )
    )


def _serialize_moments(moments: Moments) -> Columns:
    return [[pickle.dumps(tuple(moments))]]


def _deserialize_moments(payload: bytes) -> Moments:
    return Moments(*pickle.loads(payload))


def _project_batch(
    mean: Moments, projection: np.ndarray, batch: pa.RecordBatch
) -> Iterator[Columns]:
    for vec_ids, matrix in _iter_matrices(
        _filter_valid_vectors(batch), len(projection)
    ):
        centred = mean.centre(matrix)
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * projection.shape[1]
        yield [
            vec_ids,
            pa.ListArray.from_arrays(offsets, (centred @ projection).ravel()),
            _compute_deviations(mean, matrix, centred),
        ]


def _compute_deviations(
    mean: Moments, matrix: np.ndarray, centred: np.ndarray
) -> pa.Array:
    """Compute deviations in modular arithmetic, which is exact if the result fits; a float estimate detects overflow."""
    if matrix.dtype != np.int64 or any(total % 1 for total in mean.sums):
        return pa.nulls(len(matrix), pa.int64())
    scaled = matrix.view(np.uint64) * mean.count - np.array(
        [int(total) % 2**64 for total in mean.sums], np.uint64
    )
    exact = (scaled * scaled).sum(axis=1).view(np.int64)
    estimate = (centred * centred).sum(axis=1) * float(mean.count) ** 2
    return pa.array(exact, mask=(exact < 0) | (estimate > 1.5 * 2**63))
