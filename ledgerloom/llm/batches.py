"""Helpers for running vectorized Python over Arrow batches, in chunks bounded by byte size instead of row count."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.arrays import counts_to_offsets, run_bounds

# Small enough for a chunk's intermediate arrays to stay in the CPU cache.
CHUNK_BYTES = 1 << 18
_BYTES_PER_ROW = 512

Columns = Sequence[pa.Array | np.ndarray | list]


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return slices of consecutive rows, each exceeding ``limit`` by at most its last row. Rows are never split."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_bounds(counts_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def text_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return ``chunk_slices`` for an array of texts, which must not contain nulls."""
    return chunk_slices(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, limit)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that takes one batch and yields any number of column lists."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but for a function that keeps state across the batches of a partition."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(run, schema)


def make_text_udf(func: Callable[..., Columns], schema: str) -> Callable[..., Column]:
    """Create a UDF that returns a struct per text. ``func`` receives a chunk of the texts and of any extra columns."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def run(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in text_chunk_slices(columns[0])
        )
        structs = [
            pa.record_batch(list(result), schema=arrow_schema).to_struct_array()
            for result in results
        ]
        return pa.chunked_array(structs, pa.struct(arrow_schema)).combine_chunks()

    return F.arrow_udf(run, result_type, F.ArrowUDFType.SCALAR)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def nested(counts: np.ndarray, **fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an array-of-structs column from flat fields and the number of structs in each row."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), structs
    )


def unnest(lists: pa.Array) -> list[np.ndarray]:
    """Invert ``nested``: return the row index of each struct, followed by one flat array per field."""
    row_indexes = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return [
        row_indexes,
        *(field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()),
    ]
