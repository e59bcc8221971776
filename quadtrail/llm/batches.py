"""Helpers for applying vectorized functions to Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**18
CHUNK_ROWS = 2**9


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most `CHUNK_ROWS` rows and about `CHUNK_BYTES` bytes of `column`.

    A chunk may exceed the byte limit by at most one value.
    """
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + CHUNK_BYTES // CHUNK_ROWS
        )
        for start, end in iter_run_bounds((np.cumsum(sizes) - sizes) // CHUNK_BYTES):
            yield batch.slice(start, end - start)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    result_schema: str,
) -> DataFrame:
    """Replace a string or binary column with the arrays `func` returns for it, declared as DDL in `result_schema`."""
    passthrough_fields = [field for field in df.schema if field.name != column]
    schema = StructType(
        [*passthrough_fields, *StructType.fromDDL(result_schema)]
    ).toNullable()
    column_names = schema.names

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, column):
            yield pa.record_batch(
                [*chunk.drop_columns(column).columns, *func(chunk[column])],
                column_names,
            )

    return df.mapInArrow(map_batches, schema)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and exclusive end index of each run of equal values."""
    return pairwise([*find_run_starts(values).tolist(), len(values)])


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its run of equal values."""
    starts = find_run_starts(values)
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )
