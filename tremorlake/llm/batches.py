"""Run vectorized Python functions over Spark's Arrow batches in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.arrays import list_lengths, find_runs
from tremorlake.session import ship_package

# Target slice size, chosen so working arrays roughly fit in CPU cache. A slice includes the row that crosses the limit.
SLICE_BYTES = 2**20


def slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list column into consecutive row slices of about `target_size` bytes or elements."""
    sizes = (
        list_lengths(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values).fill_null(0).to_numpy()
    )
    starts = find_runs((np.cumsum(sizes, dtype=np.int64) - sizes) // target_size)[
        0
    ].tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def batched_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply `func` to slices of `columns` as an Arrow UDF. The first column determines the slice boundaries."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slices(arrays[0], slice_bytes):
                yield func(*(array[row_slice] for array in arrays))

    ship_package(SparkSession.active().sparkContext)
    # Marked nondeterministic only so that a filter on the result does not evaluate the UDF twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(*columns)


def flat_map(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each slice of a DataFrame with a `text` column and return all output rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"]):
                yield func(batch[row_slice])

    return map_batches(df, apply, schema)


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Ship this package to the executors so that `func` can import it, then call `mapInArrow`."""
    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batch slices for each group. The batches must be sorted by the integer `key` column."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, length in zip(*find_runs(keys)):
                yield keys[start], batch.slice(start, length)

    return (
        map(itemgetter(1), group)
        for _, group in groupby(iter_keyed_slices(), itemgetter(0))
    )
