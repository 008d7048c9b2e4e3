"""Moving between nested Arrow arrays and flat numpy arrays without a loop over rows."""

from collections.abc import Callable, Sequence
from functools import partial, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import DataType

Kernel = Callable[..., pa.Array]

# A geometry kernel's working arrays are tens of times as large as its input.
MAX_CHUNK_BYTES = 1 << 20


class _UdfCache(dict):
    """UDFs by the context that they are tied to. It stays behind when a kernel is shipped to executors."""

    def __reduce__(self) -> tuple:
        return dict, ()


def _apply_in_chunks(
    function: Kernel, arrays: Sequence[pa.Array], max_bytes: int
) -> list[pa.Array]:
    if len(arrays[0]) <= 1 or sum(array.nbytes for array in arrays) <= max_bytes:
        return [function(*arrays)]
    middle = len(arrays[0]) // 2
    halves = (
        [array[part] for array in arrays]
        for part in (slice(middle), slice(middle, None))
    )
    return [
        result
        for half in halves
        for result in _apply_in_chunks(function, half, max_bytes)
    ]


def vectorized(
    returns: DataType, max_bytes: int = MAX_CHUNK_BYTES
) -> Callable[[Kernel], Callable[..., Column]]:
    """Turn a function of Arrow arrays into one of Columns or SQL text. Keywords pass through as constants.

    The function is given `max_bytes` of input at a time, or a single row, so that its working memory
    does not grow with the batches that Spark sends.
    """

    def decorate(function: Kernel) -> Callable[..., Column]:
        udfs = _UdfCache()

        @wraps(function, assigned=("__name__", "__doc__"))
        def call(*columns: Column | str, **constants: object) -> Column:
            def on_batch(*arrays: pa.Array) -> pa.Array:
                return pa.concat_arrays(
                    _apply_in_chunks(partial(function, **constants), arrays, max_bytes)
                )

            on_batch.__name__ = function.__name__
            udf = udfs.setdefault(
                (SparkContext.getOrCreate(), *constants.items()),
                arrow_udf(on_batch, returns),
            )
            return udf(
                *(
                    expr(column) if isinstance(column, str) else column
                    for column in columns
                )
            )

        return call

    return decorate


def sizes(lists: pa.Array) -> np.ndarray:
    """The length of each list; 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All items, and for each the number of the list that it came from."""
    return lists.flatten(), np.repeat(np.arange(len(lists)), sizes(lists))


def offsets(counts: np.ndarray) -> pa.Array:
    return pa.array(
        np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]), pa.int32()
    )


def nest(items: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """Cut items into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(offsets(counts), items)


def fields(structs: pa.Array) -> list[np.ndarray]:
    return [field.to_numpy(zero_copy_only=False) for field in structs.flatten()]


def make_struct_array(**columns: pa.Array | np.ndarray) -> pa.Array:
    """A struct array, in which NaN becomes null."""
    arrays = [
        column if isinstance(column, pa.Array) else pa.array(column, from_pandas=True)
        for column in columns.values()
    ]
    return pa.StructArray.from_arrays(arrays, names=list(columns))


def positions(points: pa.Array) -> np.ndarray:
    """Points as complex numbers, which keeps vector arithmetic short."""
    return np.column_stack(fields(points)).view(complex).ravel()


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and wherever a row differs from the one before."""
    starts = np.ones(len(columns[0]), dtype=bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def value_numbers(values: pa.Array) -> np.ndarray:
    """A number for each distinct value, null being one of them."""
    return values.dictionary_encode("encode").indices.to_numpy()


def expand_ranges(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All the integer ranges [first, stop) in a row: which range each value is from, and the value."""
    counts = np.maximum(stop - first, 0)
    source = np.repeat(np.arange(len(counts)), counts)
    return source, np.arange(len(source)) + (first - np.cumsum(counts) + counts)[source]


def sum_by_group(group: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """The sum of real or complex values in each numbered group."""
    if np.iscomplexobj(values):
        return sum_by_group(group, values.real, n_groups) + 1j * sum_by_group(
            group, values.imag, n_groups
        )
    return np.bincount(group, values, n_groups).astype(float)


def min_by_group(group: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """The least value in each numbered group; infinity for an empty one."""
    least = np.full(n_groups, np.inf)
    np.minimum.at(least, group, values)
    return least


def first_by_group(group: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """The first value in each numbered group, for groups that come in order; zero for an empty one."""
    firsts = np.zeros(n_groups, dtype=values.dtype)
    is_first = run_start_mask(group)
    firsts[group[is_first]] = values[is_first]
    return firsts
