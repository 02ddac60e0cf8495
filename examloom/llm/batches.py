"""Running Python inside tasks, on Arrow batches of bounded size."""

from array import array
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Working arrays take some twenty times the text that they come from, so a task works on this much at a time.
SLICE_BYTES = 3 << 20
# Work that is done once for each distinct word of a slice is worth the memory of a larger one.
LARGE_SLICE_BYTES = 18 << 20


def map_slices(
    function: Callable[[pa.Array], pa.Array | Sequence],
    values: Column,
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function that gives one result per value to slices of a column. Pass a struct for several columns."""
    kind = to_arrow_type(DataType.fromDDL(returns))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for some in _split_batches(batches, slice_bytes):
            yield pa.array(function(some), kind)

    # The flag keeps the optimizer from copying the call into every filter and projection that uses its result.
    return F.arrow_udf(apply, returns).asNondeterministic()(values)


def flat_map(
    rows: DataFrame,
    function: Callable[..., Sequence[np.ndarray]],
    returns: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Turn each row into any number of rows, which repeat its columns `keep`.

    The function gets the row's other columns as Arrow scalars, and gives one array for each column of `returns`.
    """
    made = StructType.fromDDL(returns)
    kinds = to_arrow_schema(made).types
    schema = StructType([*(rows.schema[name] for name in keep), *made])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _split_batches(batches, SLICE_BYTES):
            parts = list(zip(*map(function, *some.drop_columns(list(keep)).columns)))
            origins = np.repeat(np.arange(len(some)), [len(part) for part in parts[0]])
            columns = [
                pa.array(np.concatenate(part), kind)
                for part, kind in zip(parts, kinds, strict=True)
            ]
            yield pa.record_batch(
                [*(some[name].take(origins) for name in keep), *columns], schema.names
            )

    return rows.mapInArrow(apply, schema)


def dictionary_encode_pieces(
    texts: Iterable[Iterable[Hashable]],
) -> tuple[list, pa.ListArray]:
    """For texts that are cut into pieces: the distinct pieces, and each text as a list of positions among them."""
    positions = defaultdict(count().__next__)
    numbers, offsets = array("i"), [0]
    for pieces in texts:
        numbers.extend(map(positions.__getitem__, pieces))
        offsets.append(len(numbers))
    return list(positions), pa.ListArray.from_arrays(offsets, np.asarray(numbers))


def expand_pieces(numbers: pa.ListArray, tokens: pa.ListArray) -> pa.ListArray:
    """Replace every position from `number_pieces` by the tokens of that piece."""
    chosen = tokens.take(numbers.values)
    return pa.ListArray.from_arrays(chosen.offsets.take(numbers.offsets), chosen.values)


def to_numpy_views(lists: pa.ListArray) -> list[np.ndarray]:
    """Lists of numbers as views of one array."""
    return np.split(lists.values.to_numpy(), lists.offsets.to_numpy())[1:-1]


def _split_batches(
    batches: Iterable[pa.Array | pa.RecordBatch], most_bytes: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    for values in batches:
        if len(values) > 1 and values.nbytes > most_bytes:
            yield from _split_batches(
                [values[: len(values) // 2], values[len(values) // 2 :]], most_bytes
            )
        elif len(values):
            yield values
            # Workers are reused, and an idle one would otherwise hold on to the most that it ever needed.
            pa.default_memory_pool().release_unused()
