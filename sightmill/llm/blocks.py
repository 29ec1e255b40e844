"""Blocks of texts as flat NumPy arrays, so that a task works on thousands of texts at once in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, struct

from sightmill.operators.arrow import portable

BLOCK_BYTES = 2**19

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


class Ragged(NamedTuple):
    """Rows of different lengths, laid end to end. Row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Ragged:
        """The UTF-8 bytes of strings. A null is an empty row."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Ragged:
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, place: int) -> np.ndarray:
        return self.values[self.offsets[place] : self.offsets[place + 1]]

    def where(self, keep: np.ndarray) -> Ragged:
        places = np.flatnonzero(keep)
        return Ragged(self.values[places], places.searchsorted(self.offsets))

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """One result per row, from values that are laid out like these rows. An empty row gives 0."""
        result = np.zeros(len(self.offsets) - 1, values.dtype)
        is_filled = self.lengths > 0
        result[is_filled] = operation.reduceat(values, self.offsets[:-1][is_filled])
        return result

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def iter_blocks(rows: Rows, max_bytes: int = BLOCK_BYTES) -> Iterator[Rows]:
    """The rows in order, in slices of at most ``max_bytes``. A larger row is a block of its own, and is not cut."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from iter_blocks(rows[: len(rows) // 2], max_bytes)
        yield from iter_blocks(rows[len(rows) // 2 :], max_bytes)
    elif len(rows):
        yield rows


def map_blocks(
    function: Callable[..., pa.Array],
    returns: str,
    *columns: Column | str,
    max_bytes: int = BLOCK_BYTES,
    is_bulky: bool = False,
) -> Column:
    """The column that a function computes from blocks of other columns, which it gets as Arrow arrays.

    Several such columns share one Python worker. A bulky one has its own, which returns each block at once.
    """

    def whole(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(*block.flatten()) for block in iter_blocks(batch, max_bytes)]
        )

    def streamed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            function(*block.flatten())
            for batch in batches
            for block in iter_blocks(batch, max_bytes)
        )

    run = portable(streamed if is_bulky else whole)
    run.__name__ = getattr(function, "func", function).__name__
    arguments = struct(
        *(
            coalesce(column).alias(f"argument_{place}")
            for place, column in enumerate(columns)
        )
    )
    # The flag only keeps Spark from copying the call into a filter, and so running it twice.
    return arrow_udf(run, returns).asNondeterministic()(arguments)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
