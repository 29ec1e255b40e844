"""Helpers for Python tasks that exchange Arrow batches with the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import sightmill
from sightmill.schemas import Schema, to_ddl

Task = TypeVar("Task", bound=Callable)

_BATCH_BYTES = 16 * 2**20
_BATCH_ROWS = 2048


def portable(task: Task) -> Task:
    """Mark a function that runs on executors. Its ``sightmill`` helpers are pickled by value and need not be installed."""
    cloudpickle.register_pickle_by_value(sightmill)
    return task


def dedupe_batch(batch: pa.RecordBatch, key_cols: Sequence[str]) -> pa.RecordBatch:
    """Keep the first row for each key in a batch, preserving row order."""
    keys = pa.table(batch.select(key_cols)).append_column(
        "_row", pa.array(np.arange(len(batch)))
    )
    first_indices = keys.group_by(key_cols, use_threads=False).aggregate(
        [("_row", "min")]
    )["_row_min"]
    return (
        batch
        if len(first_indices) == len(batch)
        else batch.take(np.sort(first_indices))
    )


def dedupe_within_batches(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch. This is stateless and needs no shuffle."""

    @portable
    def dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (dedupe_batch(batch, key_cols) for batch in batches)

    return df.mapInArrow(dedupe_batches, df.schema)


def _binary_size(value: object) -> int:
    """Return the size of a row's binary values, including those in lists of structs. Other types are negligible."""
    if isinstance(value, tuple) or (
        isinstance(value, list) and value and isinstance(value[0], tuple)
    ):
        return sum(map(_binary_size, value))
    return len(value) if isinstance(value, bytes) else 0


def flat_map_rows(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    input_cols: Sequence[str],
    output_schema: Schema,
    load_mapper: Callable[[], Callable[..., Iterable[tuple]]],
    dedupe_by: Sequence[str] = (),
) -> DataFrame:
    """Apply a mapper to each row's ``input_cols``, emitting ``passthrough_cols`` plus ``output_schema`` per yielded tuple.

    ``load_mapper`` is called once per non-empty task to create the mapper. Output batches are bounded in size,
    however much one row expands. If ``dedupe_by`` is set, each input batch is deduplicated on those columns.
    """
    output_struct = StructType.fromDDL(to_ddl(output_schema))
    arrow_schema = to_arrow_schema(output_struct)

    def build_batch(
        passthrough_batch: pa.RecordBatch, buffered_rows: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *columns = zip(*buffered_rows)
        batch = passthrough_batch.take(list(row_indices))
        for field, values in zip(arrow_schema, columns, strict=True):
            batch = batch.append_column(field, pa.array(values, field.type))
        return batch

    @portable
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        mapper = None
        for batch in batches:
            mapper = mapper or load_mapper()
            batch = dedupe_batch(batch, dedupe_by) if dedupe_by else batch
            passthrough_batch = batch.select(passthrough_cols)
            buffered_rows = []
            buffered_bytes = 0
            for row_index, args in enumerate(
                zip(*(batch[name].to_pylist() for name in input_cols))
            ):
                for values in mapper(*args):
                    buffered_rows.append((row_index, *values))
                    buffered_bytes += _binary_size(values)
                    if (
                        buffered_bytes >= _BATCH_BYTES
                        or len(buffered_rows) >= _BATCH_ROWS
                    ):
                        yield build_batch(passthrough_batch, buffered_rows)
                        buffered_rows, buffered_bytes = [], 0
            if buffered_rows:
                yield build_batch(passthrough_batch, buffered_rows)

    result_schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *output_struct]
    )
    return df.select(*dict.fromkeys([*passthrough_cols, *input_cols])).mapInArrow(
        process_partition, result_schema
    )
