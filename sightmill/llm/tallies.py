"""Compute corpus-wide totals for the keys counted in each chunk, without a broadcast or a row per key.

Each chunk provides its sorted, distinct 64-bit keys and their counts. These are sharded by key range into packed rows,
each range is summed in one task, and the totals are returned in the original key order. A hot key costs only one
entry per chunk, and hashed keys are spread evenly across ranges, so there is no skew.

With very many chunks the shards would be tiny, so groups of chunks first merge their counts and send a single request.
This tree aggregation adds one shuffle in each direction for every factor of ``FAN_OUT`` in corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from sightmill.llm.blocks import lengths_to_offsets
from sightmill.llm.workspace import checkpoint_and_free_shuffles
from sightmill.operators.arrow import portable

FAN_OUT = 1024

CountFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

_MERGED_SCHEMA = "sender bigint, part bigint, keys binary, counts binary"
_SHARDS_SCHEMA = "sender bigint, part bigint, cut bigint, keys binary, counts binary"
_RESPONSES_SCHEMA = "sender bigint, part bigint, cut bigint, totals binary"


def pack(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with zstd."""
    byte_width = (int(values.max(initial=1)).bit_length() + 7) // 8
    planes = (
        values.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)[:, :byte_width]
        .T.tobytes()
    )
    return np.array([len(values), byte_width], "<u4").tobytes() + pa.compress(
        planes, "zstd", asbytes=True
    )


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_buffer()
    count, byte_width = np.frombuffer(data, "<u4", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(data[8:], count * byte_width, "zstd"), np.uint8
    ).reshape(byte_width, count)
    values = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and pack ascending keys. The deltas are much smaller than the keys."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: pa.BinaryScalar) -> np.ndarray:
    return unpack(packed).view(np.uint64).cumsum()


def concat_totals(answers: pa.Table) -> np.ndarray:
    """Concatenate the per-shard totals for one request into a single array, in key order."""
    return np.concatenate(
        [unpack(totals) for totals in answers.sort_by("cut")["totals"]]
    )


def _shard_counts(
    tally: CountFunction, parts: int, fan: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each row's key counts, which cover one of ``parts`` equal key ranges, into up to ``fan`` shards."""
    for batch in batches:
        for row_index, (sender, part) in enumerate(zip(batch["sender"], batch["part"])):
            keys, counts = tally(batch.slice(row_index, 1))
            range_starts = np.array(
                [
                    (part.as_py() * fan + shard_id) * 2**64 // (parts * fan)
                    for shard_id in range(fan)
                ],
                np.uint64,
            )
            offsets = [*keys.searchsorted(range_starts), len(keys)]
            shard_slices = {
                shard_id: slice(start, end)
                for shard_id, (start, end) in enumerate(pairwise(offsets))
                if start < end
            }
            yield pa.record_batch(
                {
                    "sender": pa.repeat(sender, len(shard_slices)),
                    "part": pa.repeat(part, len(shard_slices)),
                    "cut": list(shard_slices),
                    "keys": [pack_keys(keys[span]) for span in shard_slices.values()],
                    "counts": [pack(counts[span]) for span in shard_slices.values()],
                }
            )


class _ShardTotals:
    """Distinct ``keys`` and summed ``counts`` across shards of the same key range."""

    def __init__(self, cuts: pa.Table) -> None:
        keys = [unpack_keys(packed_keys) for packed_keys in cuts["keys"]]
        self._senders = cuts.select(["sender", "part", "cut"])
        self._offsets = lengths_to_offsets([len(shard_keys) for shard_keys in keys])
        keys = np.concatenate(keys)
        self.keys, self._places = np.unique(keys, return_inverse=True)
        self.counts = np.zeros(len(self.keys), np.int64)
        for packed_counts, (start, end) in zip(cuts["counts"], pairwise(self._offsets)):
            self.counts[self._places[start:end]] += unpack(packed_counts)

    def answers(self, totals: np.ndarray) -> pa.Table:
        packed_totals = [
            pack(totals[self._places[start:end]])
            for start, end in pairwise(self._offsets)
        ]
        return self._senders.append_column("totals", pa.array(packed_totals))


def _build_responses(cuts: pa.Table) -> pa.Table:
    shard_totals = _ShardTotals(cuts)
    return shard_totals.answers(shard_totals.counts)


def _merge_shards(team: tuple[pa.Scalar, pa.Scalar], cuts: pa.Table) -> pa.Table:
    shard_totals = _ShardTotals(cuts)
    columns = {
        "keys": [pack_keys(shard_totals.keys)],
        "counts": [pack(shard_totals.counts)],
    }
    return pa.table({"sender": [team[0]], "part": [team[1]], **columns})


def _unpack_merged_counts(merged: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return unpack_keys(merged["keys"][0]), unpack(merged["counts"][0])


def _propagate_totals(cuts: pa.Table, answers: pa.Table) -> pa.Table:
    return _ShardTotals(cuts).answers(concat_totals(answers))


def compute_corpus_totals(
    df: DataFrame,
    tally: CountFunction,
    num_senders: int,
    fan_out: int = FAN_OUT,
    parts: int = 1,
) -> DataFrame:
    """Return checkpointed corpus-wide totals for the keys that ``tally`` counts in each row.

    ``df`` must have one row per sender, with its number in ``sender`` and ``part`` set to 0. ``tally`` must return at
    least one key. No task holds much more than one row's keys. Group the result by ``sender`` for ``concat_totals``.
    """
    if fan_out < 2:
        raise ValueError("The fan-out must be at least 2")
    num_groups = max(math.ceil(num_senders / fan_out), 1)
    num_shards = math.ceil(num_senders / num_groups)
    grouped_shards = (
        df.mapInArrow(
            portable(partial(_shard_counts, tally, parts, num_shards)), _SHARDS_SCHEMA
        )
        .withColumns(
            {
                "team": pmod(xxhash64("sender"), lit(num_groups)),
                "range": col("part") * num_shards + col("cut"),
            }
        )
        .groupBy("team", "range")
    )
    if num_groups == 1:
        return checkpoint_and_free_shuffles(
            grouped_shards.applyInArrow(_build_responses, _RESPONSES_SCHEMA)
        )
    parent_totals_df = compute_corpus_totals(
        grouped_shards.applyInArrow(_merge_shards, _MERGED_SCHEMA),
        _unpack_merged_counts,
        num_groups,
        fan_out,
        parts * num_shards,
    )
    return checkpoint_and_free_shuffles(
        grouped_shards.cogroup(parent_totals_df.groupBy("sender", "part")).applyInArrow(
            _propagate_totals, _RESPONSES_SCHEMA
        )
    )
