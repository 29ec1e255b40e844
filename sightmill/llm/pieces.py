"""SentencePiece encoding with seeded BPE-dropout (Provilkov, Emelianenko and Voita, 2020), and decoding.

A byte-pair encoding (BPE) model starts from characters and maintains a priority queue of adjacent pairs that merge
into a vocabulary piece. The best-ranked candidate is popped, with ties going to the leftmost, and is merged unless
it is dropped based on a hash of the seed, document and position. Segmentations therefore vary across words and
seeds, but are deterministic under task retries and repartitioning.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64

from sightmill.llm.blocks import (
    Ragged,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from sightmill.llm.hashing import STEP, mix64, mix64_scalar
from sightmill.llm.joins import with_derived_columns
from sightmill.sources.folders import escape_glob

DROPOUT = 0.1

# Segments up to this length are merged with vectorized operations. Longer ones use a heap, with identical results.
MIN_VECTORIZED_TEXTS = 48

# Sentinel symbols for an out-of-vocabulary character and an empty position.
_UNKNOWN, _NOTHING = -1, -2

# A candidate packs its rank into the high bits and its position into the low bits, so the smallest is processed next.
_POSITION_BITS = 32
_NO_CANDIDATE = 1 << 62
_NO_MERGE = (_NO_CANDIDATE, _NOTHING)


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return (left << 32) + right


def _pack_symbol_lengths(
    left: np.ndarray | int, right: np.ndarray | int, end: np.ndarray | int
) -> np.ndarray | int:
    """Pack the lengths of a candidate's two symbols, to distinguish it from other candidates at the same position."""
    return (right - left << 16) + end - right


@dataclass(frozen=True)
class PieceModel:
    """An array-backed SentencePiece BPE model. Its size depends on the vocabulary, not the corpus.

    ``pairs`` indexes the adjacent symbol pairs that occur in any piece. ``ranks`` and ``merged`` have one entry per
    pair, plus a final sentinel entry for all other pairs. ``spellings`` holds each piece's bytes.
    """

    character_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: pd.Index
    ranks: np.ndarray
    merged: np.ndarray
    spellings: Ragged

    @classmethod
    def parse(cls, model_proto: bytes) -> PieceModel:
        """Parse a serialized model, which must be lossless: byte fallback enabled and no normalization."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if (
            not all(map(processor.is_byte, byte_ids.tolist()))
            or processor.normalize(" Ａ  A\t") != "▁▁Ａ▁▁A\t"
        ):
            raise ValueError(
                "The model must have byte fallback and a dummy prefix, and must not normalise text"
            )

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        )
        vocab = {
            processor.id_to_piece(piece_id).replace("▁", " "): piece_id
            for piece_id in normal_ids
        }
        code_point_to_id = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        character_ids = np.full(max(code_point_to_id) + 2, _UNKNOWN)
        character_ids[list(code_point_to_id)] = list(code_point_to_id.values())

        scores = sorted(
            {processor.get_score(piece_id) for piece_id in vocab.values()}, reverse=True
        )
        score_to_rank = {
            score: rank << _POSITION_BITS for rank, score in enumerate(scores)
        }
        encodable_pieces = [
            piece for piece in vocab if all(character in vocab for character in piece)
        ]
        pairs = {
            _pair_key(vocab[left], vocab[right]): _NO_MERGE
            for piece in encodable_pieces
            for left, right in zip(piece, piece[1:])
        }
        for piece in encodable_pieces:
            for left, right in (
                (piece[:split], piece[split:]) for split in range(1, len(piece))
            ):
                if left in vocab and right in vocab:
                    pairs[_pair_key(vocab[left], vocab[right])] = (
                        score_to_rank[processor.get_score(vocab[piece])],
                        vocab[piece],
                    )
        ranks, merged_ids = np.array([*pairs.values(), _NO_MERGE]).T.copy()

        piece_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        piece_bytes.update(
            (piece_id, bytes([byte])) for byte, piece_id in enumerate(byte_ids)
        )
        piece_bytes = Ragged.of_bytes(
            pa.array(
                [piece_bytes.get(piece_id, b"") for piece_id in range(len(processor))]
            )
        )
        return cls(
            character_ids,
            byte_ids,
            pd.Index(list(pairs)),
            ranks,
            merged_ids,
            piece_bytes,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PieceModel:
        """Read a ``.model`` file from any file system that Spark can access."""
        return cls.parse(
            bytes(
                spark.read.format("binaryFile")
                .load(escape_glob(path))
                .first()["content"]
            )
        )


class _MergeQueue:
    """BPE merge state for a block of texts: a doubly linked list of symbols, each with its merge candidate.

    Symbols are indexed by the position of their first character. The sequence must start and end with ``_NOTHING``,
    and a ``_NOTHING`` must separate consecutive texts.
    """

    def __init__(
        self, model: PieceModel, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ) -> None:
        self.model = model
        self.symbols = symbols
        self.keys = keys
        self.skip_below = int(dropout * 2**32)
        positions = np.arange(len(symbols))
        self.before = positions - 1
        self.after = positions + 1
        pair_indices = model.pairs.get_indexer(_pair_key(symbols, np.roll(symbols, -1)))
        self.candidates = model.ranks[pair_indices] | positions
        self.merged = model.merged[pair_indices]
        # Merges never cross an adjacent pair that occurs in no piece, so such pairs delimit independent segments.
        self.stretches = np.flatnonzero(
            np.diff(pair_indices >= 0, prepend=False)
        ).reshape(-1, 2) + (0, 1)

    def _process(self, left: np.ndarray) -> None:
        """Pop the candidates at positions ``left``, merge those that survive dropout, and enqueue new candidates."""
        right = self.after[left]
        end = self.after[right]
        self.candidates[left] = _NO_CANDIDATE
        dropout_hashes = mix64(
            self.keys[left] + _pack_symbol_lengths(left, right, end).view(np.uint64)
        )
        merge_indices = np.flatnonzero(dropout_hashes >> 32 >= self.skip_below)
        left = left[merge_indices]
        right = right[merge_indices]
        end = end[merge_indices]

        self.symbols[left], self.symbols[right], self.candidates[right] = (
            self.merged[left],
            _NOTHING,
            _NO_CANDIDATE,
        )
        self.after[left], self.before[end] = end, left
        changed = np.concatenate([self.before[left], left])
        pair_indices = self.model.pairs.get_indexer(
            _pair_key(self.symbols[changed], self.symbols[self.after[changed]])
        )
        self.merged[changed] = self.model.merged[pair_indices]
        self.candidates[changed] = self.model.ranks[pair_indices] | changed

    def _work_side_by_side(self, segments: np.ndarray) -> None:
        while len(segments):
            best = np.minimum.reduceat(self.candidates, segments.ravel())[::2]
            has_candidate = best < _NO_CANDIDATE
            segments = segments.compress(has_candidate, axis=0)
            self._process(best[has_candidate] % 2**_POSITION_BITS)

    def _work_by_heap(
        self, start: int, stop: int, merges: dict[int, tuple[int, int]]
    ) -> None:
        """Merge one segment sequentially using a min-heap. An entry is stale once either of its symbols is merged."""
        symbols = [_NOTHING, *self.symbols[start:stop].tolist(), _NOTHING]
        keys = self.keys[start - 1 : stop]
        prev_pos = array("q", range(-1, len(symbols)))
        next_pos = array("q", range(1, len(symbols) + 2))
        heap = []

        def get_candidate(left: int) -> tuple[int, int]:
            rank, piece_id = merges.get(
                _pair_key(symbols[left], symbols[next_pos[left]]), _NO_MERGE
            )
            return rank | left, piece_id

        def push_candidates(positions: Iterable[int]) -> None:
            for entry, _ in map(get_candidate, positions):
                if entry < _NO_CANDIDATE:
                    heapq.heappush(heap, entry)

        push_candidates(range(1, stop - start))
        while heap:
            best = heapq.heappop(heap)
            left = best % 2**_POSITION_BITS
            (current, piece_id), right, end = (
                get_candidate(left),
                next_pos[left],
                next_pos[next_pos[left]],
            )
            if (
                current == best
                and mix64_scalar(
                    int(keys[left]) + _pack_symbol_lengths(left, right, end)
                )
                >> 32
                >= self.skip_below
            ):
                symbols[left], symbols[right], next_pos[left], prev_pos[end] = (
                    piece_id,
                    _NOTHING,
                    end,
                    left,
                )
                push_candidates((prev_pos[left], left))
        self.symbols[start:stop] = symbols[1:-1]

    def work_off(self, side_by_side: int) -> np.ndarray:
        model = self.model
        is_long = self.stretches[:, 1] - self.stretches[:, 0] > side_by_side
        self._work_side_by_side(self.stretches[~is_long])
        if is_long.any():
            merges = dict(
                zip(
                    model.pairs.tolist(),
                    zip(model.ranks.tolist(), model.merged.tolist()),
                )
            )
            for start, stop in self.stretches[is_long].tolist():
                self._work_by_heap(start, stop, merges)
        return self.symbols


def _encode(
    model: PieceModel,
    dropout: float,
    side_by_side: int,
    texts: pa.Array,
    keys: pa.Array,
) -> pa.Array:
    # Prepend a separator slot to every text, and the dummy prefix space that the model expects to non-empty texts.
    padded_texts = [f"  {text}" if text else " " for text in texts.to_pylist()] + [" "]
    lengths = np.array([len(text) for text in padded_texts])
    offsets = lengths_to_offsets(lengths)[:-1]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    symbols = model.character_ids.take(code_points, mode="clip")
    symbols[offsets] = _NOTHING

    position_keys = (
        np.repeat(np.append(keys, 0), lengths).view(np.uint64)
        + concat_ranges(0, lengths).view(np.uint64) * STEP
    )
    pieces = _MergeQueue(model, symbols, position_keys, dropout).work_off(side_by_side)

    oov_code_points = code_points[pieces == _UNKNOWN]
    pieces, offsets = Ragged(pieces, offsets).where(pieces != _NOTHING)
    id_counts = np.ones(len(pieces), np.int64)
    id_counts[pieces == _UNKNOWN] = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], oov_code_points, "right"
    )
    ids = np.repeat(pieces, id_counts).astype(np.int32)
    ids[ids == _UNKNOWN] = model.byte_ids[
        np.frombuffer(oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(id_counts)[offsets].astype(np.int32),
        ids,
        mask=texts.is_null(),
    )


def _decode(model: PieceModel, lists: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    lengths_by_id = model.spellings.lengths
    pieces = Ragged(ids, lengths_to_offsets(lists.value_lengths().fill_null(0))).where(
        (ids >= 0) & (ids < len(lengths_by_id))
    )
    byte_lengths = lengths_by_id[pieces.values]
    text_bytes = model.spellings.values[
        concat_ranges(model.spellings.offsets[pieces.values], byte_lengths)
    ].tobytes()
    byte_offsets = lengths_to_offsets(byte_lengths)[pieces.offsets].tolist()
    texts = [
        text_bytes[start:end].removeprefix(b" ").decode(errors="replace")
        for start, end in zip(byte_offsets, byte_offsets[1:])
    ]
    return pa.array(
        texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False)
    )


def _round_trip(
    model: PieceModel, dropout: float, texts: pa.Array, keys: pa.Array
) -> pa.StructArray:
    ids = _encode(model, dropout, MIN_VECTORIZED_TEXTS, texts, keys)
    return make_struct_array(
        piece_ids=ids, is_lossless=pc.equal(_decode(model, ids), texts).fill_null(True)
    )


def _validate_dropout(dropout: float) -> float:
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout must be from 0 to 1")
    return dropout


def _document_key(seed: int) -> Column:
    return struct(lit(seed), "doc_id")


def encode(
    text: Column | str,
    model: PieceModel,
    key: Column,
    dropout: float = DROPOUT,
    side_by_side: int = MIN_VECTORIZED_TEXTS,
) -> Column:
    """Encode text as piece ids without truncation, skipping each candidate merge with probability ``dropout``.

    The result is deterministic for a given text and ``key``. Dropout 0 matches the SentencePiece library, and 1 yields
    character-level pieces. Out-of-vocabulary characters use byte fallback, as does a literal "▁", which the
    library would convert to a space. Null text returns null, empty text returns an empty array, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    encoder = partial(_encode, model, _validate_dropout(dropout), side_by_side)
    return map_blocks(
        encoder, "array<int>", make_valid_utf8(text), xxhash64(key), is_bulky=True
    )


def decode(piece_ids: Column | str, model: PieceModel) -> Column:
    """Decode piece ids back to the exact text that was encoded, regardless of the dropout used.

    Null input returns null. Control pieces, null ids and out-of-vocabulary ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    return map_blocks(partial(_decode, model), "string", piece_ids, is_bulky=True)


def encode_documents(
    docs: DataFrame, model: PieceModel, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Encode ``text`` into a ``piece_ids`` column, with dropout keyed by ``seed`` and ``doc_id``.

    Use a different seed for each epoch. Identical texts with different ids are segmented independently, while
    duplicate rows get the same segmentation. A null id is a valid key. Empty input yields empty output, and no
    shuffle is required.
    """
    return docs.withColumn(
        "piece_ids", encode("text", model, _document_key(seed), dropout)
    )


def encode_and_verify(
    docs: DataFrame, model: PieceModel, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Encode as in ``encode_documents`` and add an ``is_lossless`` round-trip check, computed in the same worker."""
    input_cols = make_valid_utf8("text"), xxhash64(_document_key(seed))
    result_schema = "piece_ids array<int>, is_lossless boolean"
    result_col = map_blocks(
        partial(_round_trip, model, _validate_dropout(dropout)),
        result_schema,
        *input_cols,
        is_bulky=True,
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        is_valid_utf8 = coalesce(F.is_valid_utf8("text"), lit(True))
        return {
            "piece_ids": result["piece_ids"],
            "is_lossless": result["is_lossless"] & is_valid_utf8,
        }

    return with_derived_columns(docs, result_col, build_output_columns)
