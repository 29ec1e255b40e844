"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted sum of a uniform probability and its relative frequency at each n-gram order.
The weights are bucketed by the length of the longest context seen in training and the log2 of that context's count.
They are fitted by expectation-maximisation on leave-one-out counts: each training document in turn is removed from
the counts and predicted from the rest.

The model is not pruned, so it grows with the corpus and is never collected. Instead, each chunk of documents looks
up the corpus totals of the n-grams it contains; see ``tallies``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from sightmill.llm.blocks import Ragged, iter_blocks, lengths_to_offsets
from sightmill.llm.hashing import STEP, mix64, tokenize_whitespace
from sightmill.llm.tallies import (
    FAN_OUT,
    compute_corpus_totals,
    concat_totals,
    pack,
    pack_keys,
    unpack,
    unpack_keys,
)
from sightmill.llm.workspace import checkpoint_and_free_shuffles
from sightmill.operators.arrow import portable
from sightmill.operators.relational import stack

ORDER = 3
CHUNK_TOKENS = 1_000_000

# Held-out tokens are grouped by relative frequency, quantised to this many steps per power of two. This bounds the
# data used to fit each bucket's weights, regardless of corpus size.
STEPS_PER_OCTAVE = 2
MAX_ITERATIONS = 500
TOLERANCE = 1e-5

_END_TOKEN = np.uint64(1)
_POWERS = 64
_NEVER = 255

_CHUNKS_SCHEMA = "doc_ids array<bigint>, learns array<boolean>, lengths array<bigint>, words binary, tokens binary"
_HELD_OUT_SCHEMA = "bucket bigint, steps bigint, tokens bigint, types double"
_SCORES_SCHEMA = (
    "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def _pack_chunk(blocks: list[tuple[pa.RecordBatch, Ragged]]) -> pa.RecordBatch:
    """Pack documents into one dictionary-encoded row, where ``tokens`` holds indices into the distinct ``words``."""
    docs = pa.Table.from_batches([batch for batch, _ in blocks]).combine_chunks()
    hashes = np.concatenate(
        [np.insert(words.values, words.offsets[1:], _END_TOKEN) for _, words in blocks]
    )
    token_ids, unique_words = pd.factorize(hashes, sort=True)
    lengths = np.concatenate([words.lengths + 1 for _, words in blocks])
    list_columns = {
        "doc_ids": docs["doc_id"].chunk(0),
        "learns": docs["learns"].chunk(0),
        "lengths": lengths,
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(docs)], values)
        for name, values in list_columns.items()
    }
    return pa.record_batch(
        {
            **list_columns,
            "words": [pack_keys(unique_words)],
            "tokens": [pack(token_ids)],
        }
    )


def _iter_chunks(
    chunk_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks, num_tokens = [], 0
    for block in (
        block for batch in batches for block in iter_blocks(batch, chunk_tokens // 2)
    ):
        words = tokenize_whitespace(block["text"]).hashes
        blocks.append((block.drop_columns("text").take(np.arange(len(block))), words))
        num_tokens += len(words.values) + len(block)
        if num_tokens >= chunk_tokens:
            yield _pack_chunk(blocks)
            blocks, num_tokens = [], 0
    if blocks:
        yield _pack_chunk(blocks)


class _Chunk:
    """An unpacked chunk. ``docs`` holds each document's tokens as indices into ``words``."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self.doc_ids, self.learns, lengths = (
            row[name][0].values for name in ("doc_ids", "learns", "lengths")
        )
        self.words = unpack_keys(row["words"][0])
        self.docs = Ragged(unpack(row["tokens"][0]), lengths_to_offsets(lengths))
        self.is_training = np.repeat(
            np.array(self.learns.fill_null(False)), self.docs.lengths
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram keys for ``length``, and the index of the n-gram ending at each token."""
        if length == 1:
            return self.words, self.docs.values
        keys = hashes = self.words[self.docs.values]
        for current_length in range(2, length + 1):
            keys = mix64(self.before(keys, current_length) * STEP + hashes)
        return np.unique(keys, return_inverse=True)

    def before(self, values: np.ndarray, fill_value: np.ndarray | int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.docs.offsets[:-1]] = fill_value
        return shifted

    def in_own_document(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Count the occurrences of each token's n-gram within the same document."""
        _, pair_indices, counts = np.unique(
            self.docs.owners << 32 | ngram_indices,
            return_inverse=True,
            return_counts=True,
        )
        return counts[pair_indices]

    def estimates(
        self, counts: np.ndarray, total_tokens: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each token's bucket and per-order relative frequencies from n-gram counts over ``total_tokens``.

        A token's context is the n-gram ending at the previous token. The start-of-document context uses the end
        token's count, since both occur once per document.
        """
        buckets = np.zeros(counts.shape[1], np.int64)
        frequencies = np.empty(counts.shape)
        doc_counts = counts[0][self.docs.offsets[1:] - 1]
        for length, ngram_counts in enumerate(counts):
            context_counts = (
                self.before(counts[length - 1], doc_counts)
                if length
                else np.broadcast_to(total_tokens, ngram_counts.shape)
            )
            frequencies[length] = ngram_counts / np.maximum(context_counts, 1)
            exponent = np.frexp(context_counts)[1] if length else 0
            np.copyto(
                buckets, (length + 1) * _POWERS + exponent, where=context_counts > 0
            )
        return buckets, frequencies


def _count_ngrams(length: int, row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return all of a chunk's n-gram keys for ``length``, with their counts in the chunk's training documents."""
    chunk = _Chunk(row)
    keys, ngram_indices = chunk.ngrams(length)
    return keys, np.bincount(ngram_indices[chunk.is_training], minlength=len(keys))


def _get_ngram_totals(totals: pa.Table, length: int) -> np.ndarray:
    return concat_totals(totals.filter(totals["length"].to_numpy() == length))


def _count_held_out(
    order: int, train_tokens: int, row: pa.Table, totals: pa.Table
) -> pa.Table:
    """Count a chunk's training ``tokens`` by bucket and quantised leave-one-document-out frequencies.

    Each token also adds 1 / (its word's corpus count) to ``types``, which sums to the vocabulary size over all chunks.
    """
    chunk = _Chunk(row)
    is_training = chunk.is_training
    lengths = chunk.docs.lengths
    type_weights = 1 / _get_ngram_totals(totals, 1)[chunk.docs.values[is_training]]
    counts = np.empty((order, len(is_training)), int)
    for length, leave_one_out_counts in enumerate(counts, 1):
        _, ngram_indices = chunk.ngrams(length)
        leave_one_out_counts[:] = _get_ngram_totals(totals, length)[
            ngram_indices
        ] - chunk.in_own_document(ngram_indices)
    buckets, frequencies = chunk.estimates(
        counts, train_tokens - np.repeat(lengths, lengths)
    )

    bin_keys = buckets[is_training]
    for order_freqs in frequencies:
        with np.errstate(divide="ignore"):
            bin_keys = bin_keys << 8 | np.minimum(
                np.rint(-STEPS_PER_OCTAVE * np.log2(order_freqs[is_training])), _NEVER
            ).astype(int)
    bin_indices, bin_keys = pd.factorize(bin_keys)
    bucket, steps = np.divmod(bin_keys, 256**order)
    type_weights = np.bincount(bin_indices, type_weights).astype(float)
    return pa.table(
        {
            "bucket": bucket,
            "steps": steps,
            "tokens": np.bincount(bin_indices),
            "types": type_weights,
        }
    )


def fit_mixture_weights(probabilities: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights by EM, given component ``probabilities`` (events x components) and event ``counts``.

    Each component gets a pseudocount of one, so no weight reaches 0.
    """
    weights = np.full(probabilities.shape[1], 1 / probabilities.shape[1])
    for _ in range(MAX_ITERATIONS):
        expected_counts = (
            weights * (counts / (probabilities @ weights) @ probabilities) + 1
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < TOLERANCE:
            break
    return weights


def _fit_bucket(order: int, vocab_size: int, held_out: pa.Table) -> pa.Table:
    held_out, bucket = held_out.sort_by("steps"), held_out["bucket"][0].as_py()
    steps = held_out["steps"].to_numpy()[:, None] >> 8 * np.arange(order)[::-1] & 255
    frequencies = np.where(steps == _NEVER, 0, np.exp2(-steps / STEPS_PER_OCTAVE))[
        :, : bucket // _POWERS
    ]
    weights = fit_mixture_weights(
        np.insert(frequencies, 0, 1 / (vocab_size + 1), axis=1),
        held_out["tokens"].to_numpy(),
    )
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _fit_weights(held_out_df: DataFrame, order: int, vocab_size: int) -> np.ndarray:
    """Fit each bucket's uniform and per-order weights. Buckets with no held-out tokens get equal weights."""
    is_usable = (
        np.arange(order + 1) <= np.arange((order + 1) * _POWERS)[:, None] // _POWERS
    )
    weights = is_usable / is_usable.sum(axis=1, keepdims=True)
    weights_df = held_out_df.groupBy("bucket").applyInArrow(
        lambda counts: _fit_bucket(order, vocab_size, counts),
        "bucket bigint, weights array<double>",
    )
    for bucket, bucket_weights in weights_df.collect():
        weights[bucket, : len(bucket_weights)] = bucket_weights
    return weights


def _score_chunk(
    weights: np.ndarray,
    train_tokens: int,
    vocab_size: int,
    row: pa.Table,
    totals: pa.Table,
) -> pa.Table:
    chunk = _Chunk(row)
    counts = np.array(
        [
            _get_ngram_totals(totals, length)[chunk.ngrams(length)[1]]
            for length in range(1, weights.shape[1])
        ]
    )
    (buckets, frequencies), docs = chunk.estimates(counts, train_tokens), chunk.docs
    token_probs = sum(
        weight[buckets] * probs
        for weight, probs in zip(weights.T, [1 / (vocab_size + 1), *frequencies])
    )
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "is_training": chunk.learns,
            "n_tokens": docs.lengths,
            "n_known": docs.reduce(np.add, np.sign(counts[0])),
            "train_tokens": np.full(len(docs.lengths), train_tokens),
            "base_score": docs.reduce(
                np.add,
                np.log10((counts[0] + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))),
            ),
            "score": docs.reduce(np.add, np.log10(token_probs)),
        }
    )


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    order: int = ORDER,
    chunk_tokens: int = CHUNK_TOKENS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train on the rows matching ``learn_from`` and return every row's ``doc_id`` and log10 probability (``score``).

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. ``n_tokens`` is the
    token count, ``n_known`` counts the tokens seen in training, and ``perplexity`` is per token. ``train_tokens`` is
    the training token count, and ``base_score`` is the score under a unigram baseline with add-0.5 smoothing.
    ``is_training`` is the value of ``learn_from``. Training rows are scored in-sample, so evaluate the model on the
    remaining rows. No other columns are returned.

    Null or empty text consists of just the end token. Duplicate rows are counted and scored each time, and null IDs
    are passed through. Rows where ``learn_from`` is null are excluded from training. With no training data, every
    token maps to the single unknown word and all scores are 0. Each text is scored in one task without truncation,
    and empty input produces empty output.
    """
    if not 1 <= order <= 6:
        raise ValueError("The order must be from 1 to 6")
    chunks_df = checkpoint_and_free_shuffles(
        docs.select(col("doc_id").cast("bigint"), learn_from.alias("learns"), "text")
        .mapInArrow(portable(partial(_iter_chunks, chunk_tokens)), _CHUNKS_SCHEMA)
        .withColumn("sender", monotonically_increasing_id())
    )
    train_tokens_sql = "aggregate(zip_with(lengths, learns, (length, learns) -> if(learns, length, 0)), 0L, (a, b) -> a + b)"
    num_chunks, train_tokens = chunks_df.agg(
        count("*"), zeroifnull(F.sum(expr(train_tokens_sql)))
    ).first()
    # Process one n-gram length at a time, so only that length's keys are held on disk or in memory.
    requests_df = chunks_df.withColumn("part", lit(0).cast("bigint"))
    totals_df = stack(
        [
            compute_corpus_totals(
                requests_df, partial(_count_ngrams, length), num_chunks, fan_out
            ).withColumn("length", lit(length))
            for length in range(1, order + 1)
        ]
    )
    cogrouped = chunks_df.groupBy("sender").cogroup(totals_df.groupBy("sender"))

    held_out_df = checkpoint_and_free_shuffles(
        cogrouped.applyInArrow(
            lambda chunk, totals: _count_held_out(order, train_tokens, chunk, totals),
            _HELD_OUT_SCHEMA,
        )
        .groupBy("bucket", "steps")
        .agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types"))
    )
    vocab_size = round(held_out_df.agg(F.sum("types")).first()[0] or 0)
    weights = _fit_weights(held_out_df, order, vocab_size)
    scores_df = cogrouped.applyInArrow(
        lambda chunk, totals: _score_chunk(
            weights, train_tokens, vocab_size, chunk, totals
        ),
        _SCORES_SCHEMA,
    )
    return scores_df.withColumn(
        "perplexity", F.pow(lit(10), -col("score") / col("n_tokens"))
    )
