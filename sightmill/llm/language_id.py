"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language has a tree of the byte contexts seen in training, up to a maximum order. A byte is encoded in the longest
context in which it was observed, after one escape from each longer context. Bytes that a longer context could have
encoded are excluded from the shorter ones. The predicted language is the one that encodes the text in the fewest
bits. Counts are not updated during inference, so texts can be scored independently and in any order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    make_valid_utf8,
    map_from_arrays,
    struct,
)

from sightmill.llm.blocks import Ragged, iter_blocks, map_blocks, make_struct_array
from sightmill.llm.hashing import (
    LETTERS_ONLY_TABLE,
    SPACE,
    uint64_windows,
    normalize_unicode,
    translate_bytes,
)
from sightmill.llm.joins import unique_column_name, with_derived_columns
from sightmill.llm.workspace import checkpoint_and_free_shuffles
from sightmill.operators.arrow import portable
from sightmill.operators.relational import collect_if_small

UNDETERMINED = "und"
ORDER = 4
MAX_NGRAMS = 1_000_000
MAX_LANGUAGES = 1000
MIN_SCORE = 0.9
MAX_BITS_PER_BYTE = 6.0

# N-grams are packed into an int64: the length in the top byte, and the content in the low bytes, last byte lowest.
_LENGTH_SHIFT = 56
_PADDING = 0xFF
_BLOCK_BYTES = 2 * 2**20


def _extract_ngrams(texts: pa.Array, order: int) -> Ragged:
    """Return the n-gram ending at each byte, after normalising texts to lowercase words each followed by one space."""
    text = translate_bytes(
        normalize_unicode(texts), LETTERS_ONLY_TABLE, prefix=bytes([_PADDING] * order)
    )
    is_separator = (text.values == SPACE) | (text.values == _PADDING)
    text = text.where((text.values != SPACE) | ~np.roll(is_separator, 1))
    is_content = text.values != _PADDING
    windows = uint64_windows(
        np.where(is_content, text.values, np.uint8(SPACE)), ">"
    ) >> 8 * (7 - order)
    return Ragged(
        windows.view(np.int64) | (order + 1) << _LENGTH_SHIFT, text.offsets
    ).where(np.roll(is_content, -order))


def _suffix(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    return ngrams & (1 << 8 * length) - 1 | length << _LENGTH_SHIFT


def _context(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams & (1 << _LENGTH_SHIFT) - 1) >> 8 | (
        ngrams >> _LENGTH_SHIFT
    ) - 1 << _LENGTH_SHIFT


class ContextTree(NamedTuple):
    """Code lengths in bits for one language: one per observed context and byte, and one per context escape."""

    byte_bits: pd.Series
    escape_bits: pd.Series

    @classmethod
    def of(cls, counts: pd.Series) -> ContextTree:
        """Build a tree from n-gram counts of all orders, counting one escape per distinct byte (PPM method C).

        Every byte seen in a context is also seen in the next shorter one, so exclusions can be precomputed. The bits
        saved by exclusion are subtracted from the escape cost.
        """
        ngrams = counts.index.to_numpy()
        lengths = ngrams >> _LENGTH_SHIFT
        contexts = _context(ngrams)
        suffix_counts = np.where(
            lengths > 1, counts.reindex(_suffix(ngrams, lengths - 1)), 1
        )
        contributions = pd.DataFrame(
            {"escapes": 1, "total": counts.to_numpy() + 1, "excluded": suffix_counts}
        )
        nodes = contributions.groupby(contexts).sum()
        depths = nodes.index.to_numpy() >> _LENGTH_SHIFT
        parents = _suffix(nodes.index.to_numpy(), np.maximum(depths - 1, 0))
        parent_total = np.where(depths > 0, nodes["total"].reindex(parents), 256)
        remaining_mass = np.maximum(parent_total - nodes["excluded"], 1) / parent_total
        return cls(
            np.log2(nodes["total"].reindex(contexts).to_numpy() / counts),
            np.log2(nodes["total"] / nodes["escapes"] * remaining_mass),
        )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        bits = np.zeros(len(ngrams))
        pending_indices = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            suffixes = _suffix(ngrams[pending_indices], length)
            step_bits = self.byte_bits.reindex(suffixes).to_numpy(copy=True)
            is_escape = np.isnan(step_bits)
            step_bits[is_escape] = self.escape_bits.reindex(
                _context(suffixes[is_escape]), fill_value=0.0
            )
            bits[pending_indices] += step_bits
            pending_indices = pending_indices[is_escape]
        bits[pending_indices] += 8
        return bits


class LanguageModel(NamedTuple):
    """A PPM model with one context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    ngrams = _extract_ngrams(texts, model.order)
    ngram_indices, unique_ngrams = pd.factorize(ngrams.values, size_hint=2**16)
    bits = np.zeros((max(len(model.trees), 1), len(texts)))
    for lang_bits, tree in zip(bits, model.trees.values()):
        lang_bits[:] = ngrams.reduce(
            np.add, tree.code_lengths(unique_ngrams, model.order)[ngram_indices]
        )
    min_bits = bits.min(axis=0)
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    has_prediction = has_letter & bool(model.trees)
    return make_struct_array(
        lang_pred=pa.array([UNDETERMINED, *model.trees]).take(
            np.where(has_prediction, bits.argmin(axis=0) + 1, 0)
        ),
        score=np.where(has_prediction, 1 / np.exp2(min_bits - bits).sum(axis=0), 0.0),
        bits_per_byte=pa.array(
            min_bits / np.maximum(ngrams.lengths, 1), mask=~has_prediction
        ),
    )


def _prediction_column(model: LanguageModel) -> Column:
    return_schema = "lang_pred string, score double, bits_per_byte double"
    return map_blocks(
        partial(_predict_languages, model),
        return_schema,
        make_valid_utf8("text"),
        max_bytes=_BLOCK_BYTES,
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the counts of the highest-order n-grams for each batch and language."""
    for batch in batches:
        for lang in batch["lang"].unique():
            blocks = iter_blocks(
                batch["text"].filter(pc.equal(batch["lang"], lang)), _BLOCK_BYTES
            )
            counts = [
                pd.Series(_extract_ngrams(block, order).values).value_counts(sort=False)
                for block in blocks
            ]
            counts = pd.concat(counts).groupby(level=0).sum()
            columns = {"ngram": counts.index.to_numpy(), "count": counts.to_numpy()}
            yield pa.record_batch({"lang": pa.repeat(lang, len(counts)), **columns})


def _compute_min_counts(counts_df: DataFrame, max_ngrams: int) -> dict[str, int]:
    """Return the smallest power-of-two count threshold that keeps each language within its share of ``max_ngrams``."""
    bins_df = counts_df.groupBy(
        "lang", (F.length(F.bin("count")) - 1).alias("power")
    ).count()
    histograms_df = bins_df.groupBy("lang").agg(collect_list(struct("power", "count")))
    histograms = collect_if_small(histograms_df, MAX_LANGUAGES)
    if histograms is None:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")

    def find_min_count(histogram: list[tuple[int, int]]) -> int:
        retained_sizes = (
            sum(size for power, size in histogram if power >= min_power)
            for min_power in range(64)
        )
        return next(
            2**min_power
            for min_power, size in enumerate(retained_sizes)
            if size * len(histograms) <= max_ngrams
        )

    return {lang: find_min_count(histogram) for lang, histogram in sorted(histograms)}


def fit_language_id_model(
    labelled_df: DataFrame,
    label: Column | str = "lang",
    order: int = ORDER,
    max_ngrams: int = MAX_NGRAMS,
) -> LanguageModel:
    """Count the byte n-grams of all labelled texts and build one context tree per label.

    Rows with a null label or no letters are ignored. Duplicate rows are counted each time. The model is sent to every
    task, so its size is capped: each language's rarest n-grams are pruned until the total fits in ``max_ngrams``.
    """
    if not 1 <= order <= 6:
        raise ValueError("The order must be from 1 to 6")
    highest_order_df = (
        labelled_df.select(
            coalesce(label).cast("string").alias("lang"),
            make_valid_utf8("text").alias("text"),
        )
        .where(col("lang").isNotNull())
        .mapInArrow(
            portable(partial(_count_ngrams, order)),
            "lang string, ngram bigint, count bigint",
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    suffixes = [
        col("ngram").bitwiseAND(256**length - 1) + (length << _LENGTH_SHIFT)
        for length in range(1, order + 2)
    ]
    counts_df = checkpoint_and_free_shuffles(
        highest_order_df.withColumn("ngram", explode(array(*suffixes)))
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    min_counts = _compute_min_counts(counts_df, max_ngrams)
    if not min_counts:
        return LanguageModel({}, order)
    thresholds = map_from_arrays(lit(list(min_counts)), lit(list(min_counts.values())))
    pruned_counts = (
        counts_df.where(col("count") >= thresholds[col("lang")])
        .toArrow()
        .to_pandas()
        .set_index("ngram")
    )
    return LanguageModel(
        {
            lang: ContextTree.of(group["count"])
            for lang, group in pruned_counts.groupby("lang")
        },
        order,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability among the model's languages) and ``bits_per_byte`` to each row.

    Prediction uses the full text and no other column, and requires no shuffle. Ties are broken by language name in
    ascending order. Null texts and texts with no letters get ``und``, a score of 0 and null ``bits_per_byte``, as do
    all texts if the model has no languages. Duplicate rows are preserved, and empty input produces empty output.
    """
    field_names = ("lang_pred", "score", "bits_per_byte")
    return with_derived_columns(
        docs,
        _prediction_column(model),
        lambda prediction: {name: prediction[name] for name in field_names},
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
) -> DataFrame:
    """Keep the rows confidently identified as one of ``languages`` (by default, any language in the model).

    Rows are returned unchanged. Text in a language missing from the model can still get a high score, but compresses
    poorly, so ``max_bits_per_byte`` rejects it. Texts with no letters are always rejected.
    """
    temp_col = unique_column_name(docs, "_language")
    prediction = col(temp_col)
    is_target_language = prediction["lang_pred"].isin(
        list(model.trees if languages is None else languages)
    )
    is_confident = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] <= max_bits_per_byte
    )
    return (
        docs.withColumn(temp_col, _prediction_column(model))
        .where(is_target_language & is_confident)
        .drop(temp_col)
    )
