"""Deduplicate long passages across documents, keeping exact and near duplicates only in their first document.

Long paragraphs are bucketed with MinHash LSH tuned for recall. Candidate pairs are verified by the exact Jaccard
similarity of their shingles, and each connected component retains only the paragraphs of its first document.

Paragraph similarity misses passages embedded in otherwise different paragraphs, so sliding windows of words are also
checked for exact matches. Exact matching needs only one band of one MinHash value for full recall. Adjacent windows
tend to share that value, so only about one hash per thirteen words is shuffled to find collisions.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_like,
    split,
    struct,
)

from sightmill.llm.blocks import (
    Ragged,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from sightmill.llm.clustering import TEXTS_PER_BLOCK, distinct_texts, cluster_texts
from sightmill.llm.hashing import KarpRabin, tokenize_whitespace, hash_ngrams
from sightmill.llm.joins import (
    annotate_documents,
    join_lookup,
    salted_join,
    unique_column_name,
    text_digest,
    with_derived_columns,
)
from sightmill.llm.minhash import SimilarityConfig
from sightmill.llm.workspace import Store, checkpoint_and_free_shuffles, workspace
from sightmill.operators.relational import stack

MIN_WORDS = 50
PARAGRAPH_SIMILARITY = SimilarityConfig(permutations=80, max_miss=1e-4)

_WHITESPACE = " \t\n\v\f\r"
_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "kept_doc_id": pa.int64()})
)


def _has_min_words(text: Column | str, min_words: int) -> Column:
    return regexp_like(text, lit(rf"\A\s*+(?:\S++\s*+){{{min_words}}}+"))


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.StructArray:
    shingles = similarity.shingle_sets(texts)
    return make_struct_array(
        n_shingles=shingles.lengths,
        buckets=similarity.buckets(shingles, similarity.minima(shingles)),
    )


def _find_similar_paragraphs(
    texts: DataFrame,
    similarity: SimilarityConfig,
    min_words: int,
    block_texts: int,
    store: Store,
) -> DataFrame:
    """Return ``text_id``, ``paragraph`` index and cluster ``first_doc`` for paragraphs in multi-document clusters."""
    lines = posexplode(split("text", "\n")).alias("paragraph", "text")
    occurrences = texts.select("text_id", "first_doc", "last_doc", lines).where(
        _has_min_words("text", min_words)
    )
    with workspace(texts.sparkSession) as temp_store:
        paragraphs = temp_store(distinct_texts(occurrences, "first_doc", "last_doc"))
        sketch_col = map_blocks(
            partial(_compute_sketches, similarity),
            "n_shingles bigint, buckets array<bigint>",
            "text",
        )
        sketches = temp_store(
            paragraphs.select("text_id", sketch_col.alias("sketch")).select(
                "text_id", "sketch.*"
            )
        )
        clusters = cluster_texts(
            paragraphs, sketches, similarity, temp_store, block_texts=block_texts
        )
        duplicates = store(
            clusters.where("first_doc < last_doc").select("key", "first_doc")
        )
    occurrences = store(
        occurrences.select("text_id", "paragraph", text_digest().alias("key"))
    )
    return join_lookup(occurrences, duplicates, "key", "text_id").drop("key")


def _window_min_hashes(word_hashes: Ragged, width: int) -> Ragged:
    """Return the minimum shingle hash in each sliding window of ``width`` words, using shingles of half that width."""
    shingles = hash_ngrams(word_hashes, width - width // 2)
    shingles_per_window = width // 2 + 1
    covered = 1
    rolling_min = shingles.values.view(np.int64)
    while step := min(covered, shingles_per_window - covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    window_counts = np.maximum(word_hashes.lengths - width + 1, 0)
    return Ragged(
        rolling_min[concat_ranges(shingles.offsets[:-1], window_counts)],
        lengths_to_offsets(window_counts),
    )


def _window_buckets(width: int, texts: pa.Array) -> pa.ListArray:
    minhashes = _window_min_hashes(tokenize_whitespace(texts).hashes, width)
    minhashes = minhashes.where(
        (minhashes.values != np.roll(minhashes.values, 1))
        | (concat_ranges(0, minhashes.lengths) == 0)
    )
    return minhashes.where(
        ~pd.DataFrame(
            {"text": minhashes.owners, "bucket": minhashes.values}
        ).duplicated()
    ).to_lists()


def _find_colliding_windows(
    width: int, texts: pa.Array, buckets: pa.ListArray
) -> pa.ListArray:
    words = tokenize_whitespace(texts)
    minhashes = _window_min_hashes(words.hashes, width)
    window_starts = Ragged(
        concat_ranges(words.hashes.offsets[:-1], minhashes.lengths), minhashes.offsets
    )
    window_starts, offsets = window_starts.where(
        pd.Series(minhashes.values).isin(buckets.flatten().to_numpy())
    )
    char_starts, char_ends = (
        positions.astype(np.int32) for positions in words.code_point_spans()
    )
    content_hashes = (
        KarpRabin(words.hashes.values)
        .of(window_starts, window_starts + width)
        .view(np.int64)
    )
    return Ragged(
        make_struct_array(
            content=content_hashes,
            start=char_starts[window_starts],
            end=char_ends[window_starts + width - 1],
        ),
        offsets,
    ).to_lists()


def _filter_shared_keys(df: DataFrame, key: str, store: Store) -> DataFrame:
    """Return rows whose key occurs in multiple rows and multiple documents, with that key's ``first_doc``."""
    shared_keys = store(
        df.groupBy(key)
        .agg(
            count("*").alias("uses"),
            F.min("first_doc").alias("first_doc"),
            F.max("last_doc").alias("last_doc"),
        )
        .where("uses > 1 AND first_doc < last_doc")
        .drop("last_doc")
    )
    lookup = shared_keys.drop("uses")
    return salted_join(
        df.drop("first_doc", "last_doc"),
        lookup,
        key,
        shared_keys.select(key, "uses"),
        "text_id",
    )


def _find_duplicate_windows(texts: DataFrame, width: int, store: Store) -> DataFrame:
    """Return ``text_id``, ``start``, ``end`` and ``first_doc`` for each window that also occurs in another text."""
    id_cols = "text_id", "first_doc", "last_doc"
    with workspace(texts.sparkSession) as temp_store:
        buckets = map_blocks(partial(_window_buckets, width), "array<bigint>", "text")
        buckets = temp_store(texts.select(*id_cols, buckets.alias("buckets")))
        shared_buckets = temp_store(
            _filter_shared_keys(
                buckets.select(*id_cols, explode("buckets").alias("bucket")),
                "bucket",
                temp_store,
            )
            .groupBy("text_id")
            .agg(collect_list("bucket").alias("buckets"))
        )
        windows_schema = "array<struct<content bigint, start int, end int>>"
        windows = map_blocks(
            partial(_find_colliding_windows, width),
            windows_schema,
            "text",
            "buckets",
            is_bulky=True,
        )
        windows = temp_store(
            texts.join(shared_buckets, "text_id").select(*id_cols, windows.alias("all"))
        )
        return store(
            _filter_shared_keys(
                windows.select(*id_cols, inline("all")), "content", temp_store
            ).drop("content")
        )


def _merge_spans(
    text: str, spans: Iterable[tuple[int, int, int]]
) -> list[tuple[int, int, int]]:
    """Merge spans that overlap or are separated only by whitespace, then trim leading and trailing whitespace."""
    merged = []
    for start, end, first_doc in sorted(spans):
        if merged and (
            start <= merged[-1][1] or not text[merged[-1][1] : start].strip(_WHITESPACE)
        ):
            merged[-1][1:] = max(merged[-1][1], end), min(merged[-1][2], first_doc)
        else:
            merged.append([start, end, first_doc])
    return [
        (
            end - len(text[start:end].lstrip(_WHITESPACE)),
            start + len(text[start:end].rstrip(_WHITESPACE)),
            first_doc,
        )
        for start, end, first_doc in merged
    ]


def _remove_spans(
    texts: pa.Array, doc_ids: pa.Array, repeats: pa.ListArray
) -> pa.StructArray:
    fields = [
        repeats.flatten().field(name).fill_null(-1)
        for name in ("start", "end", "first_doc", "paragraph")
    ]
    repeats = Ragged(
        np.column_stack(fields),
        lengths_to_offsets(repeats.value_lengths().fill_null(0)),
    )
    cleaned_texts = texts.to_pylist()
    removed_spans = [[] for _ in texts]
    n_repeated_chars = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero((repeats.lengths > 0) & np.array(doc_ids.is_valid())):
        text, spans = cleaned_texts[row], repeats.row(row)
        line_starts = np.array(
            [0, *accumulate(len(line) + 1 for line in text.split("\n"))]
        )
        is_paragraph = spans[:, 3] >= 0
        spans[is_paragraph, :2] = line_starts[spans[is_paragraph, 3:] + (0, 1)] - (0, 1)
        n_repeated_chars[row] = sum(
            end - start for start, end, _ in _merge_spans(text, spans[:, :3].tolist())
        )
        removed_spans[row] = _merge_spans(
            text, spans[spans[:, 2] < doc_ids[row].as_py(), :3].tolist()
        )
        boundaries = [
            0,
            *(boundary for span in removed_spans[row] for boundary in span[:2]),
            len(text),
        ]
        cleaned_texts[row] = "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    return make_struct_array(
        text=pa.array(cleaned_texts, pa.string()),
        removed_spans=pa.array(removed_spans, _SPANS_TYPE),
        n_removed_chars=np.array(
            [sum(end - start for start, end, _ in spans) for spans in removed_spans],
            np.int64,
        ),
        n_repeated_chars=n_repeated_chars,
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``. No rows are dropped.

    Two types of passage are deduplicated. A paragraph (a line of at least ``min_words`` words) is a duplicate if it
    matches a paragraph in another document under ``similarity``, directly or transitively. Any sequence of
    ``min_words`` words is a duplicate if another document contains it, ignoring whitespace differences and ASCII case.

    ``removed_spans`` holds the ``start`` and exclusive ``end`` of each removed span as code point offsets into the
    original text, and ``kept_doc_id``, the smallest id of a document containing part of it. ``n_removed_chars`` is the
    total length removed, and ``n_repeated_chars`` also includes duplicate passages retained in this document.

    Duplicates within a single document are preserved, and rows that share an id count as one document. Rows with a
    null id are excluded from deduplication. Null text stays null, and a text whose passages are all removed becomes
    empty or whitespace-only. Texts are searched in full, and empty input yields empty output.
    """
    valid_text = make_valid_utf8("text")
    with workspace(docs.sparkSession) as store:
        docs_with_id = docs.select("doc_id", valid_text.alias("text")).where(
            col("doc_id").isNotNull()
        )
        texts = store(
            distinct_texts(docs_with_id.where(_has_min_words("text", min_words)))
        )
        exact_duplicates = texts.where("first_doc < last_doc").select(
            "text_id", "first_doc", lit(0).alias("start"), length("text").alias("end")
        )
        similar_paragraphs = _find_similar_paragraphs(
            texts, similarity, min_words, block_texts, store
        )
        spans_by_text = checkpoint_and_free_shuffles(
            stack(
                [
                    exact_duplicates,
                    similar_paragraphs,
                    _find_duplicate_windows(texts, min_words, store),
                ]
            )
            .repartition("text_id")
            .groupBy("text_id")
            .agg(
                collect_list(struct("start", "end", "first_doc", "paragraph")).alias(
                    "repeats"
                )
            )
            .join(texts.select("text_id", "key"), "text_id")
            .drop("text_id")
        )

    repeats_col = unique_column_name(docs, "_repeats")
    result_schema = (
        "text string, removed_spans array<struct<start bigint, end bigint, kept_doc_id bigint>>, "
        "n_removed_chars bigint, n_repeated_chars bigint"
    )
    docs = annotate_documents(
        docs,
        text_digest(valid_text),
        spans_by_text,
        lambda match: {repeats_col: match["repeats"]},
    )
    result_col = map_blocks(
        _remove_spans, result_schema, valid_text, "doc_id", repeats_col, is_bulky=True
    )
    output_cols = "text", "removed_spans", "n_removed_chars", "n_repeated_chars"
    return with_derived_columns(
        docs, result_col, lambda result: {name: result[name] for name in output_cols}
    ).drop(repeats_col)
