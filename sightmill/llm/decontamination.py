"""Detect benchmark contamination by greedy string tiling (Wise, 1993), even when parts of an item are reordered.

A seed is a word n-gram of the minimum tile length. Joining documents and items on their seeds gives an upper bound
on how much of an item any tiling could cover. Only candidate pairs that could reach the threshold are tiled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from sightmill.llm.blocks import (
    Ragged,
    map_blocks,
    lengths_to_offsets,
    make_struct_array,
)
from sightmill.llm.hashing import KarpRabin, tokenize_alphanumeric, hash_ngrams
from sightmill.llm.joins import (
    annotate_documents,
    join_lookup,
    unique_column_name,
    text_digest,
)
from sightmill.llm.workspace import Store, checkpoint_and_free_shuffles, workspace

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# A seed that occurs in more items than this is treated as part of a template.
TEMPLATE_ITEM_THRESHOLD = 8

# The Bloom filter uses one 64-bit word per seed, capped at 16 MB. Extra seeds only raise the false positive rate.
MAX_BLOOM_WORDS = 2**21
_BLOOM_SHIFTS = (46, 52, 58)

_TILES_SCHEMA = (
    "array<struct<start bigint, end bigint, item_word bigint, n_words bigint>>"
)


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return ``(item_start, text_start, length)`` for each tile between two arrays of word hashes.

    Repeatedly marks the longest common n-gram of unmarked words in both arrays. Ties are broken by earliest position
    in the item, then in the text. Rolling Karp-Rabin hashes compare all n-grams of one length in a linear pass, and
    binary search finds the next length, so even texts of one repeated word take few passes.
    """
    hashers = (KarpRabin(item), KarpRabin(text))
    is_marked = (np.zeros(len(item), bool), np.zeros(len(text), bool))

    def get_unmarked_ngrams(side: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        marked_cumsum = lengths_to_offsets(is_marked[side])
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, hashers[side].of(starts, starts + length)

    def has_match(length: int) -> bool:
        return np.isin(
            get_unmarked_ngrams(0, length)[1], get_unmarked_ngrams(1, length)[1]
        ).any()

    tiles = []
    lengths = range(min(len(item), len(text)), min_match - 1, -1)
    while lengths and has_match(lengths[-1]):
        length_index = (
            0 if has_match(lengths[0]) else bisect_left(lengths, True, key=has_match)
        )
        length, lengths = lengths[length_index], lengths[length_index + 1 :]
        (item_starts, item_hashes), (starts, hashes) = get_unmarked_ngrams(
            0, length
        ), get_unmarked_ngrams(1, length)
        starts_by_hash = defaultdict(deque)
        is_match = np.isin(hashes, item_hashes)
        for start, ngram_hash in zip(
            starts[is_match].tolist(), hashes[is_match].tolist()
        ):
            starts_by_hash[ngram_hash].append(start)
        for item_start, ngram_hash in zip(item_starts.tolist(), item_hashes.tolist()):
            item_marks = is_marked[0][item_start : item_start + length]
            # Earlier tiles are at least as long, so any tile overlapping this n-gram covers one of its endpoints.
            while starts_by_hash[ngram_hash] and not (item_marks[0] or item_marks[-1]):
                start = starts_by_hash[ngram_hash].popleft()
                text_marks = is_marked[1][start : start + length]
                if not (text_marks[0] or text_marks[-1]):
                    item_marks[:] = text_marks[:] = True
                    tiles.append((item_start, start, length))
    return tiles


def _compute_tiles(min_match: int, items: pa.Array, texts: pa.Array) -> pa.ListArray:
    item_words = tokenize_alphanumeric(items).hashes
    words = tokenize_alphanumeric(texts)
    tilings = [
        sorted(
            greedy_string_tiling(item_words.row(row), words.hashes.row(row), min_match)
        )
        for row in range(len(texts))
    ]
    counts = [len(tiles) for tiles in tilings]
    item_word, text_word, length = (
        np.array([tile for tiles in tilings for tile in tiles], np.int64)
        .reshape(-1, 3)
        .T
    )
    text_word = text_word + np.repeat(words.hashes.offsets[:-1], counts)
    starts, ends = words.code_point_spans()
    tiles = make_struct_array(
        start=starts[text_word],
        end=ends[text_word + length - 1],
        item_word=item_word,
        n_words=length,
    )
    return Ragged(tiles, lengths_to_offsets(counts)).to_lists()


def _extract_seeds(
    min_match: int, bloom: np.ndarray | None, texts: pa.Array
) -> pa.ListArray:
    seeds = hash_ngrams(tokenize_alphanumeric(texts).hashes, min_match)
    for shift in _BLOOM_SHIFTS if bloom is not None else ():
        seeds = seeds.where(
            bloom[(seeds.values & len(bloom) - 1).view(np.int64)]
            >> (seeds.values >> shift & 63)
            & 1
        )
    return Ragged(seeds.values.view(np.int64), seeds.offsets).to_lists()


def _build_bloom_filter(seed_index: DataFrame) -> np.ndarray:
    bloom = np.zeros(
        min(2 ** seed_index.count().bit_length(), MAX_BLOOM_WORDS), np.int64
    )
    bits = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _BLOOM_SHIFTS
    )
    indices, words = (
        seed_index.groupBy(col("seed").bitwiseAND(len(bloom) - 1))
        .agg(bit_or(expr(bits)))
        .toArrow()
    )
    bloom[indices] = words
    return bloom.view(np.uint64)


def _select_index_seeds(
    min_match: int, seeds: pa.ListArray, needed: pa.Array
) -> pa.Array:
    """Select each item's seeds to index, with the ``words`` they cover and the number of words still ``needed``.

    Template seeds would join every document containing them to every item. They are excluded and their words are
    assumed covered, as long as those words alone stay below the required count. Any tiling that reaches the threshold
    therefore contains an indexed seed.
    """
    hashes, item_counts = (
        seeds.flatten().field(name).to_numpy() for name in ("seed", "items")
    )
    entries = []
    for (start, end), min_words in zip(
        pairwise(lengths_to_offsets(seeds.value_lengths())), needed.to_pylist()
    ):
        word_item_counts = sliding_window_view(
            np.pad(item_counts[start:end], min_match - 1), min_match
        ).max(axis=1)
        cutoff = max(np.sort(word_item_counts)[-min_words], TEMPLATE_ITEM_THRESHOLD)
        template_words = set(np.flatnonzero(word_item_counts > cutoff).tolist())
        entries.append(
            [
                (
                    hashes[start + pos],
                    list({*range(pos, pos + min_match)} - template_words),
                    min_words - len(template_words),
                )
                for pos in np.flatnonzero(item_counts[start:end] <= cutoff).tolist()
            ]
        )
    entry_type = pa.struct(
        {"seed": pa.int64(), "words": pa.list_(pa.int32()), "needed": pa.int32()}
    )
    return pa.array(entries, pa.list_(entry_type))


def _build_seed_index(items: DataFrame, min_match: int, store: Store) -> DataFrame:
    seeds = items.select("item", "needed", posexplode("seeds").alias("place", "seed"))
    item_counts = store(
        seeds.groupBy("seed").agg(count_distinct("item").alias("items"))
    )
    return_type = "array<struct<seed bigint, words array<int>, needed int>>"
    return store(
        join_lookup(seeds, item_counts, "seed", "item")
        .groupBy("item", "needed")
        .agg(sort_array(collect_list(struct("place", "seed", "items"))).alias("seeds"))
        .select(
            "item",
            map_blocks(
                partial(_select_index_seeds, min_match), return_type, "seeds", "needed"
            ).alias("entries"),
        )
        .select("item", inline("entries"))
    )


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the ``key`` of each contaminated text, with ``n_items`` and its highest-coverage item as ``best``."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A tile needs a word, and the coverage must be above 0 and at most 1"
        )

    def build_seeds_column(bloom: np.ndarray | None) -> Column:
        return map_blocks(
            partial(_extract_seeds, min_match, bloom),
            "array<bigint>",
            make_valid_utf8("text"),
            is_bulky=True,
        )

    texts = docs.select("doc_id", text_digest().alias("key"), "text")
    n_words = size("seeds") + min_match - 1
    min_words = ceil(n_words * lit(min_coverage).cast("decimal(10, 9)"))
    with workspace(docs.sparkSession) as store:
        items = store(
            benchmark.groupBy("text")
            .agg(F.min("item_id").alias("item_id"))
            .select(
                "*",
                text_digest().alias("item"),
                build_seeds_column(None).alias("seeds"),
            )
            .where(size("seeds") > 0)
            .withColumns({"n_words": n_words, "needed": min_words.cast("int")})
        )
        seed_index = _build_seed_index(items, min_match, store)
        hits = texts.select(
            "key", build_seeds_column(_build_bloom_filter(seed_index)).alias("seeds")
        )
        hits = store(hits.select("key", explode("seeds").alias("seed")).distinct())
        candidate_pairs = store(
            join_lookup(hits, seed_index, "seed", "key")
            .groupBy("key", "item", "needed")
            .agg(size(array_distinct(flatten(collect_list("words")))).alias("reach"))
            .where("reach >= needed")
            .select("key", "item")
        )

        candidate_texts = (
            join_lookup(
                texts, candidate_pairs.select("key").distinct(), "key", "doc_id"
            )
            .select("key", "text")
            .distinct()
        )
        items = items.select(
            "item", "item_id", "n_words", "needed", col("text").alias("item_text")
        )
        tiles = map_blocks(
            partial(_compute_tiles, min_match),
            _TILES_SCHEMA,
            make_valid_utf8("item_text"),
            make_valid_utf8("text"),
        )
        sortable_match = struct(
            (-col("covered") / col("n_words")).alias("negated_coverage"),
            "item_id",
            "tiles",
        )
        return checkpoint_and_free_shuffles(
            join_lookup(
                candidate_texts.join(candidate_pairs, "key"), items, "item", "key"
            )
            .withColumn("tiles", tiles)
            .withColumn(
                "covered",
                aggregate(
                    "tiles.n_words", lit(0).cast("bigint"), lambda acc, x: acc + x
                ),
            )
            .where("covered >= needed")
            .groupBy("key")
            .agg(count("*").alias("n_items"), F.min(sortable_match).alias("best"))
        )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Flag whether each row is ``contaminated`` by a ``benchmark`` with ``item_id`` and ``text`` columns.

    A row is contaminated if tiles of at least ``min_match`` words cover at least ``min_coverage`` of an item's words,
    anywhere in the text and in any order. Words are lowercased alphanumeric tokens. ``n_items`` counts the matching
    items, deduplicated by text. ``item_id`` is the item with the highest coverage, with ties broken by lowest id, and
    ``coverage`` and ``tiles`` describe that match. Each tile has ``start`` and ``end`` code point offsets in the text,
    the index of its first word in the item (``item_word``) and its length (``n_words``). Clean rows have a null
    ``item_id``, coverage 0 and no tiles.

    A text or item that is null or shorter than ``min_match`` words never matches. An empty benchmark leaves all rows
    clean. Duplicate rows and rows with null ids are handled like any other. Empty input produces empty output.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "contaminated": match.isNotNull(),
            "n_items": zeroifnull(match["n_items"]),
            "item_id": match["best"]["item_id"],
            "coverage": zeroifnull(-match["best"]["negated_coverage"]),
            "tiles": coalesce(match["best"]["tiles"], array().cast(_TILES_SCHEMA)),
        }

    return annotate_documents(
        docs,
        text_digest(),
        _find_contaminated_texts(docs, benchmark, min_match, min_coverage),
        build_output_columns,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows that ``mark_contaminated`` would flag, leaving the rest unchanged."""
    flag_col = unique_column_name(docs, "_clean")
    contaminated = _find_contaminated_texts(
        docs, benchmark, min_match, min_coverage
    ).drop("best")
    return (
        annotate_documents(
            docs, text_digest(), contaminated, lambda match: {flag_col: match.isNull()}
        )
        .where(col(flag_col))
        .drop(flag_col)
    )
