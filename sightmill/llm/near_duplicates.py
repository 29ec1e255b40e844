"""Near-duplicate document detection using b-bit MinHash (Li and König, 2010).

LSH banding generates candidate pairs. The lowest bits of each MinHash value are packed into a signature (64 bytes by
default), and similarity is estimated by comparing signatures bitwise. Texts are fetched only for candidates that
pass this prefilter, and every match is verified against the full shingle sets.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, when

from sightmill.llm.blocks import (
    Ragged,
    map_blocks,
    lengths_to_offsets,
    make_struct_array,
)
from sightmill.llm.clustering import (
    TEXTS_PER_BLOCK,
    MEMBERS_SCHEMA,
    distinct_texts,
    cluster_texts,
    with_member_column,
)
from sightmill.llm.joins import annotate_documents, unique_column_name, text_digest
from sightmill.llm.minhash import SimilarityConfig
from sightmill.llm.workspace import checkpoint_and_free_shuffles, workspace
from sightmill.operators.components import find_component_roots

MINHASH_BITS = 4


def pack_low_bits(minhashes: np.ndarray, bits: int) -> np.ndarray:
    """Pack signatures into shape (texts, ``bits``, 64-bit words). Bit plane p holds bit p of every MinHash value."""
    minhashes = np.pad(minhashes, ((0, 0), (0, -minhashes.shape[1] % 64)))
    bit_planes = (
        minhashes[:, None, :] >> np.arange(bits, dtype=np.uint32)[:, None] & 1
    ).astype(bool)
    return np.ascontiguousarray(np.packbits(bit_planes, axis=2)).view(np.uint64)


def _correct_for_collisions(
    n_matches: np.ndarray | int, permutations: int, bits: int
) -> np.ndarray | float:
    """Return the match rate, corrected for distinct MinHash values whose low bits collide by chance."""
    collision_prob = 2.0**-bits
    return (n_matches / permutations - collision_prob) / (1 - collision_prob)


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, permutations: int
) -> np.ndarray:
    """Estimate Jaccard similarity from packed signatures, broadcasting over their leading axes."""
    bits, n_words = left.shape[-2:]
    n_matches = np.int32(permutations)
    for word in range(n_words):
        mismatch_mask = left[..., 0, word] ^ right[..., 0, word]
        for plane in range(1, bits):
            mismatch_mask |= left[..., plane, word] ^ right[..., plane, word]
        n_matches = n_matches - np.bitwise_count(mismatch_mask)
    return _correct_for_collisions(n_matches, permutations, bits)


def min_similarity_estimate(similarity: SimilarityConfig, bits: int) -> float:
    """Return the prefilter cutoff. A pair at the threshold scores below it with probability at most ``max_miss``."""
    n = similarity.permutations
    match_prob = similarity.threshold + (1 - similarity.threshold) * 2.0**-bits
    binomial_cdf = accumulate(
        math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
        for k in range(n + 1)
    )
    return _correct_for_collisions(
        next(k for k, prob in enumerate(binomial_cdf) if prob > similarity.max_miss),
        n,
        bits,
    )


def _compute_sketches(
    similarity: SimilarityConfig, bits: int, texts: pa.Array
) -> pa.StructArray:
    shingles = similarity.shingle_sets(texts)
    minhashes = similarity.minima(shingles)
    signatures = pack_low_bits(minhashes, bits)
    packed = Ragged(
        signatures.ravel().view(np.int64),
        np.arange(len(texts) + 1) * signatures[0].size,
    )
    return make_struct_array(
        n_shingles=shingles.lengths,
        buckets=similarity.buckets(shingles, minhashes),
        signature=packed.to_lists(),
    )


def _split_by_estimate(
    permutations: int, bits: int, least: float, groups: pa.ListArray
) -> pa.Array:
    """Split each group into connected components of pairs with an estimate >= ``least``, dropping singletons."""
    members = groups.flatten()
    signatures = (
        members.field("signature")
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(members), bits, -1)
    )
    ids = np.rec.fromarrays(
        [members.field("text_id"), members.field("label")], names="text_id,label"
    )
    components = []
    for start, end in pairwise(lengths_to_offsets(groups.value_lengths()).tolist()):
        group_signatures = signatures[start:end]
        labels = ids["label"][start:end]
        is_candidate = (
            estimate_similarity(
                group_signatures[:, None], group_signatures, permutations
            )
            >= least
        ) & (labels[:, None] < labels)
        roots = find_component_roots(end - start, np.array(is_candidate.nonzero()))
        components.append(
            [
                ids[start:end][roots == root].tolist()
                for root in np.flatnonzero(np.bincount(roots) > 1)
            ]
        )
    return pa.array(
        components,
        pa.list_(pa.list_(pa.struct({"text_id": pa.int64(), "label": pa.int64()}))),
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, bits: int, block_texts: int
) -> DataFrame:
    """Return each distinct text's ``key`` and ``n_shingles``, with its cluster's ``first_doc`` and ``last_doc``."""
    if not 1 <= bits <= 32:
        raise ValueError("A minimum has from 1 to 32 bits to keep")
    sketch_schema = "n_shingles bigint, buckets array<bigint>, signature array<bigint>"
    sketch_col = map_blocks(
        partial(_compute_sketches, similarity, bits), sketch_schema, "text"
    )
    split_groups = partial(
        _split_by_estimate,
        similarity.permutations,
        bits,
        min_similarity_estimate(similarity, bits),
    )

    with workspace(docs.sparkSession) as store:
        texts = store(distinct_texts(docs))
        sketches = store(
            texts.select("text_id", sketch_col.alias("sketch")).select(
                "text_id", "sketch.*"
            )
        )

        def prefilter_candidates(groups: DataFrame) -> DataFrame:
            components = with_member_column(groups, sketches, "signature").select(
                map_blocks(split_groups, f"array<{MEMBERS_SCHEMA}>", "members")
            )
            return (
                components.toDF("parts")
                .select(explode("parts").alias("members"))
                .distinct()
            )

        clusters = cluster_texts(
            texts, sketches, similarity, store, prefilter_candidates, block_texts
        )
        return checkpoint_and_free_shuffles(
            clusters.join(sketches, "text_id").select(
                "key", "n_shingles", "first_doc", "last_doc"
            )
        )


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bits: int = MINHASH_BITS,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Flag near-duplicates by adding ``n_shingles``, ``component_id`` and ``kept`` to every row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``kept`` is true where it equals
    the row's ``doc_id``. The similarity threshold is inclusive. A text that is null or has no words has no shingles
    and forms its own component. Rows that share an id are each evaluated on their own text, so duplicate rows get
    identical results. A null id is used as ``component_id`` only if the component has no other id. Texts are never
    truncated, and empty input yields empty output.
    """

    def build_dedup_columns(cluster: Column) -> dict[str, Column]:
        component_id = when(cluster["n_shingles"] > 0, cluster["first_doc"]).otherwise(
            col("doc_id")
        )
        is_canonical = component_id.eqNullSafe(col("doc_id"))
        return {
            "n_shingles": cluster["n_shingles"],
            "component_id": component_id,
            "kept": is_canonical,
        }

    return annotate_documents(
        docs,
        text_digest(),
        _cluster_documents(docs, similarity, bits, block_texts),
        build_dedup_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bits: int = MINHASH_BITS,
) -> DataFrame:
    """Return the rows with the smallest id in each component, unchanged. See ``mark_near_duplicates``."""
    flag_name = unique_column_name(docs, "_kept")
    duplicates = _cluster_documents(docs, similarity, bits, TEXTS_PER_BLOCK).where(
        "n_shingles > 0 AND first_doc < last_doc"
    )

    def build_keep_flag(cluster: Column) -> dict[str, Column]:
        return {
            flag_name: cluster.isNull() | cluster["first_doc"].eqNullSafe(col("doc_id"))
        }

    return (
        annotate_documents(
            docs, text_digest(), duplicates.select("key", "first_doc"), build_keep_flag
        )
        .where(col(flag_name))
        .drop(flag_name)
    )
