"""Cluster near-duplicate texts from MinHash buckets without materializing each bucket's candidate pairs.

Exact duplicates are removed first. Each bucket's texts are then grouped into one task, which compares their full
shingle sets and emits only the edges of a spanning forest. An oversized bucket is split into blocks, differently in
each band, which is enough to connect a large cluster of near-duplicates at linear cost. Texts still outside the
bucket's largest cluster are then compared with every block of the bucket, so no connection is missed and no task
holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sightmill.llm.blocks import Ragged, map_blocks, lengths_to_offsets
from sightmill.llm.joins import bloom_prefilter, salted_join, text_digest
from sightmill.llm.minhash import SimilarityConfig
from sightmill.llm.workspace import Store
from sightmill.operators.components import connected_components

# Target number of texts per block. Texts are weighted by shingle count, so a block holds fewer long texts.
TEXTS_PER_BLOCK = 500
SHINGLES_PER_TEXT = 1000

# A candidate group is an array of ``members``. Members with the same ``label`` are already in the same cluster.
MEMBERS_SCHEMA = "array<struct<text_id bigint, label bigint>>"

CandidateFilter = Callable[[DataFrame], DataFrame]


def distinct_texts(
    df: DataFrame, first_doc: str = "doc_id", last_doc: str = "doc_id"
) -> DataFrame:
    """Deduplicate by ``text``, adding its digest as ``key``, its minimum and maximum document id, and a ``text_id``.

    Null document ids sort last. ``text_id`` is nondeterministic, so the result must be materialized.
    """
    nulls_last = coalesce(last_doc, lit(2**63 - 1))
    return (
        df.groupBy(coalesce("text", lit("")).alias("text"))
        .agg(F.min(first_doc).alias("first_doc"), F.max(nulls_last).alias("last_doc"))
        .select(
            "*",
            text_digest().alias("key"),
            monotonically_increasing_id().alias("text_id"),
        )
    )


def with_member_column(groups: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Add ``column`` from ``table`` to each group member, joining on ``text_id``."""
    return (
        groups.select(xxhash64("members").alias("group"), inline("members"))
        .join(table.select("text_id", column), "text_id")
        .groupBy("group")
        .agg(collect_list(struct("text_id", "label", column)).alias("members"))
    )


def _build_candidate_groups(members: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the groups with more than one label, deduplicated so a group found in many bands is compared once."""
    return (
        members.groupBy(*keys)
        .agg(sort_array(collect_list(struct("text_id", "label"))).alias("members"))
        .where(array_min("members.label") < array_max("members.label"))
        .select("members")
        .distinct()
    )


def _find_spanning_edges(
    shingle_sets: Ragged, labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield edges between labels whose texts meet the exact Jaccard similarity threshold.

    Each edge merges two clusters, so there are fewer edges than texts.
    """
    codes, uniques = pd.factorize(shingle_sets.values)
    sizes = shingle_sets.lengths
    offsets = shingle_sets.offsets
    in_current = np.zeros(len(uniques), np.int32)
    for i in range(1, len(labels)):
        label = labels[i - 1]
        current = codes[offsets[i - 1] : offsets[i]]
        if (in_other_cluster := labels[i:] != label).any():
            in_current[current] = 1
            overlap = np.add.reduceat(
                in_current[codes[offsets[i] :]], offsets[i:-1] - offsets[i]
            )
            in_current[current] = 0
            is_similar = (
                overlap * threshold.denominator
                >= (len(current) + sizes[i:] - overlap) * threshold.numerator
            )
            for other_label in set(labels[i:][in_other_cluster & is_similar].tolist()):
                labels[labels == other_label] = label
                yield min(label, other_label), max(label, other_label)


def _verify_candidates(similarity: SimilarityConfig, groups: pa.ListArray) -> pa.Array:
    members = groups.flatten()
    threshold = similarity.exact_threshold
    (values, offsets), labels = similarity.shingle_sets(
        members.field("text")
    ), np.array(members.field("label"))
    edges = []
    for start, end in pairwise(lengths_to_offsets(groups.value_lengths()).tolist()):
        shingle_sets = Ragged(
            values[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        edges.append(
            list(_find_spanning_edges(shingle_sets, labels[start:end], threshold))
        )
    return pa.array(edges, pa.list_(pa.struct({"low": pa.int64(), "high": pa.int64()})))


def _block_id(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("bucket", "text_id"), n_blocks)


def _open_groups(
    crowded: DataFrame, roots: DataFrame, block_texts: int, store: Store
) -> DataFrame:
    """Build candidate groups pairing each block outside a bucket's largest cluster with the bucket's other blocks."""
    labelled = store(
        crowded.join(roots, col("text_id") == col("node"), "left").select(
            "bucket", "text_id", "weight", coalesce("root", "text_id").alias("label")
        )
    )
    buckets = store(
        labelled.groupBy("bucket", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "label")).alias("largest"),
            F.sum("weight").alias("total"),
        )
        .where("largest.weight < total")
    )
    n_unresolved_blocks = ceil((col("total") - col("largest.weight")) / block_texts)
    n_resolved_blocks = ceil(col("largest.weight") / block_texts)
    is_unresolved = col("label") != col("largest.label")
    block_id = when(is_unresolved, _block_id(n_unresolved_blocks)).otherwise(
        n_unresolved_blocks + _block_id(n_resolved_blocks)
    )
    paired_block_ids = sequence(
        lit(0),
        n_unresolved_blocks + when(is_unresolved, n_resolved_blocks).otherwise(0) - 1,
    )
    block_pair_members = (
        salted_join(
            labelled, buckets, "bucket", buckets.select("bucket", "total"), "text_id"
        )
        .select(
            "bucket",
            "text_id",
            "label",
            block_id.alias("own"),
            explode(paired_block_ids).alias("partner"),
        )
        .where("own <> partner")
    )
    return _build_candidate_groups(
        block_pair_members,
        "bucket",
        least("own", "partner"),
        greatest("own", "partner"),
    )


def cluster_texts(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
    candidate_filter: CandidateFilter | None = None,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return each text's ``key`` and ``text_id`` with the ``first_doc`` and ``last_doc`` of its cluster.

    ``texts`` is the materialized output of ``distinct_texts``. ``sketches`` must also be materialized, and holds each
    ``text_id`` with its ``n_shingles`` and ``buckets``. An optional ``candidate_filter`` can split candidate groups
    into smaller ones before their texts are joined in.
    """

    def find_edges(groups: DataFrame) -> DataFrame:
        edges = map_blocks(
            partial(_verify_candidates, similarity),
            "array<struct<low bigint, high bigint>>",
            "members",
        )
        groups = store(candidate_filter(groups) if candidate_filter else groups)
        candidate_texts = bloom_prefilter(
            texts, groups.select(inline("members")), "text_id"
        )
        return store(
            with_member_column(groups, candidate_texts, "text")
            .select(edges.alias("links"))
            .select(inline("links"))
        )

    weight = least(ceil(col("n_shingles") / SHINGLES_PER_TEXT), lit(block_texts)).cast(
        "int"
    )
    members = sketches.select(
        "text_id", weight.alias("weight"), explode("buckets").alias("bucket")
    )
    shared_buckets = store(
        members.groupBy("bucket")
        .agg(
            count("*").alias("size"),
            ceil(F.sum("weight") / block_texts).alias("blocks"),
        )
        .where("size > 1")
    )
    candidates = store(
        salted_join(
            members, shared_buckets, "bucket", shared_buckets.drop("blocks"), "text_id"
        )
    )

    edges = find_edges(
        _build_candidate_groups(
            candidates.withColumn("label", col("text_id")),
            "bucket",
            _block_id("blocks"),
        )
    )
    oversized = candidates.where("blocks > 1")
    if not oversized.isEmpty():
        edges = edges.union(
            find_edges(
                _open_groups(oversized, connected_components(edges), block_texts, store)
            )
        )

    roots = connected_components(edges).withColumnRenamed("node", "text_id")
    clustered = store(texts.drop("text").join(roots, "text_id"))
    clusters = store(
        clustered.groupBy("root").agg(
            count("*").alias("size"),
            F.min("first_doc").alias("first_doc"),
            F.max("last_doc").alias("last_doc"),
        )
    )
    clustered = clustered.drop("first_doc", "last_doc")
    merged = salted_join(
        clustered, clusters, "root", clusters.select("root", "size"), "text_id"
    )
    return (
        texts.drop("text")
        .join(clustered, "text_id", "left_anti")
        .unionByName(merged.drop("root", "size"))
    )
