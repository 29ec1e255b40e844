"""Test word hashing, key and count packing, salted joins and the workspace."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, when

from sightmill.llm.blocks import iter_blocks
from sightmill.llm.hashing import (
    tokenize_alphanumeric,
    tokenize_whitespace,
    hash_ngrams,
)
from sightmill.llm.joins import salted_join
from sightmill.llm.tallies import pack, pack_keys, unpack, unpack_keys
from sightmill.llm.workspace import checkpoint_and_free_shuffles, workspace
from sightmill.session import settings
from sightmill.sources import folders
from tests.llm.corpus import words_of
from tests.support import NO_COALESCE_SETTINGS

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abAB é😀\x00\n.", max_size=40), min_size=1, max_size=8
)


@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, ngram_size):
    hashes = hash_ngrams(
        tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:]).hashes,
        ngram_size,
    )
    expected = [
        [tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)]
        for words in map(words_of, texts)
    ]
    assert hashes.lengths.tolist() == [len(ngrams) for ngrams in expected]
    pairs = set(
        zip(hashes.values.tolist(), (ngram for ngrams in expected for ngram in ngrams))
    )
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({ngram for _, ngram in pairs})
    )


def test_alphanumeric_tokenizer_ignores_case_and_punctuation_and_tracks_offsets():
    texts = ["😀 “ÉCOLE”—über, x2!", "école ÜBER x2"]
    words = tokenize_alphanumeric(pa.array(texts))
    assert words.hashes.row(0).tolist() == words.hashes.row(1).tolist()
    spans = zip(words.hashes.owners, *words.code_point_spans())
    assert [texts[row][start:end] for row, start, end in spans] == [
        "ÉCOLE",
        "über",
        "x2",
        "école",
        "ÜBER",
        "x2",
    ]


def test_blocks_respect_size_limit_and_preserve_all_rows():
    texts = pa.array(
        ["x" * random.Random(row).choice([0, 10, 5000]) for row in range(200)]
    )
    blocks = list(iter_blocks(texts, 1000))
    assert pa.concat_arrays(blocks) == texts
    assert all(block.nbytes <= 1000 or len(block) == 1 for block in blocks)


@given(
    st.sets(st.integers(0, 2**64 - 1), min_size=1),
    st.lists(st.integers(0, 2**62), min_size=1),
)
def test_pack_unpack_round_trip(keys, counts):
    assert unpack_keys(
        pa.scalar(pack_keys(np.array(sorted(keys), np.uint64)))
    ).tolist() == sorted(keys)
    assert unpack(pa.scalar(pack(np.array(counts)))).tolist() == counts


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    )
    lookup_df = spark.range(-1, 500).select(
        col("id").alias("key"), (2 * col("id")).alias("double")
    )
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, {**NO_COALESCE_SETTINGS, **shuffle_join_settings}):
        joined_df = salted_join(
            skewed_df, lookup_df, "key", skewed_df.groupBy("key").count(), "id", "left"
        )
        actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in actual) == list(range(30_000))
    assert all(row.double == (2 * row.key if row.key < 500 else None) for row in actual)
    assert max(Counter(row.task for row in actual).values()) < 3000


def test_workspace_deletes_tables_on_exit(spark):
    with workspace(spark) as store:
        stored_df = store(spark.range(5))
        assert stored_df.count() == 5
        files = stored_df.inputFiles()
    assert files and not any(folders.exists(spark, path) for path in files)


def test_concurrent_checkpoints_leave_spark_conf_unchanged(spark):
    original_conf = spark.conf.getAll
    with ThreadPoolExecutor(4) as pool:
        counts = pool.map(
            lambda count: checkpoint_and_free_shuffles(
                spark.range(count).repartition(2)
            ).count(),
            range(12),
        )
    assert list(counts) == list(range(12)) and spark.conf.getAll == original_conf
