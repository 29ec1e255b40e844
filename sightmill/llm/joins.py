"""Skew-resistant joins for data where one host, text or bucket accounts for a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from sightmill.operators.relational import checkpoint_rows

BROADCAST_ROWS = 50_000
BROADCAST_THRESHOLD_BYTES = 8 * 2**20
BLOOM_FILTER_WORDS = 2**18

# Each salt bucket targets at most 1/N of the average row count per task.
_SALT_BUCKETS_PER_TASK = 2


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame,
    value: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace columns derived from an expensive expression, evaluating that expression only once."""
    temp_col = unique_column_name(df, "_value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive_columns(col(temp_col))))
        .drop(temp_col)
    )


def text_digest(text: Column | str = "text") -> Column:
    """Return a 128-bit content hash of the text for use as a key. Null is treated as the empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256).substr(1, 32))


def _is_broadcastable(df: DataFrame) -> bool:
    if df.count() > BROADCAST_ROWS:
        return False
    return (
        df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= BROADCAST_THRESHOLD_BYTES


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``, plus some false positives, without shuffling ``df``.

    The keys are hashed into a Bloom filter of ``BLOOM_FILTER_WORDS`` words, which bounds the broadcast size. Tens of
    millions of keys saturate the filter, at which point every row passes.
    """

    def bit_mask(seed: int) -> Column:
        return expr(f"shiftleft(1L, int(xxhash64({seed}, {key}) & 63))")

    word_index = pmod(xxhash64(key), lit(BLOOM_FILTER_WORDS))
    mask = bit_mask(1).bitwiseOR(bit_mask(2))
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    counts: DataFrame,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting hot keys with the hash of ``spread_by`` to distribute their rows across tasks.

    ``counts`` has two columns: the join key and its row count in ``df``. Rare keys may be omitted. Only keys with more
    than half the average rows per task are salted, so there are at most two per task and they can be broadcast.
    """
    counts = counts.toDF(key, "rows")
    total_rows, max_key_rows = counts.agg(F.sum("rows"), F.max("rows")).first()
    bucket_size = max(
        1,
        (total_rows or 0)
        / (
            _SALT_BUCKETS_PER_TASK
            * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ),
    )
    if (max_key_rows or 0) <= bucket_size:
        return df.join(lookup_df, key, how)

    salt_col = unique_column_name(df, "_salt")
    hot_keys_df = broadcast(
        counts.where(col("rows") > bucket_size).select(
            key, ceil(col("rows") / bucket_size).alias(salt_col)
        )
    )
    num_salts = coalesce(salt_col, lit(1))
    df = df.join(hot_keys_df, key, "left").withColumn(
        salt_col, pmod(xxhash64(spread_by), num_salts)
    )
    lookup_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return df.join(lookup_df, [key, salt_col], how).drop(salt_col)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join to a materialised lookup table, using a broadcast join if it is small and ``salted_join`` otherwise."""
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(
        df, lookup_df, key, checkpoint_rows(df.groupBy(key).count()), spread_by, how
    )


def annotate_documents(
    docs: DataFrame,
    key: Column,
    findings: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    spread_by: Column | str = "doc_id",
) -> DataFrame:
    """Left-join documents to ``findings`` and add the columns returned by ``derive_columns``.

    ``derive_columns`` receives the matching row as a struct, or null if there is no match. ``findings`` must be
    materialised and unique on its ``key`` column.
    """
    key_col = unique_column_name(docs, "_key")
    finding_col = unique_column_name(docs, "_found")
    lookup_df = findings.select(
        col("key").alias(key_col),
        struct(*findings.drop("key").columns).alias(finding_col),
    )
    joined_df = join_lookup(
        docs.withColumn(key_col, key), lookup_df, key_col, spread_by, "left"
    )
    return joined_df.withColumns(dict(derive_columns(col(finding_col)))).drop(
        key_col, finding_col
    )
