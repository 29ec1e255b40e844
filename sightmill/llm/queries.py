"""Predefined queries that take ``(spark, data_dir)`` and read the ``documents`` and ``benchmark`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    array_size,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from sightmill.llm import (
    boilerplate,
    decontamination,
    fingerprints,
    language_id,
    language_model,
    licenses,
    near_duplicates,
    passages,
    personal_data,
    pieces,
)
from sightmill.llm.minhash import SimilarityConfig
from sightmill.sources.dataset import read_table

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BASE_KINDS = ("email", "ip", "card", "phone")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def load_piece_model(
    spark: SparkSession, model_dir: str | None = None
) -> pieces.PieceModel:
    """Load the standard SentencePiece model from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return pieces.PieceModel.load(
        spark, f"{model_dir or os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}"
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. A null id gives null, so its document is scored but not trained on."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the piecewise fingerprint of each document."""
    return fingerprints.with_fingerprints(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained with one of five folds ``held_out``."""
    scores_df = language_model.score_documents(
        read_documents(spark, data_dir), learn_from=~_in_fold(1, 5)
    )
    held_out = (~col("is_training")).alias("held_out")
    return scores_df.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


# SQL equivalent of the ``document_scores`` columns up to and including the unigram score.
UNIGRAM_SCORES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row, doc_id,
           xor(list_reduce(
               [ascii(digit)::BIGINT FOR digit IN string_split(doc_id::VARCHAR, '')],
               lambda crc, byte: list_reduce(range(8), lambda c, _: xor(c >> 1, (c & 1) * 3988292384), xor(crc, byte)),
               4294967295), 4294967295) % 5 = 1 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
tokens AS (SELECT row, doc_id, held_out, unnest(regexp_extract_all(text, '[^ \t-\r]+') || [' ']) AS token FROM docs),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
sizes AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS types FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (types + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes
GROUP BY row, doc_id, held_out, train_tokens
"""


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of the documents from the same source."""
    cleaned_df = boilerplate.remove_boilerplate(read_documents(spark, data_dir))
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_removed_lines")


BOILERPLATE_FREE_DOCUMENTS_SQL = r"""
WITH pages AS (SELECT row_number() OVER () AS page, doc_id, source, text FROM documents),
lines AS (
    SELECT page, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place,
           trim(line, ' ' || chr(9) || chr(13)) AS trimmed
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM pages WHERE text <> '')
),
totals AS (SELECT source, count(*) AS site_pages FROM pages GROUP BY source),
judged AS (
    SELECT lines.*, count(DISTINCT page) OVER (PARTITION BY lines.source, trimmed) AS on_pages,
           trimmed <> '' AND on_pages >= 3 AND on_pages / site_pages > 0.02::DOUBLE AS is_boilerplate
    FROM lines JOIN totals ON lines.source IS NOT DISTINCT FROM totals.source
)
SELECT doc_id, pages.source,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), text[:0]) AS text,
       count(line)::INT AS n_lines, (count(line) FILTER (is_boilerplate))::INT AS n_removed_lines
FROM pages LEFT JOIN judged USING (page)
GROUP BY page, doc_id, pages.source, pages.text
"""


def verify_round_trips(docs_df: DataFrame, model: pieces.PieceModel) -> DataFrame:
    """Return each document's ``piece_ids`` under BPE dropout, their count, and whether they decode losslessly."""
    n_pieces = zeroifnull(array_size("piece_ids")).alias("n_pieces")
    return pieces.encode_and_verify(docs_df, model).select(
        "doc_id", "piece_ids", n_pieces, "is_lossless"
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout and verify the round trip."""
    return verify_round_trips(read_documents(spark, data_dir), load_piece_model(spark))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component, using a Jaccard threshold of 0.85 on three-word shingles."""
    flagged_df = near_duplicates.mark_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(3, 0.85)
    )
    return flagged_df.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item and report the matching spans."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    flagged_df = decontamination.mark_contaminated(
        read_documents(spark, data_dir), benchmark_df
    )
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "tiles"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license and the paragraphs that state it."""
    docs_df = read_documents(spark, data_dir)
    scanned_df = licenses.scan_licenses(docs_df, licenses.fit_license_model(docs_df))
    return scanned_df.select("doc_id", "license", "licenses", "notices")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document and report the removed spans."""
    cleaned_df = passages.remove_repeated_passages(read_documents(spark, data_dir))
    return cleaned_df.select(
        "doc_id", "text", "removed_spans", "n_removed_chars", "n_repeated_chars"
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by kind (``BASE_KINDS`` order first), then start."""

    def to_sortable_struct(span: Column) -> Column:
        kind_rank = array_position(
            array_append(lit(list(BASE_KINDS)), span["kind"]), span["kind"]
        )
        label = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(kind_rank, span["kind"], span["start"], label.alias("label"))

    return array_join(sort_array(transform(spans, to_sortable_struct))["label"], ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII ``spans``, with counts and a digest of the spans matched by the base rules."""
    spans = col("personal_data")
    base_spans = F.filter(
        spans, lambda span: span["by_rule"] & span["kind"].isin(*BASE_KINDS)
    )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return personal_data.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
        size(F.filter(spans, lambda span: ~span["by_rule"]))
        .cast("bigint")
        .alias("n_discovered"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using models trained with one of four folds ``held_out``."""
    docs_df = read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, 4))
    predictions_df = language_id.identify_languages(
        docs_df, language_id.fit_language_id_model(docs_df.where(~col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )
