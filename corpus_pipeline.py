"""Corpus pipeline: language filtering, boilerplate removal, near-deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
return the columns of ``documents``.

Every stage drops extra columns regardless of name, never truncates text, and returns empty output for empty input.
Rows are not dropped for a null id, language or source, and identical rows are either all kept or all dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from sightmill.llm.boilerplate import remove_boilerplate
from sightmill.llm.decontamination import drop_contaminated
from sightmill.llm.language_id import fit_language_id_model, filter_by_language
from sightmill.llm.near_duplicates import drop_near_duplicates
from sightmill.llm.queries import load_piece_model, read_documents, verify_round_trips
from sightmill.sources.dataset import read_table
from sightmill.sources.folders import escape_glob, create_temp_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents classified with high confidence as one of the corpus's labelled languages.

    Documents whose text is null or has no letters are dropped. Unlabelled documents are classified like any other.
    If no row has a label, there are no known languages and the result is empty.
    """
    return filter_by_language(
        docs.select(*DOCUMENT_COLUMNS), fit_language_id_model(docs)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines, drop documents left blank by the removal and recompute ``n_chars``."""
    return (
        remove_boilerplate(docs.select(*DOCUMENT_COLUMNS))
        .where(col("text").rlike(r"\S") | (col("n_removed_lines") == 0))
        .withColumn("n_chars", length("text").cast("bigint"))
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (similarity threshold 0.8 on five-word shingles).

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a ``benchmark`` item. Documents with null text are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, data_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``piece_ids``, ``n_pieces`` and ``is_lossless`` for each ``doc_id``. Null text yields null piece ids."""
    return verify_round_trips(docs, load_piece_model(spark))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's ``documents`` table, materializing each stage's output as Parquet.

    The files remain in the cluster's shared folder until the application ends. Empty input yields empty output.
    """
    docs = read_documents(spark, sf_dir)
    temp_dir = create_temp_folder(spark)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{temp_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(
            escape_glob(f"{temp_dir}/{name}")
        )
    return docs
