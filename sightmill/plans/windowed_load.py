"""Load new frames in one batch per 10-second window of media time, using a journal for safe restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    lit,
)

from sightmill.operators.cleaning import clean_detections
from sightmill.operators.ordering import with_running_totals
from sightmill.operators.relational import (
    anti_join_stored,
    checkpoint_rows,
    checkpoint_and_count,
)
from sightmill.plans.warehouse_load import append_new_keys, read_pruned_table
from sightmill.schemas import BOX_KEY, FRAME_KEY, WAREHOUSE_SCHEMA, Schema, to_ddl
from sightmill.sources import folders
from sightmill.sources.delivery import FileCommitter
from sightmill.sources.tables import ExternalTable

WINDOW = "time_window_10s"

# Large enough to amortize the overhead of starting a job and recording its commit.
COMMIT_ROWS_PER_CORE = 250_000

BATCH_SCHEMA: Schema = {
    WINDOW: "int",
    "batch_no": "int",
    "rows_loaded": "bigint",
    "frames_loaded": "bigint",
    "table_rows": "bigint",
}


def plan_batches(new_rows: DataFrame, existing_count: int) -> DataFrame:
    """Plan one batch per window, numbered in time order, with the table's row count after each batch."""
    window_counts = new_rows.groupBy(WINDOW).agg(
        count("*").alias("rows_loaded"),
        count_distinct("detection_id").alias("frames_loaded"),
    )
    return (
        with_running_totals(window_counts, [], [asc_nulls_last(WINDOW)], "rows_loaded")
        .withColumns(
            {
                "batch_no": col("place").cast("int"),
                "table_rows": col("running") + existing_count,
            }
        )
        .select(*BATCH_SCHEMA)
    )


def load_by_time_window(
    staged: DataFrame,
    table: ExternalTable,
    journal_folder: str,
    rows_per_commit: int | None = None,
) -> DataFrame:
    """Append the cleaned rows of new frames and return the log of loaded batches.

    The new rows are computed once and persisted in ``journal_folder``, because querying the table again after an
    interruption would treat a partially loaded frame as complete. Reusing a journal resumes its load, so use a
    new journal for each new load.

    Batches become visible to readers in time order and are journaled in commits of about ``rows_per_commit`` rows,
    which by default scales with cluster size. A restart repeats at most one commit's work.
    """
    spark = table.create().spark
    loaded_folder = f"{journal_folder}/loaded"
    is_resuming = folders.exists(spark, loaded_folder)

    def find_new_rows() -> DataFrame:
        clean_rows, clean_count = checkpoint_and_count(clean_detections(staged))
        return anti_join_stored(
            clean_rows,
            read_pruned_table(table, clean_rows, FRAME_KEY),
            FRAME_KEY,
            clean_count,
        ).sortWithinPartitions(WINDOW)

    new_rows = _read_or_compute_journal_entry(
        spark, journal_folder, "rows", WAREHOUSE_SCHEMA, find_new_rows
    )
    batches = _read_or_compute_journal_entry(
        spark,
        journal_folder,
        "batches",
        BATCH_SCHEMA,
        lambda: plan_batches(new_rows, table.read().count()),
    )
    folders.make_folder(spark, loaded_folder)

    def read_loaded_batches() -> DataFrame:
        return spark.read.schema(to_ddl(BATCH_SCHEMA)).parquet(loaded_folder)

    if is_resuming:
        batches = checkpoint_rows(
            batches.join(read_loaded_batches(), "batch_no", "left_anti").select(
                *BATCH_SCHEMA
            )
        )
    commit_size = (
        rows_per_commit or COMMIT_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    commit_ranges = batches.groupBy(expr(f"(table_rows - 1) div {commit_size}")).agg(
        F.min("batch_no"), F.max("batch_no")
    )
    for _, first_batch_no, last_batch_no in sorted(commit_ranges.collect()):
        commit_batches = batches.where(
            col("batch_no").between(first_batch_no, last_batch_no)
        )
        commit_rows = _filter_to_batches(commit_batches, new_rows)
        if is_resuming:
            append_new_keys(commit_rows, table, (*FRAME_KEY, *BOX_KEY))
        else:
            table.append(commit_rows)
        commit_batches.write.mode("append").parquet(loaded_folder)
    return read_loaded_batches()


def _filter_to_batches(batches: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Select the rows of consecutive batches with a window range filter that can be pushed down to the journal scan."""
    window = col(WINDOW)
    min_window, max_window, has_null_window = batches.agg(
        F.min(window), F.max(window), bool_or(window.isNull())
    ).first()
    return new_rows.where(
        window.between(min_window, max_window)
        | (window.isNull() & lit(has_null_window))
    )


def _read_or_compute_journal_entry(
    spark: SparkSession,
    journal_folder: str,
    name: str,
    schema: Schema,
    compute: Callable[[], DataFrame],
) -> DataFrame:
    """Read the named journal entry, computing and writing it first unless an earlier attempt completed it."""
    entry = FileCommitter(spark, journal_folder, name)
    entry.prepare(lambda path: compute().write.parquet(path))
    return spark.read.schema(to_ddl(schema)).parquet(entry.prepared_at())
