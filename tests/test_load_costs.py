"""Test that the rows scanned to load a fixed batch stay bounded as the history grows tenfold."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sightmill.operators.relational import prune_to_ranges
from sightmill.plans.event_load import read_ledger, write_ledger
from sightmill.plans.warehouse_load import read_pruned_table
from sightmill.schemas import BOX_KEY, EVENTS_SCHEMA, FRAME_KEY, WAREHOUSE_SCHEMA
from sightmill.session import settings
from sightmill.sources.tables import warehouse_table
from tests.odd_rows import make_event, stored
from tests.support import NO_COALESCE_SETTINGS, table


def count_scanned_rows(df):
    """Return the Parquet scan's output row count, before Spark applies its own filters."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def make_history_df(spark, schema, num_rows, **column_exprs):
    null_columns = {name: lit(None).cast(dtype) for name, dtype in schema.items()}
    return spark.range(num_rows).withColumns(
        {**null_columns, **{name: F.expr(expr) for name, expr in column_exprs.items()}}
    )


@pytest.mark.parametrize("sources", [4, 40])
def test_warehouse_load_prunes_files_by_source(spark, tmp_path, sources):
    objects_table = warehouse_table(spark, str(tmp_path / "objects")).create()
    source_expr = f"'Clip ' || (100 + id % {sources})"
    with settings(
        spark, {**NO_COALESCE_SETTINGS, "spark.sql.shuffle.partitions": str(sources)}
    ):
        objects_table.replace(
            make_history_df(
                spark,
                WAREHOUSE_SCHEMA,
                500 * sources,
                source_id=source_expr,
                detection_id=f"lower({source_expr}) || id",
            )
        )
    batch_df = table(
        spark, WAREHOUSE_SCHEMA, [stored(1, "Clip 102", detection_id="clip 1022")]
    )
    for key in (BOX_KEY, FRAME_KEY):
        assert (
            0
            < count_scanned_rows(read_pruned_table(objects_table, batch_df, key))
            < 1600
        )


@pytest.mark.parametrize("days", [3, 30])
def test_ledger_read_is_pruned_to_batch_dates(spark, tmp_path, days):
    timestamp_expr = (
        f"if(id < 10, 'junk', string(date_add('2025-04-01', int(id % {days}))))"
    )
    write_ledger(
        make_history_df(
            spark, EVENTS_SCHEMA, 10 + 100 * days, fechahora=timestamp_expr
        ),
        str(tmp_path / "ledger"),
    )
    batch_df = table(
        spark, EVENTS_SCHEMA, [make_event("4/2/2025 4:19"), make_event(None)]
    )
    assert (
        count_scanned_rows(read_ledger(spark, str(tmp_path / "ledger"), like=batch_df))
        == 110
    )


def test_pruning_with_merged_ranges_retains_all_batch_values(spark):
    ids_df = spark.range(3000).selectExpr(
        "id % 300 AS source", "nullif(concat(id % 300, '_', id), '7_7') AS name"
    )
    batch_df = ids_df.where("source % 7 = 0")
    pruned_df = prune_to_ranges(ids_df, batch_df, "name", "source")
    assert batch_df.exceptAll(pruned_df).isEmpty() and pruned_df.count() < 2000
