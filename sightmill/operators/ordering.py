"""Running totals and ranks over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, spark_partition_id

from sightmill.functions.text import named
from sightmill.operators.relational import checkpoint_rows, null_safe_join


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight_col: str,
) -> DataFrame:
    """Add a 1-based row number (``place``) and the ``running`` and ``total`` sums of ``weight_col`` per group.

    A plain window would process an entire group in one task. Instead, rows are range-partitioned into roughly equal
    partitions that are summed independently, and only one summary row per group and partition goes through a
    group-wide window. ``order_by`` must uniquely order the rows within each group.
    """
    group_cols = [named(name) for name in group_by]
    partitioned_df = checkpoint_rows(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    local_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_by)
    local_totals_df = partitioned_df.withColumns(
        {
            "place": row_number().over(local_window).cast("bigint"),
            "running": F.sum(weight_col).over(
                local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": F.sum(weight_col).over(_with_unbounded_frame(local_window)),
        }
    )
    if partitioned_df.rdd.getNumPartitions() <= 1:
        return local_totals_df.drop("_slice")

    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_slice")
        .agg(count("*").alias("_rows"), F.sum(weight_col).alias("_weight"))
        .select(
            *group_cols,
            "_slice",
            (F.sum("_rows").over(group_window) - col("_rows")).alias("_rows_before"),
            (F.sum("_weight").over(group_window) - col("_weight")).alias(
                "_weight_before"
            ),
            F.sum("_weight")
            .over(_with_unbounded_frame(group_window))
            .alias("_group_weight"),
        )
    )
    return null_safe_join(local_totals_df, offsets_df, [*group_by, "_slice"]).select(
        *map(named, df.columns),
        (col("_rows_before") + col("place")).alias("place"),
        (col("_weight_before") + col("running")).alias("running"),
        col("_group_weight").alias("total"),
    )


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
