"""Compute average revenue per region from CSV sales files and write it to a single Parquet file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from sightmill.schemas import REVENUE_SCHEMA
from sightmill.sources import folders
from sightmill.sources.csv_files import parse_by_header, read_lines
from sightmill.sources.versions import VersionedFolder


def parse_sales(lines: DataFrame) -> DataFrame:
    """Parse sales from CSV lines using each file's header, since column order may differ between files."""
    return parse_by_header(lines, REVENUE_SCHEMA, keep=(), lenient=True).rows


def avg_revenue_by_region(sales: DataFrame) -> DataFrame:
    """Average the positive revenue values by region. Regions are matched exactly, and null forms its own group."""
    return (
        sales.where(col("revenue") > 0)
        .groupBy("region")
        .agg(avg("revenue").alias("avg_revenue"))
    )


def _validate_overwrite_target(spark: SparkSession, path: str) -> None:
    result_files = folders.glob_paths(spark, path, "{_*,.*.crc,part-*.parquet}")
    if (
        folders.is_file(spark, path)
        or folders.glob_paths(spark, path, "*") != result_files
    ):
        raise FileExistsError(f"{path} holds something other than an earlier result")


def publish_revenue(
    sales: DataFrame, output_path: str, file_count: int = 1
) -> DataFrame:
    """Overwrite the output with the average revenue per region and return the stored result.

    Only the aggregated rows, one per region, are repartitioned into ``file_count`` files. A path containing
    anything other than a previous result, such as the input data, is rejected. The previous result stays in place
    if the job fails, and is otherwise retained as an older version by ``VersionedFolder``.
    """
    spark = sales.sparkSession
    avg_revenue = avg_revenue_by_region(sales)
    _validate_overwrite_target(spark, output_path)
    versioned_folder = VersionedFolder(spark, output_path)
    draft_path = versioned_folder.new_draft()
    avg_revenue.repartition(file_count).write.parquet(draft_path)
    versioned_folder.commit(draft_path)
    return spark.read.schema(avg_revenue.schema).parquet(
        folders.escape_glob(output_path)
    )


def run_revenue_job(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Read a CSV file with a header, or a folder of them, and publish the average revenue per region."""
    return publish_revenue(parse_sales(read_lines(spark, input_path)), output_path)
