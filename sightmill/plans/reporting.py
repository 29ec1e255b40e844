"""Load the warehouse table from staging or raw media and build the five reports on it."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sightmill.imaging.decoders import PNG, Decoder
from sightmill.models import Detector
from sightmill.operators.reports import build_report_suite, build_stacked_reports
from sightmill.plans.detection import stage_media
from sightmill.plans.warehouse_load import (
    AppendReport,
    RefreshReport,
    append_and_count,
    load_staging_folder,
    refresh_warehouse,
)
from sightmill.sources import folders
from sightmill.sources.tables import ExternalTable, warehouse_table


class Reports(NamedTuple):
    """The result of a load. If a refresh loads nothing, existing rows are preserved and the reports are empty."""

    load: RefreshReport | AppendReport
    table: ExternalTable

    def loaded_rows(self) -> DataFrame:
        is_current = isinstance(self.load, AppendReport) or self.load.loaded_rows > 0
        return self.table.read().where(lit(is_current))

    def by_name(self) -> dict[str, DataFrame]:
        return build_report_suite(self.loaded_rows())

    def stacked(self) -> DataFrame:
        return build_stacked_reports(self.loaded_rows())


def staging_to_reports(staged: DataFrame, table: ExternalTable) -> Reports:
    """Clean staged detections, refresh the warehouse with them and report on the stored table."""
    return Reports(refresh_warehouse(staged, table), table)


def append_to_reports(staged: DataFrame, table: ExternalTable) -> Reports:
    """Clean staged detections, append new frames to the warehouse and report on the full table."""
    return Reports(append_and_count(staged, table), table)


def media_to_reports(
    files: DataFrame,
    classes: DataFrame,
    staging_folder: str,
    table_location: str,
    load_model: Callable[[], Detector],
    decoder: Decoder = PNG,
    source_type: str = "video",
    run_time: datetime | None = None,
) -> Reports:
    """Run detection, then the warehouse load. The two steps share only the CSV staging folder."""
    spark = files.sparkSession
    folders.make_folder(spark, staging_folder)
    stage_media(
        files, source_type, classes, staging_folder, load_model, decoder, run_time
    )
    load_report = load_staging_folder(spark, staging_folder, table_location)
    return Reports(load_report, warehouse_table(spark, table_location))
