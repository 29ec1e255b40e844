"""The jobs as commands, for a shell, ``spark-submit`` or a scheduler."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sightmill.imaging.decoders import PNG
from sightmill.models import Detector
from sightmill.models.onnx import OnnxDetector
from sightmill.operators.reports import REPORTS, build_report_suite
from sightmill.plans import (
    detection,
    event_load,
    reporting,
    revenue,
    warehouse_load,
    windowed_load,
    zone_monitor,
)
from sightmill.plans.repair import repair_warehouse
from sightmill.profiling.columns import numeric_columns, text_columns
from sightmill.profiling.frequencies import describe_categorical
from sightmill.profiling.overview import duplicate_rows, profile_table
from sightmill.profiling.quantiles import describe_numeric
from sightmill.schemas import EVENTS_SCHEMA
from sightmill.session import build_session
from sightmill.sources.classes import build_class_table
from sightmill.sources.csv_files import read_with_inferred_schema, read_lines
from sightmill.sources.events import get_log_read_options
from sightmill.sources.staging import read_staging
from sightmill.sources.tables import event_table, warehouse_table
from sightmill.streaming.infractions import start_infraction_load
from sightmill.streaming.media import MediaIngest, watch_media_folders
from sightmill.streaming.runtime import read_file_stream
from sightmill.streaming.warehouse import start_staging_folder_load

MAX_DISPLAY_ROWS = 100


def _model_loader(text: str) -> Callable[[], Detector]:
    return OnnxDetector(text) if text.endswith(".onnx") else resolve_name(text)


_OPTIONS = {
    "input": {"help": "the folder to read"},
    "images": {"help": "the folder in which photos land"},
    "videos": {"help": "the folder in which videos land"},
    "record": {"help": "the folder of the record of processed files"},
    "output": {"help": "the folder to write the result to, as Parquet"},
    "staging": {"help": "the folder of staging CSV files"},
    "table": {"help": "the folder of the table's files"},
    "model": {
        "type": _model_loader,
        "help": "an .onnx file, or the function that loads a model, as module:name",
    },
    "poses": {
        "type": resolve_name,
        "help": "the function that loads a pose model, as module:name",
    },
    "faces": {
        "type": resolve_name,
        "help": "the function that loads a face finder, as module:name",
    },
    "decoder": {
        "type": resolve_name,
        "help": "the decoder, as module:name (default: Java for images, else PNG)",
    },
    "classes": {"help": "a Parquet class table (default: 27 common COCO classes)"},
    "fps": {
        "type": float,
        "default": detection.DEFAULT_FPS,
        "help": "frames per second of the videos",
    },
    "rates": {
        "help": "a headed CSV file of file_path and fps, for the videos whose rate is not --fps"
    },
    "journal": {
        "help": "a folder that records this load; give the same one to finish it after a stop"
    },
    "checkpoint": {
        "help": "keep running as a stream, with its checkpoint in this folder"
    },
    "frames": {"help": "a Parquet table of camera frames"},
    "zones": {"help": "a Parquet table of camera zones"},
    "log": {"help": "the folder of the CSV event log"},
    "evidence": {"help": "the folder of the evidence table"},
    "ledger": {"help": "the folder of the ledger of sent events"},
}


def _write_or_show_tables(tables: Mapping[str, DataFrame], output: str | None) -> None:
    for name, table in tables.items():
        if output:
            table.write.parquet(f"{output}/{name}")
        else:
            print(name)
            table.show(MAX_DISPLAY_ROWS, truncate=60)


def _read_classes(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        spark.read.parquet(args.classes) if args.classes else build_class_table(spark)
    )


def _read_frame_rates(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return spark.read.csv(args.rates, header=True) if args.rates else None


def _read_staged_detections(spark: SparkSession, args: Namespace) -> DataFrame:
    return warehouse_load.quarantine_overlong_lines(
        read_staging(spark, args.staging), args.table
    )


def stage(spark: SparkSession, args: Namespace) -> None:
    """Detect objects in images, videos or landed camera frames, and write them to staging."""
    inputs = (
        args.mode,
        args.input,
        _read_classes(spark, args),
        args.staging,
        args.model,
        args.decoder,
        args.fps,
    )
    run = detection.run_detection(*inputs, frame_rates=_read_frame_rates(spark, args))
    if isinstance(run, StreamingQuery):
        run.awaitTermination()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Keep staging the objects of the photos and videos that land in two folders, each file once."""
    ingest = MediaIngest(
        _read_classes(spark, args), args.model, args.staging, args.record
    )
    inputs = args.images, args.videos, ingest, args.checkpoint, args.decoder or PNG
    watch_media_folders(
        *inputs, fps=args.fps, frame_rates=_read_frame_rates(spark, args)
    ).awaitTermination()


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Replace the warehouse's rows by the clean rows of the staging folder."""
    warehouse_load.load_staging_folder(spark, args.staging, args.table)


def append(spark: SparkSession, args: Namespace) -> None:
    """Add the staged frames that the warehouse lacks and run the reports; with a journal, record 10-second batches."""
    staged = _read_staged_detections(spark, args)
    table = warehouse_table(spark, args.table)
    if args.journal:
        batches = windowed_load.load_by_time_window(staged, table, args.journal)
        _write_or_show_tables({"batches": batches.sort("batch_no")}, args.output)
    else:
        _write_or_show_tables(
            reporting.append_to_reports(staged, table).by_name(), args.output
        )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Add the staged boxes that the warehouse lacks, once or as files land."""
    table = warehouse_table(spark, args.table)
    if args.checkpoint:
        start_staging_folder_load(
            args.staging, table, args.checkpoint
        ).awaitTermination()
    else:
        warehouse_load.merge_new_boxes(_read_staged_detections(spark, args), table)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Set aside the surplus rows of boxes that are stored twice, and merge the warehouse's small files."""
    repair_warehouse(spark, args.table)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run the standard reports on the warehouse."""
    reports = build_report_suite(warehouse_table(spark, args.table).create().read())
    _write_or_show_tables(
        {name: reports[name] for name in args.only or reports}, args.output
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Stage a folder of media, refresh the warehouse and run the reports."""
    decoder = args.decoder or detection.default_decoder(args.mode)
    files = detection.read_media(
        spark, args.input, args.mode, decoder, args.fps, _read_frame_rates(spark, args)
    )
    reports = reporting.media_to_reports(
        files,
        _read_classes(spark, args),
        args.staging,
        args.table,
        args.model,
        decoder,
        args.mode,
    )
    _write_or_show_tables(reports.by_name(), args.output)


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Log zone infractions with their evidence, from recorded boxes or, given a model, from the pixels."""
    inputs = (
        spark.read.parquet(args.frames),
        spark.read.parquet(args.zones),
        args.log,
        args.evidence,
    )
    if args.model:
        zone_monitor.monitor_zone_pictures(*inputs, args.model)
    else:
        zone_monitor.monitor_zones(*inputs)


def analyze(spark: SparkSession, args: Namespace) -> None:
    """Find in-zone objects, faces and poses in one pass over camera frames, and log infractions with evidence."""
    inputs = (
        spark.read.parquet(args.frames),
        spark.read.parquet(args.zones),
        args.log,
        args.evidence,
    )
    findings, unreadable = zone_monitor.analyze_frames(
        *inputs, args.model, args.poses, args.faces
    )
    _write_or_show_tables({"findings": findings, "unreadable": unreadable}, args.output)


def send(spark: SparkSession, args: Namespace) -> None:
    """Send the logged infractions that were not sent before, once or every 10 seconds."""
    table = event_table(spark, args.table)
    if args.checkpoint:
        events = read_file_stream(
            spark, args.log, EVENTS_SCHEMA, "csv", **get_log_read_options("csv")
        )
        start_infraction_load(
            events, args.ledger, table, args.checkpoint
        ).awaitTermination()
    elif args.any_header:
        event_load.load_device_files(args.log, args.ledger, table)
    else:
        event_load.load_infractions(args.log, args.ledger, table)


def sales(spark: SparkSession, args: Namespace) -> None:
    """Write the mean positive revenue per region of some CSV files."""
    revenue.run_revenue_job(spark, args.input, args.output)


def profile(spark: SparkSession, args: Namespace) -> None:
    """Describe any table: its columns, repeats, numbers and categories."""
    if args.format == "csv":
        table = read_with_inferred_schema(read_lines(spark, args.input))
    else:
        table = spark.read.parquet(args.input)
    tables = {"columns": profile_table(table), "repeats": duplicate_rows(table)}
    if numeric_columns(table):
        tables["numbers"] = describe_numeric(table)
    if text_columns(table):
        tables["categories"] = describe_categorical(table)
    _write_or_show_tables(tables, args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries on a folder of Parquet tables."""
    module, _, name = args.name.partition(".")
    _write_or_show_tables(
        {name: resolve_name(f"sightmill.queries.{module}:{name}")(spark, args.input)},
        args.output,
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "sightmill", description="Object-detection analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        job: Callable[[SparkSession, Namespace], None],
        required: str,
        optional: str = "",
    ) -> ArgumentParser:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in (*required.split(), *optional.split()):
            command.add_argument(
                f"--{name}", required=name in required.split(), **_OPTIONS[name]
            )
        return command

    media_options = "decoder classes fps rates"
    add(stage, "input staging model", media_options).add_argument(
        "mode", choices=detection.MODES
    )
    add(watch, "images videos staging record checkpoint model", media_options)
    add(refresh, "staging table")
    add(append, "staging table", "journal output")
    add(merge, "staging table", "checkpoint")
    add(repair, "table")
    add(report, "table", "output").add_argument(
        "--only", nargs="+", choices=list(REPORTS)
    )
    add(run, "input staging table model", f"{media_options} output").add_argument(
        "mode", choices=("image", "video")
    )
    add(monitor, "frames zones log evidence", "model")
    add(analyze, "frames zones log evidence model poses faces", "output")
    sending = add(send, "log ledger table").add_mutually_exclusive_group()
    sending.add_argument("--checkpoint", **_OPTIONS["checkpoint"])
    sending.add_argument(
        "--any-header",
        action="store_true",
        help="find the columns by name in each file's header",
    )
    add(sales, "input output")
    add(profile, "input", "output").add_argument(
        "--format", choices=("parquet", "csv"), default="parquet"
    )
    add(query, "input", "output").add_argument(
        "name", help="module and query, such as reports.color_distribution"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sightmill").setLevel(logging.INFO)
    args.job(build_session(), args)
