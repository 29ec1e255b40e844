"""Operators for device event logs. Events are identified by all six raw string columns, using null-safe equality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from sightmill.functions.temporal import parse_event_time
from sightmill.functions.text import normalize_slashes, parse_field
from sightmill.operators.relational import anti_join_stored, deduplicate_by_key
from sightmill.schemas import EVENTS_SCHEMA, TYPED_EVENTS_SCHEMA


def normalize_path_separators(events_df: DataFrame) -> DataFrame:
    """Replace backslashes from Windows devices with forward slashes in all six columns."""
    return events_df.withColumns(
        {name: normalize_slashes(col(name)) for name in EVENTS_SCHEMA}
    )


def typed_events(events_df: DataFrame) -> DataFrame:
    """Convert events to ``TYPED_EVENTS_SCHEMA``. Unparseable timestamps become null and their rows are kept."""
    typed_cols = {
        name: parse_field(normalize_slashes(col(name)), "string")
        for name in EVENTS_SCHEMA
    }
    typed_cols["nombreimagencapturada"] = typed_cols["imagen"]
    typed_cols["fechahora"] = parse_event_time(col("fechahora"))
    return events_df.select(
        *(typed_cols[name].alias(name) for name in TYPED_EVENTS_SCHEMA)
    )


def distinct_events(events_df: DataFrame) -> DataFrame:
    return events_df.select(*EVENTS_SCHEMA).distinct()


def unsent_events(log_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the distinct logged events that are missing from the ledger, regardless of row order."""
    return anti_join_stored(distinct_events(log_df), ledger_df, list(EVENTS_SCHEMA))


def get_first_logged_infractions(log_df: DataFrame) -> DataFrame:
    """Return the earliest event per device and infraction type, parsing timestamps to compare across formats."""
    detail_cols = ("imagen", "ubicacion", "zonainteres")
    parsed_df = log_df.dropna(subset=["dispositivo", "tipoinfraccion"]).select(
        "dispositivo",
        "tipoinfraccion",
        parse_event_time(col("fechahora")).alias("first_time"),
        *detail_cols,
    )
    order_by = [asc_nulls_last(name) for name in ("first_time", *detail_cols)]
    # Sort null timestamps last and drop them after deduplication so that each timestamp is parsed only once.
    return deduplicate_by_key(
        parsed_df, ["dispositivo", "tipoinfraccion"], order_by
    ).dropna(subset=["first_time"])


def count_infractions_per_zone_day(log_df: DataFrame) -> DataFrame:
    """Count events and devices by day, location, risk level and type. Unparseable timestamps give a null day."""
    event_day = parse_event_time(col("fechahora")).cast("date")
    return (
        distinct_events(log_df)
        .groupBy(
            event_day.alias("event_day"), "ubicacion", "zonainteres", "tipoinfraccion"
        )
        .agg(
            count("*").alias("event_count"),
            count_distinct("dispositivo").alias("device_count"),
        )
    )


def reconcile_ledger(log_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Count logged rows and distinct, sent, unsent and ledger-only events for each device."""
    combined_df = log_df.select(*EVENTS_SCHEMA, lit(True).alias("in_log")).union(
        ledger_df.select(*EVENTS_SCHEMA, lit(False))
    )
    events_df = combined_df.groupBy(*EVENTS_SCHEMA).agg(
        count_if("in_log").alias("log_rows"), bool_or(~col("in_log")).alias("is_sent")
    )
    is_logged = col("log_rows") > 0
    is_sent = col("is_sent")
    return events_df.groupBy("dispositivo").agg(
        F.sum("log_rows").alias("logged_rows"),
        count_if(is_logged).alias("distinct_events"),
        count_if(is_logged & is_sent).alias("sent_events"),
        count_if(is_logged & ~is_sent).alias("unsent_events"),
        count_if(~is_logged).alias("ledger_only_events"),
    )
