"""Streaming jobs that load or deduplicate logged infraction events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sightmill.plans.event_load import send_new_events
from sightmill.schemas import EVENTS_SCHEMA
from sightmill.sources.tables import ExternalTable
from sightmill.streaming.runtime import (
    EVERY_10_SECONDS,
    Trigger,
    deduplicate_stream,
    start,
)


def start_infraction_load(
    events: DataFrame,
    ledger_folder: str,
    table: ExternalTable,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Load incoming events that are not yet in the ledger, every 10 seconds by default.

    The ledger tracks loaded events and is shared with the batch loader, so either job can resume from the other.
    """
    table.create()
    return start(
        events,
        lambda batch_df, _: send_new_events(batch_df, ledger_folder, table),
        checkpoint,
        trigger,
    )


def start_event_dedupe(
    events: DataFrame,
    output_folder: str,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Emit each event exactly once, however late its duplicates arrive. State grows with every distinct event."""
    return start(
        deduplicate_stream(events.select(*EVENTS_SCHEMA), list(EVENTS_SCHEMA)),
        output_folder,
        checkpoint,
        trigger,
    )


def start_bounded_event_dedupe(
    events: DataFrame,
    output_folder: str,
    checkpoint: str,
    remember_for: str = "14 days",
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Drop duplicates that arrive within ``remember_for`` of an event's first occurrence, then evict its state.

    No event is lost, even if it is late or has no parseable timestamp. The trade-off of bounded state is that a
    duplicate arriving after eviction is emitted again.
    """
    deduplicated_df = deduplicate_stream(
        events.select(*EVENTS_SCHEMA), list(EVENTS_SCHEMA), remember_for
    )
    return start(deduplicated_df, output_folder, checkpoint, trigger)
