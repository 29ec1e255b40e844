"""Queries on the device event log in ``infraction_log`` and the ledger of sent events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightmill.operators import infractions
from sightmill.plans import event_load
from sightmill.sources.dataset import read_table, table_path
from sightmill.sources.events import read_event_log
from sightmill.sources.folders import create_temp_folder
from sightmill.sources.tables import event_table, typed_event_table

_EVENT_TIME_SQL = r"""
CASE WHEN regexp_full_match(fechahora, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4} \d\d?:\d\d')
     THEN try_strptime(fechahora, ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M', '%Y-%m-%d']) END"""


def _read_infraction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "infraction_log")


def copy_ledger(spark: SparkSession, data_dir: str) -> str:
    """Copy the dataset's ledger to a temporary folder that jobs can append to, and return its path."""
    ledger_dir = f"{create_temp_folder(spark)}/ledger"
    read_event_log(
        spark, table_path(data_dir, "infraction_ledger"), "parquet"
    ).write.parquet(ledger_dir)
    return ledger_dir


def unsent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events that the next poll would send, without writing anything."""
    return infractions.unsent_events(
        _read_infraction_log(spark, data_dir),
        read_table(spark, data_dir, "infraction_ledger"),
    )


UNSENT_EVENTS_SQL = (
    "SELECT * FROM infraction_log EXCEPT SELECT * FROM infraction_ledger"
)


def load_infractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the log once, append unsent events to a new event table, and return them."""
    table = event_table(spark, f"{create_temp_folder(spark)}/events")
    log_path = table_path(data_dir, "infraction_log")
    return event_load.load_infractions(
        log_path, copy_ledger(spark, data_dir), table, "parquet"
    )


LOAD_INFRACTIONS_SQL = (
    rf"SELECT replace(COLUMNS(*), '\', '/') FROM ({UNSENT_EVENTS_SQL})"
)


def typed_infraction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log to a delimited table with event times parsed as timestamps, and read it back."""
    table = typed_event_table(
        spark, f"{create_temp_folder(spark)}/typed_events"
    ).create()
    table.append(infractions.typed_events(_read_infraction_log(spark, data_dir)))
    return table.read()


TYPED_INFRACTION_TABLE_SQL = rf"""
SELECT dispositivo, tipoinfraccion, imagen AS nombreimagencapturada, event_time AS fechahora, ubicacion,
    zonainteres
FROM (SELECT nullif(replace(COLUMNS(*), '\', '/'), ''), {_EVENT_TIME_SQL} AS event_time FROM infraction_log)"""


def first_infraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest logged infraction per device and infraction type."""
    return infractions.get_first_logged_infractions(
        _read_infraction_log(spark, data_dir)
    )


FIRST_INFRACTION_SQL = f"""
SELECT DISTINCT ON (dispositivo, tipoinfraccion)
    dispositivo, tipoinfraccion, {_EVENT_TIME_SQL} AS first_time, imagen, ubicacion, zonainteres
FROM infraction_log WHERE dispositivo IS NOT NULL AND tipoinfraccion IS NOT NULL AND first_time IS NOT NULL
ORDER BY first_time, imagen NULLS LAST, ubicacion NULLS LAST, zonainteres NULLS LAST"""


def infractions_per_zone_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct infractions per day, location, risk level and type."""
    return infractions.count_infractions_per_zone_day(
        _read_infraction_log(spark, data_dir)
    )


INFRACTIONS_PER_ZONE_DAY_SQL = f"""
SELECT ({_EVENT_TIME_SQL})::DATE AS event_day, ubicacion, zonainteres, tipoinfraccion,
    count(*) AS event_count, count(DISTINCT dispositivo) AS device_count
FROM (SELECT DISTINCT * FROM infraction_log) GROUP BY ALL"""


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log with the ledger, counting logged, distinct, sent, unsent and ledger-only events per device."""
    return infractions.reconcile_ledger(
        _read_infraction_log(spark, data_dir),
        read_table(spark, data_dir, "infraction_ledger"),
    )


LEDGER_RECONCILIATION_SQL = """
SELECT dispositivo, count(*) FILTER (state = 'row') AS logged_rows,
    count(*) FILTER (state IN ('sent', 'unsent')) AS distinct_events,
    count(*) FILTER (state = 'sent') AS sent_events, count(*) FILTER (state = 'unsent') AS unsent_events,
    count(*) FILTER (state = 'gone') AS ledger_only_events
FROM (
    SELECT dispositivo, 'row' AS state FROM infraction_log
    UNION ALL SELECT dispositivo, 'sent' FROM (FROM infraction_log INTERSECT FROM infraction_ledger)
    UNION ALL SELECT dispositivo, 'unsent' FROM (FROM infraction_log EXCEPT FROM infraction_ledger)
    UNION ALL SELECT dispositivo, 'gone' FROM (FROM infraction_ledger EXCEPT FROM infraction_log))
GROUP BY dispositivo"""
