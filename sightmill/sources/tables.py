"""External catalog tables: the warehouse, the two event tables and the used-car listing."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from sightmill.functions.text import INTEGER_PATTERN
from sightmill.operators.relational import (
    anti_join_stored,
    checkpoint_and_count,
    create_empty_df,
    prune_to_values,
)
from sightmill.schemas import (
    EVENTS_SCHEMA,
    TYPED_EVENTS_SCHEMA,
    USED_CARS_SCHEMA,
    WAREHOUSE_SCHEMA,
    Schema,
    to_ddl,
)
from sightmill.sources import folders
from sightmill.sources.csv_files import CSV_DIALECT
from sightmill.sources.versions import VersionedFolder

DATABASE = "sightmill"
NULL_MARKER = "\\N"

# Quote every field: an unquoted U+FEFF at the start of a file would be stripped as a byte order mark.
_EVENT_DIALECT = {
    **CSV_DIALECT,
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
}


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _normalize_uri(uri: str) -> str:
    return uri.replace(":///", ":/").rstrip("/")


@dataclass(frozen=True)
class ExternalTable:
    """An external table backed by a directory. Dropping the table leaves its data files in place.

    Writes are not transactional, so only one writer may run at a time. Rows are sorted by ``cluster_by`` on write,
    which enables data skipping based on min/max statistics.
    """

    spark: SparkSession
    name: str
    location: str
    layout: Schema
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    cluster_by: Sequence[str] = ()

    def create(self) -> ExternalTable:
        """Create the database, directory and table if they do not already exist."""
        if self.versions.finish_swap():
            self._forget_files()
        location = folders.qualify_path(self.spark, self.location)
        if self.spark.catalog.tableExists(self.name):
            self._require_location(location)
            return self
        database, _, _ = self.name.rpartition(".")
        if database:
            database_location = f"{location.rsplit('/', 1)[0]}/{database}.db"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_to_sql_literal(database_location)}"
            )
        folders.make_folder(self.spark, location)
        options = ", ".join(
            f"{key} {_to_sql_literal(value)}" for key, value in self.options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.layout)}) USING {self.file_format} "
            + (f"OPTIONS ({options}) " if options else "")
            + f"LOCATION {_to_sql_literal(location)}"
        )
        return self

    def _require_location(self, location: str) -> None:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        catalog_location = {row.col_name: row.data_type for row in details}["Location"]
        if _normalize_uri(location) not in (
            _normalize_uri(catalog_location),
            _normalize_uri(unquote(catalog_location)),
        ):
            raise ValueError(
                f"The table {self.name} is defined over {catalog_location}, not over {location}"
            )

    def recreate(self) -> ExternalTable:
        """Drop and recreate the table, keeping its data files."""
        if self.spark.catalog.tableExists(self.name):
            if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
                raise ValueError(
                    f"The table {self.name} is not external; dropping it would remove its files"
                )
            self.spark.sql(f"DROP TABLE {self.name}")
        return self.create()

    def read(self) -> DataFrame:
        """Refresh and read the table, picking up files added by other applications."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def file_count(self) -> int:
        """Return the number of data files that contain at least one row."""
        return self.read().select("_metadata.file_path").distinct().count()

    def _clustered(self, df: DataFrame, num_files: int | None = None) -> DataFrame:
        df = df.select(
            *(col(name).cast(data_type) for name, data_type in self.layout.items())
        )
        if not self.cluster_by:
            return df.repartition(num_files) if num_files else df
        if num_files:
            return df.repartitionByRange(
                num_files, *self.cluster_by
            ).sortWithinPartitions(*self.cluster_by)
        return df.sort(*self.cluster_by)

    def append(self, df: DataFrame) -> None:
        self._clustered(df).write.insertInto(self.name)

    @property
    def versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.location)

    def write_draft(
        self, df: DataFrame, num_files: int | None = None
    ) -> tuple[str, int]:
        """Write to a draft directory that is not visible to table readers, and return its path and row count."""
        draft_path = self.versions.new_draft()
        self.file_writer(self._clustered(df, num_files)).save(draft_path)
        reader = (
            self.spark.read.schema(to_ddl(self.layout))
            .format(self.file_format)
            .options(**self.options)
        )
        return draft_path, reader.load(folders.escape_glob(draft_path)).count()

    def commit(self, draft_path: str) -> None:
        """Replace the table's data with the contents of a draft directory."""
        self.versions.commit(draft_path)
        self._forget_files()

    def replace(self, df: DataFrame, unless_empty: bool = False) -> int:
        """Overwrite the table, preserving its schema, and return the number of rows written.

        A failed write leaves the existing data intact. If the directory swap is interrupted, ``create`` completes it.
        """
        draft_path, row_count = self.write_draft(df)
        if row_count or not unless_empty:
            self.commit(draft_path)
        return row_count

    def _forget_files(self) -> None:
        if self.spark.catalog.tableExists(self.name):
            self.spark.catalog.refreshTable(self.name)

    def clear(self) -> None:
        self.replace(create_empty_df(self.spark, self.layout))

    def file_writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer in the table's format, for files that will later be moved into the table directory."""
        return (
            df.select(*self.layout)
            .write.format(self.file_format)
            .options(**self.options)
        )


def _default_table_name(spark: SparkSession, prefix: str, location: str) -> str:
    """Derive a deterministic table name from the location, so tables at different locations do not collide."""
    digest = hashlib.sha256(folders.qualify_path(spark, location).encode()).hexdigest()
    return f"{DATABASE}.{prefix}_{digest[:12]}"


def warehouse_table(
    spark: SparkSession, location: str, name: str | None = None
) -> ExternalTable:
    """Return the 31-column Parquet table of detected objects, clustered by source."""
    name = name or _default_table_name(spark, "objects", location)
    return ExternalTable(
        spark,
        name,
        location,
        WAREHOUSE_SCHEMA,
        cluster_by=("source_id", "detection_id", "x_min"),
    )


def event_table(
    spark: SparkSession, location: str, name: str | None = None
) -> ExternalTable:
    """Return the CSV infraction table with six string columns. Nulls and empty strings remain distinct."""
    options = {**_EVENT_DIALECT, "nullValue": NULL_MARKER}
    name = name or _default_table_name(spark, "events", location)
    return ExternalTable(spark, name, location, EVENTS_SCHEMA, "csv", options)


def typed_event_table(
    spark: SparkSession, location: str, name: str | None = None
) -> ExternalTable:
    """Return the CSV infraction table with the event time typed as a timestamp."""
    options = {**_EVENT_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    name = name or _default_table_name(spark, "typed_events", location)
    return ExternalTable(spark, name, location, TYPED_EVENTS_SCHEMA, "csv", options)


def read_used_cars(
    spark: SparkSession, folder: str, name: str | None = None
) -> DataFrame:
    """Create and read a typed view over headerless, unquoted CSV files of used-car listings.

    Fields are mapped by position. Empty fields, ``\\N`` and unparseable numbers become null. Spark's CSV reader alters
    some characters and accepts non-ASCII digits, so ``name`` is a view over the external text table ``<name>_lines``.
    """
    name = name or _default_table_name(spark, "used_cars", folder)
    lines_table = ExternalTable(
        spark, f"{name}_lines", folder, {"value": "string"}, "text"
    ).create()

    def build_field_expr(index: int, data_type: str) -> str:
        raw_expr = f"get(fields, {index})"
        if data_type == "string":
            return f"if({raw_expr} IN ('', {_to_sql_literal(NULL_MARKER)}), NULL, {raw_expr})"
        return f"if({raw_expr} RLIKE {_to_sql_literal(INTEGER_PATTERN)}, try_cast({raw_expr} AS {data_type}), NULL)"

    columns = ", ".join(
        f"{build_field_expr(index, data_type)} AS `{column}`"
        for index, (column, data_type) in enumerate(USED_CARS_SCHEMA.items())
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} "
        f"FROM (SELECT split(value, ',') AS fields FROM {lines_table.name} WHERE value <> '')"
    )
    spark.catalog.refreshTable(lines_table.name)
    return spark.table(name)


def append_missing(df: DataFrame, folder: str, key_cols: Sequence[str]) -> DataFrame:
    """Idempotently append rows with new keys to a Parquet directory, and return the full dataset.

    Files are sorted by the first key column, so the lookup can skip files that cannot contain the incoming values.
    """
    spark = df.sparkSession

    def read_target() -> DataFrame:
        return spark.read.schema(df.schema).parquet(folders.escape_glob(folder))

    if folders.exists(spark, folder):
        df, row_count = checkpoint_and_count(df)
        if row_count:
            df, row_count = checkpoint_and_count(
                anti_join_stored(
                    df,
                    prune_to_values(read_target(), df, key_cols[0]),
                    key_cols,
                    row_count,
                )
            )
        if not row_count:
            return read_target()
    df.sortWithinPartitions(key_cols[0]).write.mode("append").parquet(folder)
    return read_target()
