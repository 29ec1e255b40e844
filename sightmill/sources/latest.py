"""A keyed Parquet table for streaming upserts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from sightmill.operators.relational import deduplicate_by_key, create_empty_df
from sightmill.schemas import Schema, to_ddl
from sightmill.sources import folders


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that exposes the latest row for each key.

    Each micro-batch appends only its changed rows, tagged with its batch ID, and reads deduplicate to the latest
    row per key. Update cost is therefore proportional to batch size, and replaying a batch is idempotent.

    Every ``compact_every`` batches, the latest rows are compacted into a new ``generation-*`` folder. Only the latest
    generation is read, so reads do not slow down as history grows, and older generations can be expired.
    """

    spark: SparkSession
    folder: str
    layout: Schema
    key: Sequence[str]
    compact_every: int = 360

    def update(self, updates: DataFrame, batch_id: int) -> None:
        current_dir = self._current_generation()
        versioned_updates = updates.select(
            *self.layout, lit(batch_id).cast("bigint").alias("batch_id")
        )
        versioned_updates.write.mode("append").parquet(current_dir)

        next_dir = self._generation(batch_id + 1)
        if (batch_id + 1) % self.compact_every == 0 and not folders.exists(
            self.spark, next_dir
        ):
            temp_dir = f"{self.folder}/_compacting-{uuid.uuid4().hex}"
            self._newest(current_dir).write.parquet(temp_dir)
            folders.move(self.spark, temp_dir, next_dir)

    def read(self) -> DataFrame:
        current_dir = self._current_generation()
        if not folders.exists(self.spark, current_dir):
            return create_empty_df(self.spark, self.layout)
        return self._newest(current_dir).drop("batch_id")

    def _generation(self, first_batch_id: int) -> str:
        return f"{self.folder}/generation-{first_batch_id:010d}"

    def _current_generation(self) -> str:
        return max(
            folders.glob_paths(self.spark, self.folder, "generation-*"),
            default=self._generation(0),
        )

    def _newest(self, generation_dir: str) -> DataFrame:
        versions = self.spark.read.schema(
            to_ddl({**self.layout, "batch_id": "bigint"})
        ).parquet(generation_dir)
        return deduplicate_by_key(versions, self.key, [desc("batch_id")])
