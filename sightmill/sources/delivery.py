"""Commit a set of files to a folder exactly once, even across job restarts."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import SparkSession

from sightmill.sources import folders

# Spark's readers skip names that start with an underscore.
_INCOMING_DIR = "_incoming"
_DELIVERED = "_delivered"
_READY = "_READY"

_MAX_CONCURRENT_RENAMES = 16


@dataclass(frozen=True)
class FileCommitter:
    """Write files to a hidden folder, then commit them by moving them into ``folder`` as ``<name>_<part>.<format>``.

    Both phases can be retried: each ``name`` is written only once, and each of its files is moved only once.
    Partitioned output keeps its partition subfolders. A partition that does not yet exist in ``folder`` is moved
    as a whole, without renaming its files.
    """

    spark: SparkSession
    folder: str
    name: str

    @classmethod
    def unreleased(cls, spark: SparkSession, folder: str) -> list[FileCommitter]:
        """Return a committer for each write that is fully prepared but not yet committed."""
        markers = folders.glob_paths(
            spark, f"{folder}/{_INCOMING_DIR}", f"*/*/{_READY}"
        )
        return [cls(spark, folder, marker.split("/")[-3]) for marker in markers]

    def _path(self, state: str) -> str:
        return f"{self.folder}/{state}/{self.name}"

    def prepared_at(self) -> str | None:
        """Return the hidden folder of the completed but uncommitted write attempt, if any."""
        markers = folders.glob_paths(
            self.spark, self._path(_INCOMING_DIR), f"*/{_READY}"
        )
        return markers[0].rsplit("/", 1)[0] if markers else None

    def prepare(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` on a new hidden folder, unless an earlier attempt completed."""
        if self.prepared_at() is None:
            attempt_dir = f"{self._path(_INCOMING_DIR)}/{uuid.uuid4().hex}"
            write_fn(attempt_dir)
            folders.make_folder(self.spark, f"{attempt_dir}/{_READY}")

    def release(self) -> None:
        """Move the prepared files into ``folder``, named in partition order, and record the commit marker."""
        prepared_dir = self.prepared_at()

        def move_part_file(path: str) -> None:
            subfolder, file_name = path.removeprefix(prepared_dir).rsplit("/", 1)
            partition_id, suffix = re.fullmatch(
                r"part-(\d+)-.*[-.](c\d+\..*)", file_name
            ).groups()
            target = f"{self.folder}{subfolder}"
            folders.make_folder(self.spark, target)
            folders.move(
                self.spark,
                path,
                f"{target}/{self.name}_{int(partition_id):07d}-{suffix}",
            )

        def move_partition_if_new(partition_dir: str) -> None:
            target = f"{self.folder}{partition_dir.removeprefix(prepared_dir)}"
            if not folders.exists(self.spark, target):
                folders.move(self.spark, partition_dir, target)

        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            for move_fn, pattern in (
                (move_partition_if_new, "*=*"),
                (move_part_file, "*=*/part-*"),
                (move_part_file, "part-*"),
            ):
                list(
                    pool.map(
                        move_fn, folders.glob_paths(self.spark, prepared_dir, pattern)
                    )
                )
        folders.make_folder(self.spark, f"{self.folder}/{_DELIVERED}")
        folders.move(self.spark, self._path(_INCOMING_DIR), self._path(_DELIVERED))

    def deliver(self, write_fn: Callable[[str], None]) -> None:
        """Prepare and commit the files, unless a commit marker already exists for this name."""
        if not folders.exists(self.spark, self._path(_DELIVERED)):
            self.prepare(write_fn)
            self.release()
