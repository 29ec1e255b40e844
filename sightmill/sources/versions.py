"""Overwrite a directory without losing the existing files on failure or interruption."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from sightmill.sources import folders


def generate_timestamped_name(prefix: str) -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class VersionedFolder:
    """Manage drafts and previous versions of the directory at ``location``. No files are ever deleted.

    New files go to a draft directory that is not visible to readers. One rename commits the draft, and two more swap
    the directories. If interrupted after the commit, ``finish_swap`` completes the remaining renames.
    """

    spark: SparkSession
    location: str

    @property
    def folder(self) -> str:
        """The sibling directory for drafts and previous versions, which are retained until manually deleted."""
        return f"{self.location.rstrip('/')}_versions"

    def new_draft(self) -> str:
        return f"{self.folder}/unfinished-{uuid.uuid4().hex}"

    def commit(self, draft_path: str) -> None:
        self.finish_swap()
        folders.move(self.spark, draft_path, f"{self.folder}/committed")
        self.finish_swap()

    def finish_swap(self) -> bool:
        """Publish any committed draft to ``location``, and return whether one existed."""
        committed_path = f"{self.folder}/committed"
        if not folders.exists(self.spark, committed_path):
            return False
        if folders.exists(self.spark, self.location):
            folders.move(
                self.spark,
                self.location,
                f"{self.folder}/{generate_timestamped_name('replaced')}",
            )
        folders.move(self.spark, committed_path, self.location)
        return True
