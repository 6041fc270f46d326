"""Crash-safe directory replacement that always preserves one complete version."""

from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import basename, dirname, join

from pyspark.sql import SparkSession

from ledgerloom.sources import files

_SWAPS_DIR = "_swaps"


@dataclass(frozen=True)
class FolderSwap:
    """Replaces the directory at ``path`` with one built alongside it.

    One rename commits the build, after which ``current`` points to it. Two more move the old
    directory out and the new one in; ``path`` is missing only between those two. The hidden entries
    listed in ``carried`` then move to the new directory, and the rest is retired under ``owner``.
    """

    spark: SparkSession
    path: str
    owner: str
    carried: Sequence[str] = ()

    def current(self) -> str:
        """Return the path of the latest committed version."""
        committed_path = self._beside("confirmed")
        return committed_path if files.exists(self.spark, committed_path) else self.path

    def is_unfinished(self) -> bool:
        """Return whether an interrupted swap has pending moves."""
        return self.current() != self.path or files.exists(
            self.spark, self._beside("outgoing")
        )

    def publish(self, build_path: str) -> None:
        """Commit and swap in a fully written directory at or under a ``new_build_path``."""
        self.finish()
        files.record_owned_paths(self.spark, build_path)
        files.move(self.spark, build_path, self._beside("confirmed"))
        self.finish()

    def finish(self) -> None:
        """Complete any pending moves."""
        committed_path = self._beside("confirmed")
        outgoing_path = self._beside("outgoing")
        if files.exists(self.spark, committed_path):
            if files.exists(self.spark, self.path):
                files.move(self.spark, self.path, outgoing_path)
            files.move(self.spark, committed_path, self.path)
        if files.exists(self.spark, outgoing_path):
            for name in self.carried:
                if files.exists(self.spark, f"{outgoing_path}/{name}"):
                    files.move(
                        self.spark, f"{outgoing_path}/{name}", f"{self.path}/{name}"
                    )
            files.retire_paths(
                self.spark,
                dirname(outgoing_path),
                [basename(outgoing_path)],
                self.owner,
            )

    def _beside(self, stage: str) -> str:
        return join(dirname(self.path), _SWAPS_DIR, stage, basename(self.path))


def new_build_path(parent: str) -> str:
    """Return a unique hidden path for building replacements for the directories in ``parent``."""
    return files.new_folder(join(parent, _SWAPS_DIR), "build")


def list_current_names(spark: SparkSession, parent: str) -> set[str]:
    """Return the names in ``parent``, including committed directories whose swap was interrupted."""
    search_paths = parent, join(parent, _SWAPS_DIR, "confirmed")
    return {name for path in search_paths for name in files.list_names(spark, path)}
