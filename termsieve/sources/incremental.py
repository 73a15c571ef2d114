"""A Parquet table that applies versioned batches of changes exactly once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from termsieve.sources.files import join_path, list_names
from termsieve.sources.stages import (
    UnfinishedStageError,
    is_finished,
    load_stage,
    materialize,
)

_VERSION_DIR_PATTERN = re.compile(r"(\d{12})-(full|delta|from-(\d{12}))")


def is_incremental(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is the root directory of an :class:`IncrementalTable`."""
    return any(map(_VERSION_DIR_PATTERN.fullmatch, list_names(spark, path)))


class IncrementalTable:
    """A table stored as its latest full snapshot plus later deltas, one directory per version.

    ``combine`` reduces the unioned rows to one per key, such as by summing counts or keeping the
    latest record. Without it, the table is append-only. A merge writes only its own batch, so its
    cost is independent of table size, except that every ``compact_after``-th merge compacts the
    deltas into a new snapshot. Append-only tables use tiered compaction instead, merging
    ``compact_after`` directories into one, so read and write amplification grow logarithmically.

    Committed directories are immutable, so earlier versions stay readable during a write and after
    a failed one. They are never deleted; cleanup is left to a retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = 16,
    ) -> None:
        if compact_after < 2:
            raise ValueError("Compacting takes at least two folders.")
        self._spark = spark
        self._path = path
        self._combine = combine
        self._compact_after = compact_after

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return next((version + 1 for version, _ in self._live_folders()), 0)

    def holds(self, version: int) -> bool:
        """Return whether ``version`` has already been applied."""
        return version < self.next_version()

    def merge(self, version: int, df: DataFrame) -> None:
        """Merge ``df``, which must have unique keys, unless ``version`` was already applied."""
        if self.holds(version):
            return
        if self._combine is None:
            self._append(version, df)
            return
        version_dirs = [version_dir for _, version_dir in self._live_folders()]
        if len(version_dirs) < self._compact_after:
            materialize(df, self._folder(version, "delta"))
        else:
            unioned_df = load_stage(self._spark, *version_dirs).unionByName(df)
            materialize(self._combine(unioned_df), self._folder(version, "full"))

    def replace(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as a new full snapshot, unless ``version`` was already applied."""
        if not self.holds(version):
            materialize(df, self._folder(version, "full"))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        version_dirs = [version_dir for _, version_dir in self._live_folders(version)]
        if not version_dirs:
            raise UnfinishedStageError(f"{self._path} holds no finished version.")
        unioned_df = load_stage(self._spark, *version_dirs)
        return (
            unioned_df
            if self._combine is None or len(version_dirs) == 1
            else self._combine(unioned_df)
        )

    def _append(self, version: int, df: DataFrame) -> None:
        tier_size = 1
        while (version + 1) % (tier_size * self._compact_after) == 0:
            tier_size *= self._compact_after
        start_version = version + 1 - tier_size
        version_dirs = [
            version_dir for v, version_dir in self._live_folders() if v >= start_version
        ]
        if version_dirs:
            unioned_df = load_stage(self._spark, *version_dirs).unionByName(df)
            materialize(unioned_df, self._folder(version, f"from-{start_version:012d}"))
        else:
            materialize(df, self._folder(version, "delta"))

    def _folder(self, version: int, kind: str) -> str:
        return join_path(self._path, f"{version:012d}-{kind}")

    def _live_folders(
        self, max_version: int | None = None
    ) -> Iterator[tuple[int, str]]:
        """Yield committed ``(version, directory)`` pairs from the newest to the last snapshot."""
        for name in reversed(list_names(self._spark, self._path)):
            match = _VERSION_DIR_PATTERN.fullmatch(name)
            version_dir = join_path(self._path, name)
            is_in_range = match and (
                max_version is None or int(match[1]) <= max_version
            )
            if is_in_range and is_finished(self._spark, version_dir):
                yield int(match[1]), version_dir
                if match[2] == "full":
                    return
                max_version = int(match[3] or match[1]) - 1
