"""Immutable, versioned output directories.

Reruns and replayed batches need to replace or retry a write safely. Overwriting in place loses
the old output if the job fails midway, so each write goes to its own ``<root>/<number>/<attempt>``
directory and becomes visible only once its commit marker exists. Nothing is deleted; expiring old
versions is left to the storage retention policy.
"""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeworks.sources.files import from_rows
from gaugeworks.sources.storage import Storage, escape_glob

_COMMIT_MARKER = "_COMMITTED"


class VersionedFolder:
    """Manages the consecutively numbered, committed versions of one output. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.storage = Storage(spark, self.root)
        self._last_seen: int | None = None

    def _complete(self, version_pattern: str) -> dict[int, str]:
        markers = self.storage.glob(
            f"{escape_glob(self.root)}/{version_pattern}/*/{_COMMIT_MARKER}"
        )
        return {
            int(marker.split("/")[-3]): marker.removesuffix(f"/{_COMMIT_MARKER}")
            for marker in markers
        }

    def versions(self) -> dict[int, str]:
        """Return the directory of each committed version, keyed by version number in ascending order."""
        return self._complete("[0-9]*")

    def find(self, version: int) -> str | None:
        """Return the directory of ``version``, or None if it is not committed."""
        return self._complete(f"{version:010d}").get(version)

    def last_number(self) -> int | None:
        """Return the latest version number, found by exponential search in O(log n) lookups.

        Falls back to a full listing only if there are no versions or the earliest ones have expired.
        """
        last = next(
            (n for n in (self._last_seen, 0, 1) if n is not None and self.find(n)), None
        )
        if last is None and (last := max(self.versions(), default=None)) is None:
            return None
        step = 1
        while self.find(last + step):
            last, step = last + step, 2 * step
        while step := step // 2:
            if self.find(last + step):
                last += step
        self._last_seen = last
        return last

    def latest(self) -> str | None:
        """Return the directory of the latest version, or None if there is none."""
        last = self.last_number()
        return None if last is None else self.find(last)

    def commit(self, version: int, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` with a new directory path, commit it as ``version`` and return the path."""
        version_dir = f"{self.root}/{version:010d}/{uuid.uuid4().hex}"
        write_fn(version_dir)
        self.storage.write(f"{version_dir}/{_COMMIT_MARKER}", "")
        return version_dir

    def publish(self, write_fn: Callable[[str], object]) -> str:
        """Write the next version, which atomically supersedes the current one on commit."""
        return self.commit((self.last_number() or 0) + 1, write_fn)


class PartitionedTable:
    """A table of numbered partitions, where each :class:`VersionedFolder` version replaces a subset of them.

    An empty index file ``_parts/<part>/<number>-<attempt>`` records each partition write and takes effect
    once that attempt is committed. The cost of a lookup is therefore independent of the partition count.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.versions = VersionedFolder(spark, root)
        self._spark, self._index = spark, f"{self.versions.root}/_parts"

    def _names(self, directory: str) -> list[str]:
        return [
            path.rpartition("/")[2]
            for path in self.versions.storage.glob(f"{escape_glob(directory)}/*")
        ]

    def _current(self, partition_id: int) -> str | None:
        for index_entry in reversed(self._names(f"{self._index}/{partition_id}")):
            version, attempt = index_entry.split("-")
            if (
                version_dir := self.versions.find(int(version))
            ) and version_dir.endswith(attempt):
                return f"{version_dir}/parts/part={partition_id}"
        return None

    def folders(self, partition_ids: Iterable[int] | None = None) -> list[str]:
        """Return the current data directories of the given partitions (all by default)."""
        selected_ids = (
            map(int, self._names(self._index))
            if partition_ids is None
            else partition_ids
        )
        return list(filter(None, map(self._current, selected_ids)))

    def read(
        self, schema: StructType, partition_ids: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the latest committed rows of the given partitions (all by default)."""
        paths = self.folders(partition_ids)
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else from_rows(self._spark, [], schema)
        )

    def write(
        self, version_dir: str, df: DataFrame, partition_ids: Iterable[int]
    ) -> None:
        """Write full replacements for the given partitions, keyed by the ``part`` column, to a pending version."""
        df.hint("rebalance", "part").write.partitionBy("part").parquet(
            f"{version_dir}/parts"
        )
        for partition_id in partition_ids:
            self.versions.storage.write(
                f"{self._index}/{partition_id}/{'-'.join(version_dir.split('/')[-2:])}",
                "",
            )
