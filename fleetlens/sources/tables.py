"""File-based output tables with idempotent writes, so restarts don't duplicate rows.

Spark writes to a hidden staging directory, which is then renamed into place, and each table tracks
its committed loads. Like streaming checkpoints, this requires a file system with atomic renames.
"""

import json
import time
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.sources.files import PARQUET, FileFormat, file_reader
from fleetlens.sources.locations import Location
from fleetlens.sources.scratch import cached

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Session config key and default for how long a superseded snapshot stays readable.
RETENTION_SECONDS_KEY = "spark.fleetlens.snapshotRetentionSeconds"
RETENTION_SECONDS = 6 * 3600


@dataclass(frozen=True, order=True)
class Load:
    """Idempotency key for one batch of rows. Numbers increase monotonically per writer."""

    writer: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.writer}-{self.number:09d}"

    @classmethod
    def parse(cls, name: str) -> "Load":
        writer, _, number = name.rpartition("-")
        return cls(writer, int(number))


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


class _Table:
    """A directory of files with a common schema, optionally partitioned and sorted."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
        gather: bool = True,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.file_format = file_format
        # Input already ordered by partition needs no shuffle to avoid small files.
        self.gather = gather

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in `df`. Cardinality is low (days or buckets)."""
        value = F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )
        return [row[0] for row in df.select(value).distinct().collect()]

    def _write_draft(self, df: DataFrame) -> Location:
        staging_dir = self.root / f"_drafts/{uuid.uuid4().hex}"
        df = df.select(*self.schema.names)
        partition_cols = [self.partition_by] if self.partition_by else []
        if partition_cols and self.gather:
            # Rebalance to avoid small files and to split partitions too large for one task.
            df = df.hint("rebalance", self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        writer = df.write.format(self.file_format.name).options(
            **self.file_format.options
        )
        writer.partitionBy(*partition_cols).save(staging_dir.path)
        return staging_dir

    def _folder(self, value: str) -> str:
        return f"{self.partition_by}={value}" if self.partition_by else ""

    def _scan(self, base: Location, subdirs: list[str]) -> DataFrame:
        if not subdirs:
            return create_empty_df(self.spark, self.schema)
        options = (
            {"basePath": base.path}
            if self.partition_by
            else {"recursiveFileLookup": True}
        )
        reader = file_reader(self.spark, self.schema, self.file_format).options(
            **options
        )
        return reader.load([f"{base.path}/{name}" for name in subdirs]).select(
            *self.schema.names
        )


class AppendTable(_Table):
    """An append-only table laid out as `[<partition>=<value>/]load=<load>/`."""

    def append(self, df: DataFrame, load: Load) -> None:
        """Append `df`, unless `load` has already been committed."""
        commit_dir = self._register / f"load={load}"
        if not commit_dir.exists():
            self._write_draft(df).move_to(commit_dir)
        if self.partition_by:
            for subdir in map(self._folder, commit_dir.values_of(self.partition_by)):
                (commit_dir / subdir).move_to(self.root / f"{subdir}/load={load}")

    def has(self, load: Load) -> bool:
        """Return whether `load` has been committed."""
        return (self._register / f"load={load}").exists()

    def loads(self) -> list[Load]:
        """Return the committed loads, sorted by writer and number."""
        return sorted(map(Load.parse, self._register.values_of("load")))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        return self._scan_existing(
            [""] if partitions is None else map(self._folder, partitions)
        )

    def read_loads(self, loads: Collection[Load]) -> DataFrame:
        """Read the rows written by the given loads."""
        values = self.root.values_of(self.partition_by) if self.partition_by else [""]
        subdirs = (
            f"{self._folder(value)}/load={load}" for value in values for load in loads
        )
        return self._scan_existing(subdirs)

    @property
    def _register(self) -> Location:
        """The directory where complete loads are committed, before any move into partitions."""
        return self.root / "_loads" if self.partition_by else self.root

    def _scan_existing(self, subdirs: Iterable[str]) -> DataFrame:
        return self._scan(
            self.root, [name for name in subdirs if (self.root / name).exists()]
        )


class SnapshotTable(_Table):
    """A table overwritten in full or by partition: `snapshot=<n>/[<partition>=<value>/]`.

    Each snapshot contains the changed partitions and a small index mapping every partition to the
    snapshot that holds its current files. Snapshots become visible to readers atomically.
    Concurrent writers are not supported.
    """

    INDEX = "_index.json"

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self._own: set[int] = set()
        self._replaced_at: dict[int, float] = {}

    def latest_snapshot(self) -> int:
        """Return the current snapshot number, or 0 if nothing has been published."""
        return max(map(int, self.root.values_of("snapshot")), default=0)

    def has(self, load: Load) -> bool:
        """Return whether `load`, or a later load from the same writer, has been published."""
        return self._index()["writers"].get(load.writer, -1) >= load.number

    def partitions(self) -> list[str]:
        """Return the sorted values of the partitions that currently contain rows."""
        return sorted(self._index()["partitions"])

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        subdirs = [
            f"snapshot={snapshot}/{self._folder(value)}"
            for value, snapshot in self._index()["partitions"].items()
            if partitions is None or value in partitions
        ]
        return self._scan(self.root, subdirs)

    def publish(
        self,
        df: DataFrame,
        load: Load | None = None,
        replacing: Collection[str] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the whole table, or the partitions in `replacing`, with `df`.

        This is a no-op if `load` has already been published. `check` validates the staged rows
        before they are visible to readers and can raise to abort the commit.
        """
        index = self._index()
        if load:
            if index["writers"].get(load.writer, -1) >= load.number:
                return
            index["writers"][load.writer] = load.number
        staging_dir = self._write_draft(df)
        if check:
            check(self._scan(staging_dir, [""]))

        snapshot = index["snapshot"] = index["snapshot"] + 1
        snapshot_by_partition = index["partitions"]
        for value in list(snapshot_by_partition) if replacing is None else replacing:
            snapshot_by_partition.pop(value, None)
        written_partitions = (
            staging_dir.values_of(self.partition_by) if self.partition_by else [""]
        )
        snapshot_by_partition.update(dict.fromkeys(written_partitions, snapshot))
        (staging_dir / self.INDEX).write_text(json.dumps(index))
        staging_dir.move_to(self.root / f"snapshot={snapshot}")

        self._own.add(snapshot)
        self._remove_superseded(current={snapshot, *snapshot_by_partition.values()})

    def merge(
        self,
        changes_df: DataFrame,
        load: Load,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite affected partitions by applying `merge_fn` to their union with `changes_df`.

        `changes_df` must be valid table content on its own, as the first load skips `merge_fn`.
        """
        if not self.latest_snapshot():
            self.publish(changes_df, load)
            return
        with cached(changes_df):
            if affected_partitions := self.partitions_of(changes_df):
                merged_df = merge_fn(
                    self.read(affected_partitions).unionByName(changes_df)
                )
                self.publish(merged_df, load, replacing=affected_partitions)

    def _index(self) -> dict:
        if snapshot := self.latest_snapshot():
            return json.loads(
                (self.root / f"snapshot={snapshot}/{self.INDEX}").read_text()
            )
        return {"snapshot": 0, "writers": {}, "partitions": {}}

    def _remove_superseded(self, current: set[int]) -> None:
        """Delete superseded snapshots published by this instance once their retention expires."""
        retention = float(
            self.spark.conf.get(RETENTION_SECONDS_KEY, str(RETENTION_SECONDS))
        )
        now = time.monotonic()
        for snapshot in self._own - current:
            if now - self._replaced_at.setdefault(snapshot, now) >= retention:
                (self.root / f"snapshot={snapshot}").remove()
                self._own.remove(snapshot)
                del self._replaced_at[snapshot]
