"""Historical message storage: the Parquet lake and the legacy flat records.

Jobs append to a lake in many small loads, partitioned by day. Whole partitions can be compacted
into fewer files under `_rewrites` while those jobs keep running. Readers then use the rewritten
files instead of the superseded loads, together with any newer loads.
"""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens import schemas
from fleetlens.functions.messages import is_valid
from fleetlens.operators.decoding import decode_messages
from fleetlens.sources.files import (
    PARQUET,
    TEXT,
    file_reader,
    read_files,
    read_footer_columns,
)
from fleetlens.sources.locations import Location
from fleetlens.sources.tables import NULL_PARTITION, Load, create_empty_df

# Ingestion partitions a lake by arrival date; other jobs partition by event date.
DAY_COLUMNS = ("arrival_day", "day")


class Lake:
    """The directory layout of a lake written by any job. Concurrent rewrites are not supported."""

    INDEX = "_index.json"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = resolve_lake_location(spark, path)
        self.rewrites = sorted(map(int, (self.root / "_rewrites").values_of("rewrite")))
        # Maps each partition to its rewrite version and the last load it includes from each writer.
        self._index: dict[str, tuple[int, dict[str, int]]] = {}
        if self.rewrites:
            latest_rewrite_dir = self.rewrite_folder(self.rewrites[-1])
            self._index = json.loads((latest_rewrite_dir / self.INDEX).read_text())
        visible_names = (
            name for name in self.root.child_names() if name[0] not in "._"
        )
        self._children = sorted({*visible_names, *self._index})

    @property
    def day_column(self) -> str | None:
        """The lake's date partition column, if any."""
        partition_keys = {name.partition("=")[0] for name in self._children}
        return next(
            (column for column in DAY_COLUMNS if column in partition_keys), None
        )

    def days(self, first: str | None = None, last: str | None = None) -> list[str]:
        """Return the partition directory names from `first` to `last` (inclusive, YYYY-MM-DD)."""
        partition_dates = {
            name: name.removeprefix(f"{self.day_column}=") for name in self._children
        }
        if any(name == day for name, day in partition_dates.items()):
            raise ValueError(f"{self.root.path} is not split by day")
        non_null_dates = {
            name: day for name, day in partition_dates.items() if day != NULL_PARTITION
        }
        return [
            name
            for name, day in non_null_dates.items()
            if (first or day) <= day <= (last or day)
        ]

    def read(self, schema: str, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the lake's current rows. If `partitions` is given, list and read only those."""
        if partitions is None and not self._index:
            return read_files(self.root, schema)
        names = self._children if partitions is None else partitions
        partition_paths = [
            self._parts(name)[0] if name in self._index else [name] for name in names
        ]
        return self._scan(schema, [path for paths in partition_paths for path in paths])

    def rewrite(
        self,
        partitions: Sequence[str],
        transform: Callable[[DataFrame, Location], DataFrame],
        validate: Callable[[DataFrame, DataFrame, Location], None],
    ) -> None:
        """Replace the rows in `partitions` with `transform(source_df, staging_dir)`.

        `validate` receives the original rows, the staged rows and the staging directory. The
        rewrite is committed only if it does not raise. No files are deleted.
        """
        if not partitions:
            return
        version = max(self.rewrites, default=0) + 1
        partition_col = self.day_column
        partition_sources = {name: self._parts(name) for name in partitions}
        input_paths = [
            path for paths, _ in partition_sources.values() for path in paths
        ]
        day_expr = F.regexp_extract(
            "_metadata.file_path", rf".*/{partition_col}=([0-9-]+)/", 1
        )
        source_df = self._scan(schemas.LAKE_WITH_PAYLOAD_SCHEMA, input_paths)
        source_df = source_df.withColumn(
            partition_col, day_expr if input_paths else F.lit("")
        )
        staging_dir = self.root / f"_drafts/{uuid.uuid4().hex}"
        output_df = (
            transform(source_df, staging_dir)
            .hint("rebalance", partition_col)
            .sortWithinPartitions(partition_col, "time")
        )
        output_df.write.mode("append").partitionBy(partition_col).parquet(
            staging_dir.path
        )
        validate(source_df, read_files(staging_dir, schemas.LAKE_SCHEMA), staging_dir)
        self._index |= {
            name: (version, last_loads)
            for name, (_, last_loads) in partition_sources.items()
        }
        (staging_dir / self.INDEX).write_text(json.dumps(self._index))
        staging_dir.move_to(self.rewrite_folder(version))
        self.rewrites.append(version)

    def rewrite_folder(self, version: int) -> Location:
        """Return the directory of the given rewrite version."""
        return self.root / f"_rewrites/rewrite={version}"

    def _parts(self, partition: str) -> tuple[list[str], dict[str, int]]:
        """Return a partition's current data directories and each writer's last load in them."""
        version, last_rewritten_loads = self._index.get(partition, (0, {}))
        loads = sorted(map(Load.parse, (self.root / partition).values_of("load")))
        if not (version or loads):
            raise ValueError(f"{self.root.path}/{partition} was not written in loads")
        new_loads = [
            load
            for load in loads
            if load.number > last_rewritten_loads.get(load.writer, -1)
        ]
        rewrite_paths = [f"_rewrites/rewrite={version}/{partition}"]
        paths = [path for path in rewrite_paths if (self.root / path).exists()]
        paths += [f"{partition}/load={load}" for load in new_loads]
        return paths, last_rewritten_loads | {
            load.writer: load.number for load in new_loads
        }

    def _scan(self, schema: str, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        full_paths = [f"{self.root.path}/{path}" for path in paths]
        return file_reader(self.spark, schema).load(
            full_paths, recursiveFileLookup=True
        )


def resolve_lake_location(spark: SparkSession, path: str) -> Location:
    """Return the location of the latest snapshot if the lake is compacted, otherwise of `path`."""
    root = Location(spark, path)
    snapshots = root.values_of("snapshot")
    if not snapshots:
        return root
    if any(map(root.values_of, ("load", *DAY_COLUMNS))):
        raise ValueError(f"{path} is a compacted copy, but a job has appended to it")
    return root / f"snapshot={max(snapshots, key=int)}"


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read `msg_offset` and the nine fields of every valid message in a lake written by any job."""
    records_df = read_lake_records(spark, path)
    is_raw = "reject_reason" in records_df.columns
    return records_df.filter(is_valid()).drop("reject_reason") if is_raw else records_df


def read_lake_records(
    spark: SparkSession, path: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Read a lake's records, optionally limited to the date partitions from `first` to `last`.

    A raw lake of key/JSON pairs is decoded, and its rows get synthetic negative offsets and a
    `reject_reason` column. Raise ValueError if the lake has neither the typed nor the raw schema.
    """
    lake = Lake(spark, path)
    partitions = lake.days(first, last) if first or last else None
    typed_df = lake.read(schemas.LAKE_SCHEMA, partitions)
    columns = read_footer_columns(typed_df)
    if columns is None or columns >= set(schemas.REQUIRED_FIELDS):
        return typed_df
    if not columns >= set(StructType.fromDDL(schemas.RAW_LAKE_SCHEMA).names):
        raise ValueError(
            f"{path} is neither a typed nor a raw lake: it has {sorted(columns)}"
        )
    offset = (-1 - F.monotonically_increasing_id()).alias("msg_offset")
    raw_df = lake.read(schemas.RAW_LAKE_SCHEMA, partitions).select(
        offset, F.col("_2").alias("payload")
    )
    return decode_messages(raw_df).drop("payload")


def read_flat_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each flat record's `line`, as Parquet if `path` ends in `.parquet`, otherwise as text."""
    location = Location(spark, path)
    return read_files(location, "line STRING", PARQUET if location.is_parquet else TEXT)
