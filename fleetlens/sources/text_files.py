"""Read directories of UTF-8 text files line by line. Large files are split across tasks."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.delimited import split_lines
from fleetlens.sources import objects
from fleetlens.sources.files import TEXT, source_file_name, stream_files
from fleetlens.sources.locations import Location
from fleetlens.sources.tables import AppendTable, Load

BYTE_ORDER_MARK = "\ufeff"

# File names that Spark's file source treats as hidden or can't open.
_SPARK_SKIPPED_NAME_PATTERN = r"^[._]|:|\._COPYING_$"
# Spark returns no rows for a file that contains only a byte order mark (BOM).
_BOM_SIZE = len(BYTE_ORDER_MARK.encode())


class TextFolder:
    """A streaming source for a directory's existing and new files, except those matching `ignore`.

    Spark's file source reads most files. Those it would skip are fetched by name into the `inbox`
    table, which is unioned into the stream. Subdirectories starting with a dot or an underscore
    are treated as in-progress writes. Excluded files are logged and tracked in `skipped`.
    Compression is inferred from the file extension, such as `.gz`.
    """

    def __init__(
        self, spark: SparkSession, path: str, inbox: str, ignore: Sequence[str]
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.skipped: set[str] = set()
        self._inbox = AppendTable(spark, inbox, schemas.TEXT_FILES_SCHEMA)
        self._ignored = objects.glob_to_regex(ignore)

    def stream_lines(
        self, limit: int | None = None, keep_bom: bool = True
    ) -> DataFrame:
        """The `file_name`, `payload` and `split` of each line, with a file's byte order mark.

        A line ends at LF, CRLF or a lone CR. Blank lines are kept, which rules out the CSV reader.
        """
        name = source_file_name()
        path = F.col("_metadata.file_path")
        start = F.col("_metadata.file_block_start")
        payload = F.col("payload")
        needs_fallback = name.rlike(_SPARK_SKIPPED_NAME_PATTERN) | (
            F.col("_metadata.file_size") == _BOM_SIZE
        )
        if keep_bom:
            bom_stripped = self._opens_marked_file(F.when(start == 0, path))
            payload = F.concat(
                F.when(bom_stripped, BYTE_ORDER_MARK).otherwise(""), payload
            )
        lines_df = stream_files(self.root, "payload STRING", TEXT, limit)
        lines_df = lines_df.filter(~needs_fallback & ~name.rlike(self._ignored))
        lines_df = lines_df.select(name, payload, _file_split_id(path, start))

        self._inbox.root.create_folder()
        fallback_df = stream_files(
            self._inbox.root, schemas.TEXT_FILES_SCHEMA, limit=limit
        ).select(
            F.substring_index("file_name", "/", -1),
            F.explode(split_lines(F.col("content"))),
            _file_split_id(F.col("file_name"), F.lit(0).cast("bigint")),
        )
        return lines_df.union(fallback_df).toDF("file_name", "payload", "split")

    def sweep(self) -> None:
        """Ingest new files that Spark's file source skips into the inbox table."""
        pending, skipped = set(), set()
        for path, size in objects.list_objects(
            self.spark, self.root.path, recursive=True
        ).items():
            *subdirs, name = path.split("/")
            if re.match(self._ignored, name) or any(
                subdir[0] in "._" for subdir in subdirs
            ):
                skipped.add(path)
            elif size == _BOM_SIZE or re.search(_SPARK_SKIPPED_NAME_PATTERN, name):
                pending.add(path)
        objects.warn_skipped_files(self.root.path, list(skipped - self.skipped))
        self.skipped = skipped
        if pending:
            pending -= {
                row[0] for row in self._inbox.read().select("file_name").collect()
            }
        if pending:
            names_df = objects.parallelize_file_names(self.spark, list(pending))
            files_df = objects.fetch_objects(
                names_df, self.root.path, "file_name", "content"
            )
            load = Load("Sweep", len(self._inbox.loads()))
            self._inbox.append(
                files_df.withColumn("content", F.col("content").cast("string")), load
            )

    def _opens_marked_file(self, path: Column) -> Column:
        """Flag the first line of each file that starts with a BOM, which Spark strips."""
        create_checker = objects.make_prefix_checker(
            self.spark, self.root.path, BYTE_ORDER_MARK.encode()
        )

        @F.arrow_udf("boolean")
        def flag_bom_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            has_bom, previous_file = create_checker(), None
            for paths in batches:
                runs = pc.run_end_encode(paths)
                mask = np.zeros(len(paths), bool)
                for start, file in zip(
                    [0, *runs.run_ends.to_pylist()], runs.values.to_pylist()
                ):
                    mask[start] = file not in (None, previous_file) and has_bom(file)
                    previous_file = file
                yield pa.array(mask)

        return flag_bom_lines.asNondeterministic()(path)


def _file_split_id(path: Column, start: Column) -> Column:
    return F.struct(F.xxhash64(path).alias("file"), start.alias("start"))


def with_line_positions(lines_df: DataFrame, skip_header: bool = False) -> DataFrame:
    """Return each `payload` of a `stream_lines` batch with a `position` increasing within its file.

    The single shuffle also consolidates lines from many small files into a few partitions.
    """
    numbered_df = lines_df.withColumn("position", F.monotonically_increasing_id())
    if not skip_header:
        return numbered_df.select("position", "payload").hint("rebalance")
    # Each window partition is one file split, so it stays small regardless of file size.
    split_window = Window.partitionBy("split.file", "split.start").orderBy("position")
    is_header = (F.col("split.start") == 0) & (F.row_number().over(split_window) == 1)
    flagged_df = numbered_df.select("position", "payload", is_header.alias("is_header"))
    return flagged_df.filter("NOT is_header").drop("is_header")
