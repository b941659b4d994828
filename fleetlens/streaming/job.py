"""Base classes for streaming jobs: triggers, checkpointing and micro-batch handling."""

import logging
import threading
import time
import uuid
from abc import ABC, abstractmethod
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.sources.locations import Location
from fleetlens.sources.objects import IGNORED_NAMES
from fleetlens.sources.scratch import cached
from fleetlens.sources.tables import Load
from fleetlens.sources.text_files import TextFolder
from fleetlens.sources.topics import KAFKA_SCHEME, open_topic

PREVIEW_RECORDS = 10
# A `batch_limit` large enough to process any backlog in a single batch.
UNLIMITED_BATCH_SIZE = 2**31 - 1

log = logging.getLogger(__name__)


@dataclass(kw_only=True)
class StreamJob(ABC):
    """A checkpointed streaming query that passes each non-empty micro-batch to `process`.

    On restart, Spark replays the unfinished batch with the same rows and the same `Load`. Table
    writes are idempotent per `Load`, so a job can write to several tables exactly once.

    Common settings:
        interval: trigger interval in seconds.
        batch_limit: maximum files or Kafka records per batch; the default limit is high.
        checkpoint: checkpoint location; defaults to a folder under the job's main output.
        preview_chars: maximum characters logged per previewed record. Output is never truncated.
    """

    spark: SparkSession = field(kw_only=False, repr=False)
    interval: float = 10
    batch_limit: int | None = None
    checkpoint: str | None = None
    preview_chars: int = 500

    # Whether `process` scans a batch more than once, making it worth caching.
    rereads_batch: ClassVar[bool] = True
    output_mode: ClassVar[str] = "append"

    @property
    @abstractmethod
    def home(self) -> str:
        """The location of the job's main output."""

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame that the job consumes."""

    @abstractmethod
    def process(self, batch_df: DataFrame, load: Load) -> None:
        """Process one micro-batch and write the results."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output."""

    def start(self, until_caught_up: bool = False) -> StreamingQuery:
        """Start or resume the job. With `until_caught_up`, stop after the available records."""
        stream = (
            self.source()
            .writeStream.queryName(self.writer)
            .outputMode(self.output_mode)
        )
        stream = stream.option("checkpointLocation", self._checkpoint.path)
        if until_caught_up:
            stream = stream.trigger(availableNow=True)
        else:
            stream = stream.trigger(
                processingTime=f"{round(self.interval * 1000)} milliseconds"
            )
        return stream.foreachBatch(self._handle).start()

    def follow(self) -> None:
        """Run until the job is stopped or fails."""
        self.start().awaitTermination()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return `result()`."""
        self.start(until_caught_up=True).awaitTermination()
        return self.result()

    def subscribe(self, address: str, binary: bool = False) -> DataFrame:
        """Read a topic as a stream, with batches capped at `batch_limit`."""
        return open_topic(self.spark, address, binary).subscribe(self.batch_limit)

    @cached_property
    def writer(self) -> str:
        """The writer ID for this job's loads. It has the same lifetime as the checkpoint."""
        return self.remember("writer", f"{type(self).__name__}-{uuid.uuid4().hex[:12]}")

    def remember(self, key: str, value: str) -> str:
        """Persist `value` in the checkpoint folder if `key` is unset. Return the stored value."""
        if self.recall(key) is None:
            temp_file = self._checkpoint / f".{key}-{uuid.uuid4().hex}"
            temp_file.write_text(value)
            temp_file.move_to(self._checkpoint / key)
        return self.recall(key)

    def recall(self, key: str) -> str | None:
        """Return the value that `remember` stored under `key`, or None."""
        metadata_file = self._checkpoint / key
        return metadata_file.read_text() if metadata_file.exists() else None

    def require_unchanged(self, setting: str) -> None:
        """Raise if a setting that stored tables depend on has changed since the first run."""
        value = str(getattr(self, setting))
        if (stored_value := self.remember(setting, value)) != value:
            raise ValueError(
                f"this job was started with {setting} {stored_value}, not {value}"
            )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # A streaming aggregate must be published even when empty, and must be fully consumed.
        if self.output_mode == "append" and not self._preview(batch_df, batch_id):
            return
        with cached(batch_df) if self.rereads_batch else nullcontext():
            self.process(batch_df, Load(self.writer, batch_id))

    def _preview(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Log the first records of a batch and return whether it is non-empty.

        This runs before caching, which would force it to materialize a whole partition.
        """
        non_binary_cols = [
            column for column, dtype in batch_df.dtypes if dtype != "binary"
        ]
        records = batch_df.select(*non_binary_cols).head(PREVIEW_RECORDS)
        for record in records:
            preview = str(record.asDict())[: self.preview_chars]
            log.info("%s batch %d: %s", type(self).__name__, batch_id, preview)
        return bool(records)

    @cached_property
    def _checkpoint(self) -> Location:
        if not self.checkpoint and self.home.startswith(KAFKA_SCHEME):
            raise ValueError("a job that publishes to Kafka needs a checkpoint folder")
        default_path = f"{self.home}/_checkpoints/{type(self).__name__}"
        return Location(self.spark, self.checkpoint or default_path)


@dataclass(kw_only=True)
class FolderJob(StreamJob):
    """A job that streams lines from the text files in `folder`, skipping names in `ignore`."""

    folder: str
    ignore: tuple[str, ...] = IGNORED_NAMES

    @cached_property
    def files(self) -> TextFolder:
        """The source folder, with its inbox under the job's checkpoint location."""
        return TextFolder(
            self.spark, self.folder, (self._checkpoint / "inbox").path, self.ignore
        )

    def start(self, until_caught_up: bool = False) -> StreamingQuery:
        self.files.sweep()
        query = super().start(until_caught_up)
        if not until_caught_up:
            threading.Thread(
                target=self._keep_sweeping, args=(query,), daemon=True
            ).start()
        return query

    def _keep_sweeping(self, query: StreamingQuery) -> None:
        time.sleep(self.interval)
        while query.isActive:
            try:
                self.files.sweep()
            except Exception:
                log.exception(
                    "could not sweep %s; the next sweep will try again", self.folder
                )
            time.sleep(self.interval)
