"""Jobs that publish photos, store them as objects, and match them to their messages."""

import math
import re
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens import schemas
from fleetlens.functions.clock import MICROS, arrival_day, arrival_micros, utc_day
from fleetlens.functions.json_text import message_to_json
from fleetlens.functions.messages import is_valid, has_photo_id, topic_key
from fleetlens.functions.photos import (
    OBJECT_SUFFIX,
    image_reject_reason,
    photo_key,
    size_bytes,
)
from fleetlens.operators.decoding import decode_messages_with_field
from fleetlens.operators.photos import join_first_photo_within, get_latest_photos
from fleetlens.session import get_parallelism
from fleetlens.sources.files import stream_files
from fleetlens.sources.lake import resolve_lake_location
from fleetlens.sources.objects import (
    fetch_objects,
    list_objects,
    parallelize_file_names,
    write_objects,
)
from fleetlens.sources.photos import open_photos
from fleetlens.sources.scratch import cached
from fleetlens.sources.tables import AppendTable, Load
from fleetlens.sources.topics import create_topic
from fleetlens.streaming.job import StreamJob


@dataclass(kw_only=True)
class PhotoPublish(StreamJob):
    """Publish the photo each message references, or write the message to `missing` if not found."""

    topic: str
    photos: str
    image_topic: str
    missing: str

    def __post_init__(self):
        self.output = create_topic(self.spark, self.image_topic, binary=True)
        self.unillustrated = AppendTable(self.spark, self.missing, schemas.LAKE_SCHEMA)

    @property
    def home(self) -> str:
        return self.image_topic

    def source(self) -> DataFrame:
        messages_df = decode_messages_with_field(self.subscribe(self.topic), "image")
        return messages_df.select("msg_offset", *schemas.MESSAGE_FIELDS)

    def process(self, batch_df: DataFrame, load: Load) -> None:
        with cached(
            open_photos(self.spark, self.photos).attach(batch_df)
        ) as enriched_df:
            matched_df = enriched_df.filter(F.isnotnull("photo")).select(
                "msg_offset",
                photo_key().alias("msg_key"),
                F.col("photo").alias("payload"),
            )
            self.output.publish(matched_df, load)
            self.unillustrated.append(enriched_df.filter(F.isnull("photo")), load)

    def result(self) -> DataFrame:
        return self.output.read()


@dataclass(kw_only=True)
class DronePublish(PhotoPublish):
    """Replay stored messages as the drones sent them: JSON to `topic`, photos to `image_topic`."""

    lake: str
    key_by_drone: bool = False

    rereads_batch = False

    def __post_init__(self):
        super().__post_init__()
        self.telemetry = create_topic(self.spark, self.topic)

    def source(self) -> DataFrame:
        return stream_files(
            resolve_lake_location(self.spark, self.lake),
            schemas.LAKE_SCHEMA,
            limit=self.batch_limit,
        )

    def process(self, batch_df: DataFrame, load: Load) -> None:
        key_cols = [topic_key()] if self.key_by_drone else []
        records_df = batch_df.select(
            "msg_offset", *key_cols, message_to_json().alias("payload")
        )
        self.telemetry.publish(records_df, load)
        super().process(batch_df.filter(has_photo_id()), load)


@dataclass(kw_only=True)
class ImageStore(StreamJob):
    """Upsert the image topic's photos to `<root>/<key><suffix>`, keeping the latest by offset.

    The object `manifest`, which also holds the checkpoint, and the `quarantine` require atomic
    renames. They default to `<root>/_store` and must be set explicitly when `root` is a bucket.
    """

    topic: str
    root: str
    suffix: str = OBJECT_SUFFIX
    manifest: str | None = None
    quarantine: str | None = None

    renames: ClassVar[bool] = True

    def __post_init__(self):
        if not re.fullmatch(r"(\.[A-Za-z0-9]+)+", self.suffix):
            raise ValueError(
                f"{self.suffix!r} is not a file suffix such as {OBJECT_SUFFIX}"
            )
        if re.match(r"(s3[an]?|gs)://", self.root) and not (
            self.manifest and self.quarantine
        ):
            raise ValueError("a bucket needs a manifest and a quarantine outside of it")
        manifest = self.manifest or f"{self.root}/_store/manifest"
        quarantine = self.quarantine or f"{self.root}/_store/quarantine"
        manifest_schema = "object_name STRING, msg_offset BIGINT"
        quarantine_schema = f"{schemas.BINARY_TOPIC_SCHEMA}, reject_reason STRING"
        self.written = AppendTable(self.spark, manifest, manifest_schema)
        self.rejects = AppendTable(self.spark, quarantine, quarantine_schema)
        self._highest_offset = -math.inf

    @property
    def home(self) -> str:
        return self.manifest or self.root

    def start(self, until_caught_up: bool = False) -> StreamingQuery:
        if self.written.loads():
            max_offset = F.zeroifnull(F.max("msg_offset"))
            self._highest_offset = self.written.read().agg(max_offset).first()[0]
        return super().start(until_caught_up)

    def source(self) -> DataFrame:
        records_df = self.subscribe(self.topic, binary=True)
        return records_df.withColumn("reject_reason", image_reject_reason())

    def process(self, batch_df: DataFrame, load: Load) -> None:
        photos_df = get_latest_photos(batch_df.filter(is_valid()), self.suffix)
        min_offset, max_offset = batch_df.agg(
            F.min("msg_offset"), F.max("msg_offset")
        ).first()
        if min_offset < self._highest_offset:
            # Only an out-of-order batch can contain photos that have already been superseded.
            stored_df = self.written.read().filter(F.col("msg_offset") > min_offset)
            is_stale = F.expr(
                "object_name = stored_name AND msg_offset < stored_offset"
            )
            photos_df = photos_df.join(
                stored_df.toDF("stored_name", "stored_offset"), is_stale, "left_anti"
            )
        self._highest_offset = max(self._highest_offset, max_offset)
        manifest_df = write_objects(
            photos_df, self.root, "object_name", "payload", self.renames
        )
        self.written.append(manifest_df, load)
        self.rejects.append(batch_df.filter(~is_valid()), load)

    def result(self) -> DataFrame:
        """Return each object's `object_name` and its `content` as read from the store."""
        # Repartition explicitly: Spark would size tasks by the names, not by the objects' sizes.
        names_df = self.written.read().repartition(
            get_parallelism(self.spark), "object_name"
        )
        names_df = names_df.select("object_name").distinct()
        return fetch_objects(names_df, self.root, "object_name", "content")


@dataclass(kw_only=True)
class BucketSync(ImageStore):
    """Sync photos to an already populated bucket, without writing any other files to it.

    Each photo is written directly to its final name. The first run records the existing objects.
    """

    manifest: str = field()
    quarantine: str = field()

    renames = False

    def start(self, until_caught_up: bool = False) -> StreamingQuery:
        if not self.written.has(initial_load := Load("Found")):
            names_df = parallelize_file_names(
                self.spark, list(list_objects(self.spark, self.root))
            )
            manifest_df = names_df.selectExpr(
                "file_name AS object_name", "bigint(NULL) AS msg_offset"
            )
            self.written.append(manifest_df, initial_load)
        return super().start(until_caught_up)

    def result(self) -> DataFrame:
        """Return each object, its `last_offset` and `state`: 'kept', 'overwritten' or 'created'."""
        last_offset = F.max("msg_offset")
        existed = F.bool_or(F.isnull("msg_offset"))
        state = (
            F.when(last_offset.isNull(), "kept")
            .when(existed, "overwritten")
            .otherwise("created")
        )
        manifest_df = self.written.read().repartition(
            get_parallelism(self.spark), "object_name"
        )
        objects_df = manifest_df.groupBy("object_name").agg(
            last_offset.alias("last_offset"), state.alias("state")
        )
        return fetch_objects(objects_df, self.root, "object_name", "content")


@dataclass(kw_only=True)
class PhotoMatch(StreamJob):
    """Join each message that references a photo to the first matching photo in its arrival window.

    A message is written immediately, matched or not, and again if a later batch has a better match.
    Output is therefore not delayed when the streams are idle, and either stream can lag behind the
    other. Each batch rereads only the records that arrived within `patience` seconds of it.
    """

    topic: str
    image_topic: str
    table: str
    patience: int = 600

    def __post_init__(self):
        arrival_fields = "msg_offset BIGINT, msg_key STRING, arrived_us BIGINT"
        photo_schema = f"{arrival_fields}, size_bytes BIGINT, day DATE"
        match_schema = (
            f"{arrival_fields}, drone_id DOUBLE, image DOUBLE,"
            " photo_offset BIGINT, size_bytes BIGINT, delay_us BIGINT, day DATE"
        )
        self.matches = AppendTable(self.spark, self.table, match_schema, "day")
        self.photos = AppendTable(
            self.spark, f"{self.table}/_state/photos", photo_schema, "day"
        )

    @property
    def home(self) -> str:
        return self.table

    def source(self) -> DataFrame:
        arrival_cols = [
            "msg_offset",
            arrival_micros().alias("arrived_us"),
            arrival_day().alias("day"),
        ]
        messages_df = decode_messages_with_field(
            self.subscribe(self.topic), "image"
        ).select(*arrival_cols, photo_key().alias("msg_key"), "drone_id", "image")
        photos_df = (
            self.subscribe(self.image_topic, binary=True)
            .dropna(subset=["msg_key", "payload"])
            .select(*arrival_cols, "msg_key", size_bytes("payload").alias("size_bytes"))
        )
        return messages_df.unionByName(photos_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, load: Load) -> None:
        days, in_window = self._reach(batch_df)
        new_photos_df = batch_df.filter(~has_photo_id()).select(
            *self.photos.schema.names
        )
        photos_df = self.photos.read(days).filter(in_window).unionByName(new_photos_df)
        new_messages_df = batch_df.filter(has_photo_id()).withColumn(
            "is_new", F.lit(True)
        )
        stored_df = _select_best_matches(self.matches.read(days).filter(in_window))
        messages_df = stored_df.unionByName(new_messages_df, allowMissingColumns=True)

        photo = F.col("photo")
        stored_offset = F.col("photo_offset")
        is_better = photo.isNotNull() & (
            stored_offset.isNull() | (photo["msg_offset"] < stored_offset)
        )
        match_cols = {
            "photo_offset": photo["msg_offset"],
            "size_bytes": photo["size_bytes"],
            "delay_us": photo["arrived_us"] - F.col("arrived_us"),
        }
        updates_df = join_first_photo_within(
            messages_df, photos_df, self.patience
        ).filter(F.col("is_new") | is_better)
        self.matches.append(updates_df.withColumns(match_cols), load)
        self.photos.append(new_photos_df, load)

    def result(self) -> DataFrame:
        return _select_best_matches(self.matches.read()).drop(
            "msg_key", "arrived_us", "day"
        )

    def _reach(self, batch_df: DataFrame) -> tuple[list[str], Column]:
        """Return the day partitions and arrival-time predicate for the batch's join candidates."""
        arrived_us = F.col("arrived_us")
        tolerance_us = self.patience * MICROS
        first_day, last_day = (
            utc_day((arrived_us + delta) / MICROS)
            for delta in (-tolerance_us, tolerance_us)
        )
        days = F.flatten(F.collect_set(F.sequence(first_day, last_day))).cast(
            "array<string>"
        )
        days, min_us, max_us = batch_df.agg(
            F.array_distinct(days), F.min(arrived_us), F.max(arrived_us)
        ).first()
        return days, arrived_us.between(min_us - tolerance_us, max_us + tolerance_us)


def _select_best_matches(matches_df: DataFrame) -> DataFrame:
    sort_key = F.struct(F.isnull("photo_offset"), "photo_offset")
    best_match = F.min_by(F.struct(*matches_df.columns), sort_key).alias("best")
    return matches_df.groupBy("msg_offset").agg(best_match).select("best.*")
