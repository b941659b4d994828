"""Operators for attaching, matching and auditing message photos."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clock import MICROS
from fleetlens.functions.messages import is_alert, is_violation, has_photo_id
from fleetlens.functions.numbers import sum_columns
from fleetlens.functions.photos import (
    content_hash,
    image_reject_reason,
    is_photo_file_name,
    photo_file_name,
    photo_key,
    size_bytes,
)
from fleetlens.operators.joins import join_skewed
from fleetlens.operators.lake import deduplicate_messages
from fleetlens.sources.scratch import materialize

MAX_PUSHDOWN_NAMES = 1_000
MAX_BROADCAST_NAMES = 500_000
PHOTOS_PER_TASK = 10_000


def attach_photos(
    messages: DataFrame,
    files: DataFrame,
    max_broadcast_names: int = MAX_BROADCAST_NAMES,
    max_pushdown_names: int = MAX_PUSHDOWN_NAMES,
) -> DataFrame:
    """Return one row per message, with the referenced file's `content` as `photo` (null if missing)."""
    keyed_messages = messages.withColumn("file_name", photo_file_name(photo_key()))
    photos = files.select("file_name", F.col("content").alias("photo"))
    file_names = keyed_messages.select("file_name").dropna()
    if (name_count := file_names.count()) <= min(
        max_pushdown_names, max_broadcast_names
    ):
        # Predicate pushdown lets the scan skip non-matching pages of a sorted table.
        photos = photos.filter(
            F.col("file_name").isin({row[0] for row in file_names.collect()})
        )
    elif name_count <= max_broadcast_names:
        # Prefilter with a broadcast semi join so that only referenced photos are shuffled.
        photos = photos.join(F.broadcast(file_names), "file_name", "left_semi")
    joined = join_skewed(
        keyed_messages, photos, "file_name", "msg_offset", "left", PHOTOS_PER_TASK
    )
    return joined.drop("file_name")


def get_latest_photos(records: DataFrame, suffix: str) -> DataFrame:
    """Return the `object_name` and latest `payload` by `msg_offset` for each image topic key."""
    return records.groupBy(F.concat("msg_key", F.lit(suffix)).alias("object_name")).agg(
        F.max("msg_offset").alias("msg_offset"),
        F.max_by("payload", "msg_offset").alias("payload"),
    )


def missing_photos(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Return referenced images that are missing from `files`, with counts of affected messages."""
    referenced_images = (
        messages.filter(has_photo_id())
        .groupBy("image")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_alert()).alias("alerts"),
            F.min("msg_offset").alias("first_offset"),
        )
    )
    return referenced_images.join(
        files, photo_file_name(photo_key()) == F.col("file_name"), "left_anti"
    )


def find_orphan_photos(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Return files that no message references, flagging invalid file names in `reason`."""
    images = messages.filter(has_photo_id()).select("image").distinct()
    referenced_files = images.select(photo_file_name(photo_key()).alias("file_name"))
    reason = F.when(is_photo_file_name(F.col("file_name")), "unreferenced").otherwise(
        "bad_name"
    )
    return (
        files.select("file_name", size_bytes("content").alias("size_bytes"))
        .join(referenced_files, "file_name", "left_anti")
        .withColumn("reason", reason)
    )


def find_duplicate_photos(files: DataFrame) -> DataFrame:
    """Return non-empty files with duplicate content, along with each group's first file name."""
    digests = materialize(
        files.filter(size_bytes("content") > 0).select(
            "file_name",
            F.md5("content").alias("md5"),
            size_bytes("content").alias("size_bytes"),
            content_hash("content").alias("content_id"),
        )
    )
    groups = (
        digests.groupBy("content_id")
        .agg(F.count("*").alias("copies"), F.min("file_name").alias("first_file"))
        .filter(F.col("copies") > 1)
    )
    return join_skewed(digests, groups, "content_id", spread_by="file_name").drop(
        "content_id"
    )


def find_reused_evidence(messages: DataFrame) -> DataFrame:
    """Return images referenced by multiple distinct violations. Resends do not count as reuse."""
    return (
        deduplicate_messages(messages.filter(is_violation() & has_photo_id()))
        .groupBy("image")
        .agg(
            F.count("*").alias("tickets"),
            F.count_distinct("drone_id").alias("drones"),
            (F.min("violation_code") < F.max("violation_code")).alias("mixed_codes"),
            F.min("msg_offset").alias("first_ticket"),
        )
        .filter(F.col("tickets") > 1)
    )


def audit_image_topic(image_topic: DataFrame, files: DataFrame) -> DataFrame:
    """Report, per valid key, whether the latest or an earlier payload matches the drone's file."""
    sent = image_topic.filter(image_reject_reason().isNull()).select(
        photo_file_name(F.col("msg_key")).alias("file_name"),
        content_hash("payload").alias("content_id"),
        "msg_key",
        "msg_offset",
    )
    originals = files.select("file_name", content_hash("content").alias("content_id"))
    versions = (
        sent.unionByName(originals, allowMissingColumns=True)
        .groupBy("file_name", "content_id")
        .agg(
            F.max("msg_key").alias("msg_key"),
            F.count("msg_offset").alias("records"),
            F.max("msg_offset").alias("last_offset"),
            F.bool_or(F.isnull("msg_offset")).alias("is_original"),
        )
    )
    was_sent = F.col("records") > 0
    status = (
        F.when(~F.bool_or("is_original"), "no_original")
        .when(F.max_by("is_original", "last_offset"), "intact")
        .when(F.bool_or(F.col("is_original") & was_sent), "overwritten")
        .otherwise("different")
    )
    key_stats = versions.groupBy("file_name").agg(
        F.max("msg_key").alias("msg_key"),
        *sum_columns("records"),
        F.count_if(was_sent).alias("versions"),
        F.max("last_offset").alias("last_offset"),
        status.alias("status"),
    )
    return key_stats.filter(was_sent).drop("file_name")


def join_first_photo_within(
    messages: DataFrame, photos: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Add `photo`, the lowest-offset photo with the same key within the arrival tolerance.

    Both inputs must have `msg_offset`, `msg_key` and `arrived_us`. A photo matches if it arrived
    at most `tolerance_seconds` before or after the message.

    A range join would explode because placeholder ids are very common in both inputs. Instead,
    time is split into buckets exactly as long as a photo's match interval, so each interval covers
    the end of one bucket and the start of the next. A running minimum in each direction finds the
    first photo. It runs over distinct timestamps rather than records, because a bulk load can put
    any number of records on the same timestamp.
    """
    tolerance_us = tolerance_seconds * MICROS
    arrival = F.col("arrived_us")
    timestamp = F.col("instant")
    photo = F.col("photo")
    interval_bounds = photos.select(
        "msg_key",
        F.struct("msg_offset", "size_bytes", "arrived_us").alias("photo"),
        F.posexplode(F.array(arrival - tolerance_us, arrival + tolerance_us)).alias(
            "is_end", "instant"
        ),
    )
    queries = messages.withColumn("instant", arrival)
    events = (
        queries.select("msg_key", timestamp)
        .dropna()
        .unionByName(interval_bounds, allowMissingColumns=True)
        .groupBy("msg_key", timestamp)
        .agg(
            F.min(F.when(F.col("is_end") == 0, photo)).alias("beginning"),
            F.min(F.when(F.col("is_end") == 1, photo)).alias("ending"),
            F.bool_or(F.isnull("is_end")).alias("is_asked"),
        )
        .withColumn("span", timestamp - F.pmod(timestamp, F.lit(2 * tolerance_us)))
    )

    bucket_window = Window.partitionBy("msg_key", "span")
    forward_min = F.min("beginning").over(bucket_window.orderBy(timestamp))
    backward_min = F.min("ending").over(bucket_window.orderBy(timestamp.desc()))
    join_key = F.struct("msg_key", timestamp).alias("moment")
    lookup = events.select(
        join_key, F.least(forward_min, backward_min).alias("photo"), "is_asked"
    )
    matched = join_skewed(
        queries.select("*", join_key),
        lookup.filter("is_asked"),
        "moment",
        "msg_offset",
        "left",
    )
    return matched.select(*messages.columns, "photo")
