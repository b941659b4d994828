"""Mappings between photo IDs, file names and topic keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Drones use FILE_SUFFIX for their files; the object store uses OBJECT_SUFFIX.
FILE_SUFFIX = ".jpg"
OBJECT_SUFFIX = ".png"


def photo_key() -> Column:
    """Format the message's `image` as an integer string; null if absent, fractional or infinite."""
    image_id = F.col("image")
    id_string = F.coalesce(
        image_id.try_cast("bigint").cast("string"), F.format_string("%.0f", image_id)
    )
    return F.when(image_id % 1 == 0, id_string)


def photo_file_name(key: Column) -> Column:
    """Return the drone's file name for a photo key."""
    return F.concat(key, F.lit(FILE_SUFFIX))


def is_photo_file_name(file_name: Column) -> Column:
    """Check whether the file name corresponds to a valid photo key."""
    return file_name.rlike(rf"\A(?:0|-?[1-9][0-9]*)\Q{FILE_SUFFIX}\E\z")


def image_reject_reason() -> Column:
    """Return the reject reason for an image topic record, or null if it can be stored.

    Keys become object names, so they are restricted to safe characters to prevent path traversal.
    """
    key = F.col("msg_key")
    is_safe_key = key.isNotNull() & key.rlike(r"\A[A-Za-z0-9._-]{1,200}\z")
    return F.when(~is_safe_key, "bad_key").when(F.col("payload").isNull(), "no_payload")


def size_bytes(column_name: str) -> Column:
    """Return the length of a binary column in bytes."""
    return F.octet_length(column_name).cast("bigint")


def size_and_md5(column_name: str) -> list[Column]:
    """Return the `size_bytes` and `md5` of a binary column for use in reports."""
    return [
        size_bytes(column_name).alias("size_bytes"),
        F.md5(column_name).alias("md5"),
    ]


def content_hash(content: Column | str) -> Column:
    """Hash binary content so it can be compared without shuffling the raw bytes.

    Uses SHA-256 because MD5 collisions are easy to construct.
    """
    return F.unhex(F.sha2(content, 256))
