"""Drone photo sources: a directory of `<image>.jpg` files or a Parquet table."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas
from fleetlens.functions.photos import photo_file_name, photo_key
from fleetlens.operators.photos import attach_photos
from fleetlens.sources.files import read_files
from fleetlens.sources.locations import Location
from fleetlens.sources.objects import fetch_objects


class PhotoSource(Protocol):
    def attach(self, messages_df: DataFrame) -> DataFrame:
        """Return one row per message, with its photo's bytes in `photo`, or null if not found."""


def open_photos(spark: SparkSession, path: str) -> PhotoSource:
    """Open `path` as a photo table if it ends in `.parquet`, otherwise as a photo directory."""
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"there are no photos at {path}")
    if location.is_parquet:
        return PhotoTable(read_files(location, schemas.BINARY_FILES_SCHEMA))
    return PhotoFolder(path)


@dataclass(frozen=True)
class PhotoFolder:
    """Photos fetched by file name, avoiding a directory listing, a shuffle and hot-key skew."""

    path: str

    def attach(self, messages_df: DataFrame) -> DataFrame:
        keyed_df = messages_df.withColumn("file_name", photo_file_name(photo_key()))
        return fetch_objects(keyed_df, self.path, "file_name", "photo").drop(
            "file_name"
        )


@dataclass(frozen=True)
class PhotoTable:
    """Photos stored as `file_name` and `content` rows and joined to the messages."""

    files: DataFrame

    def attach(self, messages_df: DataFrame) -> DataFrame:
        return attach_photos(messages_df, self.files)
