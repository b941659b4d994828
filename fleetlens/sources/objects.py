"""Read and write one file or object per row on the executors.

Spark has no file-per-row sink, and its binary file source skips empty files and certain names.
Each task opens only the objects its rows reference, using the session's S3 settings if present.
"""

import errno
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from fleetlens.session import get_parallelism
from fleetlens.sources.locations import Location

PARALLEL_REQUESTS = 16
OBJECTS_IN_MEMORY = 256
NAMES_PER_TASK = 10_000
UPLOADS = "_uploads"
# Non-data files: job success markers, checksums and incomplete uploads.
IGNORED_NAMES = ("_SUCCESS", ".*.crc", "*._COPYING_", "*.partial")

# Object stores where writes are atomic and a rename would cost an extra copy.
_ATOMIC_STORES = ("s3", "gcs")
# Maps Hadoop `fs.s3a.` settings to their PyArrow equivalents.
_S3_SETTINGS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _StoreConfig:
    """Connection settings a task needs to access a directory or bucket."""

    uri: str
    s3_settings: dict[str, str] = field(default_factory=dict, repr=False)

    def open(self) -> tuple[fs.FileSystem, str]:
        if self.s3_settings:
            return fs.S3FileSystem(**self.s3_settings), unquote(
                self.uri.removeprefix("s3://")
            )
        return fs.FileSystem.from_uri(self.uri)


def _resolve_store_config(spark: SparkSession, root: str) -> _StoreConfig:
    if not re.match(r"s3[an]?://", root):
        return _StoreConfig(Location(spark, root).uri)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    bucket = urlsplit(root).netloc

    def get_setting(name: str) -> str | None:
        return conf.get(f"fs.s3a.bucket.{bucket}.{name}") or conf.get(f"fs.s3a.{name}")

    settings = {
        arrow_key: get_setting(name)
        for name, arrow_key in _S3_SETTINGS.items()
        if get_setting(name)
    }
    if get_setting("connection.ssl.enabled") == "false":
        settings["scheme"] = "http"
    return _StoreConfig(f"s3://{root.partition('://')[2].rstrip('/')}", settings)


def write_objects(
    df: DataFrame, root: str, name: str, content: str, renames: bool = True
) -> DataFrame:
    """Lazily write each row's `content` to `<root>/<name>` and return `df` without that column.

    Writes happen when the result is evaluated. Names must be unique and contain no directories.
    Objects are overwritten in full, so task retries are idempotent. On object stores, or when
    `renames` is false, objects are written directly to their final path.
    """
    write = partial(
        _write_batches,
        _resolve_store_config(df.sparkSession, root),
        name,
        content,
        renames,
    )
    return df.mapInArrow(write, df.drop(content).schema)


def fetch_objects(df: DataFrame, root: str, name: str, content: str) -> DataFrame:
    """Add a `content` column with the bytes of `<root>/<name>`, or null for a missing object."""
    fetch = partial(
        _fetch_batches, _resolve_store_config(df.sparkSession, root), name, content
    )
    return df.mapInArrow(
        fetch, StructType([*df.schema, StructField(content, BinaryType())])
    )


def list_objects(
    spark: SparkSession, root: str, recursive: bool = False
) -> dict[str, int]:
    """Return file sizes keyed by path relative to `root`."""
    store, path = _resolve_store_config(spark, root).open()
    listing = store.get_file_info(fs.FileSelector(path, recursive=recursive))
    return {
        item.path[len(path) :].lstrip("/"): item.size
        for item in listing
        if item.is_file
    }


def parallelize_file_names(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return a sorted `file_name` DataFrame, range-partitioned to read the files in parallel."""
    num_partitions = max(
        min(len(names), get_parallelism(spark)), len(names) // NAMES_PER_TASK, 1
    )
    table = pa.table({"file_name": pa.array(names, pa.string())})
    partitioned_df = spark.createDataFrame(table).repartitionByRange(
        num_partitions, "file_name"
    )
    return partitioned_df.sortWithinPartitions("file_name")


def glob_to_regex(patterns: Sequence[str]) -> str:
    """Convert `*` and `?` glob patterns to a single regex valid in both Python and Java."""
    escaped = (
        re.escape(pattern).replace(r"\*", ".*").replace(r"\?", ".")
        for pattern in patterns
    )
    return f"(?s)^(?:{'|'.join(escaped)})$"


def scan_objects(
    spark: SparkSession, root: str, ignore: Sequence[str] = IGNORED_NAMES
) -> DataFrame:
    """Read a flat directory as `file_name` and `content`, sorted by name, including empty files.

    The directory is listed once. Only names matching `ignore` are skipped, with a warning.
    """
    names = list_objects(spark, root)
    is_ignored = re.compile(glob_to_regex(ignore)).match
    warn_skipped_files(root, [name for name in names if is_ignored(name)])
    names_df = parallelize_file_names(
        spark, [name for name in names if not is_ignored(name)]
    )
    return fetch_objects(names_df, root, "file_name", "content")


def warn_skipped_files(root: str, names: Sequence[str]) -> None:
    """Log a warning if any files under `root` were skipped."""
    if names:
        log.warning(
            "skipped %d files in %s, such as %s", len(names), root, sorted(names)[:10]
        )


def make_prefix_checker(
    spark: SparkSession, root: str, prefix: bytes
) -> Callable[[], Callable]:
    """Return a factory that tasks call to open the store and get a predicate on file URIs.

    The predicate checks whether the file's content starts with `prefix`.
    """
    address = _resolve_store_config(spark, root)

    def create_checker() -> Callable[[str], bool]:
        store, _ = address.open()

        def has_prefix(uri: str) -> bool:
            parts = urlsplit(uri)
            bucket = parts.netloc if store.type_name in _ATOMIC_STORES else ""
            with store.open_input_file(bucket + unquote(parts.path)) as stream:
                return stream.read(len(prefix)) == prefix

        return has_prefix

    return create_checker


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, OBJECTS_IN_MEMORY):
            yield batch.slice(start, OBJECTS_IN_MEMORY)


def _object_path(root: str, name: str) -> str:
    if any(part in ("", ".", "..") for part in name.split("/")):
        raise ValueError(f"{name!r} is not a plain object name")
    return f"{root}/{name}"


@contextmanager
def _request_map(store: fs.FileSystem) -> Iterator[Callable]:
    """Yield a `map` that is threaded for remote stores only, as threads slow down local I/O."""
    if store.type_name == "local":
        yield map
    else:
        with ThreadPoolExecutor(PARALLEL_REQUESTS) as pool:
            yield pool.map


def _write_batches(
    address: _StoreConfig,
    name: str,
    content: str,
    renames: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    store, root = address.open()
    in_place = not renames or store.type_name in _ATOMIC_STORES
    if not in_place:
        store.create_dir(f"{root}/{UPLOADS}")

    def put_object(object_name: str, data: bytes) -> None:
        target_path = _object_path(root, object_name)
        upload_path = (
            target_path if in_place else f"{root}/{UPLOADS}/{uuid.uuid4().hex}"
        )
        with store.open_output_stream(upload_path, compression=None) as stream:
            stream.write(data)
        if not in_place:
            store.move(upload_path, target_path)

    with _request_map(store) as map_fn:
        for chunk in _iter_chunks(batches):
            list(
                map_fn(
                    put_object,
                    chunk.column(name).to_pylist(),
                    chunk.column(content).to_pylist(),
                )
            )
            yield chunk.drop_columns(content)


def _fetch_batches(
    address: _StoreConfig, name: str, content: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store, root = address.open()

    def get_object(object_name: str) -> bytes | None:
        try:
            with store.open_input_file(_object_path(root, object_name)) as stream:
                return stream.read()
        except OSError as error:
            if (
                isinstance(error, FileNotFoundError)
                or error.errno == errno.ENAMETOOLONG
            ):
                return None
            raise

    with _request_map(store) as map_fn:
        for chunk in _iter_chunks(batches):
            names = chunk.column(name).dictionary_encode()
            blobs = pa.array(
                map_fn(get_object, names.dictionary.to_pylist()), pa.binary()
            )
            yield chunk.append_column(content, blobs.take(names.indices))
