"""Test helpers for building messages, topics and directories. All data is synthetic."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas

# Midnight UTC at the start of Saturday, 2025-04-12.
START_EPOCH_SECONDS = 1_744_416_000
METRES_PER_DEGREE = 6_371_000 * math.pi / 180

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def make_message(**fields: float | None) -> dict:
    """Build a message with normal readings, overriding the given fields."""
    defaults = (
        1.0,
        0.0,
        48.5,
        2.25,
        float(START_EPOCH_SECONDS),
        80.0,
        15.0,
        None,
        None,
    )
    return dict(zip(schemas.MESSAGE_FIELDS, defaults)) | fields


def values(fields: dict) -> tuple:
    """Return a message's nine values in schema order."""
    return tuple(fields[name] for name in schemas.MESSAGE_FIELDS)


def payload(**fields) -> str:
    """Serialize the result of `make_message` as JSON, omitting null fields."""
    non_null_fields = {
        name: value
        for name, value in make_message(**fields).items()
        if value is not None
    }
    return json.dumps(non_null_fields)


def epoch_to_datetime(seconds: float) -> datetime:
    """Convert epoch seconds to a naive UTC datetime for `arrived_at`."""
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def records(payloads: Iterable, first_offset: int = 0) -> list[tuple]:
    """Build topic records with null keys and arrival times one second apart."""
    offset_payloads = enumerate(payloads, first_offset)
    return [
        (offset, epoch_to_datetime(START_EPOCH_SECONDS + offset), None, value)
        for offset, value in offset_payloads
    ]


def make_lake_rows(messages: Iterable[dict]) -> list[tuple]:
    """Build lake rows, defaulting `msg_offset` to each message's index."""
    return [
        (message.get("msg_offset", index), *values(message))
        for index, message in enumerate(messages)
    ]


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[sql_type])
            for index, (name, sql_type) in enumerate(columns)
        }
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def lake(spark: SparkSession, messages: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, schemas.LAKE_SCHEMA, make_lake_rows(messages))


def append_parquet_file(directory: Path, schema: str, rows: Sequence[tuple]) -> str:
    """Atomically add a Parquet file to a table or topic, so streams never read a partial file."""
    directory.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(directory.glob('part-*'))):03d}.parquet"
    pq.write_table(make_arrow_table(schema, rows), directory / f".{name}")
    (directory / f".{name}").rename(directory / name)
    return str(directory)


def write_files(directory: Path, files: dict[str, str | bytes]) -> str:
    """Write text or binary files to a directory."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def write_lake_dataset(directory: Path, messages: Iterable[dict]) -> str:
    """Write a dataset containing only the telemetry lake table."""
    append_parquet_file(
        directory / "telemetry_lake.parquet",
        schemas.LAKE_SCHEMA,
        make_lake_rows(messages),
    )
    return str(directory)
