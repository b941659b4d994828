"""Access to a fleet dataset: a directory with one `<table>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens import schemas
from fleetlens.sources.lake import read_lake

TABLES = {
    "telemetry_lake": schemas.LAKE_SCHEMA,
    "iot_topic": schemas.TEXT_TOPIC_SCHEMA,
    "alert_topic": schemas.TEXT_TOPIC_SCHEMA,
    "history_topic": schemas.TEXT_TOPIC_SCHEMA,
    "image_topic": schemas.BINARY_TOPIC_SCHEMA,
    "drone_logs": schemas.TEXT_FILES_SCHEMA,
    "history_files": schemas.TEXT_FILES_SCHEMA,
    "photo_files": schemas.BINARY_FILES_SCHEMA,
    "flat_records": schemas.FLAT_STORE_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    if table_name == "telemetry_lake":
        return read_lake(spark, table_path(data_dir, table_name))
    df = spark.read.schema(TABLES[table_name]).parquet(table_path(data_dir, table_name))
    # Job output has partition columns that are not part of the table schema, so drop them.
    return df.select(*StructType.fromDDL(TABLES[table_name]).names)
