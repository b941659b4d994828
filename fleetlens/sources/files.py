"""File format definitions and batch and streaming file readers."""

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.sources.locations import Location

# Process a backlog in micro-batches that fit in a cluster's cache and are cheap to retry.
BYTES_PER_BATCH = 256 * 2**30

MAX_FILE_AGE_KEY = "spark.fleetlens.maxFileAge"
# By default, Spark ignores a new file whose timestamp is over a week older than the newest seen.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format and the options used for both reads and writes."""

    name: str
    options: dict[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
TEXT = FileFormat("text")

# Spark's CSV defaults trim spaces, escape with backslashes and end a record at any line break.
VERBATIM_CSV = FileFormat(
    "csv",
    {
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "quoteAll": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


def file_reader(
    spark: SparkSession, schema: str | StructType, file_format: FileFormat = PARQUET
) -> DataFrameReader:
    """Return a DataFrameReader for the given schema and file format."""
    return (
        spark.read.format(file_format.name)
        .schema(schema)
        .options(**file_format.options)
    )


def read_files(
    location: Location, schema: str, file_format: FileFormat = PARQUET
) -> DataFrame:
    """Read a file or, recursively, a directory. Raise an error if the path does not exist."""
    reader = file_reader(location.spark, schema, file_format)
    return reader.load(location.path, recursiveFileLookup=True)


def stream_files(
    location: Location,
    schema: str,
    file_format: FileFormat = PARQUET,
    limit: int | None = None,
) -> DataFrame:
    """Stream a file or a directory's existing and new files, at most `limit` per micro-batch.

    By default, the stream tracks every file name, so no file is skipped because of its timestamp.
    Set `MAX_FILE_AGE_KEY` to a duration such as `30d` to bound that state. Files that much older
    than the newest file read are then evicted, and new arrivals that old are skipped.
    """
    reader = location.spark.readStream.format(file_format.name).schema(schema)
    reader = reader.options(recursiveFileLookup=True, **file_format.options)
    reader = reader.option(
        "maxFileAge", location.spark.conf.get(MAX_FILE_AGE_KEY, _UNLIMITED_FILE_AGE)
    )
    if limit:
        reader = reader.option("maxFilesPerTrigger", limit)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.load(location.stream_path())


def read_footer_columns(df: DataFrame) -> set[str] | None:
    """Return the column names in the first input file's Parquet footer, or None if no files exist.

    This exposes declared columns that are missing from the files, which Spark would silently read
    as null. It does not trigger a Spark job.
    """
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    if not len(input_files):
        return None
    get_jvm_class = partial(getattr, spark._jvm)
    path = get_jvm_class("org.apache.hadoop.fs.Path")(
        get_jvm_class("java.net.URI")(input_files[0])
    )
    reader = get_jvm_class("org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), path)
        .getFileMetaData()
        .getSchema()
    )
    return {schema.getFieldName(i) for i in range(schema.getFieldCount())}


def source_file_name() -> Column:
    """Return a column with the name of each row's source file."""
    # Spark URI-encodes the name but leaves "+" as is. Escape it so it is not decoded as a space.
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
