"""Jobs that load historical tickets from files into a topic, an archive and a typed table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetlens.operators.decoding import decode_history
from fleetlens.sources.files import VERBATIM_CSV, stream_files
from fleetlens.sources.locations import Location
from fleetlens.sources.tables import AppendTable, Load
from fleetlens.streaming.job import StreamJob
from fleetlens.streaming.telemetry import LinePublish

ARCHIVE_SCHEMA = "msg_key STRING, payload STRING"
HISTORY_SCHEMA = (
    "drone_id DOUBLE, stat_message DOUBLE, address STRING, violation_code DOUBLE"
)


@dataclass(kw_only=True)
class HistoryPublish(LinePublish):
    """Publish all lines of a folder of history files to a topic, skipping each file's header."""

    has_header = True


@dataclass(kw_only=True)
class HistoryArchive(StreamJob):
    """Archive the history topic, without validation, as losslessly encoded headerless CSV."""

    topic: str
    archive: str
    interval: float = 3

    rereads_batch = False

    def __post_init__(self):
        self.lines = AppendTable(
            self.spark, self.archive, ARCHIVE_SCHEMA, file_format=VERBATIM_CSV
        )
        self.lines.root.create_folder()

    @property
    def home(self) -> str:
        return self.archive

    def source(self) -> DataFrame:
        return self.subscribe(self.topic).select("msg_key", "payload")

    def process(self, batch_df: DataFrame, load: Load) -> None:
        self.lines.append(batch_df, load)

    def result(self) -> DataFrame:
        return self.lines.read()


@dataclass(kw_only=True)
class HistoryLoad(StreamJob):
    """Parse well-formed archive lines into a typed Parquet table and quarantine the rest."""

    archive: str
    table: str
    quarantine: str

    def __post_init__(self):
        self.records = AppendTable(self.spark, self.table, HISTORY_SCHEMA)
        self.rejects = AppendTable(self.spark, self.quarantine, ARCHIVE_SCHEMA)

    @property
    def home(self) -> str:
        return self.table

    def source(self) -> DataFrame:
        archive = Location(self.spark, self.archive)
        return decode_history(
            stream_files(archive, ARCHIVE_SCHEMA, VERBATIM_CSV, self.batch_limit)
        )

    def process(self, batch_df: DataFrame, load: Load) -> None:
        self.records.append(batch_df.filter("well_formed"), load)
        self.rejects.append(batch_df.filter("NOT well_formed"), load)

    def result(self) -> DataFrame:
        return self.records.read()
