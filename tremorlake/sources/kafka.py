"""Read and write Kafka topics. Requires Spark's Kafka connector on the classpath."""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

MAX_MESSAGES_PER_BATCH = 100_000_000

# Maps each message column to the corresponding Kafka connector column.
RECORD_COLUMNS = {
    "msg_key": "key",
    "msg_value": "value",
    "msg_partition": "partition",
    "msg_offset": "offset",
    "sent_at": "timestamp",
}


@dataclass(frozen=True)
class KafkaTopic:
    servers: str
    name: str

    @classmethod
    def at(cls, location: str) -> "KafkaTopic | None":
        """Parse a kafka://host:port/name URL into a topic. Return None for any other location."""
        url = urlsplit(location)
        return cls(url.netloc, url.path.strip("/")) if url.scheme == "kafka" else None

    def load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the topic from the earliest offsets, as a batch or streaming DataFrame."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        if isinstance(reader, DataStreamReader):
            options["maxOffsetsPerTrigger"] = MAX_MESSAGES_PER_BATCH
        return as_messages(reader.format("kafka").options(**options).load())

    def send(self, messages: DataFrame) -> None:
        """Send messages with at-least-once delivery; this library's consumers treat duplicates as replays."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages.selectExpr("msg_key AS key", "msg_value AS value").write.format(
            "kafka"
        ).options(**options).save()


def as_messages(records: DataFrame) -> DataFrame:
    """Select and rename the Kafka connector's columns to match the message schema."""
    return records.select(*RECORD_COLUMNS.values()).toDF(*RECORD_COLUMNS)
