"""Message topics backed by Kafka, or by a Parquet directory when no broker is available.

Both return rows of `MESSAGE_SCHEMA` and publish rows of `msg_key` and `msg_value`.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillstream.functions.time import processing_time
from tillstream.schema import MESSAGE_SCHEMA
from tillstream.sources.files import escape_glob

CONNECTOR = "kafka"

_KAFKA_SCHEME = "kafka://"
_ROWS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `messages_per_delivery` caps the micro-batch size, so a backlog is processed incrementally.
    """

    servers: str
    name: str
    messages_per_delivery: int = 10_000_000

    def subscription(self) -> dict[str, str]:
        """Return reader options: start new consumers at the latest offsets, tolerate data loss."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
        }

    def delivery(self) -> dict[str, str]:
        """Return writer options: `acks=all`, three retries and one in-flight request."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "3",
            "kafka.max.in.flight.requests.per.connection": "1",
        }

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the latest offsets, or resume from the query's checkpoint."""
        options = {
            **self.subscription(),
            "maxOffsetsPerTrigger": str(self.messages_per_delivery),
        }
        return self._load(spark, spark.readStream, options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages that the broker still retains."""
        return self._load(
            spark, spark.read, {**self.subscription(), "startingOffsets": "earliest"}
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish messages with at-least-once semantics."""
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format(CONNECTOR).options(**self.delivery()).mode("append").save()

    @staticmethod
    def _load(
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        options: dict[str, str],
    ) -> DataFrame:
        # Key skew puts most messages in one partition, so split its offset range across tasks.
        min_partitions = spark.sparkContext.defaultParallelism
        return from_kafka(
            reader.format(CONNECTOR)
            .options(**options, minPartitions=min_partitions)
            .load()
        )


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka connector records to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. `files_per_delivery` caps the micro-batch size."""

    path: str
    files_per_delivery: int | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from all files that the query has not processed yet."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.files_per_delivery:
            reader = reader.option("maxFilesPerTrigger", self.files_per_delivery)
        # Use a glob so that the path can be a single file or a directory that does not exist yet.
        parent, slash, name = escape_glob(self.path.rstrip("/")).rpartition("/")
        return reader.parquet(parent + slash + "{" + name.replace(",", r"\,") + "}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages."""
        reader = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", True)
        return reader.parquet(escape_glob(self.path))

    def publish(self, messages: DataFrame) -> None:
        """Publish new messages. Each write task creates its own topic partition."""
        self.append(
            messages.withColumns(
                {
                    "partition_id": F.xxhash64(
                        F.lit(uuid.uuid4().hex), F.spark_partition_id()
                    ),
                    "msg_offset": F.monotonically_increasing_id() % _ROWS_PER_TASK,
                    "appended_at": processing_time(),
                }
            )
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages from another topic, preserving partitions, offsets and timestamps."""
        messages.select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(self.path)


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, otherwise a `FolderTopic`.

    A Kafka address may end in `?messages_per_delivery=<number>`.
    """
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    address, _, max_messages = address.partition("?messages_per_delivery=")
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://host:port/topic, got {address}")
    return KafkaTopic(
        servers, name, int(max_messages or KafkaTopic.messages_per_delivery)
    )
