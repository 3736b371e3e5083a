"""Append-only logs of keyed text records, backed by Parquet files or a Kafka topic.

Both backends expose the ``schemas.LOG_RECORD`` schema, so jobs can use them interchangeably.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from pagepulse.schemas import LOG_RECORD
from pagepulse.session import preferred_settings
from pagepulse.sources.datasets import TABLE_SCHEMAS, table_path
from pagepulse.sources.files import HadoopPath

KAFKA_FORMAT = "kafka"
KAFKA_SCHEME = "kafka://"


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a file stream reader that processes every file regardless of age.

    By default Spark silently skips files over a week older than the newest one, such as a restored backlog.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="365000d"
    )


@dataclass(frozen=True)
class FileLog:
    """A log backed by a Parquet file or directory.

    Spark's file sink commits every batch exactly once. A published record inherits the position of
    its source record, so ordering across chained logs is independent of batch boundaries and
    clocks. ``files_per_batch`` splits a large backlog into micro-batches that are checkpointed
    separately.
    """

    path: str
    schema: StructType = LOG_RECORD
    files_per_batch: int = 10_000

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the log."""
        return spark.read.schema(self.schema).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the log, starting from the earliest record."""
        path = self.path
        if HadoopPath(spark, path).is_file():
            # The file source accepts only directories and glob patterns.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        return (
            file_stream_reader(spark, self.files_per_batch)
            .schema(self.schema)
            .parquet(path)
        )

    def append(self, records: DataFrame) -> None:
        """Append a batch of records. The log must not be the output of a streaming sink."""
        if HadoopPath(records.sparkSession, f"{self.path}/_spark_metadata").exists():
            raise ValueError(
                f"Readers of {self.path} see only what its stream commits. Append to another folder."
            )
        with preferred_settings(records.sparkSession):
            records.select(self.schema.names).write.mode("append").parquet(self.path)

    def sink(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends records to the log."""
        return (
            records.select(self.schema.names)
            .writeStream.format("parquet")
            .option("path", self.path)
        )


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    The brokers assign offsets, and delivery is at-least-once: a retried batch is published again. A stream
    without a checkpoint begins at the ``starting`` offset, either ``earliest`` or ``latest``.
    """

    servers: str
    topic: str
    starting: str = "earliest"
    records_per_batch: int = 100_000_000

    def _subscription(self, spark: SparkSession) -> dict[str, str | int]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            # Split offset ranges across tasks so that every core is used even with few or skewed partitions.
            "minPartitions": spark.sparkContext.defaultParallelism,
        }

    @property
    def _destination(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.topic}

    @staticmethod
    def _as_messages(records: DataFrame) -> DataFrame:
        return records.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )

    @staticmethod
    def _as_records(messages: DataFrame) -> DataFrame:
        return messages.select(
            F.col("timestamp").alias("logged_at"),
            F.col("partition").alias("log_partition"),
            F.col("offset").alias("log_offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""
        return self._as_records(
            spark.read.load(format=KAFKA_FORMAT, **self._subscription(spark))
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the topic."""
        options = {
            "startingOffsets": self.starting,
            "maxOffsetsPerTrigger": self.records_per_batch,
        }
        return self._as_records(
            spark.readStream.load(
                format=KAFKA_FORMAT, **self._subscription(spark), **options
            )
        )

    def sink(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends to the topic. Records with the same key go to the same partition."""
        return (
            self._as_messages(records)
            .writeStream.format(KAFKA_FORMAT)
            .options(**self._destination)
        )

    def append(self, records: DataFrame) -> None:
        """Append a batch of records."""
        self._as_messages(records).write.save(
            format=KAFKA_FORMAT, mode="append", **self._destination
        )


Log = FileLog | KafkaLog


def open_log(address: str) -> Log:
    """Open a Kafka log for ``kafka://host:port[,host:port]/topic``, or a file log for any other path."""
    if not address.startswith(KAFKA_SCHEME):
        return FileLog(address)
    servers, _, topic = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, got {address!r}.")
    return KafkaLog(servers, topic)


def open_table_log(data_dir: str, table_name: str) -> FileLog:
    """Open an input table in ``data_dir`` as a log that can be streamed."""
    return FileLog(table_path(data_dir, table_name), TABLE_SCHEMAS[table_name])
