"""Message topics: logs of ``(key, value)`` records read in batch or as a stream.

A topic is either a Kafka topic (Spark's ``kafka`` source and sink, when the
connector is on the classpath) or a folder of Parquet files holding the message
columns below.  Both give the same DataFrame shape, so the jobs do not care
which one they run on.  The folder form keeps the whole log, is replayable from
its first record and is what the test suite runs on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jobpulse.schemas import MESSAGE_DDL

MESSAGE_COLUMNS = ("topic_partition", "msg_offset", "msg_timestamp", "msg_key", "msg_value")


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``path`` names a Parquet folder; ``kafka_servers`` plus ``name`` name a Kafka
    topic instead.  ``options`` are passed to the Kafka source or sink.
    """

    path: str | None = None
    name: str | None = None
    kafka_servers: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.kafka_servers is not None


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message of the topic from its first offset (a batch read)."""
    if topic.is_kafka:
        df = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.kafka_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .options(**topic.options)
            .load()
        )
        return _from_kafka(df)
    return spark.read.schema(MESSAGE_DDL).option("recursiveFileLookup", "true").parquet(topic.path)


def read_topic_stream(
    spark: SparkSession,
    topic: Topic,
    starting: str = "latest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream.

    A Kafka topic starts at ``starting`` on the query's first start (``latest``
    skips what is already there) and at its checkpoint afterwards; a folder
    topic is always read from its start.
    """
    if topic.is_kafka:
        df = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.kafka_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", starting)
            .options(**topic.options)
            .load()
        )
        return _from_kafka(df)
    reader = spark.readStream.schema(MESSAGE_DDL).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic.path)


# Offsets of a folder topic: the writing task is the partition, and the offset
# is the write number (a publish call, or a stream's micro-batch id) in the high
# bits and the row's number within the task in the low 33 bits (Spark numbers
# rows per task below 2**33).
ROW_BITS = 33


def with_log_columns(messages: DataFrame, batch_id: int = 0) -> DataFrame:
    """Give new messages a partition, an offset unique within it, and a time."""
    task = F.spark_partition_id()
    row_in_task = F.monotonically_increasing_id() - F.shiftleft(task.cast("bigint"), ROW_BITS)
    base = F.shiftleft(F.lit(batch_id).cast("bigint"), ROW_BITS)
    return messages.select(
        task.alias("topic_partition"),
        (base + row_in_task).alias("msg_offset"),
        F.current_timestamp().alias("msg_timestamp"),
        F.col("msg_key").cast("binary").alias("msg_key"),
        F.col("msg_value").cast("binary").alias("msg_value"),
    )


def publish_messages(messages: DataFrame, topic: Topic) -> None:
    """Append ``(msg_key, msg_value)`` rows to the topic and wait for the write.

    The call returns once every record is acknowledged (Kafka) or committed
    (folder); a failed task is retried by Spark, and a failed job raises.  In a
    folder topic each call writes its own ``write=N`` sub-folder, so positions
    stay unique and grow from one publish to the next.
    """
    if topic.is_kafka:
        (
            messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.kafka_servers)
            .option("topic", topic.name)
            .options(**topic.options)
            .save()
        )
        return
    write_no = _next_write_number(messages.sparkSession, topic.path)
    with_log_columns(messages, write_no).write.mode("errorifexists").parquet(f"{topic.path}/write={write_no:012d}")


def _next_write_number(spark: SparkSession, path: str) -> int:
    """One more than the highest ``write=N`` sub-folder of a folder topic (0 if none).

    Only the folder's directory listing is read.  Folder topics assume one
    publisher at a time, as a single producer per topic does.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return 0
    numbers = [
        int(status.getPath().getName().split("=", 1)[1])
        for status in fs.listStatus(hpath)
        if status.isDirectory() and status.getPath().getName().startswith("write=")
    ]
    return max(numbers) + 1 if numbers else 0


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _folder_batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A finished micro-batch is left alone when it is replayed: new file names
        # would be new messages to streams that have read the old ones.
        if not path_exists(batch.sparkSession, f"{path}/batch={batch_id:012d}/_SUCCESS"):
            with_log_columns(batch, batch_id).write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")

    return write


def append_batch(messages: DataFrame, topic: Topic, batch_id: int) -> None:
    """Append one micro-batch of ``(msg_key, msg_value)`` rows; a folder topic takes each ``batch_id`` once."""
    if topic.is_kafka:
        publish_messages(messages, topic)
    else:
        _folder_batch_writer(topic.path)(messages, batch_id)


def topic_stream_writer(messages: DataFrame, topic: Topic, checkpoint: str) -> DataStreamWriter:
    """A stream writer appending ``(msg_key, msg_value)`` rows to the topic.

    The folder sink is exactly-once (each micro-batch owns one sub-folder, which a
    replay completes or leaves alone); the Kafka sink is at-least-once.  Both resume from
    ``checkpoint``.
    """
    if topic.is_kafka:
        return (
            messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.kafka_servers)
            .option("topic", topic.name)
            .options(**topic.options)
            .option("checkpointLocation", checkpoint)
        )
    return (
        messages.select("msg_key", "msg_value")
        .writeStream.foreachBatch(_folder_batch_writer(topic.path))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
