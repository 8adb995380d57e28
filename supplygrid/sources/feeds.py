"""Readers of the raw message feeds and of the job's stored tables.

A feed row is ``(msg_id, feed, arrival_ts, value)``: the broker's message id, the
subscription it was read from, its publish time and the untouched message body.
All readers declare their schema, so a batch read and a streaming read of the same
folder see the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

RATIO_SCHEMA = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("CELL_ID", T.StringType()),
    T.StructField("RATIO", T.DoubleType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("INSERTION_TIME", T.LongType()),
    T.StructField("TIMESTAMP", T.StringType()),
    T.StructField("CELL_ID", T.StringType()),
    T.StructField("VEHICLE_MODEL", T.StringType()),
    T.StructField("FREE_DRIVER_COUNT", T.LongType()),
    T.StructField("APP_OPEN_COUNT_ZERO_VEHICLES", T.LongType()),
    T.StructField("APP_OPEN_COUNT_NONZERO_VEHICLES", T.LongType()),
    T.StructField("TRIP_REQUEST_COUNT", T.LongType()),
    T.StructField("DEMAND", T.DoubleType()),
    T.StructField("SUPPLY", T.LongType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of raw feed messages (all feeds in one table)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_messages_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of message files, oldest file first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_ratios(spark: SparkSession, path: str) -> DataFrame:
    """The ratio entities: ``(entity_id, CELL_ID, RATIO)``."""
    return spark.read.schema(RATIO_SCHEMA).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored supply and demand history, ten columns."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the job's tables from a folder of ``<name>.parquet`` files."""
    readers = {
        "ride_messages": read_messages,
        "cell_ratios": read_ratios,
        "metrics_history": read_history,
    }
    return readers[name](spark, table_path(data_dir, name))


#: Number of each feed, which keeps the message ids of the feeds apart.
FEED_NUMBERS = {"driver": 0, "passenger": 1, "trip": 2}


def broker_message_id(feed: str, partition: Column, offset: Column) -> Column:
    """One number for a feed (2 bits), partition (20 bits) and offset (40 bits)."""
    return F.lit(FEED_NUMBERS[feed] << 60) + partition.cast("long") * F.lit(1 << 40) + offset


def read_kafka_feed(spark: SparkSession, bootstrap_servers: str, topic: str, feed: str,
                    starting_offsets: str = "latest") -> DataFrame:
    """One subscription read from Kafka as a stream of feed rows.

    Feed, partition and the broker's offset number the message, the record
    timestamp is the publish time and the record value is the body.  Needs Spark's
    Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        broker_message_id(feed, F.col("partition"), F.col("offset")).alias("msg_id"),
        F.lit(feed).alias("feed"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )
