"""The live UV topic on Kafka, and a file replay of it.

Both give the columns of :data:`helioguard.schemas.MESSAGE_SCHEMA`, so every
streaming job runs unchanged on either. Kafka needs Spark's Kafka connector
package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioguard.schemas import HEARTBEAT_TOPIC, MESSAGE_SCHEMA, UV_TOPIC


def topic_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows shaped as topic records: key and value as UTF-8 text."""
    return raw.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("arrival_ts"),
    )


def read_uv_topic(
    spark: SparkSession,
    servers: str,
    topic: str = UV_TOPIC,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Subscribe to the UV topic; the query checkpoint tracks the offsets.

    By default a query stops when offsets it has not read yet were removed
    from the topic, rather than silently skipping them.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return topic_records(reader.load())


def with_heartbeats(messages: DataFrame) -> DataFrame:
    """A live stream that also carries one heartbeat record a second.

    Spark runs no batch while no message comes. Heartbeats keep the batches of
    a quiet topic coming, so its intervals are reported as idle. Their topic is
    :data:`HEARTBEAT_TOPIC`; the live jobs tell them apart by it.
    """
    ticks = messages.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    given = {"topic": F.lit(HEARTBEAT_TOPIC), "arrival_ts": F.col("timestamp")}
    return messages.unionByName(
        ticks.select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA))
    )


def replay_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream topic records stored as Parquet files under ``path``; the file
    source records which files it has taken in the query checkpoint."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_records(df: DataFrame, key_col: str = "msg_key", value_col: str = "msg_value") -> DataFrame:
    """Key and value columns as UTF-8 bytes, the shape the Kafka sink writes."""
    return df.select(
        F.encode(F.col(key_col), "UTF-8").alias("key"), F.encode(F.col(value_col), "UTF-8").alias("value")
    )


def publish(df: DataFrame, servers: str, topic: str = UV_TOPIC) -> None:
    """Publish keyed UTF-8 records of a batch DataFrame to ``topic``."""
    (
        kafka_records(df)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
