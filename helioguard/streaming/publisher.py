"""The poll publisher: stored provider responses become live messages.

Each response with a UV result is encoded as a keyed message and published
to the UV topic; responses without one are set aside with the reason and
never stop the job. The streaming form checkpoints its progress, so after a
restart each response is published once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioguard.operators.responses import encode_messages, flatten_responses, response_rejects
from helioguard.schemas import POLLED_CITY, UV_TOPIC
from helioguard.sources import kafka
from helioguard.streaming.sinks import BatchLog, foreach_batch, run_to_completion


def poll_messages(responses: DataFrame, city: str = POLLED_CITY) -> DataFrame:
    """(msg_key, msg_value) of every response with a result."""
    return encode_messages(flatten_responses(responses), city).select("msg_key", "msg_value")


class TopicSink:
    """Where published records go: a Kafka topic, or (without brokers) a
    Parquet folder holding the same topic, key and value records."""

    def __init__(self, topic: str = UV_TOPIC, servers: str | None = None, folder: str | None = None):
        if not servers and not folder:
            raise ValueError("give Kafka servers or a folder")
        self.topic, self.servers, self.folder = topic, servers, folder

    def publish(self, records: DataFrame, batch_id: int) -> None:
        if self.servers:
            kafka.publish(records, self.servers, self.topic)
        else:
            BatchLog(self.folder).write(records.withColumn("topic", F.lit(self.topic)), batch_id)


def publish_polls(
    responses: DataFrame,
    sink: TopicSink,
    rejects_dir: str,
    checkpoint: str,
    city: str = POLLED_CITY,
    trigger: dict | None = None,
) -> None:
    """Publish the messages of a stream of stored responses and write the
    responses without a result to ``rejects_dir``.

    Each micro-batch is parsed once. A replayed batch rewrites its own
    rejects folder; with Kafka, a batch replayed after a failure in the
    middle of sending may repeat records of that batch (Kafka's sink is
    at-least-once).
    """
    rejects_log = BatchLog(rejects_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            sink.publish(poll_messages(batch, city), batch_id)
            rejects_log.write(response_rejects(batch), batch_id)
        finally:
            batch.unpersist()

    run_to_completion(foreach_batch(responses, write), checkpoint, trigger)
