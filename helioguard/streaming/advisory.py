"""The live UV advisory: decoded readings, rejects, and the 21-second mean
UV with sun-protection advice, as restart-safe streaming queries.

Every function takes a streaming DataFrame of topic records (the columns of
:data:`helioguard.schemas.MESSAGE_SCHEMA`, as :func:`read_uv_topic` or a
file replay provides them), an output folder and a checkpoint folder. The
checkpoint records the source offsets and the aggregation state, so a
stopped job restarts where it left off, neither losing nor double counting
messages.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from helioguard.functions.advice import advice_text
from helioguard.functions.parsing import utc_day
from helioguard.operators import intervals, messages as M
from helioguard.schemas import ADVICE_INTERVAL, UV_TOPIC
from helioguard.sources.kafka import read_uv_topic, with_heartbeats
from helioguard.sources.sinks import print_rows
from helioguard.streaming.sinks import (
    AppendTable,
    BatchLog,
    MergedTable,
    foreach_batch,
    run_to_completion,
    start_query,
    wait_for,
)


@dataclass(frozen=True)
class LiveBatch:
    """One micro-batch of the live job: when it ran, its readings, the
    heartbeats beside them, and what was measured while they were written."""

    batch_id: int
    time: datetime
    readings: DataFrame
    idle: DataFrame
    accepted: int
    rejected: int
    avg_uv: float | None

    def print(self) -> None:
        """The batch's time, all its readings, and its mean UV with advice."""
        title = f"========= {self.time:%Y-%m-%d %H:%M:%S} UTC, batch {self.batch_id} ========="
        if self.accepted:
            print_rows(self.readings, self.accepted, title)
        else:
            print(title)
        print(f"{self.accepted} readings, {self.rejected} rejected, mean UV {self.avg_uv}: {advice_text(self.avg_uv)}", flush=True)


def _readings_and_rejects_query(
    messages: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None,
    also: Callable[[LiveBatch], None] | None = None,
):
    readings_log = BatchLog(f"{out_dir}/readings")
    rejects_log = BatchLog(f"{out_dir}/rejects")

    def write(batch: DataFrame, batch_id: int) -> None:
        time = datetime.now(timezone.utc)
        batch = batch.persist()
        try:
            tokenized = M.with_tokens(batch.where(~M.is_heartbeat()))
            readings, rejects = M.accepted_rows(tokenized), M.rejected_rows(tokenized)
            # Measured by the jobs that write the rows.
            taken, refused = Observation(), Observation()
            readings_log.write(readings.observe(taken, F.count("*").alias("n"), F.avg("uv_index").alias("avg_uv")), batch_id)
            rejects_log.write(rejects.observe(refused, F.count("*").alias("n")), batch_id)
            if also:
                mean = taken.get.get("avg_uv")
                also(LiveBatch(batch_id, time, readings, M.idle_readings(batch), taken.get["n"], refused.get["n"], mean))
        finally:
            batch.unpersist()

    query = start_query(foreach_batch(messages, write), checkpoint, trigger)
    return query, readings_log, rejects_log


def readings_and_rejects(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Decode each micro-batch once and write its accepted readings to
    ``out_dir/readings`` and its rejects to ``out_dir/rejects``. A bad
    message is set aside alone; the batch goes on. Returns the two tables
    read back."""
    spark = messages.sparkSession
    query, readings_log, rejects_log = _readings_and_rejects_query(messages, out_dir, checkpoint, trigger)
    wait_for([query], trigger)
    readings = readings_log.read(spark, M.decode_messages(messages).schema).drop("batch_id")
    rejects = rejects_log.read(spark, M.message_rejects(messages).schema).drop("batch_id")
    return readings, rejects


def decoded_readings(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Append every decoded reading to a table as it arrives."""
    decoded = M.decode_messages(messages)
    sink = AppendTable(out_dir)
    run_to_completion(sink.writer(decoded), checkpoint, trigger)
    return sink.read(messages.sparkSession, decoded.schema)


def rejected_messages(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Append every undecodable message, with its reason, to its own table."""
    rejects = M.message_rejects(messages)
    sink = AppendTable(out_dir)
    run_to_completion(sink.writer(rejects), checkpoint, trigger)
    return sink.read(messages.sparkSession, rejects.schema)


def _merged_aggregate(
    messages: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    merges: dict[str, Callable[[str], Column]],
    out_dir: str,
    checkpoint: str,
    trigger: dict | None,
) -> DataFrame:
    """Store ``partial`` of each micro-batch's readings and return all of them merged."""
    table = MergedTable(out_dir, merges)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(partial(M.decode_messages(batch)), batch_id)

    run_to_completion(foreach_batch(messages, write), checkpoint, trigger)
    return table.read(messages.sparkSession, partial(M.decode_messages(messages)).schema)


def window_advice(
    messages: DataFrame,
    out_dir: str,
    checkpoint: str,
    time_col: str = "arrival_ts",
    by: tuple[str, ...] = (),
    interval: str = ADVICE_INTERVAL,
    trigger: dict | None = None,
) -> DataFrame:
    """Mean UV and advice per window of ``time_col`` (and per ``by`` columns).
    Every message counts in its window however late it comes; messages
    without that time are left out."""

    def sums(readings: DataFrame) -> DataFrame:
        return M.window_sums(readings.where(F.col(time_col).isNotNull()), time_col, by, interval)

    return M.advice_from_sums(_merged_aggregate(messages, sums, M.SUMS_MERGE, out_dir, checkpoint, trigger))


def watermarked_event_advice(
    messages: DataFrame,
    out_dir: str,
    checkpoint: str,
    lateness: str = "2 hours",
    interval: str = ADVICE_INTERVAL,
    trigger: dict | None = None,
) -> DataFrame:
    """Poll-time windows with bounded state: a window is written once, when
    the watermark (latest poll time seen minus ``lateness``) passes its end;
    messages for windows already closed are dropped. Uses Spark's
    exactly-once file sink in append mode."""
    readings = M.decode_messages(messages).where(F.col("event_ts").isNotNull())
    agg = M.window_advice(readings.withWatermark("event_ts", lateness), "event_ts", (), interval)
    sink = AppendTable(out_dir)
    run_to_completion(sink.writer(agg), checkpoint, trigger)
    return sink.read(messages.sparkSession, agg.schema)


def current_uv(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Latest reading per city, updated as messages arrive."""
    return M.uv_from_latest(_merged_aggregate(messages, M.city_latest, M.LATEST_MERGE, out_dir, checkpoint, trigger))


def daily_max(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Reported and observed daily maximum per city, updated as messages arrive."""
    return M.max_from_days(_merged_aggregate(messages, M.city_days, M.DAYS_MERGE, out_dir, checkpoint, trigger))


def batch_advice(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Mean UV and advice of each processing-time micro-batch, cities
    pooled, stored with the batch id and the time the batch ran. Run with
    ``trigger={"processingTime": "21 seconds"}`` for the live cadence."""
    spark = messages.sparkSession
    log = BatchLog(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(M.batch_advice(M.decode_messages(batch)).withColumn("batch_time", F.current_timestamp()), batch_id)

    run_to_completion(foreach_batch(messages, write), checkpoint, trigger)
    schema = M.batch_advice(M.decode_messages(messages)).withColumn("batch_time", F.current_timestamp()).schema
    return log.read(spark, schema).select("batch_id", "batch_time", "avg_uv", "advice")


def live_advisory(
    messages: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    interval: str = ADVICE_INTERVAL,
    trigger: dict | None = None,
    show: bool = False,
) -> DataFrame:
    """The whole live job: decoded readings and rejects, and the mean UV with
    advice per 21-second arrival window.

    Every micro-batch stores the sums and counts of its own windows under its
    batch id, and reading merges them. A message counts in its window however
    late it comes, a replayed batch replaces its own part, and there is no
    state to keep. Where ``messages`` has heartbeats, windows without readings
    get a NULL mean and the unknown advice. With ``show`` each batch's time,
    readings and advice are printed. Returns the advice table.
    """
    spark = messages.sparkSession
    sums = MergedTable(f"{out_dir}/advice", M.SUMS_MERGE)

    def advise(batch: LiveBatch) -> None:
        sums.write(M.window_sums(batch.readings.unionByName(batch.idle), interval=interval), batch.batch_id)
        if show:
            batch.print()

    query, _, _ = _readings_and_rejects_query(messages, out_dir, f"{checkpoint_dir}/readings", trigger, advise)
    wait_for([query], trigger)
    return M.advice_from_sums(sums.read(spark, M.window_sums(M.decode_messages(messages), interval=interval).schema))


def live_display(messages: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> DataFrame:
    """Run the live job with each batch printed, and return every reading
    beside the mean UV and advice of its 21-second window."""
    advice = live_advisory(messages, out_dir, checkpoint_dir, trigger=trigger, show=True)
    readings = BatchLog(f"{out_dir}/readings").read(messages.sparkSession, M.decode_messages(messages).schema)
    return M.beside_advice(readings, advice)


def batch_queries(
    messages: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    query: str = intervals.SUMMARY_QUERY,
    trigger: dict | None = None,
) -> DataFrame:
    """Run an SQL query over every 21-second interval of live readings.

    See :func:`helioguard.operators.intervals.query_intervals` for what the
    query sees. Each batch prints the answers for its intervals, idle ones
    included where ``messages`` has heartbeats. A failing query is reported,
    and the next batch goes on. Returns the answers over all stored readings,
    in which a late message counts in the interval it arrived in.
    """

    def answer(batch: LiveBatch) -> None:
        bounds = intervals.interval_bounds(batch.readings.unionByName(batch.idle))
        if bounds:
            try:
                print_rows(intervals.query_intervals(batch.readings, query, bounds).orderBy("batch_time"))
            except PySparkException as error:
                print(f"query failed at {batch.time:%Y-%m-%d %H:%M:%S} UTC: {error}", flush=True)

    stream, log, _ = _readings_and_rejects_query(messages, out_dir, f"{checkpoint_dir}/readings", trigger, answer)
    wait_for([stream], trigger)
    readings = log.read(messages.sparkSession, M.decode_messages(messages).schema)
    return intervals.query_intervals(readings, query)


def readings_archive(messages: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> DataFrame:
    """Keep every decoded message once, in a table partitioned by the UTC day
    of its poll time, and the others in a table of rejects.

    Retries and redeliveries are recognised however late they come, so the
    query's state keeps a 32-byte hash of every message; for a long-lived
    archive give the session the RocksDB state store, which holds it on disk.
    """
    spark = messages.sparkSession
    once = M.with_tokens(messages).where("_reason is null").withColumn("_message", M.message_identity()).dropDuplicates(["_message"])
    rows = M.accepted_rows(once).drop("kafka_partition", "kafka_offset", "arrival_ts").withColumn("day", utc_day(F.col("event_ts")))
    archive, rejects = AppendTable(f"{out_dir}/readings"), AppendTable(f"{out_dir}/rejects")
    queries = [
        start_query(archive.writer(rows).partitionBy("day"), f"{checkpoint_dir}/readings", trigger),
        start_query(rejects.writer(M.message_rejects(messages)), f"{checkpoint_dir}/rejects", trigger),
    ]
    wait_for(queries, trigger)
    return archive.read(spark, rows.schema)


def current_advice(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Latest reading and its advice per city, updated as messages arrive."""
    return M.with_own_advice(current_uv(messages, out_dir, checkpoint, trigger))


def run_live_uv_advisory(
    spark,
    servers: str,
    out_dir: str,
    checkpoint_dir: str,
    topic: str = UV_TOPIC,
    interval: str = ADVICE_INTERVAL,
) -> None:
    """Subscribe to ``topic`` on the Kafka brokers ``servers`` and run the
    live advisory every ``interval`` until stopped: readings and rejects to
    ``out_dir``, sums per window to ``out_dir/advice``. Each batch's time,
    readings and advice are printed, also while the topic is quiet."""
    stream = with_heartbeats(read_uv_topic(spark, servers, topic))
    live_advisory(stream, out_dir, checkpoint_dir, interval, trigger={"processingTime": interval}, show=True)
    spark.streams.awaitAnyTermination()
