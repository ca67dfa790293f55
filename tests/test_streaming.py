"""Streaming jobs give the batch result whatever the micro-batch split,
and across a stop and restart on the same checkpoint."""

from __future__ import annotations

import glob
import os
import shutil
import time

from pyspark.sql import functions as F

from helioguard.operators import messages as M
from helioguard.sources.kafka import replay_topic
from helioguard.sources.tables import load_table
from helioguard.streaming import advisory as A
from helioguard.streaming.sinks import MergedTable
from tests.compare import assert_same


def _stage_topic(spark, base, scratch, parts=6):
    stage = f"{scratch}/stage"
    (
        load_table(spark, base, "uv_messages")
        .repartitionByRange(parts, "arrival_ts")
        .write.parquet(stage)
    )
    return sorted(glob.glob(f"{stage}/part-*.parquet"))


def _land(files, folder):
    """Copy files into a watched folder with increasing modification times:
    the file source takes new files in that order."""
    os.makedirs(folder, exist_ok=True)
    start = max([os.path.getmtime(p) for p in glob.glob(f"{folder}/*")] + [time.time()]) + 1
    for i, f in enumerate(files):
        target = shutil.copy(f, folder)
        os.utime(target, (start + i, start + i))


def test_advisory_streams_survive_restart(spark, sf0001, scratch):
    files = _stage_topic(spark, sf0001, scratch)
    src = f"{scratch}/topic"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    batch = load_table(spark, sf0001, "uv_messages")
    results = {}
    for half in (files[:3], files[3:]):
        _land(half, src)
        stream = replay_topic(spark, src, max_files_per_trigger=1)
        results["windows"] = A.window_advice(stream, f"{out}/w", f"{ck}/w")
        results["events"] = A.window_advice(stream, f"{out}/e", f"{ck}/e", time_col="event_ts")
        results["current"] = A.current_uv(stream, f"{out}/c", f"{ck}/c")
        results["daily"] = A.daily_max(stream, f"{out}/d", f"{ck}/d")
        results["readings"], results["rejects"] = A.readings_and_rejects(stream, f"{out}/r", f"{ck}/r")
        results["batches"] = A.batch_advice(stream, f"{out}/b", f"{ck}/b")
    decoded = M.decode_messages(batch)
    assert_same(results["windows"].collect(), M.window_advice(decoded).collect())
    assert_same(
        results["events"].collect(),
        M.window_advice(decoded.where(F.col("event_ts").isNotNull()), "event_ts").collect(),
    )
    assert_same(results["current"].collect(), M.current_uv(decoded).collect())
    assert_same(results["daily"].collect(), M.daily_max(decoded).collect())
    assert_same(results["readings"].collect(), decoded.collect())
    assert_same(results["rejects"].collect(), M.message_rejects(batch).collect())
    # One advice row per micro-batch: six files, one file per trigger.
    assert results["batches"].count() == len(files)


def test_reads_stay_bounded_after_many_batches(spark, scratch):
    table = MergedTable(f"{scratch}/merged", {"n": F.sum, "last": F.max}, group=4)
    batches = 70
    one = spark.range(1, numPartitions=1)
    for i in [*range(batches), batches - 1]:  # the last one is replayed
        rows = one.select((F.lit(i) % 3).alias("key"), F.lit(1).cast("long").alias("n"), F.lit(i).alias("last"))
        table.write(rows, i)
    merged = table.read(spark, rows.schema)
    assert sorted(map(tuple, merged.collect())) == [(0, 24, 69), (1, 23, 67), (2, 23, 68)]
    # The first 64 batches, the next four, one more, and the last.
    assert len(merged.inputFiles()) == len(table.parts(batches)) == 4
    assert max(len(table.parts(n)) for n in range(10_000)) <= 7 * 3 + 1


def test_single_batch_advice_is_the_pooled_mean(spark, sf0001, scratch):
    files = _stage_topic(spark, sf0001, scratch, parts=1)
    _land(files, f"{scratch}/one")
    stream = replay_topic(spark, f"{scratch}/one")
    got = A.batch_advice(stream, f"{scratch}/b", f"{scratch}/ckb").collect()
    expected = M.batch_advice(M.decode_messages(load_table(spark, sf0001, "uv_messages"))).first()
    assert len(got) == 1
    assert abs(got[0].avg_uv - expected.avg_uv) < 1e-12 and got[0].advice == expected.advice


def test_watermarked_windows_are_the_closed_windows(spark, sf0001, scratch):
    files = _stage_topic(spark, sf0001, scratch, parts=1)
    _land(files, f"{scratch}/one")
    stream = replay_topic(spark, f"{scratch}/one")
    got = A.watermarked_event_advice(stream, f"{scratch}/w", f"{scratch}/ckw", lateness="2 hours")
    decoded = M.decode_messages(load_table(spark, sf0001, "uv_messages")).where("event_ts IS NOT NULL")
    watermark = decoded.agg(F.max("event_ts") - F.expr("INTERVAL 2 HOURS")).first()[0]
    expected = M.window_advice(decoded, "event_ts").where(F.col("window_end") <= F.lit(watermark))
    assert_same(got.collect(), expected.collect())


def test_live_job_loses_no_window_whatever_order_files_land_in(spark, sf0001, scratch):
    files = _stage_topic(spark, sf0001, scratch)[::-1]
    src = f"{scratch}/topic"
    for half in (files[:3], files[3:]):
        _land(half, src)
        stream = replay_topic(spark, src, max_files_per_trigger=1)
        advice = A.live_advisory(stream, f"{scratch}/out", f"{scratch}/ck")
    batch = load_table(spark, sf0001, "uv_messages")
    assert_same(advice.collect(), M.window_advice(M.decode_messages(batch)).collect(), digits=7)
    readings = spark.read.parquet(f"{scratch}/out/readings")
    assert readings.count() == M.decode_messages(batch).count()


def test_compacting_a_streaming_output_keeps_its_rows(spark, sf0001, scratch):
    from helioguard.sources.sinks import compact_table

    files = _stage_topic(spark, sf0001, scratch)
    _land(files, f"{scratch}/topic")
    readings = A.decoded_readings(replay_topic(spark, f"{scratch}/topic", max_files_per_trigger=1), f"{scratch}/r", f"{scratch}/ck")
    before = glob.glob(f"{scratch}/r/*.parquet")
    compacted = compact_table(spark, f"{scratch}/r", f"{scratch}/compacted")
    (version,) = glob.glob(f"{scratch}/compacted/version=*")
    after = glob.glob(f"{version}/*.parquet")
    assert len(after) == 1 < len(before)
    assert_same(compacted.collect(), readings.collect())
