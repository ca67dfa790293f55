"""Command line of the jobs.

    python -m helioguard batch-reports --uv-dir D --cancer-dir D --out D
    python -m helioguard live --servers HOST:PORT --out D --checkpoint D [--topic uv_index]
    python -m helioguard publish --responses D --servers HOST:PORT --rejects D --checkpoint D [--topic uv_index]

On a cluster: ``spark-submit --py-files helioguard.zip helioguard/__main__.py <command> ...``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from helioguard.schemas import RESPONSE_SCHEMA, UV_TOPIC


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="helioguard")
    sub = parser.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("batch-reports", help="the eight UV and melanoma reports from CSV folders")
    batch.add_argument("--uv-dir", required=True)
    batch.add_argument("--cancer-dir", required=True)
    batch.add_argument("--out", required=True)
    live = sub.add_parser("live", help="the live UV advisory on a Kafka topic")
    live.add_argument("--servers", required=True)
    live.add_argument("--topic", default=UV_TOPIC)
    live.add_argument("--out", required=True)
    live.add_argument("--checkpoint", required=True)
    pub = sub.add_parser("publish", help="publish stored provider responses as live messages")
    pub.add_argument("--responses", required=True, help="folder of stored responses (Parquet)")
    pub.add_argument("--servers", required=True)
    pub.add_argument("--topic", default=UV_TOPIC)
    pub.add_argument("--rejects", required=True, help="folder for responses without a UV result")
    pub.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"helioguard-{args.command}").getOrCreate()
    # The CSV reader warns for every file whose header names differ from the
    # declared schema; columns bind by position on purpose, so keep errors only.
    spark.sparkContext.setLogLevel("ERROR")
    if args.command == "batch-reports":
        from helioguard.plans.batch_job import run_health_reports

        run_health_reports(spark, args.uv_dir, args.cancer_dir, args.out, show=True)
    elif args.command == "live":
        from helioguard.streaming.advisory import run_live_uv_advisory

        run_live_uv_advisory(spark, args.servers, args.out, args.checkpoint, args.topic)
    else:
        from helioguard.streaming.publisher import TopicSink, publish_polls

        stream = spark.readStream.schema(RESPONSE_SCHEMA).parquet(args.responses)
        sink = TopicSink(args.topic, servers=args.servers)
        publish_polls(stream, sink, args.rejects, args.checkpoint, trigger={"processingTime": "5 seconds"})
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
