"""Command lines of the three applications: feeder, analyzer, aggregator.

    python -m gustline feed --folder samples --topics /data/topics [--key K] [--topic T]
    python -m gustline analyze --messages /data/topics --out /data/analyzer
    python -m gustline aggregate 2008 3 --analyzed /data/analyzer --table /data/monthly
"""

from __future__ import annotations

import argparse
import logging
import sys
import time

from gustline.schemas import RAW_TOPIC


def _session(master: str | None):
    from gustline.session import build_session
    return build_session(master)


def feed(args) -> int:
    from gustline.plans import feed_jobs
    from gustline.sources.feed import read_feed_folder
    from gustline.sources.topics import Topics
    spark = _session(args.master)
    lines = read_feed_folder(spark, args.folder)
    target = Topics(path=args.topics, bootstrap_servers=args.bootstrap_servers)
    start = time.monotonic()
    messages = feed_jobs.feed_messages(lines, args.folder, args.topic, args.key,
                                       writer_per_key=target.is_kafka)
    count = feed_jobs.publish(messages, target)
    elapsed = time.monotonic() - start
    print(f"sent {count} lines in {elapsed:.1f} s ({count / max(elapsed, 1e-9):.0f} lines/s)")
    return 0


def analyze(args) -> int:
    from gustline.sources.topics import Topics
    from gustline.streaming import analyzer, corrections
    spark = _session(args.master)
    if args.max_per_partition:
        counts = dict(part.split("=") for part in args.partitions.split(","))
        messages = Topics(path=args.messages, bootstrap_servers=args.bootstrap_servers).read_capped(
            spark, {topic: int(count) for topic, count in counts.items()}, args.max_per_partition)
    elif args.bootstrap_servers:
        messages = Topics(bootstrap_servers=args.bootstrap_servers).read_stream(
            spark, args.subscribe.split(","), args.max_per_trigger)
    else:
        messages = analyzer.message_stream(spark, args.messages, args.max_files_per_trigger)
    settings = analyzer.AnalyzerSettings(window=args.window, slide=args.slide,
                                         threshold=args.threshold, band=args.band, field=args.field,
                                         field_name=args.field_name)
    trigger = {"availableNow": True} if args.drain else {"processingTime": args.trigger}
    publish = Topics(bootstrap_servers=args.bootstrap_servers) if args.bootstrap_servers else None
    paths = analyzer.AnalyzerPaths(args.out)
    if args.watermark_delay:
        settings.watermark_delay = args.watermark_delay
        running = analyzer.run_analyzer(messages, paths, settings, trigger, args.state_partitions,
                                        publish)
    else:
        running = corrections.run_correcting_analyzer(messages, paths, settings, trigger, publish)
    if not args.drain:
        spark.streams.awaitAnyTermination()
    for query in running.values():
        if query.exception():
            raise query.exception()
    return 0


def aggregate(args) -> int:
    from gustline.plans import store_jobs
    year, month = store_jobs.validate_month(args.year, args.month)
    spark = _session(args.master)
    start = time.monotonic()
    if args.analyzed:
        from gustline.streaming import analyzer
        stored = analyzer.read_raw_table(spark, analyzer.AnalyzerPaths(args.analyzed))
        rows = store_jobs.aggregate_current_readings(spark, stored, year, month, args.table)
    else:
        rows = store_jobs.monthly_aggregate(spark, args.tables, year, month, table_path=args.table)
    stations = rows.count()
    print(f"{stations} stations for {year:04d}-{month:02d}; "
          f"written after {time.monotonic() - start:.1f} s")
    return 0


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="gustline")
    top.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = top.add_subparsers(dest="command", required=True)

    f = sub.add_parser("feed", help="publish the lines of a feed folder to the raw topic")
    f.add_argument("--folder", default="samples")
    f.add_argument("--topic", default=RAW_TOPIC)
    f.add_argument("--key", default=None, help="one key for every line (default: the station id)")
    f.add_argument("--topics", default=None, help="folder holding topics, when there is no broker")
    f.add_argument("--bootstrap-servers", default=None)
    f.set_defaults(run=feed)

    a = sub.add_parser("analyze", help="stream messages into readings, moving averages and alarms")
    a.add_argument("--messages", help="folder of message files (when there is no broker)")
    a.add_argument("--bootstrap-servers", default=None)
    a.add_argument("--subscribe", default="weather.rawdata,weather.backfill")
    a.add_argument("--out", required=True, help="root of the output tables and checkpoints")
    a.add_argument("--trigger", default="2 seconds")
    a.add_argument("--drain", action="store_true", help="process what is available, then stop")
    a.add_argument("--max-per-trigger", type=int, default=None,
                   help="offsets per batch over all partitions (rate x seconds x partitions)")
    a.add_argument("--max-per-partition", type=int, default=None,
                   help="messages of one topic partition per batch (rate x seconds)")
    a.add_argument("--partitions", default="weather.rawdata=12,weather.backfill=12",
                   help="the topics and their numbers of partitions, for --max-per-partition")
    a.add_argument("--max-files-per-trigger", type=int, default=None)
    a.add_argument("--window", default="6 seconds")
    a.add_argument("--slide", default="2 seconds")
    a.add_argument("--threshold", type=float, default=0.3)
    a.add_argument("--band", choices=["literal", "magnitude"], default="literal")
    a.add_argument("--field", type=int, default=None,
                   help="position of the field to analyze, from 0 (default: the temperature)")
    a.add_argument("--field-name", default="temperature", help="what alarms call that field")
    a.add_argument("--watermark-delay", default=None,
                   help="publish a window once, this long after its end, and drop later messages"
                        " (default: publish at once and correct when late messages come)")
    a.add_argument("--state-partitions", type=int, default=None)
    a.set_defaults(run=analyze)

    g = sub.add_parser("aggregate", help="monthly statistics of one month into the monthly table")
    g.add_argument("year", nargs="?")
    g.add_argument("month", nargs="?")
    source = g.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding reading_log.parquet")
    source.add_argument("--analyzed", help="the analyzer's output folder (its --out)")
    g.add_argument("--table", required=True, help="the monthly table folder")
    g.set_defaults(run=aggregate)
    return top


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    args = parser().parse_args(argv)
    return args.run(args)


if __name__ == "__main__":
    sys.exit(main())
