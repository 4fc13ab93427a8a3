"""The command line. `python -m newslens --help` lists the commands."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from newslens import schemas
from newslens.jobs import database, feed, models, tables
from newslens.operators.enrich import Models
from newslens.operators.themes import Watchlist
from newslens.plans.catalog import all_queries
from newslens.session import build_session
from newslens.sources.database import DEFAULT_TABLE, DatabaseTable, configured_database
from newslens.sources.enriched import EnrichedTable, ParquetTable
from newslens.sources.feed import read_feed
from newslens.sources.scratch import scratch_scope
from newslens.sources.tables import read_table, stream_table, write_table
from newslens.sources.topic import Topic, open_topic
from newslens.sources.versions import find_latest_version_path
from newslens.streaming import bursts, delivery, emerging, live, merges
from newslens.streaming.archive import start_archive
from newslens.streaming.enrich import start_validation
from newslens.streaming.ingest import start_feed_ingest
from newslens.streaming.monitor import start_monitor
from newslens.streaming.queries import AVAILABLE_NOW_TRIGGER, Trigger
from newslens.streaming.sent_urls import rescale_sent_urls

Arguments = argparse.Namespace

_DATABASE_PREFIX = "database:"
_OPTION_HELP = {
    "responses": "folder of landed feed responses",
    "entries": "Parquet export of the feed's index",
    "topic": "kafka://host:port/name, or a folder that stands in for the topic",
    "samples": "Parquet table of (lang, text)",
    "profiles": "folder of the language model",
    "lexicon": "Parquet table of (token, kind, weight), or a .txt file of word<TAB>valence",
    "table": "folder of the enriched table; batch commands also take database:NAME",
    "checkpoint": "shared folder in which progress is saved",
    "output": "folder to write to",
    "data": "folder that holds the monitor's tables, each as NAME.parquet",
    "terms": "Parquet table of (theme, term)",
    "quarantine": "folder for rejected messages",
    "progress": "table that gains each query's rows, lag and state size after every batch",
    "horizon-hours": "forget a URL this long after sending it; by default never",
    "min-confidence": "call a language unknown below this chance; needs train --calibrate",
}
_NUMERIC_OPTIONS = {"horizon-hours", "min-confidence"}
# Without the first two, the models that come with the library are used.
_MODEL_OPTIONS = ("profiles", "lexicon", "min-confidence")
_STREAMING_COUNTS = {
    count.name: count
    for count in (live.SENTIMENT_COUNTS, live.LANGUAGE_COUNTS, live.HOURLY_VOLUME)
}
_TABLE_STREAM_JOBS = {
    "hourly-rollup": merges.start_hourly_rollup,
    "sliding-tone": live.start_sliding_tone,
    "source-tone": merges.start_source_tone,
    "source-bursts": bursts.start_source_bursts,
    "final-bursts": bursts.start_final_bursts,
}
_TOPIC_STREAM_JOBS = {
    "archive": start_archive,
    "current-articles": merges.start_article_upsert,
    "emerging-terms": emerging.start_emerging_terms,
}


def _get_trigger(args: Arguments) -> Trigger:
    return AVAILABLE_NOW_TRIGGER if args.once else {"processingTime": args.every}


def _topic(args: Arguments) -> Topic:
    options = dict(setting.split("=", 1) for setting in args.kafka_option)
    return open_topic(args.topic, getattr(args, "max_batch", None), options)


def _table(spark: SparkSession, args: Arguments) -> EnrichedTable:
    if not args.table.startswith(_DATABASE_PREFIX):
        return ParquetTable(args.table)
    return _get_database_table(spark, args.table.removeprefix(_DATABASE_PREFIX))


def _get_database_table(spark: SparkSession, name: str) -> DatabaseTable:
    if table := configured_database(spark, name):
        return table
    raise SystemExit("set spark.newslens.jdbc.url to use a database table")


def _models(spark: SparkSession, args: Arguments) -> Models:
    return models.load_models(spark, args.profiles, args.lexicon, args.min_confidence)


def _horizon(args: Arguments) -> timedelta | None:
    return None if args.horizon_hours is None else timedelta(hours=args.horizon_hours)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Publish one event per URL from landed responses; with --checkpoint, as a stream."""
    topic = _topic(args)
    if args.checkpoint is None:
        feed.ingest_feed(spark, args.responses, topic, args.format)
        return
    responses = read_feed(spark, args.responses, args.format, True, args.max_batch)
    running = start_feed_ingest(
        responses, topic, args.checkpoint, _get_trigger(args), _horizon(args)
    )
    running.awaitTermination()


def rescale(spark: SparkSession, args: Arguments) -> None:
    """Continue a stopped job's checkpoint in --output, with another number of state partitions."""
    move = spark, args.checkpoint, args.output, args.partitions
    if args.job in _STREAMING_COUNTS:
        _STREAMING_COUNTS[args.job].rescale(*move)
    else:
        rescale_sent_urls(*move, _horizon(args))


def backfill_topic(spark: SparkSession, args: Arguments) -> None:
    """Publish an event for each URL of the feed's export that mentions a search term."""
    feed.backfill_topic(
        read_table(spark, args.entries, schemas.FEED_ENTRY_SCHEMA), _topic(args)
    )


def redeliver(spark: SparkSession, args: Arguments) -> None:
    """Publish the fetched articles that the topic lacks, and report their offsets in --output."""
    feed.redeliver_missing(
        read_feed(spark, args.responses, args.format), _topic(args), args.output
    )


def deliveries(spark: SparkSession, args: Arguments) -> None:
    """Match the growing export of the feed with the topic; add hits and misses to --output."""
    entries = stream_table(
        spark, args.entries, schemas.FEED_ENTRY_SCHEMA, args.max_batch
    )
    messages = _topic(args).read(spark, streaming=True)
    delivery.start_delivery_join(
        entries, messages, args.output, args.checkpoint, trigger=_get_trigger(args)
    ).awaitTermination()


def train(spark: SparkSession, args: Arguments) -> None:
    """Learn language profiles from labelled text."""
    learn = (
        models.train_calibrated_model if args.calibrate else models.train_language_model
    )
    learn(
        read_table(spark, args.samples, schemas.LANGUAGE_SAMPLE_SCHEMA), args.profiles
    )


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Enrich the topic into the table, and show live counts, until stopped."""
    running = start_monitor(
        spark,
        _topic(args),
        _models(spark, args),
        ParquetTable(args.table, not args.unpartitioned),
        args.checkpoint,
        configured_database(spark),
        None if args.once else _get_trigger(args),
        progress_log=args.progress,
    )
    if args.once:
        running.processAllAvailable()
        running.stop()
    running.awaitTermination()


def follow_table(spark: SparkSession, args: Arguments) -> None:
    """Keep a summary of the enriched table in --output as the table grows."""
    articles = ParquetTable(args.table, max_files=args.max_batch).read(
        spark, streaming=True
    )
    start = _TABLE_STREAM_JOBS[args.job]
    start(
        articles, args.output, args.checkpoint, trigger=_get_trigger(args)
    ).awaitTermination()


def follow_topic(spark: SparkSession, args: Arguments) -> None:
    """Keep a table derived from the topic in --output as messages arrive."""
    messages = _topic(args).read(spark, streaming=True)
    start = _TOPIC_STREAM_JOBS[args.job]
    start(
        messages, args.output, args.checkpoint, trigger=_get_trigger(args)
    ).awaitTermination()


def alerts(spark: SparkSession, args: Arguments) -> None:
    """Keep alerts in --output for watched themes whose coverage turns mostly negative."""
    articles = ParquetTable(args.table, max_files=args.max_batch).read(
        spark, streaming=True
    )
    watchlist = Watchlist(read_table(spark, args.terms, schemas.WATCH_TERM_SCHEMA))
    merges.start_negative_alerts(
        articles, watchlist, args.output, args.checkpoint, trigger=_get_trigger(args)
    ).awaitTermination()


def validate(spark: SparkSession, args: Arguments) -> None:
    """Pass the topic's good messages to --output and the others to --quarantine."""
    messages = _topic(args).read(spark, streaming=True)
    start_validation(
        messages, args.output, args.quarantine, args.checkpoint, _get_trigger(args)
    ).awaitTermination()


def backfill_table(spark: SparkSession, args: Arguments) -> None:
    """Enrich the topic's retained messages in one batch, replacing their days in --output."""
    tables.backfill_days(_topic(args).read(spark), _models(spark, args), args.output)


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Compute the six dashboard panels as the next version of --output, and print its folder."""
    table = _table(spark, args)
    if isinstance(table, DatabaseTable):
        database.refresh_from_database(spark, table, args.output)
    else:
        tables.refresh_dashboard(table.read(spark), args.output)
    print(find_latest_version_path(spark, args.output))


def resync(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the database's days that differ from --table, and refresh the panels in --output."""
    master = _table(spark, args).read(spark)
    copy = _get_database_table(spark, args.database_table)
    replaced = (
        database.resync(master, copy, args.output).filter("replaced").drop("replaced")
    )
    live.write_console("replaced days", replaced.orderBy("day", "sentiment"))
    print(find_latest_version_path(spark, args.output))


def audit(spark: SparkSession, args: Arguments) -> None:
    """Count the rows that break the table's rules, and list them in --output."""
    tables.audit(_table(spark, args).read(spark), args.output).show(truncate=False)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the table to the new folder --output, by day and without exact repeats."""
    tables.compact(_table(spark, args).read(spark), args.output)


def repair(spark: SparkSession, args: Arguments) -> None:
    """Write the table to --output with bad scores, labels and repeats mended."""
    lexicon = models.load_lexicon(spark, args.lexicon)
    tables.repair_table(_table(spark, args).read(spark), lexicon, args.output)


def rescore(spark: SparkSession, args: Arguments) -> None:
    """Write the table to --output with new sentiment scores, and show how labels moved."""
    lexicon = models.load_lexicon(spark, args.lexicon)
    moves = tables.rescore_history(
        _table(spark, args).read(spark), lexicon, args.output
    )
    moves.groupBy("old_sentiment", "new_sentiment").sum("articles").show(truncate=False)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a data folder; show its first rows, or write all to --output."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(args.rows, truncate=80)


def list_queries() -> None:
    """List the ready-made queries."""
    for name, function in sorted(all_queries().items()):
        print(f"{name:30} {inspect.getdoc(function)}")


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        prog="newslens", description="News monitoring on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable,
        *required: str,
        optional: Sequence[str] = (),
        streams: bool = False,
    ):
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for option in required:
            command.add_argument(
                f"--{option}", required=True, help=_OPTION_HELP[option]
            )
        for option in optional:
            kind = float if option in _NUMERIC_OPTIONS else str
            command.add_argument(f"--{option}", type=kind, help=_OPTION_HELP[option])
        if "topic" in required:
            command.add_argument(
                "--kafka-option",
                action="append",
                default=[],
                metavar="KEY=VALUE",
                help="for Kafka",
            )
        if "responses" in required:
            command.add_argument(
                "--format", choices=["json", "parquet"], default="json"
            )
        if streams:
            command.add_argument(
                "--max-batch", type=int, help="files, or Kafka messages, per batch"
            )
            command.add_argument(
                "--every", default="10 seconds", help="time between batches"
            )
            command.add_argument(
                "--once", action="store_true", help="stop when caught up"
            )
        return command

    add(
        ingest,
        "responses",
        "topic",
        optional=["checkpoint", "horizon-hours"],
        streams=True,
    )
    moving = add(rescale, "checkpoint", "output", optional=["horizon-hours"])
    moving.add_argument("job", choices=["ingest", *_STREAMING_COUNTS])
    moving.add_argument(
        "--partitions", type=int, required=True, help="of the new checkpoint"
    )
    add(redeliver, "responses", "topic", "output")
    add(deliveries, "entries", "topic", "output", "checkpoint", streams=True)
    add(backfill_topic, "entries", "topic")
    add(train, "samples", "profiles").add_argument(
        "--calibrate",
        action="store_true",
        help="hold out a fifth to learn when to trust the model",
    )
    watching = [*_MODEL_OPTIONS, "progress"]
    add(
        monitor, "topic", "table", "checkpoint", optional=watching, streams=True
    ).add_argument(
        "--unpartitioned",
        action="store_true",
        help="do not partition the table by event_date",
    )
    for run, source, jobs in (
        (follow_table, "table", _TABLE_STREAM_JOBS),
        (follow_topic, "topic", _TOPIC_STREAM_JOBS),
    ):
        add(run, source, "output", "checkpoint", streams=True).add_argument(
            "job", choices=jobs
        )
    add(alerts, "table", "terms", "output", "checkpoint", streams=True)
    add(validate, "topic", "output", "quarantine", "checkpoint", streams=True)
    add(backfill_table, "topic", "output", optional=_MODEL_OPTIONS)
    add(resync, "table", "output").add_argument(
        "--database-table", default=DEFAULT_TABLE, help="name of the table to mend"
    )
    for job in (dashboard, audit, compact):
        add(job, "table", "output")
    for job in (repair, rescore):
        add(job, "table", "output", optional=["lexicon"])
    named = add(query, "data", optional=["output"])
    named.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    named.add_argument("--rows", type=int, default=20, help="how many rows to show")
    add(list_queries)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the session `spark` or a new one, and remove its scratch tables."""
    args = build_parser().parse_args(argv)
    if args.run is list_queries:
        list_queries()
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = spark or build_session()
    with scratch_scope(spark):
        args.run(spark, args)
