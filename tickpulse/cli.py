"""The command line: ``python -m tickpulse <command>``. A command's return value is the exit status."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickpulse.jobs import JOBS
from tickpulse.learning.headline_classifier import LearnedClassifier
from tickpulse.news.classifiers import (
    BatchModelClassifier,
    Classifier,
    LexiconClassifier,
    onnx_model,
)
from tickpulse.news.scoring import (
    POLL_SECONDS,
    HeadlineScorer,
    pretrained_headline_sentiment,
)
from tickpulse.operators.keywords import KeywordMatcher
from tickpulse.plans.refresh import refresh_end_to_end
from tickpulse.plans.warehouse import MODELS, BuildError, Warehouse, build_report
from tickpulse.quality.column_tests import run_data_tests
from tickpulse.quality.freshness import check_source_freshness
from tickpulse.schemas import (
    LANDED_HEADLINES,
    RAW_TRADES,
    SCORED_NEWS,
    SENTIMENT_TERMS,
    TICKER_KEYWORDS,
)
from tickpulse.session import build_session
from tickpulse.sources.append_table import open_target
from tickpulse.sources.tables import read_files, stream_files
from tickpulse.sources.topic import open_topic
from tickpulse.streaming.activity import HourlyFlow, TraderSessions
from tickpulse.streaming.alerts import AiEventAlerts, VolumeSpikes
from tickpulse.streaming.batches import BATCH_SECONDS, await_queries
from tickpulse.streaming.final_bars import FinalBars, TopicBars
from tickpulse.streaming.ingest import TradeIngest, publish_trades
from tickpulse.streaming.news_moves import NewsPriceMoves
from tickpulse.streaming.prices import MinuteBars, QuoteBoard, SlidingVwap
from tickpulse.streaming.unique_trades import UniqueTrades

STREAMS = {
    "minute-bars": MinuteBars,
    "final-bars": FinalBars,
    "topic-bars": TopicBars,
    "sliding-vwap": SlidingVwap,
    "latest-quotes": QuoteBoard,
    "hourly-flow": HourlyFlow,
    "trader-sessions": TraderSessions,
    "unique-trades": UniqueTrades,
    "volume-spikes": VolumeSpikes,
    "ai-event-alerts": AiEventAlerts,
    "news-price-moves": NewsPriceMoves,
}

_MODEL_HELP = "folder of a pretrained model, readable on the executors"


def ingest(spark: SparkSession, options: Namespace) -> int:
    """Append the trade topic's valid messages to a raw trades table, and quarantine the others."""
    messages = open_topic(options.source).stream(spark, options.batch_size)
    job = TradeIngest.into(spark, options.folder, options.target)
    await_queries(job.start(messages, options.every, options.retry_minutes))
    return 0


def publish(spark: SparkSession, options: Namespace) -> int:
    """Replay a raw trades table as messages to a topic."""
    publish_trades(
        read_files(spark, options.source, RAW_TRADES), open_topic(options.target)
    )
    return 0


def score(spark: SparkSession, options: Namespace) -> int:
    """Score the landed headlines that a news table lacks, and append them to it."""
    appended = _build_scorer(spark, options).score(
        read_files(spark, options.source, LANDED_HEADLINES)
    )
    print(f"Appended {appended.count()} articles.")
    return 0


def poll(spark: SparkSession, options: Namespace) -> int:
    """Keep scoring headlines as they land."""
    landings = stream_files(spark, options.source, LANDED_HEADLINES, options.batch_size)
    await_queries(
        _build_scorer(spark, options).start(
            landings, f"{options.folder}/checkpoint", options.every
        )
    )
    return 0


def label(spark: SparkSession, options: Namespace) -> int:
    """Label every landed headline with a pretrained model, without touching the news table."""
    return _write_or_show(
        pretrained_headline_sentiment(spark, options.data, options.onnx_model), options
    )


def build(spark: SparkSession, options: Namespace) -> int:
    """Publish the staging views and rebuild the mart tables; exit with 1 if any model fails."""
    warehouse = Warehouse.over(spark, options.data, options.folder)
    given = {"raw_trades": options.trades, "scored_news": options.news}
    sources = {name: given[name] or path for name, path in warehouse.sources.items()}
    try:
        build_report(replace(warehouse, sources=sources).build(options.select)).show(
            truncate=False
        )
    except BuildError as failure:
        print(f"Published: {', '.join(failure.built) or 'nothing'}.\n{failure}")
        return 1
    return 0


def refresh(spark: SparkSession, options: Namespace) -> int:
    """Run the whole flow once: ingest, score, build and test."""
    health = refresh_end_to_end(
        spark, options.data, options.folder, _build_classifier(spark, options)
    )
    print(f"Ticker health covers {health.count()} ticker-hours.")
    return 0


def test(spark: SparkSession, options: Namespace) -> int:
    """Run the column tests on the staging models; exit with 1 if any fails."""
    return _show_statuses(run_data_tests(spark, options.data), failing="fail")


def freshness(spark: SparkSession, options: Namespace) -> int:
    """Check how stale the raw sources are; exit with 1 if any is past its error limit."""
    return _show_statuses(
        check_source_freshness(spark, options.data, options.now), failing="error"
    )


def stream(spark: SparkSession, options: Namespace) -> int:
    """Keep a table current as the raw tables grow."""
    STREAMS[options.table](spark, options.folder).run(
        options.data, options.every, options.batch_size
    )
    return 0


def run(spark: SparkSession, options: Namespace) -> int:
    """Run any job once on a data folder, and show or save its result."""
    job = JOBS[options.job]
    offered = {
        "folder": options.folder,
        "classifier": _build_classifier(spark, options),
    }
    accepted = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(job).parameters
    }
    return _write_or_show(job(spark, options.data, **accepted), options)


def _write_or_show(result: DataFrame, options: Namespace) -> int:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)
    return 0


def _build_classifier(spark: SparkSession, options: Namespace) -> Classifier | None:
    if options.onnx_model:
        return BatchModelClassifier(onnx_model(options.onnx_model))
    if options.learned_model:
        return LearnedClassifier.load(options.learned_model)
    if options.terms:
        return LexiconClassifier(read_files(spark, options.terms, SENTIMENT_TERMS))
    return None


def _build_scorer(spark: SparkSession, options: Namespace) -> HeadlineScorer:
    matcher = (
        KeywordMatcher(read_files(spark, options.keywords, TICKER_KEYWORDS))
        if options.keywords
        else None
    )
    news = open_target(
        spark, options.target, SCORED_NEWS, getattr(options, "folder", None)
    )
    return HeadlineScorer(news, _build_classifier(spark, options), matcher)


def _show_statuses(report: DataFrame, failing: str) -> int:
    """Print a report that has one row per declared check."""
    checks = report.toPandas()
    print(checks.to_string(index=False))
    return int((checks["status"] == failing).any())


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_data_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables as <table>.parquet, or table:<schema>",
    )


def _add_folder_args(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--folder",
        required=required,
        help="the job's own folder for its tables and progress",
    )


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show if there is no --output"
    )


def _add_trigger_args(parser: ArgumentParser, seconds: int) -> None:
    _add_folder_args(parser)
    parser.add_argument(
        "--batch-size",
        type=int,
        help="most messages (Kafka) or files (folder) in a batch",
    )
    pace = parser.add_mutually_exclusive_group()
    pace.add_argument(
        "--every",
        type=int,
        default=seconds,
        help="seconds between batches (default: %(default)s)",
    )
    pace.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="catch up, then stop",
    )


def _add_classifier_args(parser: ArgumentParser, required: bool) -> None:
    choice = parser.add_mutually_exclusive_group(required=required)
    choice.add_argument("--onnx-model", help=_MODEL_HELP)
    choice.add_argument(
        "--learned-model", help="the folder that train_headline_classifier was given"
    )
    choice.add_argument(
        "--terms", help="table of word weights for the stand-in classifier"
    )


def _add_scoring_args(parser: ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="table of landed headlines")
    parser.add_argument(
        "--target", required=True, help="folder of the news table, or table:<name>"
    )
    parser.add_argument(
        "--keywords", help="keyword table to use in place of the default keywords"
    )
    _add_classifier_args(parser, required=True)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tickpulse",
        description="Market trade and news sentiment analytics on Spark.",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as key=value",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable[[SparkSession, Namespace], int]) -> ArgumentParser:
        subparser = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    topic_help = "kafka://host:port/topic, or a folder of messages"
    ingesting = command(ingest)
    ingesting.add_argument("--source", required=True, help=topic_help)
    ingesting.add_argument(
        "--target",
        help="folder of the raw trades, or table:<name> (default: inside --folder)",
    )
    ingesting.add_argument(
        "--retry-minutes",
        type=int,
        help="store a trade id only once within so many minutes",
    )
    _add_trigger_args(ingesting, BATCH_SECONDS)

    publishing = command(publish)
    publishing.add_argument("--source", required=True, help="the raw trades table")
    publishing.add_argument("--target", required=True, help=topic_help)

    _add_scoring_args(command(score))

    polling = command(poll)
    _add_scoring_args(polling)
    _add_trigger_args(polling, POLL_SECONDS)

    labelling = command(label)
    _add_data_args(labelling)
    labelling.add_argument("--onnx-model", required=True, help=_MODEL_HELP)
    _add_output_args(labelling)

    building = command(build)
    _add_data_args(building)
    _add_folder_args(building)
    building.add_argument(
        "--trades", help="path or table:<name> of the raw trades, if not in --data"
    )
    building.add_argument(
        "--news", help="path or table:<name> of the scored news, if not in --data"
    )
    building.add_argument(
        "--select",
        nargs="+",
        choices=MODELS,
        default=MODELS,
        help="these and what they read",
    )

    refreshing = command(refresh)
    _add_data_args(refreshing)
    _add_folder_args(refreshing)
    _add_classifier_args(refreshing, required=False)

    _add_data_args(command(test))

    checking = command(freshness)
    _add_data_args(checking)
    checking.add_argument(
        "--now", type=_instant, help="ISO-8601 time to check at (default: the present)"
    )

    streaming = command(stream)
    streaming.add_argument("table", choices=STREAMS)
    _add_data_args(streaming)
    _add_trigger_args(streaming, BATCH_SECONDS)

    running = command(run)
    running.formatter_class = RawDescriptionHelpFormatter
    running.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    running.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those listed below"
    )
    _add_data_args(running)
    _add_folder_args(running, required=False)
    _add_classifier_args(running, required=False)
    _add_output_args(running)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(
        settings=dict(options.conf)
    )
    return options.action(spark, options)
