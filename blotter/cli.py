"""Command-line interface with a subcommand for each job and one for the named queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.jobs.areas import tag_areas
from blotter.jobs.batch_sizes import BATCH_SIZES, compare_batch_sizes
from blotter.jobs.comparison import compare_scores
from blotter.jobs.ingest import ingest_export
from blotter.jobs.profile import profile_export
from blotter.jobs.replay import ENVELOPE_RECORDS, replay_export
from blotter.jobs.study import study_reports
from blotter.jobs.training import label_reports, train_classifiers
from blotter.learning.classifiers import DEFAULT_CLASSIFIERS
from blotter.learning.models import load_model
from blotter.operators.centres import read_centres
from blotter.operators.mini_batch import MiniBatchFit
from blotter.plans.catalog import named_queries
from blotter.schema import INCIDENT_KEY, MODEL_NAMES
from blotter.session import start_session
from blotter.sources.exports import read_export_lines
from blotter.sources.score_sheets import read_score_sheets
from blotter.sources.tables import TRIGGER_BYTES, read_table, stream_table
from blotter.storage import write_table
from blotter.streaming import (
    analysis,
    areas,
    classification,
    comparison,
    feed,
    prediction_log,
    previews,
    profiles,
    score_log,
)
from blotter.streaming.batches import follow_feed

# Streaming jobs whose only input is the feed, grouped by whether they deduplicate on line ID.
PER_BATCH_JOBS = {
    "analyse": analysis.analyse_feed,
    "study": analysis.study_feed,
    "counts": profiles.count_batches,
    "features": profiles.score_features,
    "retrain": partial(classification.retrain, classifiers=DEFAULT_CLASSIFIERS),
    "clusters": areas.cluster_batches,
    "previews": previews.preview_batches,
    "compare": comparison.compare_feed,
    "predictions": prediction_log.log_predictions,
}
REMEMBERING_JOBS = {"ingest": feed.ingest_feed, "profile": profiles.keep_profile}
STREAMING_JOBS = (*PER_BATCH_JOBS, *REMEMBERING_JOBS, "centres", "suggest", "score-log")

POSITIONALS = {
    "name": "one of the queries that the list command shows",
    "job": "one of %(choices)s",
    "data_dir": "a folder of Parquet tables named <table>.parquet",
    "csv_path": "a CSV file, a folder of them or a pattern",
    "table": "a Parquet table of reports",
    "trained": "the output folder of a job that stored models",
    "source": "a streaming source of Spark, such as socket, text or kafka",
    "output": "the folder for the job's tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then print its DataFrame or wait for its streaming query to terminate."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return
    spark = start_session()
    spark.sparkContext.setLogLevel(args.log_level)
    result = args.run(spark, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(args.rows, truncate=40)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a directory of tables."""
    query = named_queries()[args.name]
    if args.output is None:
        return query(spark, args.data_dir)
    takes_output = "output" in inspect.signature(query).parameters
    result = (
        query(spark, args.data_dir, args.output)
        if takes_output
        else query(spark, args.data_dir)
    )
    return write_table(result, args.output, "result")


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV exports into a typed table."""
    return ingest_export(read_export_lines(spark, args.csv_path), args.output)


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile CSV exports."""
    return profile_export(read_export_lines(spark, args.csv_path), args.output)


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert CSV exports into a feed table for the streaming jobs to consume."""
    lines = read_export_lines(spark, args.csv_path)
    return replay_export(lines, ["file_name", "line_id"], args.output, args.records)


def _run_compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare the three models across the runs in score sheets."""
    return compare_scores(read_score_sheets(spark, args.csv_path), args.output)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, save and compare the three classifiers on a Parquet table of reports."""
    return train_classifiers(spark.read.parquet(args.table), args.key, args.output)


def _run_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run every parameter sweep and cross-validated search on a Parquet table of reports."""
    return study_reports(spark.read.parquet(args.table), args.key, args.output)


def _run_label(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Predict the category of every report in a Parquet table using a saved model."""
    model = load_model(args.trained, args.model)
    return label_reports(spark.read.parquet(args.table), args.key, model, args.output)


def _run_cluster(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Assign every report in a Parquet table to a geographic cluster."""
    config = MiniBatchFit(args.k, args.batch_size, args.seed, args.steps)
    return tag_areas(spark.read.parquet(args.table), args.key, args.output, config)


def _run_batch_sizes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Evaluate the three classifiers at several batch sizes and write a score sheet."""
    return compare_batch_sizes(
        spark.read.parquet(args.table), args.key, args.output, args.sizes
    )


def _run_receive(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Write a stream of raw lines to the feed table in the output directory."""
    options = dict(option.split("=", 1) for option in args.option)
    lines = feed.read_lines(spark, args.source, **options)
    return feed.receive_lines(lines, args.output, args.interval)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Run a streaming job over the tables in a directory, resuming from its checkpoint."""
    table = "past_predictions" if args.job == "score-log" else "feed_lines"
    match args.job:
        case "centres":
            centres = read_centres(read_table(spark, args.data_dir, "start_centres"))
            job = partial(areas.track_centres, first_centres=centres)
        case "suggest":
            model = load_model(args.trained or args.output, args.model)
            job = partial(
                classification.suggest_categories, model=model, remember=args.remember
            )
        case "score-log":
            job = partial(score_log.log_scores, remember=args.remember)
        case name if name in REMEMBERING_JOBS:
            job = partial(REMEMBERING_JOBS[name], remember=args.remember)
        case name:
            job = PER_BATCH_JOBS[name]
    if args.job in (*PER_BATCH_JOBS, "centres"):
        stream = follow_feed(spark, args.data_dir, args.trigger_bytes)
    else:
        stream = stream_table(spark, args.data_dir, table, args.trigger_bytes)
    return job(stream, output=args.output, interval=args.interval)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "blotter", description="Analyse incident reports on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    parser.add_argument("--log-level", default="ERROR", help="Spark's log level")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        choices_by_arg = {"name": named_queries(), "job": STREAMING_JOBS}
        for arg in positionals:
            choices = choices_by_arg.get(arg)
            help_text = POSITIONALS[arg]
            subparser.add_argument(
                arg, metavar=arg.upper(), choices=choices, help=help_text
            )
        if "table" in positionals:
            subparser.add_argument(
                "--key", nargs="+", default=INCIDENT_KEY, help="the key's columns"
            )
        return subparser

    add_command("query", _run_query, "name", "data_dir").add_argument(
        "--output", help="store the result"
    )
    add_command("ingest", _run_ingest, "csv_path", "output")
    add_command("profile", _run_profile, "csv_path", "output")
    add_command("compare", _run_compare, "csv_path", "output")
    replay = add_command("replay", _run_replay, "csv_path", "output")
    replay.add_argument(
        "--records", type=int, default=ENVELOPE_RECORDS, help="reports per batch"
    )
    add_command("train", _run_train, "table", "output")
    add_command("study", _run_study, "table", "output")
    label = add_command("label", _run_label, "table", "trained", "output")

    cluster = add_command("cluster", _run_cluster, "table", "output")
    cluster.add_argument("--k", type=int, default=MiniBatchFit.k)
    cluster.add_argument("--batch-size", type=int, default=MiniBatchFit.batch_size)
    cluster.add_argument("--seed", type=int, default=MiniBatchFit.seed)
    cluster.add_argument(
        "--steps", type=int, default=MiniBatchFit.steps, help="steps per lane"
    )

    batch_sizes = add_command("batch-sizes", _run_batch_sizes, "table", "output")
    batch_sizes.add_argument(
        "--sizes", nargs="+", type=int, default=BATCH_SIZES, help="in reports"
    )

    receive = add_command("receive", _run_receive, "source", "output")
    receive.add_argument("--option", action="append", default=[], metavar="NAME=VALUE")

    stream = add_command("stream", _run_stream, "job", "data_dir", "output")
    stream.add_argument(
        "--remember", help='how long to recognise a repeated row, as "7 days"'
    )
    stream.add_argument(
        "--trigger-bytes", type=int, default=TRIGGER_BYTES, help="of a backlog"
    )
    stream.add_argument(
        "--trained", help="for suggest: the output folder of the training job"
    )

    for subparser in (receive, stream):
        subparser.add_argument(
            "--interval", help='keep running at this interval, as "1 second"'
        )
    for subparser in (label, stream):
        subparser.add_argument("--model", choices=MODEL_NAMES, default="nb")
    return parser
