"""Command-line interface. A job's required parameters are positional and the others are options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from typing import get_args, get_origin

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from starsift.jobs import (
    clustering,
    graph,
    itemsets,
    loading,
    ratings,
    reviews,
    traffic,
)
from starsift.plans.checkpoints import scratch_space
from starsift.session import build_session
from starsift.sources.readers import read_key_stream
from starsift.streaming import arrivals, bloom, interactions, points, reports, windows
from starsift.streaming import reviews as review_streams
from starsift.streaming.feeds import Feed, read_parquet_stream, read_id_text_stream

BATCH_JOBS = (
    reviews.summarise_reviews,
    reviews.rebalance_reviews,
    reviews.rank_cities,
    reviews.locate_reviews,
    loading.load_reviews,
    loading.load_ratings,
    loading.load_points,
    loading.load_user_averages,
    loading.merge_businesses,
    loading.refresh_user_averages,
    loading.city_stars_from_lines,
    itemsets.report_frequent_sets,
    itemsets.report_both_passes,
    itemsets.report_heavy_user_sets,
    graph.store_edges,
    graph.store_blocks,
    graph.report_betweenness,
    graph.report_communities,
    graph.report_large_communities,
    ratings.predict_requests,
    ratings.report_accuracy,
    ratings.train_model,
    ratings.extend_saved_model,
    ratings.choose_model,
    ratings.store_recommendations,
    ratings.encode_ratings,
    clustering.report_clusters,
    clustering.store_kmeans,
    clustering.choose_cluster_count,
    traffic.store_user_sketches,
)
# Maps each streaming job to its input table.
STREAMING_JOBS = {
    arrivals.land_arrivals: "user_stream",
    arrivals.track_first_seen: "user_stream",
    arrivals.track_running_distinct: "user_stream",
    arrivals.track_reservoir_snapshots: "user_stream",
    arrivals.track_sample: "user_stream",
    arrivals.follow_id_lines: "user_stream",
    bloom.track_filter_bits: "user_stream",
    bloom.track_false_positive_rate: "user_stream",
    bloom.flag_returning_users: "user_stream",
    windows.count_window_users: "user_stream",
    windows.rank_window_users: "user_stream",
    windows.estimate_window_users: "user_stream",
    windows.track_flajolet_martin: "user_stream",
    reports.append_live_reports: "user_stream",
    review_streams.track_city_stars: "reviews",
    review_streams.score_requests: "rating_requests",
    interactions.track_frequent_pairs: "interactions",
    interactions.track_user_groups: "interactions",
    points.grow_clusters: "points",
    points.cluster_deliveries: "points",
}
SOURCE_HELP = (
    "a folder of Parquet files; for bare user ids, text:FOLDER or socket:HOST:PORT"
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, generated from its signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="starsift", description="Run a review-mining Spark job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*BATCH_JOBS, *STREAMING_JOBS):
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_parameter(subparser, parameter)
        if job in STREAMING_JOBS:
            subparser.add_argument(
                "--interval", help='keep running at this pace, e.g. "10 seconds"'
            )
            subparser.add_argument(
                "--max-files", type=int, help="the most files in one delivery"
            )
    return parser


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    types = get_args(parameter.annotation) or [parameter.annotation]
    arg_type = next((type_ for type_ in types if type_ in (str, int, float)), None)
    if parameter.annotation is bool:
        subparser.add_argument(f"--{parameter.name}", action="store_true")
    if arg_type is None:
        return
    if parameter.default is parameter.empty:
        help_text = SOURCE_HELP if Feed in types else None
        subparser.add_argument(parameter.name, type=arg_type, help=help_text)
    else:
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=arg_type,
            nargs="+" if get_origin(parameter.annotation) is tuple else None,
            default=parameter.default,
            help="default: %(default)s",
        )


def open_feed(
    spark: SparkSession,
    source: str,
    table: str,
    max_files: int | None,
    interval: str | None,
) -> Feed:
    """Open the Parquet, text or socket stream specified by the ``source`` argument."""
    scheme, _, location = source.partition(":")
    if scheme not in ("text", "socket"):
        return read_parquet_stream(spark, source, table, max_files, interval)
    if table != "user_stream":
        raise ValueError(
            f"A {scheme} source holds bare user ids, but this job reads {table}"
        )
    if scheme == "text":
        return read_id_text_stream(spark, location, max_files, interval)
    host, _, port = location.rpartition(":")
    key_stream = read_key_stream(
        spark, "socket", host=host, port=int(port), includeTimestamp=True
    )
    return Feed(key_stream, interval or "10 seconds")


def run(spark: SparkSession, job: Callable, args: dict) -> None:
    """Run a job with parsed arguments and remove its intermediate tables afterwards."""
    if job in STREAMING_JOBS:
        trigger_args = args.pop("max_files"), args.pop("interval")
        args["source"] = open_feed(
            spark, args["source"], STREAMING_JOBS[job], *trigger_args
        )
    with scratch_space(spark):
        job(spark, **args)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job, exiting with a short error message on bad input."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    try:
        run(build_session(f"starsift {job.__name__}"), job, args)
    except (ValueError, FileNotFoundError, PySparkException) as error:
        parser.exit(1, f"starsift: error: {error}\n")
    except Py4JJavaError as error:
        parser.exit(
            1,
            "".join(
                f"starsift: error: {cause}\n" for cause in _iter_error_causes(error)
            ),
        )


def _iter_error_causes(error: Py4JJavaError) -> Iterator[str]:
    cause = error.java_exception
    while cause is not None:
        yield cause.toString().splitlines()[0]
        cause = cause.getCause()
