"""Match geospatial tiles against subscribed areas of interest."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from geoherald.deployment import Deployment
from geoherald.jobs import compare, publishing, queue, redrive, verification
from geoherald.jobs.ingest import IngestedTiles
from geoherald.plans import (
    features,
    handling,
    incremental,
    matching,
    messages,
    planning,
    reporting,
    streams,
)
from geoherald.session import build_session, scratch_space
from geoherald.sources import folders, tables
from geoherald.sources.tile_stores import TileFiles
from geoherald.streaming.landing import watch_landing_folder
from geoherald.streaming.messages import compare_announced
from geoherald.streaming.runner import Pace

_QUEUE_MESSAGES_SCHEMA = tables.SCHEMAS["queue_messages"]


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the :mod:`geoherald.plans` modules, keyed by name."""
    return {
        name: function
        for module in (
            matching,
            handling,
            messages,
            features,
            reporting,
            incremental,
            streams,
            planning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _deployment(options: argparse.Namespace) -> Deployment:
    return Deployment(options.root, options.prefix, options.bucket)


def _pace(options: argparse.Namespace) -> Pace:
    return Pace(
        options.batch_size,
        options.batch_seconds,
        options.until_idle,
        options.max_attempts,
    )


def _read_source(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    schema = {options.key_column: "string", options.geometry_column: "binary"}
    return tables.read_parquet(spark, options.sources, schema).toDF(
        "pk_and_model", "geometry"
    )


def _print_counts(df: DataFrame, column: str) -> None:
    print(json.dumps(dict(df.groupBy(column).count().collect())))


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Match tile files as one batch, write the result and print the notification."""
    notification = compare.compare_files(
        spark, options.subscriptions, options.tiles, options.output, options.page_size
    )
    print(json.dumps(notification))


def _publish_subscriptions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace a deployment's subscriptions."""
    publishing.publish_subscriptions(_deployment(options), _read_source(spark, options))


def _publish_tiles(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write tiles into a deployment's landing folder as GeoParquet files."""
    print(
        publishing.publish_tiles(
            _deployment(options), options.name, _read_source(spark, options)
        )
    )


def _handle(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process a table of delivered queue messages in batches."""
    messages_df = tables.read_parquet(spark, [options.messages], _QUEUE_MESSAGES_SCHEMA)
    job = queue.compare_sound_files if options.isolate else queue.handle_batches
    job(options.root, options.prefix, messages_df, TileFiles(_deployment(options)))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest new files from a deployment's landing folder into its tile table."""
    IngestedTiles(spark, _deployment(options)).load(options.name)


def _recover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Retry failed batches per message, or replay messages that exhausted their delivery attempts."""
    deployment = _deployment(options)
    messages_df = tables.read_parquet(spark, [options.messages], _QUEUE_MESSAGES_SCHEMA)
    job = queue.redrive_exhausted if options.exhausted else queue.retry_by_message
    job(
        deployment,
        messages_df,
        TileFiles(deployment),
        publishing.load_subscriptions(spark, deployment),
    )


def _redrive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reprocess dead-lettered files and print the file count for each resulting state."""
    deployment = _deployment(options)
    limits = {"batch_size": options.batch_size, "max_attempts": options.max_attempts}
    outcomes = redrive.redrive_dead_files(
        spark, deployment, TileFiles(deployment), **limits
    )
    _print_counts(outcomes.select("source_file", "state").distinct(), "state")


def _verify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reconcile a deployment's files, results and notifications, and fail if a finding needs action."""
    if options.output is not None:
        folders.require_new_path(spark, options.output)
    findings = verification.verify_deployment(spark, _deployment(options))
    if options.output is not None:
        folders.write_once(findings, options.output)
    _print_counts(findings, "finding")
    if actionable_count := findings.filter("needs_action").count():
        raise SystemExit(f"{actionable_count} findings need action.")


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reprocess files whose latest result is missing or corrupt, and print success and failure counts."""
    deployment = _deployment(options)
    outcomes = verification.restore_results(spark, deployment, TileFiles(deployment))
    _print_counts(outcomes.select("source_file", "status").distinct(), "status")


def _serve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Match the files referenced by a stream of queue messages."""
    deployment = _deployment(options)
    stream = tables.stream_queue(
        spark, options.messages, options.batch_size, options.messages_per_file
    )
    compare_announced(
        stream, deployment, TileFiles(deployment), pace=_pace(options)
    ).awaitTermination()


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Match every upload to a deployment's landing folder, including overwrites."""
    stream_config = replace(_pace(options), settle_seconds=options.settle_seconds)
    watch_landing_folder(spark, _deployment(options), stream_config).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of tables, and write or preview its result."""
    result = get_named_queries()[options.name](spark, options.tables)
    if options.output is None:
        result.show()
    else:
        folders.require_new_path(spark, options.output)
        folders.write_once(result, options.output)


def _build_parser() -> argparse.ArgumentParser:
    deployment_args, batch_args, stream_args, source_args, queue_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    deployment_args.add_argument(
        "--root", required=True, help="the store as Spark reaches it"
    )
    deployment_args.add_argument(
        "--prefix", required=True, help="the deployment's folder in the store"
    )
    deployment_args.add_argument("--bucket", help="the store's name in events")
    batch_args.add_argument(
        "--batch-size",
        type=int,
        default=Pace.max_messages,
        help="messages or files per batch",
    )
    batch_args.add_argument(
        "--max-attempts",
        type=int,
        default=Pace.max_attempts,
        help="crashes until a file is given up",
    )
    stream_args.add_argument("--batch-seconds", type=float, default=Pace.seconds)
    stream_args.add_argument(
        "--until-idle", action="store_true", help="stop once caught up"
    )
    source_args.add_argument("sources", nargs="+", help="Parquet files or folders")
    source_args.add_argument("--key-column", default="pk_and_model")
    source_args.add_argument("--geometry-column", default="geometry")
    queue_args.add_argument(
        "messages", help="a Parquet file or folder of queue messages"
    )

    parser = argparse.ArgumentParser(prog="geoherald", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=handler.__doc__,
            description=handler.__doc__,
            **kwargs,
        )
        subparser.set_defaults(run=handler)
        return subparser

    compare_parser = add_command("compare", _compare)
    compare_parser.add_argument("tiles", nargs="+", help="Parquet files or folders")
    compare_parser.add_argument("--subscriptions", required=True)
    compare_parser.add_argument("--output", required=True)
    compare_parser.add_argument(
        "--page-size", type=int, help="split longer tile lists over several rows"
    )
    add_command(
        "publish-subscriptions", _publish_subscriptions, deployment_args, source_args
    )
    add_command(
        "publish-tiles", _publish_tiles, deployment_args, source_args
    ).add_argument("--name", required=True)
    handle_parser = add_command("handle", _handle, deployment_args, queue_args)
    handle_parser.add_argument(
        "--isolate",
        action="store_true",
        help="let a bad file fail alone, not with its batch",
    )
    add_command("ingest", _ingest, deployment_args).add_argument(
        "--name", required=True, help="a load of this name runs once"
    )
    add_command("recover", _recover, deployment_args, queue_args).add_argument(
        "--exhausted", action="store_true"
    )
    add_command("redrive", _redrive, deployment_args, batch_args)
    add_command("verify", _verify, deployment_args).add_argument(
        "--output", help="a new folder for the table of findings"
    )
    add_command("restore", _restore, deployment_args)
    serve_parser = add_command(
        "serve", _serve, deployment_args, batch_args, stream_args, queue_args
    )
    serve_parser.add_argument(
        "--messages-per-file",
        type=int,
        default=1,
        help="the most that one file of the queue holds",
    )
    add_command("watch", _watch, deployment_args, batch_args, stream_args).add_argument(
        "--settle-seconds",
        type=float,
        default=Pace.settle_seconds,
        help="how long a file must stay the same first",
    )
    query_help = "\n".join(
        f"  {name}: {function.__doc__}"
        for name, function in get_named_queries().items()
    )
    query_parser = add_command(
        "query",
        _query,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=get_named_queries(), metavar="name")
    query_parser.add_argument("tables", help="the folder that holds <table>.parquet")
    query_parser.add_argument("--output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_space(spark):
        options.run(spark, options)
