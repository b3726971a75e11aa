"""Command-line interface. Run `python -m tenure` or pass this file to `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tenure.model.events import ALL_TOPICS, PARTITIONS_PER_TOPIC
from tenure.model.tables import TOPIC_RECORDS, WAREHOUSE_TABLES
from tenure.operators.relay import relay_published
from tenure.plans.catalog import jobs
from tenure.plans.dates import CLOSE_OF_BOOKS
from tenure.reports.views import register_views
from tenure.session import build_session
from tenure.sources import kafka
from tenure.sources.exports import table_path
from tenure.sources.postgres import PostgresDatabase
from tenure.sources.store import Store
from tenure.streaming.runner import (
    BATCH_BYTES,
    UNTIL_CAUGHT_UP,
    run_until_signalled,
    stream_folder,
)
from tenure.streaming.warehouse import start_consumer


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    arguments = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tenure").setLevel(logging.INFO)
    arguments.handler(SparkSession.getActiveSession() or build_session(), arguments)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tenure", description="Subscription lifecycle jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_job_subcommands(add_command("run", _run_job), jobs())

    consume_cmd = add_command("consume", _consume_events)
    source_group = consume_cmd.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder in which Parquet files of topic records land"
    )
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers to read from instead"
    )
    _add_warehouse_options(consume_cmd)
    consume_cmd.add_argument(
        "--progress", required=True, help="folder for the stream's checkpoint"
    )
    consume_cmd.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; default: stop when caught up",
    )
    consume_cmd.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="size of a micro-batch from --source",
    )

    relay_cmd = add_command("relay", _relay_to_kafka)
    _add_warehouse_options(relay_cmd)
    relay_cmd.add_argument(
        "--kafka", metavar="SERVERS", required=True, help="bootstrap servers"
    )
    relay_cmd.add_argument(
        "--partitions",
        type=int,
        default=PARTITIONS_PER_TOPIC,
        help="of each topic on the broker",
    )

    land_cmd = add_command("land", _ingest_from_kafka)
    land_cmd.add_argument(
        "--kafka", metavar="SERVERS", required=True, help="bootstrap servers"
    )
    land_cmd.add_argument(
        "--partitions",
        type=int,
        default=PARTITIONS_PER_TOPIC,
        help="of each topic on the broker",
    )
    land_cmd.add_argument("--topics", nargs="+", default=ALL_TOPICS)
    land_cmd.add_argument(
        "--start-offsets",
        type=json.loads,
        metavar="JSON",
        help="by topic and partition",
    )
    land_cmd.add_argument(
        "--end-offsets", type=json.loads, metavar="JSON", help="by topic and partition"
    )
    land_cmd.add_argument("--to", required=True, help="data folder")

    import_cmd = add_command("import", _import_tables)
    import_cmd.add_argument(
        "--database", metavar="URL", required=True, help="JDBC URL of PostgreSQL"
    )
    import_cmd.add_argument(
        "--properties",
        type=json.loads,
        default={},
        metavar="JSON",
        help="connection settings",
    )
    import_cmd.add_argument("--to", required=True, help="new data folder")

    export_cmd = add_command("export", _export_tables)
    _add_warehouse_options(export_cmd)
    export_cmd.add_argument("--to", required=True, help="new data folder")

    sql_cmd = add_command("sql", _run_sql)
    sql_cmd.add_argument("statement")
    _add_warehouse_options(sql_cmd)
    _add_output_options(sql_cmd)
    sql_cmd.add_argument(
        "--as-of", default=CLOSE_OF_BOOKS, help="the present, for v_expiring_soon"
    )
    return parser


def add_job_subcommands(
    parser: argparse.ArgumentParser,
    jobs_by_name: Mapping[str, Callable[..., DataFrame]],
) -> None:
    """Add a subcommand for each job, exposing its keyword-only parameters as options."""
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs_by_name.items():
        job_cmd = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        job_cmd.set_defaults(handler=_run_job, job=job)
        job_cmd.add_argument(
            "--data", required=True, help="folder with one <table>.parquet per table"
        )
        _add_output_options(job_cmd)
        for option, kwargs in _get_job_options(job).items():
            job_cmd.add_argument(
                f"--{option.replace('_', '-')}", help="default: %(default)s", **kwargs
            )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one job on a data folder."""
    options = {
        name: getattr(arguments, name) for name in _get_job_options(arguments.job)
    }
    _output_result(arguments.job(spark, arguments.data, **options), arguments)


def _consume_events(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Consume the event topics and apply their updates to the warehouse."""
    if arguments.kafka:
        records = kafka.stream_topics(spark, arguments.kafka)
    else:
        records = stream_folder(
            spark, arguments.source, TOPIC_RECORDS, arguments.batch_bytes
        )
    trigger = (
        {"processingTime": f"{arguments.every} seconds"}
        if arguments.every
        else UNTIL_CAUGHT_UP
    )
    run_until_signalled(
        start_consumer(
            records, _open_warehouse(spark, arguments), arguments.progress, trigger
        )
    )


def _relay_to_kafka(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Send the records published by jobs since the last relay run to Kafka."""
    send = partial(kafka.send, servers=arguments.kafka, partitions=arguments.partitions)
    relay_published(_open_warehouse(spark, arguments), send)


def _ingest_from_kafka(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Append a bounded range of Kafka records to a data folder's topic records table."""
    offset_range = (arguments.start_offsets, arguments.end_offsets)
    records = kafka.read_topics(
        spark, arguments.kafka, arguments.topics, *offset_range, arguments.partitions
    )
    records.write.parquet(table_path(arguments.to, TOPIC_RECORDS), mode="append")


def _import_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Copy the five warehouse tables from PostgreSQL to a data folder."""
    database = PostgresDatabase(spark, arguments.database, arguments.properties)
    for table in WAREHOUSE_TABLES:
        database.read(table).write.parquet(table_path(arguments.to, table))


def _export_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export a consistent snapshot of the five warehouse tables to a data folder."""
    snapshot = _open_warehouse(spark, arguments).snapshot()
    for table in WAREHOUSE_TABLES:
        snapshot.read(table).write.parquet(table_path(arguments.to, table))


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Query a warehouse's five tables and four views."""
    register_views(_open_warehouse(spark, arguments).snapshot(), arguments.as_of)
    _output_result(spark.sql(arguments.statement), arguments)


def _get_job_options(job: Callable[..., DataFrame]) -> dict[str, dict[str, object]]:
    """Return the `add_argument` kwargs for each keyword-only parameter of a job."""
    type_hints = get_type_hints(job)
    return {
        name: {"default": parameter.default, **_get_type_options(type_hints[name])}
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _get_type_options(type_hint: object) -> dict[str, object]:
    origins = {get_origin(hint) for hint in (type_hint, *get_args(type_hint))}
    if Mapping in origins:
        return {"type": json.loads, "metavar": "JSON"}
    if Sequence in origins:
        return {"nargs": "*"}
    return {"type": type_hint if type_hint in (int, float) else str}


def _add_warehouse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="folder of the table store")
    parser.add_argument(
        "--seed", help="data folder with the tables that a new warehouse starts from"
    )


def _open_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Store:
    return Store(spark, arguments.warehouse, arguments.seed)


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder for the whole result; default: print its first rows",
    )


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
