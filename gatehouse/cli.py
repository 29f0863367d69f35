"""The command line: list jobs, run one, load the warehouse, follow the message topic, or ask in SQL."""

import argparse
import inspect
import logging
import re
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from gatehouse.functions.times import DAY, HOUR, MINUTE, SECOND, utc
from gatehouse.jobs import PACKAGES, Job, get_all_jobs, get_package_jobs, trigger
from gatehouse.plans.audits import gate_status
from gatehouse.plans.full_run import run_warehouse, table_counts
from gatehouse.plans.intake import open_inbox
from gatehouse.plans.marts import gate_analysis_mart, throughput_mart
from gatehouse.schemas import GATE_ANALYSIS_MART, THROUGHPUT_MART
from gatehouse.session import build_session
from gatehouse.sources.tables import InputTables
from gatehouse.sources.topic import read_json_lines_stream, read_kafka_stream
from gatehouse.store.catalog import create_views
from gatehouse.store.scratch import scratch_space
from gatehouse.store.warehouse import Warehouse
from gatehouse.streaming.landing import land_messages

MAX_DISPLAY_ROWS = 30

_DURATION_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}

_DIR_OPTION_HELP = {
    "data_dir": "the folder of the input tables",
    "warehouse_dir": "the warehouse to continue; without one, nothing that the job stores is kept",
    "inbox_dir": "a folder of CSV deliveries, instead of the table inbox_lines",
    "archive_dir": "where loaded deliveries go; by default they stay below the inbox or the warehouse",
    "output_dir": "a new folder for the whole result; without one, its first rows are shown",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gatehouse").setLevel(logging.INFO)
    spark = build_session()
    with scratch_space(spark):
        options.action(spark, options)


def duration(text: str) -> timedelta:
    """Parse a duration given as an integer followed by s, m, h or d."""
    if not (match := re.fullmatch(r"(\d+)([smhd])", text)):
        raise ValueError(text)
    return int(match[1]) * _DURATION_UNITS[match[2]]


def _list_jobs() -> None:
    for package in PACKAGES:
        print(f"{package}:")
        for name, job in get_package_jobs(package).items():
            print(f"  {name:<30} {_get_job_summary(job)}")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(options.job)
    }
    _write_or_show(trigger(options.job, spark, **job_kwargs), options.output_dir)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse_dir, options.name)
    inputs = InputTables(spark, options.data_dir)
    inbox = open_inbox(warehouse, inputs, options.inbox_dir, options.archive_dir)
    run_warehouse(
        warehouse,
        inputs,
        inbox,
        ids_may_be_reused=not options.trust_ids,
        skip=options.skip,
    )
    _write_or_show(table_counts(warehouse))


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    messages_df = (
        read_kafka_stream(spark, *options.kafka)
        if options.kafka
        else read_json_lines_stream(spark, options.json_dir)
    )
    land_messages(
        Warehouse(spark, options.warehouse_dir),
        messages_df,
        options.every,
        options.strict,
        job="land_topic",
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse_dir)
    create_views(warehouse)
    throughput_mart(warehouse).createOrReplaceTempView(THROUGHPUT_MART.name)
    gate_analysis_mart(warehouse).createOrReplaceTempView(GATE_ANALYSIS_MART.name)
    gate_status(warehouse).createOrReplaceTempView("gate_status")
    _write_or_show(spark.sql(options.statement), options.output_dir)


def _write_or_show(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gatehouse", description="A building-access warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs")

    job_subparsers = subparsers.add_parser("run", help="run one job").add_subparsers(
        metavar="JOB", required=True
    )
    for name, job in get_all_jobs().items():
        job_parser = job_subparsers.add_parser(name, description=inspect.getdoc(job))
        job_parser.set_defaults(action=_run, job=job)
        for parameter in _get_job_parameters(job):
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
        job_parser.add_argument("--output-dir", help=_DIR_OPTION_HELP["output_dir"])

    load_parser = subparsers.add_parser(
        "load", help="bring a warehouse up to date: dimensions, facts and marts"
    )
    load_parser.set_defaults(action=_load)
    load_parser.add_argument(
        "--data-dir", required=True, help=_DIR_OPTION_HELP["data_dir"]
    )
    load_parser.add_argument("--warehouse-dir", required=True)
    load_parser.add_argument("--inbox-dir", help=_DIR_OPTION_HELP["inbox_dir"])
    load_parser.add_argument("--archive-dir", help=_DIR_OPTION_HELP["archive_dir"])
    load_parser.add_argument(
        "--trust-ids",
        action="store_true",
        help="look for a repeated id only on its own event day",
    )
    load_parser.add_argument(
        "--skip",
        nargs="+",
        default=(),
        metavar="JOB",
        help="such as 'messages' while `land` runs",
    )
    load_parser.add_argument(
        "--name", help="what the warehouse's databases in the catalog start with"
    )

    land_parser = subparsers.add_parser(
        "land", help="append door messages to a warehouse's landing table"
    )
    land_parser.set_defaults(action=_land)
    land_parser.add_argument("--warehouse-dir", required=True)
    source_group = land_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    source_group.add_argument(
        "--json-dir", help="a folder of text files with one message per line"
    )
    land_parser.add_argument(
        "--every", help="keep running with a batch per interval, such as '1 minute'"
    )
    land_parser.add_argument(
        "--strict",
        action="store_true",
        help="reject messages that lack any declared field",
    )

    sql_parser = subparsers.add_parser(
        "sql", help="query a warehouse's tables, audits and run log"
    )
    sql_parser.set_defaults(action=_sql)
    sql_parser.add_argument("statement", help="Spark SQL; SHOW VIEWS lists the tables")
    sql_parser.add_argument("--warehouse-dir", required=True)
    sql_parser.add_argument("--output-dir", help=_DIR_OPTION_HELP["output_dir"])
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Build the `add_argument` keyword arguments for a job parameter from its type annotation."""
    if parameter.name in _DIR_OPTION_HELP:
        return {
            "required": parameter.default is parameter.empty,
            "help": _DIR_OPTION_HELP[parameter.name],
        }
    kwargs = {"default": parameter.default}
    arg_type = parameter.annotation
    if arg_type is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    help_default = parameter.default
    if get_origin(arg_type) is Sequence:
        kwargs["nargs"], help_default = "*", ", ".join(map(str, help_default))
    if get_origin(arg_type) in (Sequence, UnionType):
        arg_type = get_args(arg_type)[0]
    converters = {date: date.fromisoformat, datetime: utc, timedelta: duration}
    return kwargs | {
        "type": converters.get(arg_type, arg_type),
        "metavar": arg_type.__name__.upper(),
        "help": f"default: {help_default}",
    }


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
