"""Refresh a race-results warehouse, run a job, or query it in natural language or SQL."""

import argparse
import ast
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ultralake import refresh, withdrawal
from ultralake.operators.cleaning import CURRENT_RULES, DATE_RECOVERY_RULES
from ultralake.operators.questions import answer_questions
from ultralake.plans.catalog import JOBS
from ultralake.session import build_session
from ultralake.sources import inputs, tables
from ultralake.sources.landing import LandingFolder
from ultralake.sources.warehouse import Warehouse

KEY_VALUE_OPTION = {"action": "append", "default": [], "metavar": "NAME=VALUE"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print its result or write it to Parquet."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            parameters = ", ".join(_get_job_parameters(name))
            print(f"{name}({parameters})\n    {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run" and (
        unknown := dict(args.set).keys() - _get_job_parameters(args.job)
    ):
        parser.error(
            f"{args.job} takes {_get_job_parameters(args.job)}, not {sorted(unknown)}"
        )
    if (
        args.command == "run"
        and "location" in _get_job_parameters(args.job) - dict(args.set).keys()
    ):
        parser.error(f"{args.job} stores tables; say where with --set location=DIR")

    try:
        result = args.action(build_session(args.master, dict(args.conf)), args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    run_refresh = refresh.full_refresh if args.full else refresh.incremental_refresh
    rules = DATE_RECOVERY_RULES if args.recover_date_ranges else CURRENT_RULES
    warehouse = Warehouse(spark, args.warehouse, args.name)
    added = run_refresh(warehouse, args.landing, args.archive, rules)
    return refresh.sizes(warehouse, added).select(*refresh.ROW_COUNTS)


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return refresh.follow_raw_table(Warehouse(spark, args.warehouse, args.name))


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    deliveries = spark.createDataFrame(
        [(delivery_id,) for delivery_id in args.deliveries], "delivery_id long"
    )
    rules = DATE_RECOVERY_RULES if args.recover_date_ranges else CURRENT_RULES
    return withdrawal.withdraw(
        Warehouse(spark, args.warehouse, args.name), deliveries, rules
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return JOBS[args.job](spark, _resolve_source(spark, args), **dict(args.set))


def _ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return answer_questions(
        inputs.read_star(spark, _resolve_source(spark, args)), args.questions
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    Warehouse(spark, args.warehouse, args.name).register(tables.ALL_TABLES)
    return spark.sql(args.statement)


def _resolve_source(
    spark: SparkSession, args: argparse.Namespace
) -> inputs.Source | LandingFolder:
    return args.tables or args.landing or Warehouse(spark, args.warehouse)


def _get_job_parameters(job_name: str) -> list[str]:
    return list(inspect.signature(JOBS[job_name]).parameters)[2:]


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parse_setting(text: str) -> tuple[str, object]:
    name, value = _parse_key_value(text)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default spark-submit's"
    )
    common_parser.add_argument(
        "--conf", type=_parse_key_value, help="a Spark setting", **KEY_VALUE_OPTION
    )
    common_parser.add_argument(
        "--output", metavar="DIR", help="write the result to this new folder"
    )
    common_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show otherwise"
    )

    source_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", metavar="DIR", help="read <table>.parquet exports from here"
    )
    source_group.add_argument(
        "--warehouse", metavar="DIR", help="read the warehouse at this location"
    )
    source_group.add_argument(
        "--landing", metavar="DIR", type=LandingFolder, help="read these CSV files"
    )

    warehouse_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    warehouse_parser.add_argument(
        "--warehouse", metavar="DIR", required=True, help="where the tables are"
    )
    warehouse_parser.add_argument(
        "--name", default="races", help="prefix of the catalog namespaces"
    )

    parser = argparse.ArgumentParser(prog="ultralake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs and their settings")

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[warehouse_parser], help="load new files into all layers"
    )
    refresh_parser.add_argument(
        "--landing", metavar="DIR", required=True, help="where CSV files arrive"
    )
    refresh_parser.add_argument(
        "--archive", metavar="PATH", help="Parquet files of earlier records"
    )
    refresh_parser.add_argument(
        "--full", action="store_true", help="replace all tables"
    )
    refresh_parser.set_defaults(action=_refresh)

    withdraw_parser = subparsers.add_parser(
        "withdraw", parents=[warehouse_parser], help="take deliveries back out"
    )
    withdraw_parser.add_argument(
        "deliveries", type=int, nargs="+", metavar="DELIVERY_ID"
    )
    withdraw_parser.set_defaults(action=_withdraw)
    for subparser in (refresh_parser, withdraw_parser):
        subparser.add_argument(
            "--recover-date-ranges",
            action="store_true",
            help="keep races that cross a month's end",
        )

    follow_parser = subparsers.add_parser(
        "follow", parents=[warehouse_parser], help="update cleaned tables and monitors"
    )
    follow_parser.set_defaults(action=_follow)

    run_parser = subparsers.add_parser(
        "run", parents=[source_parser], help="run one job"
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from the list of jobs"
    )
    run_parser.add_argument(
        "--set", type=_parse_setting, help="a setting of the job", **KEY_VALUE_OPTION
    )
    run_parser.set_defaults(action=_run)

    ask_parser = subparsers.add_parser(
        "ask", parents=[source_parser], help="ask about the marts in plain words"
    )
    ask_parser.add_argument("questions", nargs="+", metavar="QUESTION")
    ask_parser.set_defaults(action=_ask)

    sql_parser = subparsers.add_parser(
        "sql", parents=[warehouse_parser], help="run Spark SQL on the stored tables"
    )
    sql_parser.add_argument("statement", help="for example: FROM races_gold.dim_event")
    sql_parser.set_defaults(action=_sql)
    return parser
