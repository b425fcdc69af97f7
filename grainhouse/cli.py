"""Load the warehouse models, update them from streams, or run a predefined query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from grainhouse.catalog import WAREHOUSE_TABLES, register_views
from grainhouse.learning import queries as learning_queries
from grainhouse.plans.activity import jobs as activity
from grainhouse.plans.activity import queries as activity_queries
from grainhouse.plans.actors import jobs as actors
from grainhouse.plans.actors import queries as actor_queries
from grainhouse.plans.games import jobs as games
from grainhouse.plans.games import queries as game_queries
from grainhouse.plans.graph import increments
from grainhouse.plans.graph import jobs as graph
from grainhouse.plans.graph import queries as graph_queries
from grainhouse.plans.marts import analyses
from grainhouse.plans.marts import queries as mart_queries
from grainhouse.plans.marts.reports import run_reports
from grainhouse.plans.marts.user_months import load_user_months
from grainhouse.plans.metrics import jobs as metrics
from grainhouse.plans.metrics import queries as metric_queries
from grainhouse.plans.networks import queries as network_queries
from grainhouse.plans.profiles import jobs as profiles
from grainhouse.plans.profiles import queries as profile_queries
from grainhouse.plans.quality import jobs as quality
from grainhouse.plans.quality import queries as quality_queries
from grainhouse.plans.refresh import backfill_web, refresh, repair_late_events
from grainhouse.session import build_session
from grainhouse.sources.warehouse import Warehouse
from grainhouse.streaming import queries as stream_queries
from grainhouse.streaming.jobs import STREAMS, follow_folder

# Job parameters other than the warehouse and source directory are exposed as CLI options.
_JOBS = {
    "refresh": refresh,
    "repair": repair_late_events,
    "backfill": backfill_web,
    "actors": actors.run_actor_history,
    "repair-actors": actors.run_credit_repair,
    "activity": activity.run_user_activity,
    "metrics": metrics.run_site_metrics,
    "facts": games.run_game_facts,
    "add-facts": games.run_fact_increment,
    "seasons": games.run_season_history,
    "graph": graph.run_game_graph,
    "add-graph": increments.run_graph_increment,
    "profiles": profiles.run_profiles,
    "conform": quality.load_feeds,
    "user-months": load_user_months,
    "reports": run_reports,
}

# Maps parameter type annotations to argparse settings.
_OPTION_TYPES = {
    "date": {"type": date.fromisoformat},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "str | None": {},
    "Sequence[str]": {"nargs": "+"},
}

_MAX_DISPLAY_ROWS = 60

_QUERY_MODULES = (
    actor_queries,
    activity_queries,
    metric_queries,
    game_queries,
    graph_queries,
    network_queries,
    profile_queries,
    quality_queries,
    mart_queries,
    stream_queries,
    learning_queries,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("grainhouse").setLevel(logging.INFO)
    arguments.run(build_session(), arguments)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = _JOBS[arguments.command]
    warehouse = Warehouse(spark, arguments.warehouse, arguments.run_id)
    source_args = [arguments.sources] if "sources" in arguments else []
    _write_or_show(
        job(warehouse, *source_args, **_get_provided_options(job, arguments)),
        arguments.output,
    )


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse)
    follow_folder(
        warehouse,
        arguments.sources,
        arguments.name,
        **_get_provided_options(follow_folder, arguments),
    ).awaitTermination()


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = _discover_queries()[arguments.name]
    options = _get_provided_options(query, arguments)
    if arguments.sources:
        _write_or_show(query(spark, arguments.sources, **options), arguments.output)
        return
    analysis = _get_public_functions(analyses)[arguments.name]
    if options.keys() != _get_option_parameters(analysis).keys():
        expected_flags = (
            " and ".join(map(_flag, _get_option_parameters(analysis))) or "no dates"
        )
        raise SystemExit(f"on a warehouse, {arguments.name} takes {expected_flags}")
    _write_or_show(
        analysis(Warehouse(spark, arguments.warehouse), **options), arguments.output
    )


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    register_views(Warehouse(spark, arguments.warehouse), arguments.sources)
    _write_or_show(spark.sql(arguments.statement), arguments.output)


def _fold(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for table in WAREHOUSE_TABLES:
        if not arguments.tables or table.name in arguments.tables:
            Warehouse(spark, arguments.warehouse).fold(table)


def _list_unused(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for table in WAREHOUSE_TABLES:
        for folder in Warehouse(spark, arguments.warehouse).unused_folders(table):
            print(folder)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _discover_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: func
        for module in _QUERY_MODULES
        for name, func in _get_public_functions(module).items()
    }


def _get_public_functions(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    members = inspect.getmembers(module, inspect.isfunction)
    return {
        name: func
        for name, func in members
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_option_parameters(func: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(func).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.annotation in _OPTION_TYPES
    }


def _get_provided_options(
    func: Callable, arguments: argparse.Namespace
) -> dict[str, Any]:
    return {
        name: getattr(arguments, name)
        for name in _get_option_parameters(func)
        if name in arguments
    }


def _flag(parameter: str) -> str:
    return f"--{parameter.replace('_', '-')}"


def _add_command(
    subparsers: Any, name: str, func: Callable, *parents: argparse.ArgumentParser
) -> Any:
    """Add a subcommand with options from ``func``'s signature and help text from its first docstring line."""
    summary = inspect.getdoc(func).splitlines()[0].replace("``", "").replace("%", "%%")
    parser = subparsers.add_parser(
        name, parents=parents, help=summary, description=summary
    )
    for option, parameter in _get_option_parameters(func).items():
        is_required = parameter.default is parameter.empty
        settings = {
            "required": is_required,
            "help": None if is_required else f"default: {parameter.default}",
        }
        parser.add_argument(
            _flag(option),
            default=argparse.SUPPRESS,
            **settings,
            **_OPTION_TYPES[parameter.annotation],
        )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("grainhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    sources_parser, warehouse_parser, output_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    sources_parser.add_argument(
        "--sources", required=True, help="folder of the raw tables"
    )
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the modelled tables"
    )
    output_parser.add_argument(
        "--output", help="new folder to write the result to, instead of showing it"
    )

    for name, job in _JOBS.items():
        input_parsers = (
            [sources_parser]
            if "source_dir" in inspect.signature(job).parameters
            else []
        )
        job_parser = _add_command(
            subparsers, name, job, *input_parsers, warehouse_parser, output_parser
        )
        job_parser.add_argument(
            "--run-id", help="name of this run; give it again to resume after a stop"
        )
        job_parser.set_defaults(run=_run_job)

    stream_parser = _add_command(
        subparsers, "stream", follow_folder, sources_parser, warehouse_parser
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.set_defaults(run=_run_stream)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on the raw tables or on a warehouse."
    )
    query_parser.set_defaults(run=_run_query)
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, func in _discover_queries().items():
        input_group = _add_command(
            query_subparsers, name, func, output_parser
        ).add_mutually_exclusive_group(required=True)
        input_group.add_argument("--sources", help="folder of the raw tables")
        if name in _get_public_functions(analyses):
            input_group.add_argument(
                "--warehouse",
                help="folder of the modelled tables, to answer from those instead",
            )

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[warehouse_parser, output_parser],
        help="Run Spark SQL over all tables.",
    )
    sql_parser.add_argument(
        "--sources", help="folder of the raw tables, if the statement needs them"
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(run=_run_sql)

    compact_parser = subparsers.add_parser(
        "fold",
        parents=[warehouse_parser],
        help="Rewrite merged tables, so that they read faster.",
    )
    compact_parser.add_argument(
        "--tables",
        nargs="+",
        choices=[table.name for table in WAREHOUSE_TABLES],
        metavar="TABLE",
    )
    compact_parser.set_defaults(run=_fold)

    unused_parser = subparsers.add_parser(
        "unused",
        parents=[warehouse_parser],
        help="List the folders that no table reads any more.",
    )
    unused_parser.set_defaults(run=_list_unused)
    return parser
