"""Command-line interface to load a warehouse, land raw files, add states, or run a job or SQL."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wellstead.catalog import JOBS
from wellstead.plans.loads.audits import summarize_outputs, get_tables_by_name
from wellstead.plans.loads.etl import EtlInputs, run_etl
from wellstead.plans.loads.landing import land_rate_files, land_registry_files
from wellstead.plans.loads.reports import (
    unpivot_reports,
    publish_reports,
    read_sql_script,
)
from wellstead.plans.loads.setup import commit_load, register_views
from wellstead.plans.loads.supplied_states import add_states
from wellstead.runtime import build_session
from wellstead.schema import DELIVERIES, REGISTRY
from wellstead.sources.exports import get_processed_dir
from wellstead.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, then print its result or save it as Parquet."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("save")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        result_df = command(spark or build_session(), **options)
    except (AnalysisException, LookupError, ValueError) as exc:
        raise SystemExit(f"wellstead: {exc}") from exc
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows, truncate=60)


def _run_etl_command(
    spark: SparkSession, warehouse: str, processed: str | None, **options: object
) -> DataFrame:
    inputs = EtlInputs(
        **{f.name: options.pop(f.name) for f in dataclasses.fields(EtlInputs)}
    )
    etl_result = run_etl(spark, inputs, warehouse, processed, **options)
    summary_df = summarize_outputs(
        spark,
        get_tables_by_name(etl_result.warehouse) | etl_result.files,
        "output_name",
    )
    return summary_df.orderBy("output_name")


def _run_land_command(
    spark: SparkSession,
    data_dir: str,
    oil_csv: str | None,
    gas_csv: str | None,
    registry_csv: str | None,
    registry_state: str,
) -> DataFrame:
    if bool(oil_csv) != bool(gas_csv) or not (oil_csv or registry_csv):
        raise ValueError(
            "Give both oil and gas files, or registry files, or all three."
        )
    tables = {}
    if oil_csv:
        tables[DELIVERIES.name] = land_rate_files(spark, data_dir, oil_csv, gas_csv)
    if registry_csv:
        tables[REGISTRY.name] = land_registry_files(
            spark, data_dir, registry_csv, registry_state
        )
    return summarize_outputs(spark, tables, "table_name").select(
        "table_name", "row_count"
    )


def _run_add_states_command(
    spark: SparkSession, warehouse: str, states: str
) -> DataFrame:
    store = Warehouse(spark, warehouse)
    add_states(store, spark.read.parquet(states))
    commit_load(store)
    return store.states


def _run_reports_command(
    spark: SparkSession, warehouse: str, script: str | None
) -> DataFrame:
    statements = read_sql_script(spark, script)
    processed_dir = get_processed_dir(spark, warehouse)
    return unpivot_reports(
        publish_reports(Warehouse(spark, warehouse), statements, processed_dir)
    )


def _run_sql_command(spark: SparkSession, warehouse: str, query: str) -> DataFrame:
    register_views(Warehouse(spark, warehouse))
    return spark.sql(query)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wellstead", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        return subparser

    _add_etl_options(
        add_command(
            "etl",
            _run_etl_command,
            "Load rate files and a well registry into a warehouse.",
        )
    )
    land_parser = add_command(
        "land",
        _run_land_command,
        "Append CSV files to the raw tables that the jobs below read.",
    )
    land_parser.add_argument("data_dir", help="the folder of the raw tables")
    _add_file_options(land_parser)
    states_parser = add_command(
        "add-states",
        _run_add_states_command,
        "Add your own states, unless the list breaks a rule.",
    )
    states_parser.add_argument("warehouse")
    states_parser.add_argument(
        "states", help="a Parquet table with state_code and state_name"
    )
    reports_parser = add_command(
        "reports",
        _run_reports_command,
        "Publish the answer to each query of a SQL script.",
    )
    reports_parser.add_argument("warehouse")
    reports_parser.add_argument(
        "--script", help="a file of queries (default: the four standard ones)"
    )
    sql_parser = add_command(
        "sql", _run_sql_command, "Run a Spark SQL query over a warehouse's tables."
    )
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("query")
    for name, job in JOBS.items():
        _add_job_options(
            add_command(name, job, inspect.getdoc(job).replace("``", "")), job
        )
    return parser


def _add_file_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--oil-csv", help="a wide file of daily oil rates, or a pattern"
    )
    parser.add_argument(
        "--gas-csv", help="a wide file of daily gas rates, or a pattern"
    )
    parser.add_argument(
        "--registry-csv", help="a registry file, a folder of them, or a pattern"
    )
    parser.add_argument(
        "--registry-state", default="NY", help="the state that sent those files"
    )


def _add_etl_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("warehouse", help="the warehouse's folder")
    parser.add_argument(
        "--processed", help="folder of the exports (default: WAREHOUSE/processed)"
    )
    _add_file_options(parser)
    parser.add_argument(
        "--deliveries", help="a Parquet table of deliveries, instead of rate files"
    )
    parser.add_argument(
        "--registry", help="a Parquet table of records, instead of registry files"
    )
    parser.add_argument(
        "--areas", nargs="+", default=(), help="load only these areas' rates"
    )
    parser.add_argument(
        "--missing-text", help="text to store for a missing cell, instead of null"
    )
    parser.add_argument(
        "--date-formats", nargs="+", default=(), help="more date patterns to try"
    )
    parser.add_argument(
        "--states", help="a Parquet table of states to seed ahead of the US states"
    )
    parser.add_argument(
        "--apply-schema", action="store_true", help="create and seed absent tables"
    )
    parser.add_argument(
        "--make-geojson", action="store_true", help="also export the wells as points"
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop at a bad delivery or state"
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter, inferring its type from the default value."""
    parser.add_argument(
        "data_dir", help="the folder of the warehouse and of the input tables"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, tuple):
            parser.add_argument(
                flag, nargs="+", default=default, help=f"default: {list(default)}"
            )
        else:
            arg_type = str if default is None else type(default)
            parser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )
