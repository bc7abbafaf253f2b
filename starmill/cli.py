"""The ``starmill`` CLI for running warehouse jobs from a shell or a scheduler."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starmill.incremental.refresh import refresh_incrementally
from starmill.jobs.audit import LoadError, LoadRun, read_audit
from starmill.jobs.bronze import MAX_BAD_LINES, load_bronze
from starmill.jobs.extracts import export_sales
from starmill.jobs.gold import (
    FACT_SALES,
    describe_published,
    load_gold,
    publish,
    read_star,
)
from starmill.jobs.landing_check import check_landing
from starmill.jobs.refresh import refresh_warehouse
from starmill.jobs.silver import load_silver
from starmill.operators.columns import union_by_name
from starmill.quality.suite import STAR_SUMMARY, SUMMARY, run_checks, run_star_checks
from starmill.registry import discover_queries
from starmill.session import build_session
from starmill.sources.exports import CsvExport
from starmill.sources.extracts import delivered
from starmill.sources.schemas import RAW_SCHEMAS
from starmill.sources.tables import Layer, Warehouse
from starmill.sources.views import create_views
from starmill.streaming.ingest import ingest_files

_MAX_DISPLAY_ROWS = 50


def _present(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_load_audit(run: LoadRun) -> None:
    _present(run.steps().orderBy("step").drop("load_no", "run_no", "started_at"))


def _get_required_feeds(optional: Sequence[str]) -> list[str]:
    return [feed for feed in RAW_SCHEMAS if feed not in optional]


def _read_check_summaries(quality_layer: Layer) -> DataFrame:
    return union_by_name(
        quality_layer.read(name)
        for name in (SUMMARY, STAR_SUMMARY)
        if quality_layer.table(name).exists()
    )


def refresh(
    spark: SparkSession,
    source: str,
    warehouse: str,
    today: date,
    optional: list[str],
    database: str | None,
) -> None:
    """Load all three layers from the landed files, run the checks and publish the star schema."""
    refresh_warehouse(
        spark,
        source,
        warehouse,
        today,
        required=_get_required_feeds(optional),
        database=database,
    )
    _present(
        _read_check_summaries(Warehouse(spark, warehouse).quality).orderBy("check_name")
    )


def landing(
    spark: SparkSession, source: str, warehouse: str, optional: list[str]
) -> int:
    """Report the status of every landed file without loading it. Exits with 1 if a required feed is missing."""
    findings = check_landing(
        spark,
        source,
        Warehouse(spark, warehouse).quality.table("landing"),
        _get_required_feeds(optional),
    )
    _present(findings.orderBy(findings.status == "ready", "feed", "file_name"))
    return 0 if findings.filter("blocking").isEmpty() else 1


def bronze(
    spark: SparkSession,
    source: str,
    warehouse: str,
    optional: list[str],
    max_bad_lines: int,
    resume: bool,
    database: str | None,
) -> None:
    """Reload the raw tables from the landed files."""
    validation_options = {
        "required": _get_required_feeds(optional),
        "max_bad_lines": max_bad_lines,
    }
    _show_load_audit(
        load_bronze(
            spark,
            source,
            warehouse,
            **validation_options,
            resume=resume,
            database=database,
        )
    )


def silver(
    spark: SparkSession,
    warehouse: str,
    today: date,
    strict: bool,
    resume: bool,
    database: str | None,
) -> None:
    """Rebuild the cleansed tables from the raw ones."""
    _show_load_audit(
        load_silver(
            spark,
            warehouse,
            today,
            datetime.now(),
            strict=strict,
            resume=resume,
            database=database,
        )
    )


def gold(spark: SparkSession, warehouse: str, database: str | None) -> None:
    """Rebuild the star schema from the cleansed tables."""
    _show_load_audit(load_gold(spark, warehouse, database=database))


def merge(
    spark: SparkSession,
    deliveries: str,
    warehouse: str,
    today: date,
    database: str | None,
) -> None:
    """Merge customer, product and order line deltas, and republish the star schema."""
    refresh_incrementally(
        spark, delivered(spark, deliveries), warehouse, today, database=database
    )
    _present(describe_published(spark))


def check(spark: SparkSession, warehouse: str, today: date) -> int:
    """Validate the cleansed tables and the star schema, and store the results. Exits with 1 if any check fails."""
    layers = Warehouse(spark, warehouse)
    run_checks(layers.bronze.read, layers.silver.read, layers.quality, today)
    if layers.gold.table(FACT_SALES).exists():
        run_star_checks(read_star(layers.gold), layers.quality)
    summary = _read_check_summaries(layers.quality)
    _present(summary.orderBy("check_name"))
    return 0 if summary.filter("NOT passed").isEmpty() else 1


def ingest(
    spark: SparkSession, source: str, warehouse: str, interval: str | None
) -> None:
    """Append newly landed files to the raw tables, each exactly once."""
    ingest_files(
        source, Warehouse(spark, warehouse).bronze, interval=interval
    ).awaitTermination()


def compact(spark: SparkSession, warehouse: str) -> None:
    """Compact the small files left by appends, and list folders that no table references."""
    for layer in Warehouse(spark, warehouse).layers().values():
        for table in map(layer.table, layer.table_names()):
            table.compact()
            for folder in table.unused_folders():
                print(folder)


def export(spark: SparkSession, warehouse: str, target: str) -> None:
    """Export the star schema as flat CSV files per order year."""
    print(
        export_sales(
            read_star(Warehouse(spark, warehouse).gold), CsvExport(spark, target)
        )
    )


def audit(spark: SparkSession, warehouse: str, layer: str) -> None:
    """Show a layer's load audit, newest first."""
    entries = read_audit(Warehouse(spark, warehouse).layers()[layer])
    _present(
        entries.orderBy(
            "load_no", "run_no", "step", "seconds", ascending=[False, False, True, True]
        )
    )


def sql(
    spark: SparkSession, warehouse: str, statement: str, output: str | None
) -> None:
    """Run a SQL statement with each layer exposed as a database."""
    for name, layer in Warehouse(spark, warehouse).layers().items():
        if name != "gold":
            create_views(layer, name)
        elif layer.table(FACT_SALES).exists():
            publish(layer, name)
    _present(spark.sql(statement), output)


def query(spark: SparkSession, name: str, extracts: str, output: str | None) -> None:
    """Run a predefined query on a folder of Parquet extracts."""
    _present(discover_queries()[name](spark, extracts), output)


def queries() -> None:
    """List the predefined queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {_get_docstring_summary(query_fn)}")


COMMANDS = (
    refresh,
    landing,
    bronze,
    silver,
    gold,
    merge,
    check,
    ingest,
    compact,
    export,
    audit,
    sql,
    query,
    queries,
)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_argument_specs() -> dict[str, dict]:
    """Return the argparse options for each command parameter, keyed by argument name or flag."""
    return {
        "source": {"help": "folder of landed CSV files"},
        "warehouse": {"help": "folder that holds the layers"},
        "deliveries": {
            "help": "folder with any of crm_cust_delta, crm_prd_delta and crm_sales_delta.parquet"
        },
        "target": {"help": "folder for the export"},
        "extracts": {"help": "folder with one <table>.parquet per source table"},
        "layer": {"choices": ["bronze", "silver", "gold"]},
        "name": {
            "choices": list(discover_queries()),
            "metavar": "name",
            "help": "as listed by 'starmill queries'",
        },
        "statement": {"help": "for example: SELECT * FROM gold.dim_products"},
        "--today": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "the business date, yyyy-mm-dd",
        },
        "--database": {
            "help": "publish as views in this catalog database; refresh adds NAME_bronze and NAME_silver"
        },
        "--optional": {
            "nargs": "+",
            "choices": list(RAW_SCHEMAS),
            "default": [],
            "help": "feeds that may be absent",
        },
        "--max-bad-lines": {
            "type": int,
            "default": MAX_BAD_LINES,
            "help": "per file (default: %(default)s)",
        },
        "--strict": {
            "action": "store_true",
            "help": "fail on an impossible date or an overflow",
        },
        "--resume": {
            "action": "store_true",
            "help": "keep the tables that the latest load has finished",
        },
        "--interval": {
            "help": "keep running and look for files this often, as in '1 minute'"
        },
        "--output": {
            "help": f"write all rows to this new Parquet folder instead of showing {_MAX_DISPLAY_ROWS}"
        },
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``COMMANDS``, with arguments from its signature."""
    parser = argparse.ArgumentParser(
        prog="starmill", description="A sales data warehouse on PySpark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    argument_specs = {
        flag.lstrip("-").replace("-", "_"): (flag, options)
        for flag, options in _build_argument_specs().items()
    }
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters:
            if parameter != "spark":
                flag, options = argument_specs[parameter]
                subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = build_session(master)
    try:
        return command(**options) or 0
    except (LoadError, FileNotFoundError) as error:
        print(f"starmill: {error}", file=sys.stderr)
        return 1
