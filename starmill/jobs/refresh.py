"""Nightly full refresh of the warehouse, from landed files to the published star schema."""

from collections.abc import Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession

from starmill.jobs.bronze import load_bronze
from starmill.jobs.catalog import Databases
from starmill.jobs.gold import load_gold, read_star
from starmill.jobs.silver import load_silver
from starmill.plans.gold import Star
from starmill.quality.suite import run_checks, run_star_checks
from starmill.runtime import submitted
from starmill.sources.schemas import RAW_SCHEMAS
from starmill.sources.tables import Warehouse


def refresh_warehouse(
    spark: SparkSession,
    source: str,
    location: str,
    today: date,
    *,
    required: Iterable[str] = tuple(RAW_SCHEMAS),
    load_time: datetime | None = None,
    database: str | None = None,
) -> Star:
    """Load bronze, silver and gold from the folder ``source``, run quality checks, and return the published star.

    Missing layers are created under ``location`` and each keeps its load audit. A ``required`` feed without files,
    a failed table load or a check that cannot run raises ``LoadError`` and leaves the previous star published.
    Data quality findings are stored but do not block the load. If ``database`` is given, the layers are published
    to ``Databases.around(database)``.
    """
    warehouse = Warehouse(spark, location)
    databases = Databases.around(database)
    load_bronze(spark, source, location, required=required, database=databases.bronze)
    load_silver(
        spark, location, today, load_time or datetime.now(), database=databases.silver
    )
    check_layers = partial(
        run_checks,
        warehouse.bronze.read,
        warehouse.silver.read,
        warehouse.quality,
        today,
        "raise",
    )
    with submitted(spark, check_layers) as (checks_future,):

        def run_quality_gate(star: Star) -> None:
            run_star_checks(star, warehouse.quality)
            checks_future.result()

        load_gold(spark, location, database=databases.gold, gate=run_quality_gate)
    return read_star(warehouse.gold)
