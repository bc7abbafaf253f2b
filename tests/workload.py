"""Skewed synthetic test data and helpers for collecting a job's scan, shuffle and sort metrics."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Any

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from starmill.sources import schemas

ORDER_LINE_COUNT = 80_000

#: The generated products table fits under this broadcast threshold; customers and deliveries exceed it.
LOW_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "24k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
}


def generate_skewed_tables() -> dict[str, list[tuple]]:
    """Generate source tables with ``ORDER_LINE_COUNT`` order lines, skewed toward a few customers.

    Some lines reference unknown customers or products, and the deliveries include corrections to existing lines.
    """
    rng = random.Random(0)
    customer_ids = rng.sample(range(2**60), 12_000)
    delivered_at = datetime(2025, 12, 1)

    def generate_sale(index: int) -> tuple:
        customer_id = (
            customer_ids[int(len(customer_ids) * rng.random() ** 8)]
            if index % 100
            else rng.choice([None, -1])
        )
        day = rng.choice([20241201, 20250101, 20250201])
        price = rng.randrange(1, 50)
        return (
            f"SO{index * 7_919**3 % 10**12}",
            f"P{index % 21}",
            customer_id,
            day,
            day,
            day,
            price,
            1,
            price,
        )

    return {
        schemas.CUSTOMERS: [
            (id_, f"CU{id_}", "Ana", "Lund", "S", "F", date(2020, 1, 1))
            for id_ in customer_ids
        ],
        schemas.PRODUCTS: [
            (n, f"AA-BB-P{n}", "Tent", 5, "M", datetime(2020, 1, 1), None)
            for n in range(20)
        ],
        schemas.CATEGORIES: [("AA_BB", "Shelter", "Tents", "No")],
        schemas.SALES: [generate_sale(i) for i in range(ORDER_LINE_COUNT)],
        schemas.SALES_DELIVERIES: [
            (*generate_sale(i), delivered_at)
            for i in range(ORDER_LINE_COUNT - 1_000, ORDER_LINE_COUNT + 200)
        ],
    }


def _iter_plan_nodes(plan: Any) -> Iterator[Any]:
    name, children = plan.nodeName(), plan.children()
    yield plan
    if name == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_plan_nodes(plan.plan())
    for index in range(children.size()):
        yield from _iter_plan_nodes(children.apply(index))


@dataclass
class Workload:
    """Row counts per Parquet scan and shuffle, and the number of sorts, across all DataFrames passed to ``run``."""

    scans: list[int] = field(default_factory=list)
    shuffles: list[int] = field(default_factory=list)
    sorts: int = 0

    def run(self, df: DataFrame) -> "Workload":
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        for node in _iter_plan_nodes(execution.executedPlan()):
            self.sorts += node.nodeName() == "Sort"
            if node.nodeName() == "Exchange":
                self.shuffles.append(
                    node.metrics().apply("shuffleRecordsWritten").value()
                )
            elif node.nodeName().startswith("Scan parquet"):
                self.scans.append(node.metrics().apply("numOutputRows").value())
        return self

    def bulk_shuffles(self) -> list[int]:
        """Return the row counts of shuffles that wrote at least ``ORDER_LINE_COUNT / 2`` rows."""
        return [
            row_count
            for row_count in self.shuffles
            if row_count >= ORDER_LINE_COUNT / 2
        ]


@contextmanager
def recorded_writes() -> Iterator[Workload]:
    """Collect workload metrics for every DataFrame written as Parquet or CSV inside the ``with`` block."""
    workload = Workload()

    def instrument_write(write_method):
        def wrapper(writer, *args, **kwargs):
            workload.run(writer._df)
            return write_method(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch:
        for method_name in ("parquet", "csv"):
            monkeypatch.setattr(
                DataFrameWriter,
                method_name,
                instrument_write(getattr(DataFrameWriter, method_name)),
            )
        yield workload
