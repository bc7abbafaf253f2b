"""Catalog views that expose stored tables to SQL users."""

from collections import defaultdict
from collections.abc import Mapping

from starmill.sources.tables import PARTITION_COLUMN, Layer, Snapshot


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def view_definition(snapshot: Snapshot) -> str:
    """Build the SQL query for a snapshot, with one UNION ALL branch per write that it still references.

    Tables partitioned by month expose the month as the last column. Filtering on it enables partition pruning.
    """
    month_col = snapshot.notes.get("partition_column")
    if not snapshot.paths():
        column_types = {
            field.name: field.dataType.simpleString() for field in snapshot.schema
        } | {month_col: "int"}
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {_quote_identifier(name)}"
            for name, data_type in column_types.items()
            if name
        ]
        return f"SELECT {', '.join(null_exprs)} WHERE false"

    root = snapshot.root.absolute()
    columns = ", ".join(map(_quote_identifier, snapshot.schema.names))
    labels_by_source = defaultdict(list)
    for label, folders in snapshot.folders.items():
        for folder in folders:
            source = (
                folder.removesuffix(f"/{PARTITION_COLUMN}={label}")
                if month_col
                else folder
            )
            labels_by_source[
                _quote_identifier(f"{root}/{source}"), source != folder
            ].append(label)

    def build_select(source: str, is_partitioned: bool, labels: list[str]) -> str:
        month_projection = (
            f", {PARTITION_COLUMN if is_partitioned else labels[0]} AS {_quote_identifier(month_col)}"
            if month_col
            else ""
        )
        partition_filter = (
            f" WHERE {PARTITION_COLUMN} IN ({', '.join(labels)})"
            if is_partitioned
            else ""
        )
        return f"SELECT {columns}{month_projection} FROM parquet.{source}{partition_filter}"

    return " UNION ALL ".join(
        build_select(*source, labels) for source, labels in labels_by_source.items()
    )


def create_views(
    layer: Layer, database: str, snapshots: Mapping[str, Snapshot] | None = None
) -> None:
    """Create or replace a view in ``database`` for each of ``snapshots``, defaulting to all tables in the layer.

    Each view is pinned to one snapshot, so recreate it after a load.
    """
    if snapshots is None:
        snapshots = {name: layer.table(name).snapshot() for name in layer.table_names()}
    layer.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, snapshot in snapshots.items():
        layer.spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} AS {view_definition(snapshot)}"
        )
