"""Open warehouse tables by path, using the definitions stored in their metadata."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from footfall.sinks import files
from footfall.sinks.keyed import KeyedTable
from footfall.sinks.named import NamedTable
from footfall.sinks.table import Table


def open_table(spark: SparkSession, path: str) -> Table | KeyedTable:
    """Open the table at `path`. Every table type supports `read`, `lookup` and `erase`."""
    if keyed_table := KeyedTable.at(spark, path):
        return keyed_table
    settings = Table(spark, path).definition().get("settings", {})
    return (NamedTable if "namespace" in settings else Table)(spark, path, **settings)


def read_warehouse_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a warehouse table of any type."""
    return open_table(spark, path).read()


def register_tables(
    spark: SparkSession, warehouse: str, namespace: str | None = None
) -> list[str]:
    """Register a warehouse's published tables in the session catalog and return their names.

    No data is loaded. Each table keeps the namespace it was published in, unless `namespace` is set.
    """
    table_names = []
    for dir_name in sorted(files.list_directory(spark, warehouse)):
        table = open_table(spark, f"{warehouse.rstrip('/')}/{dir_name}")
        if isinstance(table, NamedTable):
            table = replace(table, namespace=namespace or table.namespace)
            table.register()
            table_names.append(table.name)
    return table_names
