"""Tables registered in the session catalog, for consumers that use plain SQL.

These are external Parquet tables partitioned by day, with no placeholder rows or internal columns.
Non-empty partitions are overwritten as in any `Table`. Partitions left without rows are cleared
only afterwards, by a static ``INSERT OVERWRITE``, so a load that fails earlier loses no data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.sinks import files
from footfall.sinks.layouts import PLACEHOLDER_COLUMN
from footfall.sinks.table import Table
from footfall.sources.landing import read_files


@dataclass(frozen=True, kw_only=True)
class NamedTable(Table):
    """A `Table` partitioned by day and registered in `namespace` under its directory name."""

    namespace: str

    @property
    def name(self) -> str:
        """The qualified table name, quoted for SQL."""
        return f"{_quoted(self.namespace)}.{_quoted(self.path.rpartition('/')[2])}"

    def declare(self, schema: StructType) -> None:
        super().declare(schema)
        self.register()

    def prepare(self) -> None:
        super().prepare()
        if self.definition():
            self.register()

    def register(self) -> None:
        """Register the table and its partitions in the catalog. No data is read or written."""
        (partition_column,), sql = self.layout, self.spark.sql
        location = files.qualify_path(self.spark, self.path)
        if not self.spark.catalog.tableExists(self.name):
            # Dropping a namespace deletes its directory, so it must not contain any of the tables.
            namespace_location = _quote_sql_string(
                f"{location.rpartition('/')[0]}/_namespaces/{self.namespace}"
            )
            sql(
                f"CREATE NAMESPACE IF NOT EXISTS {_quoted(self.namespace)} LOCATION {namespace_location}"
            )
            sql(f"""
                CREATE TABLE {self.name} ({self.schema().toDDL()}) USING parquet
                PARTITIONED BY ({partition_column}) LOCATION {_quote_sql_string(location)}
                TBLPROPERTIES ('footfall.path' = {_quote_sql_string(location)})
                """)
        if (
            dict(sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get("footfall.path")
            != location
        ):
            raise ValueError(
                f"{self.name} already names a table that is not at {location}"
            )
        registered_partitions = {
            partition for (partition,) in sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        new_partition_specs = [
            f"PARTITION ({partition_column} = {_quote_sql_string(dir_name.partition('=')[2])})"
            for dir_name in files.list_directory(self.spark, self.path)
            if dir_name.startswith(f"{partition_column}=")
            and dir_name not in registered_partitions
        ]
        if new_partition_specs:
            sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(new_partition_specs)}"
            )
        self.spark.catalog.refreshTable(self.name)

    def _open(self, schema: StructType | None) -> DataFrame:
        stored_df = read_files(self.spark, [self.path], "parquet", self.schema())
        return stored_df.withColumn(PLACEHOLDER_COLUMN, F.lit(False)).select(
            schema.names if schema else "*"
        )

    def _write(
        self, output_df: DataFrame, mode: str, options: dict, **shuffle_flags: bool
    ) -> None:
        (partition_column,) = self.layout
        super()._write(
            output_df.filter(~F.col(PLACEHOLDER_COLUMN)).drop(PLACEHOLDER_COLUMN),
            mode,
            options,
            **shuffle_flags,
        )
        nulls = ", ".join(
            "NULL" for name in self.schema().names if name != partition_column
        )
        for (empty_date,) in (
            output_df.filter(PLACEHOLDER_COLUMN).select(partition_column).collect()
        ):
            partition = f"{self.name} PARTITION ({partition_column} = '{empty_date}')"
            self.spark.sql(f"INSERT OVERWRITE {partition} SELECT {nulls} WHERE false")
        self.register()


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
