"""Locate input tables and read them with schema validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.operators.selection import Selection
from footfall.sinks.layouts import PLACEHOLDER_COLUMN
from footfall.sources.schemas import SCHEMAS


class SchemaError(ValueError):
    """Raised when an input table is missing columns declared in its schema."""


@dataclass(frozen=True)
class Inputs:
    """A directory of ``<table>.parquet`` inputs, with per-table overrides in `elsewhere`.

    An override is either a path or a DataFrame, such as one backed by a database.
    `barred` maps a table to the rows that are filtered out whenever it is read.
    """

    folder: str
    elsewhere: Mapping[str, str | DataFrame] = field(default_factory=dict)
    barred: Mapping[str, Selection] = field(default_factory=dict)

    @classmethod
    def of(cls, data_dir: "DataDir") -> "Inputs":
        """Convert a job's `data_dir` to an `Inputs` instance."""
        return data_dir if isinstance(data_dir, cls) else cls(str(data_dir))

    def with_table(self, table: str, source: str | DataFrame) -> "Inputs":
        """Return a copy with the source of one table overridden."""
        return replace(self, elsewhere={**self.elsewhere, table: source})

    def location(self, table: str) -> str | DataFrame:
        """Return the table's path, or its DataFrame override."""
        return self.elsewhere.get(table, f"{self.folder.rstrip('/')}/{table}.parquet")

    def open(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table as stored, without validation or filtering."""
        source = self.location(table)
        return source if isinstance(source, DataFrame) else spark.read.parquet(source)


DataDir = str | PathLike | Inputs


def read_table(
    spark: SparkSession,
    data_dir: DataDir,
    table: str,
    optional: Sequence[str] = (),
    schemas: Mapping[str, str] = SCHEMAS,
) -> DataFrame:
    """Read an input table's declared columns, plus any `optional` columns that are present.

    A missing declared column raises `SchemaError`; applying the schema would fill it with nulls.
    """
    inputs = Inputs.of(data_dir)
    raw_df = inputs.open(spark, table)
    actual_types = dict(raw_df.dtypes)
    if PLACEHOLDER_COLUMN in actual_types:
        raw_df = raw_df.filter(f"NOT {PLACEHOLDER_COLUMN}")
    expected_types = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(schemas[table])
    }
    if missing := [name for name in expected_types if name not in actual_types]:
        raise SchemaError(f"{table} lacks the columns {', '.join(missing)}")
    cast_exprs = (
        name if actual_types[name] == dtype else f"CAST({name} AS {dtype}) AS {name}"
        for name, dtype in expected_types.items()
    )
    df = raw_df.selectExpr(
        *cast_exprs, *(name for name in optional if name in actual_types)
    )
    return inputs.barred[table].removed_from(df) if table in inputs.barred else df


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a stream of the Parquet files arriving in `landing_dir`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)
