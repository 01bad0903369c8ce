"""A relational database table that load plans can use in place of a Parquet table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.session import create_small_df
from footfall.sinks import notes
from footfall.sources.jdbc import Database


@dataclass(frozen=True)
class RelationalTable:
    """The JDBC table `name`, created with `column_types` if needed. Each change is one transaction.

    Databases may ignore padding or case when comparing text, and cannot compare long text at all,
    so each of the `text_keys` is stored with a digest that is used for matching. Metadata notes
    are stored in `notes_folder`.
    """

    spark: SparkSession
    database: Database
    name: str
    column_types: Mapping[str, str]
    notes_folder: str
    text_keys: tuple[str, ...] = ()

    def prepare(self) -> None:
        """Create the table if it does not exist."""
        schema = ", ".join(map(" ".join, self.column_types.items()))
        empty_df = self._as_stored(create_small_df(self.spark, [], schema))
        self.database.append(empty_df, self.name, self._stored_types())

    def exists(self) -> bool:
        """Return whether the table has any rows."""
        return not self.read().isEmpty()

    def read(
        self, schema: StructType | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the table. Filters are pushed down to the database, except those on `text_keys`."""
        pushdown_barriers = {key: F.concat(key, F.lit("")) for key in self.text_keys}
        stored_df = self.database.read_table(self.spark, self.name).withColumns(
            pushdown_barriers
        )
        filtered_df = stored_df if where is None else stored_df.filter(where)
        return filtered_df.select(*(schema.names if schema else self.column_types))

    def declare(self, schema: StructType) -> None:
        """Do nothing, since `column_types` already defines the schema."""

    def newest_folder_day(self) -> None:
        """Return None, since a database table has no partition directories."""

    def replace_slices(
        self, df: DataFrame, keys: Sequence[str], also_clear: DataFrame | None = None
    ) -> None:
        """Replace the stored rows that match `df` on `keys`, which must be non-null.

        Rows whose keys are absent from `df` are kept, unless those keys appear in `also_clear`.
        """
        match_columns = [
            _digest_column_name(key) if key in self.text_keys else key for key in keys
        ]
        if also_clear is not None:
            also_clear = (
                also_clear.withColumns(self._digests())
                .select(*match_columns)
                .distinct()
            )
        output_df = self._as_stored(df)
        column_types = self._stored_types()
        self.database.replace_slices(
            output_df, self.name, match_columns, column_types, also_clear
        )

    def replace_where(self, df: DataFrame, predicate: Column) -> None:
        """Overwrite the rows matching `predicate`, which may only use `date` and `text_keys`."""
        self.replace_slices(
            df.filter(predicate), ["date", *self.text_keys], self.read(where=predicate)
        )

    def update(self, df: DataFrame, key: str) -> None:
        """Update stored rows by their unique, numeric `key`, ignoring unmatched keys."""
        self.database.update(self._as_stored(df), self.name, key, self._stored_types())

    def read_note(self, name: str) -> str:
        """Return the metadata note `name`, or an empty string if there is none."""
        return notes.read_note(self.spark, f"{self.notes_folder}/{name}")

    def write_note(self, name: str, text: str) -> None:
        """Write a metadata note for later loads."""
        notes.write_note(self.spark, f"{self.notes_folder}/{name}", text)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.select(*self.column_types).withColumns(self._digests())

    def _digests(self) -> dict[str, Column]:
        return {_digest_column_name(key): F.sha2(key, 256) for key in self.text_keys}

    def _stored_types(self) -> dict[str, str]:
        return {
            **self.column_types,
            **{_digest_column_name(key): "VARCHAR(64)" for key in self.text_keys},
        }


def _digest_column_name(key: str) -> str:
    return f"{key}_digest"
