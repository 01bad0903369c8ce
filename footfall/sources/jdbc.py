"""JDBC access to relational databases: parallel reads, bulk appends and atomic in-place changes."""

import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.dates import DateRange
from footfall.session import is_local


@dataclass(frozen=True)
class JdbcPartitioning:
    """Splits a read into `count` queries on a numeric, date or timestamp `column`.

    The bounds only set the partition stride and do not filter. Out-of-range rows and nulls go to
    the first or last partition.
    """

    column: str
    lower: object
    upper: object
    count: int


@dataclass(frozen=True)
class Database:
    """A JDBC connection. `options` are connection properties, such as ``user``.

    The password is never passed directly: `password_variable` names the environment variable that
    holds it. At most `connections` tasks write concurrently.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict)
    password_variable: str | None = None
    connections: int = 8
    batch_rows: int = 10_000

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        partitioning: JdbcPartitioning | None = None,
    ) -> DataFrame:
        """Read a table, in parallel if `partitioning` is given. Filters are pushed down."""
        options = {
            "dbtable": table,
            "fetchsize": self.batch_rows,
            "preferTimestampNTZ": True,
        }
        if partitioning:
            options |= {
                "partitionColumn": partitioning.column,
                "lowerBound": partitioning.lower,
                "upperBound": partitioning.upper,
                "numPartitions": partitioning.count,
            }
        return spark.read.load(
            format="jdbc", url=self.url, **self._properties(), **options
        )

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        partitioning: JdbcPartitioning | None = None,
    ) -> DataFrame:
        """Read the result of a query written in the database's SQL dialect."""
        return self.read_table(spark, f"({query}) selected", partitioning)

    def append(
        self, df: DataFrame, table: str, column_types: Mapping[str, str] | None = None
    ) -> None:
        """Insert `df` in batches, creating the table with `column_types` if it does not exist.

        Each task is one transaction. If an executor is lost just after committing, its rows are
        inserted twice; the other write methods guard against this by using a staging table.
        """
        options = {"batchsize": self.batch_rows, "numPartitions": self.connections}
        if column_types:
            options["createTableColumnTypes"] = ", ".join(
                map(" ".join, column_types.items())
            )
        writer = df.write.format("jdbc").mode("append")
        writer.save(url=self.url, dbtable=table, **self._properties(), **options)

    def replace_days(
        self, df: DataFrame, table: str, days: DateRange, date_column: str = "date"
    ) -> None:
        """Atomically overwrite the table's rows for `days` with the rows of `df` for those days."""
        column = self._quoted(df.sparkSession, date_column)
        bounds = ((">=", days.first), ("<=", days.last))
        predicate = " AND ".join(
            f"{column} {op} {{d '{day}'}}" for op, day in bounds if day
        )
        self._replace(
            df.filter(days.holds(date_column)), table, lambda _: predicate or "1 = 1"
        )

    def replace_slices(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        column_types: Mapping[str, str] | None = None,
        also_clear: DataFrame | None = None,
    ) -> None:
        """Replace the table's rows that match `df` on `keys`, as compared by the database.

        Rows matching the keys in `also_clear` are deleted as well. The change is atomic and leaves
        all other rows untouched.
        """

        def build_exists_predicate(staging_table: str) -> str:
            return f"EXISTS (SELECT 1 {self._matching(df.sparkSession, staging_table, table, keys)})"

        if also_clear is None:
            self._replace(df, table, build_exists_predicate, keys, column_types)
            return
        keys_to_delete = also_clear.select(*keys).union(df.select(*keys)).distinct()
        key_types = {
            name: sql_type
            for name, sql_type in (column_types or {}).items()
            if name in keys
        }
        with self._staging(keys_to_delete, table, keys, key_types) as keys_table:
            self._replace(
                df,
                table,
                lambda _: build_exists_predicate(keys_table),
                (),
                column_types,
            )

    def update(
        self,
        df: DataFrame,
        table: str,
        key: str,
        column_types: Mapping[str, str] | None = None,
        keep_if_null: bool = False,
    ) -> None:
        """Update the table with the columns of `df`, matching rows on the unique `key`.

        No rows are inserted. With `keep_if_null`, nulls in `df` do not overwrite existing values.
        """
        spark = df.sparkSession
        with self._staging(df, table, [key], column_types) as staging_table:
            match_clause = self._matching(spark, staging_table, table, [key])
            assignments = []
            for column in (
                self._quoted(spark, name) for name in df.columns if name != key
            ):
                value = f"(SELECT {column} {match_clause})"
                value = f"COALESCE({value}, {column})" if keep_if_null else value
                assignments.append(f"{column} = {value}")
            with self._transaction(spark) as execute:
                set_clause = ", ".join(assignments)
                execute(
                    f"UPDATE {table} SET {set_clause} WHERE EXISTS (SELECT 1 {match_clause})"
                )

    def _replace(
        self,
        df: DataFrame,
        table: str,
        build_delete_predicate: Callable[[str], str],
        keys: Sequence[str] = (),
        column_types: Mapping[str, str] | None = None,
    ) -> None:
        """Delete the outdated rows and insert `df` in a single transaction.

        `build_delete_predicate` takes the staging table's name and returns the DELETE condition.
        """
        spark = df.sparkSession
        expected_count = df.count()
        columns = ", ".join(self._quoted(spark, name) for name in df.columns)
        self.append(df.limit(0), table, column_types)
        with (
            self._staging(df, table, keys, column_types) as staging_table,
            self._transaction(spark) as execute,
        ):
            execute(
                f"DELETE FROM {table} WHERE {build_delete_predicate(staging_table)}"
            )
            inserted_count = execute(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
            )
            if inserted_count != expected_count:
                raise RuntimeError(
                    f"{inserted_count} rows were staged for {table}, not {expected_count}"
                )

    @contextmanager
    def _staging(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        column_types: Mapping[str, str] | None,
    ) -> Iterator[str]:
        """Load `df` into a staging table indexed on `keys`, yield its name and drop it on exit."""
        spark = df.sparkSession
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        self.append(df.limit(0), staging_table, column_types)
        try:
            self.append(df, staging_table)
            if keys:
                index_columns = ", ".join(self._quoted(spark, key) for key in keys)
                with self._transaction(spark) as execute:
                    execute(
                        f"CREATE INDEX keys_{uuid.uuid4().hex[:8]} ON {staging_table} ({index_columns})"
                    )
            yield staging_table
        finally:
            with self._transaction(spark) as execute:
                execute(f"DROP TABLE {staging_table}")

    def _matching(
        self, spark: SparkSession, staging_table: str, table: str, keys: Sequence[str]
    ) -> str:
        """Build the FROM and WHERE clauses that correlate staged rows with `table` on `keys`."""
        columns = (self._quoted(spark, key) for key in keys)
        join_condition = " AND ".join(
            f"{staging_table}.{column} = {table}.{column}" for column in columns
        )
        return f"FROM {staging_table} WHERE {join_condition}"

    def _dialect(self, spark: SparkSession):
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _quoted(self, spark: SparkSession, column: str) -> str:
        return self._dialect(spark).quoteIdentifier(column)

    def _properties(self) -> dict[str, str]:
        credentials = (
            {"password": os.environ[self.password_variable]}
            if self.password_variable
            else {}
        )
        return {**self.options, **credentials}

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes statements. Commit on success, roll back on error."""
        jvm = spark._jvm
        settings = {"url": self.url, "dbtable": "unused", **self._properties()}
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(settings)
        )
        connection = self._dialect(spark).createConnectionFactory(options).apply(-1)
        connection.setAutoCommit(False)
        try:
            yield connection.createStatement().executeUpdate
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an in-memory Derby database inside Spark's JVM, for local testing.

    It starts no server and opens no port, so executors on a cluster cannot reach it.
    """
    if not is_local(spark):
        raise RuntimeError(
            "an embedded database works in local mode only; pass a Database"
        )
    # Derby would otherwise write a log file into the working directory.
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_stream_method
    )
    return Database(f"jdbc:derby:memory:footfall_{uuid.uuid4().hex};create=true")
