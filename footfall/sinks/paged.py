"""Sorted results stored as numbered pages, for consumers that paginate through them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions import ColumnOrName
from footfall.operators.ranking import number_rows
from footfall.sinks.layouts import partition_by_range
from footfall.sinks.table import Table


@dataclass(frozen=True)
class PagedExport:
    """An export with `page_size` rows per page and many pages per partition, to avoid small files.

    Reading a page scans only the partition that contains it and never re-sorts the result.
    """

    spark: SparkSession
    path: str
    page_size: int = 500
    rows_per_folder: int = 1_000_000

    @property
    def _table(self) -> Table:
        layout = partition_by_range("row_no", self.rows_per_folder)
        return Table(self.spark, self.path, layout, sort_by=("row_no",))

    def write(self, rows: DataFrame, order: Sequence[ColumnOrName]) -> None:
        """Overwrite the export with `rows` in `order`, adding zero-based `row_no` and `page_no`."""
        paged_df = number_rows(rows, order).selectExpr(
            "*", f"row_no DIV {self.page_size} AS page_no"
        )
        self._table.replace_where(paged_df, F.lit(True))
        self._table.write_note("schema", paged_df.schema.toDDL())

    def read(self, limit: int | None = None, offset: int = 0) -> DataFrame:
        """Read up to `limit` rows, starting at `offset`."""
        predicate = (
            f"row_no >= {offset:d} AND by_range >= {offset // self.rows_per_folder}"
        )
        if limit is not None:
            last_row_no = offset + limit - 1
            predicate += f" AND row_no <= {last_row_no:d} AND by_range <= {last_row_no // self.rows_per_folder}"
        schema = StructType.fromDDL(self._table.read_note("schema"))
        return self._table.read(schema, F.expr(predicate))

    def read_page(self, page_no: int) -> DataFrame:
        """Read one page by its zero-based number."""
        return self.read(limit=self.page_size, offset=page_no * self.page_size)
