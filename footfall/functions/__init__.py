"""Column expressions built only from native Spark functions, so they run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Column inputs through unchanged."""
    return F.col(value) if isinstance(value, str) else value
