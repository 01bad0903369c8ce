"""Partition layouts for tables. Combine layouts with ``|``, outermost partition column first."""

# Maps each partition column to the SQL expression that derives it.
PartitionLayout = dict[str, str]

# Prefix for partition columns that are not part of the table's schema.
DERIVED_COLUMN_PREFIX = "by_"

# Flags the placeholder row written to a partition whose rows have all been deleted.
PLACEHOLDER_COLUMN = "_vacant"


def partition_by_day(column: str = "date") -> PartitionLayout:
    """Partition by day, for tables that grow with traffic."""
    return {column: column}


def partition_by_month(column: str = "date") -> PartitionLayout:
    """Partition by month, for aggregates where daily partitions would produce small files."""
    return {f"{DERIVED_COLUMN_PREFIX}month": f"trunc({column}, 'month')"}


def partition_by_value(column: str) -> PartitionLayout:
    """Partition by column value, hashing values that are unsafe as directory names."""
    string_expr = f"string({column})"
    return {
        DERIVED_COLUMN_PREFIX
        + column: rf"if({string_expr} RLIKE r'\A[\w-]{{1,64}}\z', {string_expr}, sha1({string_expr}))"
    }


def partition_by_range(column: str, size: int) -> PartitionLayout:
    """Partition a sequential integer column into ranges of `size` consecutive values."""
    return {f"{DERIVED_COLUMN_PREFIX}range": f"{column} DIV {size}"}
