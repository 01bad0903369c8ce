"""Column expressions for monetary amounts and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal money type, replacing null with zero."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without rounding. Return null if either operand is null or the denominator is zero."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)
