"""Column expressions and NumPy helpers that run on executors."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name or expression to a `Column`."""
    return col(value) if isinstance(value, str) else value


def div(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Divide integers, truncating towards zero. `/` casts to double, losing precision on large ids and microseconds."""
    return call_function(
        "div",
        column(dividend),
        lit(divisor) if isinstance(divisor, int) else column(divisor),
    )
