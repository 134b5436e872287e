"""Column expressions that use only built-in Spark functions, for batch and streaming queries."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's own functions do."""
    return col(column) if isinstance(column, str) else column


def quoted(text: str) -> str:
    """Return a Spark SQL literal, escaping quotes, backslashes and variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
