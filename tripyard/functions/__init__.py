"""Column expressions that run entirely in the JVM, without Python UDFs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def array_literal(numbers: list) -> Column:
    """Build a large or nested float array literal, avoiding ``lit``'s per-element JVM calls."""

    def to_sql_literal(value: list | float) -> str:
        if isinstance(value, list):
            return f"array({', '.join(map(to_sql_literal, value))})"
        return f"{value!r}d"

    return F.expr(to_sql_literal(numbers))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so predicate pushdown cannot duplicate it."""
    return F.explode(F.array(expr))
