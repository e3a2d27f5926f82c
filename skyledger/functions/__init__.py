"""Column expressions. All run in the JVM and are independent of the session time zone and locale."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-in functions accept."""
    return F.col(column) if isinstance(column, str) else column


def matching_names_sql(conditions: Mapping[str, str]) -> str:
    """Build SQL for a sorted, comma-separated list of the names whose SQL condition is true, or '' if none match."""
    cases = ", ".join(
        f"CASE WHEN {conditions[name]} THEN '{name}' END" for name in sorted(conditions)
    )
    return f"concat_ws(',', {cases})"


def matching_names(conditions: Mapping[str, str]) -> Column:
    """Return :func:`matching_names_sql` as a Column."""
    return F.expr(matching_names_sql(conditions))
