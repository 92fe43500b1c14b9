"""Row-level expression helpers.

`times`, `market` and `algebra` return Spark SQL strings that can be nested in larger expressions.
They take column names and numbers only; user-supplied text is always bound as a literal.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_named_columns(**exprs: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for `select`, `groupBy` and `agg`."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def derive(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace one column for each SQL expression."""
    return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def double(value: float) -> str:
    """Format a number as a DOUBLE literal; a bare `1.05` would be parsed as a DECIMAL."""
    return f"double('{float(value)!r}')"


def array_literal(values: list, element_type: str) -> Column:
    """Build a constant array that is sent to the JVM as a single literal, regardless of length."""
    return F.from_json(F.lit(json.dumps(values)), f"ARRAY<{element_type}>")
