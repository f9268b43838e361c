"""Vector arithmetic on array columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_literal(values: Iterable[float]) -> Column:
    """Return a literal array of doubles."""
    elements_sql = ", ".join(f"double('{float(value)}')" for value in values)
    return F.expr(f"CAST(array({elements_sql}) AS array<double>)")


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the double-precision dot product, or null if either array or any element is null."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
