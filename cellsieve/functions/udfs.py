"""Wrap Arrow batch functions as Spark UDFs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def batch_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap an expensive deterministic function as an Arrow UDF that is evaluated once per row.

    Marking it nondeterministic stops Spark from evaluating it again for a filter on its result.
    """
    return F.arrow_udf(func, return_type).asNondeterministic()
