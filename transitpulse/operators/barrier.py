"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column that downstream filters read instead of recomputing.

    Predicate pushdown through a projection inlines the expression at every reference to the column, so a JSON
    string would be parsed several times. Filters on a generator's output cannot be pushed below it, while
    filters on all other columns still reach the scan.
    """
    return df.select("*", F.explode(F.array(expression)).alias(name))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
