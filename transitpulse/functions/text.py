"""Helpers for text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def non_empty(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Check that every column is neither null nor ''. Never null, and simple enough for predicate pushdown."""
    text = as_column(first)
    condition = text.isNotNull() & (text != "")
    return condition & non_empty(*others) if others else condition


def null_if_empty(text: ColumnOrName) -> Column:
    return F.when(as_column(text) != "", as_column(text))


def utf8_size(text: ColumnOrName) -> Column:
    return F.octet_length(text).cast("long")
