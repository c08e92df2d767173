"""Shared helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def typed_literal(values: list, data_type: str) -> Column:
    """Pass a large list to Spark as a single JSON literal, parsed as SQL type ``data_type``."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once per row, however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def prevent_pushdown(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters do not recompute it.

    Predicate pushdown inlines the expressions a filter references, but Spark does not push a
    filter below the generator that produces its column. Use the result as a top-level column.
    """
    return F.explode(F.array(value))


def finite_or_null(value: ColumnOrName) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    number = as_column(value)
    return F.when(F.abs(number) < float("inf"), number)


def non_negative_or_null(value: ColumnOrName) -> Column:
    """Return ``value``, or null if it is negative."""
    number = as_column(value)
    return F.when(number >= 0, number)


def total(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def rate(amount: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return ``amount`` per second, or 0 if no time has elapsed."""
    return F.coalesce(F.try_divide(amount, seconds), F.lit(0.0))


def int_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact 64-bit integer division, truncating towards zero."""
    return F.call_function("div", as_column(value), F.lit(divisor))
