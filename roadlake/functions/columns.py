"""Shared column expression helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    md5,
    nullif,
    pmod,
    regexp_replace,
    trim,
    try_element_at,
    when,
    xxhash64,
)

ColumnLike = Column | str


def to_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def floor_div(value: ColumnLike, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, which stays exact beyond 2**53."""
    dividend = to_column(value).cast("long")
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "long"
    )


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), to_column(value))


def in_range_or_null(value: ColumnLike, low: float, high: float) -> Column:
    """Replace NaN and values outside [`low`, `high`] with null."""
    return when(to_column(value).between(low, high), to_column(value))


def clamp(value: ColumnLike, low: float, high: float) -> Column:
    """Clamp a value to [`low`, `high`]. Null becomes `low`."""
    return least(greatest(value, lit(low)), lit(high))


def label(text: ColumnLike) -> Column:
    """Trim and lowercase a category label for comparison, returning null if it is empty."""
    return nullif(lower(trim(text)), lit(""))


def map_lookup(mapping: Mapping[str, object], key: ColumnLike) -> Column:
    """Look up `key` in a small literal map, returning null if it is missing."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), to_column(key)
    )


def salt(*columns: ColumnLike, count: int = 256) -> Column:
    """Hash `columns` to a salt in [0, `count`) to distribute rows evenly."""
    return pmod(xxhash64(*columns), lit(count))


def name_uuid(name: ColumnLike) -> Column:
    """Generate a deterministic version 3 UUID from `name`, so retries produce the same id."""
    return regexp_replace(md5(name), "^(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-")
