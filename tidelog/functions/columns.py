"""General helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    inline,
    isnotnull,
    max_by,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*col_names: str) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(isnotnull(name) for name in col_names)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def explode_rows(rows: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Explode each input row into one output row per mapping."""
    structs = [
        struct(*(as_column(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return inline(array(*structs))


def evaluate_once(col: Column) -> Column:
    """Wrap ``col`` in a single-row generator so that downstream filters do not recompute it."""
    return explode(array(col))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the smallest ``value_col`` among the rows with the largest ``count_col``."""
    return F.min(struct(-F.col(count_col), value_col))[value_col]


def earliest_peak_time(value_col: str, time_col: str) -> Column:
    """Aggregate to the earliest ``time_col`` among the rows with the largest ``value_col``."""
    return max_by(time_col, struct(value_col, -F.col(time_col)))
