"""Expressions for measurements, where null, NaN and infinity are all treated as missing."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def require_columns(
    df: DataFrame, names: Iterable[str], description: str = "the input"
) -> None:
    """Raise a `ValueError` listing all missing columns, before any data is read."""
    columns = df.columns
    missing = [name for name in names if name not in columns]
    if missing:
        raise ValueError(f"{description} lacks the columns {missing}; it has {columns}")


def require_valid_identifiers(variables: Iterable[str]) -> None:
    if invalid := [
        name for name in variables if not (name.isascii() and name.isidentifier())
    ]:
        raise ValueError(
            f"variables become columns, so they need plain names, unlike {invalid}"
        )


def with_sql_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions evaluated against the input columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def passthrough_aggs(*names: str) -> list[Column]:
    """Return aggregates that pass through columns whose values are constant within a group.

    Using them as grouping keys is unsafe: a mean recomputed after an executor failure can differ in its last bit.
    """
    return [F.max(name).alias(name) for name in names]


def is_finite(value: str) -> Column:
    """Check whether a value is finite, propagating nulls. NaN gives false because Spark orders it above infinity."""
    return F.expr(f"abs({value}) < double('inf')")


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if(abs({value}) < double('inf'), {value}, NULL)")


def all_not_null(values: Iterable[str]) -> Column:
    """Check that all values are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return F.expr(" AND ".join(f"({value}) IS NOT NULL" for value in values))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns row-wise, from left to right."""
    return reduce(operator.add, columns)


def stable_mean(value: str) -> Column:
    """Return a mean aggregate that is exact when all values are equal.

    A plain `avg` of identical values can be off in the last bit, which would make a stuck sensor
    appear to vary.
    """
    return F.expr(f"if(min({value}) = max({value}), min({value}), avg({value}))")


def parse_decimal(text: str) -> Column:
    """Parse a decimal string as a double, ignoring surrounding spaces. Return null if invalid or non-finite."""
    return finite_or_null(
        f"if(trim({text}) RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS DOUBLE), NULL)"
    )
