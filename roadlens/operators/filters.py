"""Row filters and report orderings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.labels import is_present_label


def filter_non_blank(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose label is neither null nor ``''``; a lone space passes."""
    return df.where(is_present_label(column))


def exclude_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Drop rows whose value is in ``values``; null values are kept."""
    values = list(values)
    if not values:
        return df
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(values))


def slice_value(df: DataFrame, column: str, value) -> DataFrame:
    """Rows equal to one value; a null value selects nothing."""
    if value is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(value))


def sort_by(df: DataFrame, first: str, *then: str) -> DataFrame:
    """Ascending order, nulls last, with tie-breaking columns."""
    return df.orderBy(F.asc_nulls_last(first), *[F.asc_nulls_last(c) for c in then])


def exclude_years(df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Drop the given years; rows with a null year stay."""
    return exclude_values(df, "year", years)


def exclude_conditions(df: DataFrame, conditions: Iterable[str]) -> DataFrame:
    """Drop rows whose condition equals one of ``conditions`` exactly."""
    return exclude_values(df, "condition", conditions)


def slice_year(df: DataFrame, year: int | None) -> DataFrame:
    """The rows of one year; a null year selects nothing."""
    return slice_value(df, "year", year)


def sort_by_year(df: DataFrame, *then: str) -> DataFrame:
    """Ascending by year (nulls last), then by the given columns."""
    return sort_by(df, "year", *then)
