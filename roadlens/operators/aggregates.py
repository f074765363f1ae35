"""Counting, shares and series: the aggregation building blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_keys(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Rows per key (hash aggregate, partial then final, so hot keys combine map-side)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_keys(df: DataFrame, keys: list[str], value: str = "count", name: str = "count") -> DataFrame:
    """Sum an already-counted column per key, keeping the result a long."""
    return df.groupBy(*keys).agg(F.sum(value).cast("long").alias(name))


def share_of_partition(
    df: DataFrame, partition: list[str], value: str = "count", name: str = "perc"
) -> DataFrame:
    """Add ``value / sum(value)`` over each partition, unrounded.

    Apply this to aggregated rows, never to fact rows: the window shuffles on the
    partition keys, and there are few of them (one per year, say).
    """
    total = F.sum(F.col(value)).over(Window.partitionBy(*partition))
    return df.withColumn(name, F.col(value).cast("double") / total.cast("double"))


def distinct_values(df: DataFrame, column: str, drop_null: bool = True) -> DataFrame:
    """Distinct values of one column, ascending."""
    out = df.select(column).distinct()
    if drop_null:
        out = out.where(F.col(column).isNotNull())
    return out.orderBy(F.asc_nulls_last(column))


def series_by_category(
    df: DataFrame,
    category: str | None,
    measures: dict[str, Column],
    order: str = "year",
) -> DataFrame:
    """One ordered array of ``(order, *measures)`` structs per category.

    Rows with a null ``order`` value are dropped. The arrays hold one element per
    year present, so they stay small however large the input table grew.
    """
    element = F.struct(F.col(order).alias(order), *[c.alias(n) for n, c in measures.items()])
    keys = [category] if category else []
    return (
        df.where(F.col(order).isNotNull())
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(element)).alias("series"))
    )
