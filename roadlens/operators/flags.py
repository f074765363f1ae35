"""Road-feature flags: from 11 boolean columns to (location, count) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.schemas import COUNTED_FLAGS


def unpivot_flags(df: DataFrame, ids: list[str], flags: dict[str, str] = COUNTED_FLAGS) -> DataFrame:
    """One row per true flag of each input row, named by its published name.

    A null flag counts as false. Rows with no true flag emit nothing.
    """
    renamed = df.select(*ids, *[F.coalesce(F.col(c), F.lit(False)).alias(n) for c, n in flags.items()])
    return (
        renamed.unpivot(ids, list(flags.values()), "location", "is_set")
        .where(F.col("is_set"))
        .drop("is_set")
    )


def flag_counts(df: DataFrame, keys: list[str], flags: dict[str, str] = COUNTED_FLAGS) -> DataFrame:
    """Count true flags per key and flag name; zero counts give no row.

    Equivalent to ``count_by_keys(unpivot_flags(df))`` but counts the 11 flags in
    one aggregate per key first and unpivots only that small result, so the fact
    rows are never expanded 11 times.
    """
    return named_counts(df.groupBy(*keys).agg(*[F.count_if(F.col(c)).alias(c) for c in flags]), keys, flags)


def named_counts(per_key: DataFrame, keys: list[str], flags: dict[str, str] = COUNTED_FLAGS) -> DataFrame:
    """One row per key and flag with a count above zero, from one column of counts per flag."""
    return (
        per_key.select(*keys, *[F.col(c).alias(n) for c, n in flags.items()])
        .unpivot(keys, list(flags.values()), "location", "count")
        .where(F.col("count") > 0)
        .select(*keys, "location", F.col("count").cast("long").alias("count"))
    )


def any_flag(flags: dict[str, str] = COUNTED_FLAGS) -> Column:
    """True when at least one counted flag is true (nulls count as false)."""
    return F.greatest(*[F.coalesce(F.col(c), F.lit(False)) for c in flags])
