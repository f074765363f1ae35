"""Top-k per group that stays balanced when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_name: str = "rank",
    spread_by: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered from 1.

    ``order`` must be a total order within a group (add a tie-breaking column).
    When ``spread_by`` is given, each group is first cut into ``buckets`` slices by
    a hash of that column and only the top ``k`` of every slice survive; the final
    ranking then sorts at most ``buckets * k`` rows per group. The result is exact,
    because every member of a group's top ``k`` is within the top ``k`` of its slice,
    and no single task has to sort a whole hot group.
    """
    if spread_by is not None:
        slice_col = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
        w_slice = Window.partitionBy(*group, slice_col).orderBy(*order)
        df = df.withColumn("_r", F.row_number().over(w_slice)).where(F.col("_r") <= k).drop("_r")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
