"""Running maxima over ordered rows, computed in two levels so no group is sorted whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(
    df: DataFrame,
    partition: list[str],
    order: list[str],
    value: str,
    block: Column,
    name: str,
    include_current: bool = False,
) -> DataFrame:
    """Add ``name``: the max of ``value`` over earlier rows of the same partition.

    With ``include_current`` the row itself counts as well.

    "Earlier" follows ``order``, which must be a total order within a partition.
    ``block`` must be non-decreasing along ``order`` (for example a time bucket of
    the first order column). The max over earlier *blocks* comes from a window over
    one row per block; the max within a block from a window over that block alone.
    A partition holding a third of all rows is therefore spread over many blocks
    and many tasks instead of being sorted in one.
    """
    blocked = df.withColumn("_blk", block)
    per_block = blocked.groupBy(*partition, "_blk").agg(F.max(value).alias("_bmax"))
    w_blocks = Window.partitionBy(*partition).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior_blocks = per_block.select(*partition, "_blk", F.max("_bmax").over(w_blocks).alias("_prior"))
    last = 0 if include_current else -1
    w_rows = Window.partitionBy(*partition, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    within = blocked.withColumn("_within", F.max(value).over(w_rows))
    joined = within.join(prior_blocks, [*partition, "_blk"], "left")
    return joined.withColumn(name, F.greatest("_prior", "_within")).drop("_blk", "_prior", "_within")
