"""Connected components of a table of links, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.frames import saved

# Links that one task handles, some 100 MB. Fewer than that need no shuffle at all.
LINKS_PER_TASK = 500_000


def _toward_least(links: DataFrame, larger_only: bool, n_tasks: int) -> DataFrame:
    """Link neighbours of every node to the least node among it and its neighbours.

    With ``larger_only`` the larger neighbours are moved, otherwise the smaller ones and
    the node itself. Each link is (a, b) with a > b. With one task, nothing is shuffled.
    """
    links = links.coalesce(n_tasks)
    down = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    around = down.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other"))) if larger_only else down
    least = around.groupBy("node").agg(F.min("other").alias("least")).select(F.col("node").alias("at"), F.least("node", "least").alias("least"))
    moved = around.where("other > node") if larger_only else down
    moved = moved.join(least, F.col("node") == F.col("at")).select(F.col("other").alias("a"), F.col("least").alias("b")).coalesce(n_tasks)
    if not larger_only:
        moved = moved.unionByName(least.select(F.col("at").alias("a"), F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node of its component for every linked node: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``, of one orderable type, in any direction. The
    two kinds of moves alternate until nothing changes, which takes a number of passes
    about logarithmic in the size of the largest component. Every pass is checkpointed.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = saved(links), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        n_tasks = state[0] // LINKS_PER_TASK + 1
        links = saved(_toward_least(_toward_least(links, True, n_tasks), False, n_tasks))
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()).coalesce(n_tasks)
