"""Incident chains: accidents in one city whose disruption periods overlap, transitively.

Within a (state, city), sorted by start time, an accident starts a new chain when
it starts after every earlier accident has ended; otherwise it overlaps the chain
in progress. That sweep needs the running maximum of earlier end times, which is
computed in two levels (hour blocks, then rows inside a block), so a city holding
a large share of all accidents is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.prefix import running_max_before
from roadlens.session import checkpoint_root
from roadlens.sources import tables


def incident_chains(accidents: DataFrame, block: str = "hour") -> DataFrame:
    """One row per accident in a chain of two or more: ``id, chain_id, chain_size``."""
    ok = (
        F.col("state").isNotNull()
        & F.col("city").isNotNull()
        & F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("end_time") >= F.col("start_time"))
    )
    checkpoint_root(accidents.sparkSession)
    # Each running maximum reads its input twice (per block and per row); the
    # inputs are checkpointed to the shared folder so that no step recomputes the
    # ones before it, and a lost executor only repeats the current step.
    rows = (
        accidents.where(ok).select("id", "state", "city", "start_time", "end_time").dropDuplicates(["id"])
    ).checkpoint(eager=True)
    key = ["state", "city"]
    order = ["start_time", "id"]
    blk = F.date_trunc(block, "start_time")
    swept = running_max_before(rows, key, order, "end_time", blk, "prev_end")
    starts = swept.withColumn(
        "chain_start",
        F.when(
            F.col("prev_end").isNull() | (F.col("start_time") > F.col("prev_end")), F.struct("start_time", "id")
        ),
    ).checkpoint(eager=True)
    chained = running_max_before(starts, key, order, "chain_start", blk, "chain", include_current=True)
    chained = chained.select("id", *key, "chain").checkpoint(eager=True)
    groups = chained.groupBy(*key, "chain").agg(
        F.min("id").alias("chain_id"), F.count(F.lit(1)).alias("chain_size")
    )
    big = groups.where(F.col("chain_size") >= 2)
    return chained.join(big, [*key, "chain"], "inner").select("id", "chain_id", "chain_size")


def city_chain_hotspots(accidents: DataFrame) -> DataFrame:
    """Per (state, city): how many incident chains, how many accidents in them, the largest."""
    chains = incident_chains(accidents)
    places = accidents.select("id", "state", "city").dropDuplicates(["id"])
    located = chains.join(places, "id")
    return located.groupBy("state", "city").agg(
        F.count_distinct("chain_id").alias("chains"),
        F.count(F.lit(1)).alias("chained_accidents"),
        F.max("chain_size").alias("largest_chain"),
    )


def city_chain_hotspots_job(spark: SparkSession, root: str) -> DataFrame:
    return city_chain_hotspots(tables.accidents(spark, root))


def incident_chains_job(spark: SparkSession, root: str) -> DataFrame:
    return incident_chains(tables.accidents(spark, root))


INCIDENT_CHAINS_SQL = """
WITH r AS (SELECT DISTINCT id, state, city, start_time, end_time FROM accidents
           WHERE state IS NOT NULL AND city IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
             AND end_time >= start_time),
s AS (SELECT *, max(end_time) OVER (PARTITION BY state, city ORDER BY start_time, id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM r),
f AS (SELECT *, CASE WHEN prev_end IS NULL OR start_time > prev_end THEN 1 ELSE 0 END AS new_chain FROM s),
c AS (SELECT *, sum(new_chain) OVER (PARTITION BY state, city ORDER BY start_time, id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain FROM f),
g AS (SELECT state, city, chain, min(id) AS chain_id, CAST(count(*) AS BIGINT) AS chain_size
      FROM c GROUP BY 1, 2, 3)
SELECT c.id, g.chain_id, g.chain_size FROM c JOIN g USING (state, city, chain) WHERE g.chain_size >= 2
"""

CITY_CHAIN_HOTSPOTS_SQL = f"""
WITH c AS ({INCIDENT_CHAINS_SQL}),
p AS (SELECT DISTINCT id, state, city FROM accidents)
SELECT p.state, p.city, CAST(count(DISTINCT c.chain_id) AS BIGINT) AS chains,
       CAST(count(*) AS BIGINT) AS chained_accidents, max(c.chain_size) AS largest_chain
FROM c JOIN p USING (id) GROUP BY 1, 2
"""
