"""The full history of every accident record: its corrections and deletions over time.

A record starts as stored (revision 1) and changes with each delivery of the change
feed, in arrival order. A delivery that arrives after a higher revision changes
nothing. Each version is valid from its arrival until the next one that takes effect,
so the accidents as known at any moment are the versions valid then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.merge import is_valid_op, normalized_op
from roadlens.operators.prefix import running_max_before
from roadlens.plans.feed import NORMALIZED_OP_SQL
from roadlens.schemas import FEED_VALUE_COLUMNS, FEED_VALUE_FIELDS, INT, LONG, STRING, TIMESTAMP
from roadlens.session import job_folder
from roadlens.sources import sinks, tables

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField(name, dtype)
        for name, dtype in [
            ("id", STRING),
            ("feed_seq", LONG),
            ("revision", INT),
            ("valid_from", TIMESTAMP),
            ("valid_to", TIMESTAMP),
            *FEED_VALUE_FIELDS,
        ]
    ]
)
# Stored records come before every delivery.
STORED_POSITION = -(2**63)


def accident_versions(accidents: DataFrame, feed: DataFrame, block_size: int = 4096) -> DataFrame:
    """Every version that took effect, deletes left out, with the time it was valid.

    The highest earlier revision and the next effective arrival are both found in two
    levels, over blocks of ``block_size`` deliveries, so that an accident with very many
    corrections is spread over many tasks.
    """
    stored = accidents.select(
        "id",
        F.lit(None).cast("long").alias("feed_seq"),
        F.lit(1).alias("revision"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(False).alias("_delete"),
        *FEED_VALUE_COLUMNS,
    ).distinct()
    delivered = feed.where(is_valid_op("op")).dropDuplicates(["feed_seq"]).select(
        "id",
        "feed_seq",
        "revision",
        F.col("received_at").alias("valid_from"),
        (normalized_op("op") == "delete").alias("_delete"),
        *FEED_VALUE_COLUMNS,
    )
    versions = stored.unionByName(delivered).withColumn(
        "_position", F.coalesce("feed_seq", F.lit(STORED_POSITION))
    )
    block: Column = F.floor(F.col("_position") / F.lit(block_size))
    ranked = running_max_before(versions, ["id"], ["_position"], "revision", block, "_highest")
    effective = ranked.where(F.coalesce(F.col("revision") >= F.col("_highest"), F.lit(True))).withColumn(
        "_arrival", F.struct((-F.col("feed_seq")).alias("order"), F.col("valid_from").alias("at"))
    )
    # Read backwards, the greatest negated delivery number so far is the next delivery.
    followed = running_max_before(effective, ["id"], [F.desc("_position")], "_arrival", -block, "_next")
    return (
        followed.where(~F.col("_delete"))
        .withColumn("valid_to", F.col("_next.at"))
        .select(*HISTORY_SCHEMA.fieldNames())
    )


def accidents_as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The accidents as they stood at ``moment``, one row per record."""
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(started & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def accident_version_history(spark: SparkSession, accidents: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Write the history table to ``path``, replacing it, and return it as read back."""
    sinks.replace_table(accident_versions(accidents, feed), path)
    return sinks.read_back(spark, path, HISTORY_SCHEMA)


def accident_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    folder = job_folder(spark, "accident-history")
    return accident_version_history(
        spark, tables.accidents(spark, root), tables.feed(spark, root), f"{folder}/versions"
    )


# --- the same result stated in SQL (DuckDB dialect), used to test the job ---------

_VALUES = ", ".join(FEED_VALUE_COLUMNS)

ACCIDENT_VERSION_HISTORY_SQL = f"""
WITH v AS (
  SELECT DISTINCT id, CAST(NULL AS BIGINT) AS feed_seq, 1 AS revision, CAST(NULL AS TIMESTAMP) AS valid_from,
         'upsert' AS nop, {_VALUES} FROM accidents
  UNION ALL
  SELECT DISTINCT id, feed_seq, revision, received_at, {NORMALIZED_OP_SQL}, {_VALUES} FROM accident_feed
  WHERE {NORMALIZED_OP_SQL} IN ('upsert', 'delete')),
r AS (SELECT *, max(revision) OVER (PARTITION BY id ORDER BY feed_seq NULLS FIRST) AS highest FROM v),
e AS (SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY feed_seq NULLS FIRST) AS valid_to
      FROM r WHERE revision = highest)
SELECT id, feed_seq, CAST(revision AS INTEGER) AS revision, valid_from, valid_to, {_VALUES} FROM e WHERE nop = 'upsert'
"""
