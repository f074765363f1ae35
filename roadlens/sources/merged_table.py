"""The merged accidents as an ordinary Parquet table that change deliveries are merged into.

The table has one row per id with its winning version. Deleted ids stay as marked rows, so
merging the same deliveries again, for instance after a restart, changes nothing. Rows are
partitioned by the first digits of a hash of their id, and a merge rewrites only the
partitions that its ids fall in. More digits make for smaller partitions.

The columns that no delivery carries never change. They are written once, to a folder of
their own beside the table, so that a merge neither reads nor writes them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.merge import OTHER_COLUMNS, VERSION_KEYS, base_versions, winning_versions
from roadlens.schemas import ACCIDENTS_SCHEMA

# Stored rows that a partition of a new table has at most, about.
PART_ROWS = 250_000


def _part(digits: int) -> Column:
    # The letter keeps partition values from being read as numbers.
    return F.concat(F.lit("p"), F.substring(F.md5(F.coalesce("id", F.lit(""))), 1, digits))


def _is_started(spark: SparkSession, path: str) -> bool:
    """Whether a first write of a table with rows has completed."""
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException:
        return False


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """The winning version of every id, deleted ones included, with its partition."""
    none = spark.createDataFrame([], ACCIDENTS_SCHEMA)
    schema = winning_versions(base_versions(none)).schema.add("part", "string")
    return spark.read.schema(schema).parquet(path)


def read_full_versions(spark: SparkSession, path: str) -> DataFrame:
    """:func:`read_versions` with ``other``, the stored columns that deliveries do not carry."""
    fields = [ACCIDENTS_SCHEMA[c] for c in ("id", *OTHER_COLUMNS)]
    stored = spark.read.schema(T.StructType(fields)).parquet(_fixed_columns(path))
    other = stored.groupBy(F.col("id").alias("stored_id")).agg(F.max(F.struct(*OTHER_COLUMNS)).alias("other"))
    return read_versions(spark, path).join(other, F.col("id").eqNullSafe(F.col("stored_id")), "left").drop("stored_id")


def _fixed_columns(path: str) -> str:
    return f"{path.rstrip('/')}-fixed-columns"


def start_table(accidents: DataFrame, path: str, digits: int | None = None) -> None:
    """Write the stored accidents as the table at ``path``, unless it is there already.

    Without ``digits`` there are as many as the number of accidents asks for.
    """
    if _is_started(accidents.sparkSession, path):
        return
    if digits is None:
        digits, count = 1, accidents.count()
        while count > PART_ROWS * 16**digits:
            digits += 1
    accidents.select("id", *OTHER_COLUMNS).write.mode("overwrite").parquet(_fixed_columns(path))
    rows = base_versions(accidents).withColumn("part", _part(digits)).repartition("part")
    winning_versions(rows, "part").write.mode("overwrite").partitionBy("part").parquet(path)


def _stored_parts(versions: DataFrame, path: str) -> tuple[DataFrame, Column]:
    """The stored rows of the partitions that ``versions`` fall in, and how ids are placed."""
    stored = read_versions(versions.sparkSession, path)
    first = stored.select("part").first()
    part = _part(len(first.part) - 1 if first else 1)
    # At most one value per partition of the table.
    parts = [r.part for r in versions.select(part.alias("part")).distinct().collect()]
    return stored.where(F.col("part").isin(parts)).drop("part"), part


def changed_versions(versions: DataFrame, path: str) -> DataFrame:
    """What merging ``versions`` would change: the winning version ``before`` and ``after``.

    Ids whose stored version wins have no row, and ``before`` is null for new ids. Versions
    have their keys and their ``start_time``.
    """
    version = F.struct(*VERSION_KEYS, "start_time")
    stored = _stored_parts(versions, path)[0].select(F.col("id").alias("stored_id"), version.alias("before"))
    newest = versions.groupBy("id").agg(F.max(version).alias("after"))
    joined = newest.join(stored, F.col("id").eqNullSafe(F.col("stored_id")), "left")
    return joined.where(F.col("before").isNull() | (F.col("after") > F.col("before"))).select("id", "before", "after")


def merge_versions(versions: DataFrame, path: str) -> None:
    """Merge ``versions`` into the table; only the partitions they fall in are rewritten."""
    stored, part = _stored_parts(versions, path)
    rows = stored.unionByName(versions.select(*stored.columns)).withColumn("part", part).repartition("part")
    winning_versions(rows, "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)
