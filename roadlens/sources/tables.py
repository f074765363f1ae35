"""Table scans.

Every job reads its inputs through the functions below, so where and how they are stored
is a parameter: a folder of Parquet files, or :class:`Tables` with any Spark data source
(for example a document store's connector), its options, and other settings for single
tables. Scans are lazy; Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadlens.schemas import ACCIDENTS_SCHEMA, CENTROIDS_SCHEMA, CSV_LINES_SCHEMA, FEED_SCHEMA

# Formats whose files hold their own schema; others are read with the declared one.
SELF_DESCRIBING = ("parquet", "orc", "delta", "iceberg")


@dataclass(frozen=True)
class Tables:
    """Where the input tables are: what a job takes in place of a folder of Parquet files.

    ``root`` is a folder of ``{name}.{fmt}`` files, or ``None`` for a source that is found by
    its options alone. ``each`` has further options by table name, and those win.
    """

    root: str | None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    each: dict[str, dict[str, str]] = field(default_factory=dict)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def table_scan(
    spark: SparkSession,
    root: str | None,
    name: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan a whole table.

    File formats read ``{root}/{name}.{fmt}``. Other sources (``root=None``) are
    loaded from their options alone, e.g. a database and collection name.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    if root is None:
        return reader.load()
    return reader.load(table_path(root, name, fmt))


def input_table(spark: SparkSession, source: str | Tables, name: str, schema: StructType) -> DataFrame:
    """The table ``name`` of a folder of Parquet files or of any other :class:`Tables`."""
    if isinstance(source, str):
        return table_scan(spark, source, name)
    declared = None if source.fmt in SELF_DESCRIBING else schema
    return table_scan(spark, source.root, name, source.fmt, declared, source.options | source.each.get(name, {}))


def accidents(spark: SparkSession, source: str | Tables) -> DataFrame:
    return input_table(spark, source, "accidents", ACCIDENTS_SCHEMA)


def centroids(spark: SparkSession, source: str | Tables) -> DataFrame:
    return input_table(spark, source, "state_centroids", CENTROIDS_SCHEMA)


def feed(spark: SparkSession, source: str | Tables) -> DataFrame:
    return input_table(spark, source, "accident_feed", FEED_SCHEMA)


def csv_lines(spark: SparkSession, source: str | Tables) -> DataFrame:
    return input_table(spark, source, "accident_csv_lines", CSV_LINES_SCHEMA)
