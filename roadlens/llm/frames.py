"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import checkpoint_root

# What one task takes of a table that was gathered; Spark aims at the same size after a shuffle.
BYTES_PER_TASK = 64 << 20

# What the operators treat as white space inside a regular expression.
BLANK = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_digest(text: Column) -> Column:
    """The 32-byte SHA-256 of a text in UTF-8; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def gathered(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Like :func:`saved`, in as few partitions as the size of its rows calls for.

    Every shuffle writes files for each partition it reads, however few rows that has. A
    table in one partition is joined and grouped with others like it without any shuffle.
    """
    df = saved(df)
    size = df.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return df.coalesce(size // BYTES_PER_TASK + 1)


def rows_chosen(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose id and text digest are in ``chosen`` (``id``, ``digest``).

    All columns come back unchanged, whatever their names. Rows that share both id and
    text come back once.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    wanted = chosen.select(F.col("id").alias("chosen_id"), F.col("digest").alias("chosen_digest"))
    same = F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("digest") == F.col("chosen_digest"))
    return keyed.join(wanted, same, "left_semi").groupBy("id", "digest").agg(F.first("row").alias("row")).select("row.*")
