"""Change-feed merge: newest revision wins, deletes remove.

A *version* of an accident is ``(revision, origin, feed_seq, is_delete, values)``.
Stored rows are origin 0 with revision 1; feed deliveries are origin 1. For every
id the greatest version under that ordering wins: the highest revision, ties to the
feed and then to the larger ``feed_seq``. Taking the greatest is associative,
commutative and idempotent, which gives three properties at once:

* re-deliveries (exact copies) and repeated stored rows change nothing;
* the feed can be applied in any number of runs, in any grouping, with the same
  result, provided a winning delete is kept as a tombstone until the end;
* the merge is a single ``groupBy(id)`` whose ``max`` aggregates partially on the
  map side, so an id with very many versions never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.labels import WHITESPACE
from roadlens.schemas import ACCIDENT_COLUMNS, FEED_VALUE_COLUMNS, MERGED_COLUMNS

VALID_OPS = ("upsert", "delete")
OTHER_COLUMNS = [c for c in ACCIDENT_COLUMNS if c != "id" and c not in FEED_VALUE_COLUMNS]
VERSION_KEYS = ["revision", "origin", "feed_seq", "is_delete"]


def normalized_op(op: Column | str = "op") -> Column:
    """The operation trimmed of white space and lower-cased; null stays null."""
    c = F.col(op) if isinstance(op, str) else op
    return F.lower(F.btrim(c, F.lit(WHITESPACE)))


def is_valid_op(op: Column | str = "op") -> Column:
    return F.coalesce(normalized_op(op).isin(*VALID_OPS), F.lit(False))


def base_versions(accidents: DataFrame, keep_other: bool = False) -> DataFrame:
    """Stored accidents as versions (revision 1, origin 0); copies are harmless."""
    cols = [
        F.col("id"),
        F.lit(1).cast("int").alias("revision"),
        F.lit(0).alias("origin"),
        F.lit(None).cast("long").alias("feed_seq"),
        F.lit(False).alias("is_delete"),
        *[F.col(c) for c in FEED_VALUE_COLUMNS],
    ]
    if keep_other:
        cols.append(F.struct(*OTHER_COLUMNS).alias("other"))
    return accidents.select(*cols)


def feed_versions(feed: DataFrame, keep_other: bool = False) -> DataFrame:
    """Feed deliveries with a valid operation as versions (origin 1)."""
    cols = [
        F.col("id"),
        F.col("revision").cast("int").alias("revision"),
        F.lit(1).alias("origin"),
        F.col("feed_seq").cast("long").alias("feed_seq"),
        (normalized_op("op") == F.lit("delete")).alias("is_delete"),
        *[F.col(c) for c in FEED_VALUE_COLUMNS],
    ]
    if keep_other:
        cols.append(F.lit(None).cast(base_other_type()).alias("other"))
    return feed.where(is_valid_op("op")).select(*cols)


def base_other_type() -> str:
    from roadlens.schemas import ACCIDENT_FIELDS

    types = dict(ACCIDENT_FIELDS)
    return "struct<" + ",".join(f"{c}:{types[c].simpleString()}" for c in OTHER_COLUMNS) + ">"


def winning_versions(versions: DataFrame, *placed_by: str) -> DataFrame:
    """The greatest version per id, tombstones included.

    Rows that are dealt out by columns which follow from the id, ``placed_by``, are merged
    where they are; these columns come last in the result.

    When the versions carry an ``other`` struct (the stored columns the feed does
    not send), it is taken from the stored version of the id, if any: feed
    versions carry a null ``other``, which ``max`` skips.
    """
    version = F.struct(*VERSION_KEYS, *FEED_VALUE_COLUMNS)
    aggs = [F.max(version).alias("w")]
    has_other = "other" in versions.columns
    if has_other:
        aggs.append(F.max("other").alias("other"))
    # Led by these columns, the order of the grouping also serves a write partitioned by them.
    won = versions.groupBy(*placed_by, "id").agg(*aggs)
    out = [F.col("id"), *[F.col(f"w.{c}").alias(c) for c in VERSION_KEYS + FEED_VALUE_COLUMNS]]
    if has_other:
        out.append(F.col("other"))
    return won.select(*out, *placed_by)


def surviving(winners: DataFrame) -> DataFrame:
    """Merged rows: winners that are not deletes, in the published column order."""
    return winners.where(~F.col("is_delete")).select(*MERGED_COLUMNS)


def merge_feed(accidents: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per remaining id after applying the feed to the stored accidents."""
    return surviving(winning_versions(base_versions(accidents).unionByName(feed_versions(feed))))


def full_rows(winners: DataFrame) -> DataFrame:
    """Surviving winners as full 46-column accident rows plus ``revision``.

    Columns the feed does not carry keep their stored values for corrected ids and
    are null for new ids.
    """
    kept = winners.where(~F.col("is_delete"))
    cols = []
    for c in ACCIDENT_COLUMNS:
        cols.append(F.col(f"other.{c}").alias(c) if c in OTHER_COLUMNS else F.col(c))
    return kept.select(*cols, "revision")
