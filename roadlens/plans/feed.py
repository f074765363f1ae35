"""Change-feed jobs: merging corrections into the stored accidents, and auditing the feed.

The feed delivers upserts and deletes with a revision number per accident. A
delivery may be re-delivered (an exact copy with the same ``feed_seq``), arrive
after a newer revision, arrive long after the accident, or carry an operation
that is missing or unknown. The merge rule lives in ``roadlens.operators.merge``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.labels import whitespace_sql
from roadlens.functions.time import days_between, extract_year
from roadlens.operators.merge import (
    base_versions,
    feed_versions,
    full_rows,
    is_valid_op,
    merge_feed,
    normalized_op,
    surviving,
    winning_versions,
)
from roadlens.operators.prefix import running_max_before
from roadlens.plans import summaries
from roadlens.schemas import COUNTED_FLAGS, FEED_VALUE_COLUMNS, MERGED_COLUMNS, SUMMARY_CONTRACTS
from roadlens.session import checkpoint_root, job_folder
from roadlens.sources import merged_table, sinks, tables


def deliveries(feed: DataFrame) -> DataFrame:
    """Each delivery once: re-deliveries are exact copies sharing ``feed_seq``."""
    return feed.dropDuplicates(["feed_seq"])


def feed_invalid_rows(feed: DataFrame) -> DataFrame:
    """Deliveries whose operation is null or not upsert/delete after trim and case fold."""
    bad = deliveries(feed.select("feed_seq", "id", "op")).where(~is_valid_op("op"))
    reason = F.when(F.col("op").isNull(), "null_op").otherwise("unknown_op")
    return bad.select("feed_seq", "id", "op", reason.alias("reason"))


def feed_late_arrivals(feed: DataFrame, limit_days: float = 7.0) -> DataFrame:
    ups = feed.where(is_valid_op("op") & (normalized_op("op") == "upsert") & F.col("start_time").isNotNull())
    lag = ups.select("feed_seq", "id", days_between("start_time", "received_at").alias("lag_days"))
    return deliveries(lag.where(F.col("lag_days") > F.lit(float(limit_days))))


def feed_revision_conflicts(feed: DataFrame, block_size: int = 4096) -> DataFrame:
    """Deliveries that arrived after a higher revision of the same id had arrived.

    The running max of earlier revisions per id is taken in two levels (blocks of
    ``feed_seq``), so an id with a huge number of deliveries is not sorted whole.
    """
    valid = deliveries(feed.where(is_valid_op("op")).select("feed_seq", "id", "revision"))
    block = F.floor(F.col("feed_seq") / F.lit(block_size))
    with_prior = running_max_before(valid, ["id"], ["feed_seq"], "revision", block, "max_earlier_revision")
    return with_prior.where(F.col("revision") < F.col("max_earlier_revision")).select(
        "feed_seq", "id", "revision", F.col("max_earlier_revision").cast("int")
    )


def feed_daily_volume(feed: DataFrame) -> DataFrame:
    """Per arrival day: deliveries by operation, invalid ones and re-deliveries."""
    per_delivery = feed.groupBy(
        F.to_date("received_at").alias("day"), "feed_seq", normalized_op("op").alias("nop")
    ).agg(F.count(F.lit(1)).alias("copies"))
    return per_delivery.groupBy("day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("nop") == "upsert").alias("upserts"),
        F.count_if(F.col("nop") == "delete").alias("deletes"),
        F.count_if(~F.coalesce(F.col("nop").isin("upsert", "delete"), F.lit(False))).alias("invalid"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("redeliveries"),
    )


def feed_upsert_merge(accidents: DataFrame, feed: DataFrame) -> DataFrame:
    return merge_feed(accidents, feed)


def store_merged_feed(accidents: DataFrame, feed: DataFrame, folder: str) -> DataFrame:
    """Store the merged accidents and the deliveries that could not be applied.

    ``{folder}/accidents`` has all accident columns and the revision: those the feed does
    not carry keep their values for corrected ids and are null for new ones.
    ``{folder}/quarantine`` lists deliveries with an invalid operation. Returns the merged
    columns as read back.
    """
    versions = base_versions(accidents, keep_other=True).unionByName(feed_versions(feed, keep_other=True))
    sinks.replace_table(full_rows(winning_versions(versions)), f"{folder}/accidents")
    sinks.replace_table(feed_invalid_rows(feed), f"{folder}/quarantine")
    return accidents.sparkSession.read.parquet(f"{folder}/accidents").select(*MERGED_COLUMNS)


def yearly_totals_after_feed(accidents: DataFrame, feed: DataFrame) -> DataFrame:
    return summaries.yearly_totals(merge_feed(accidents, feed))


def weather_shares_after_feed(accidents: DataFrame, feed: DataFrame) -> DataFrame:
    return summaries.weather_shares(merge_feed(accidents, feed))


def state_counts_after_feed(accidents: DataFrame, feed: DataFrame, centroids: DataFrame) -> DataFrame:
    return summaries.state_counts(merge_feed(accidents, feed), centroids)


def feed_year_impact(accidents: DataFrame, feed: DataFrame) -> DataFrame:
    """Per year: records before and after the merge, and how the feed changed them.

    One grouping by id yields the record's stored year and its merged year (a null
    year is a year of its own). Ids are then counted per pair of years, so only a few
    rows are turned into per-year counts.
    """
    columns = ["id", "revision", "origin", "feed_seq", "is_delete", F.struct(extract_year("start_time").alias("year")).alias("at")]
    versions = base_versions(accidents).select(*columns).unionByName(feed_versions(feed).select(*columns))
    per_id = versions.groupBy("id").agg(
        F.max(F.when(F.col("origin") == 0, F.col("at"))).alias("stored"),
        F.max(F.struct(*columns[1:5], "at")).alias("last"),
    )
    moves = per_id.groupBy("stored", F.when(~F.col("last.is_delete"), F.col("last.at")).alias("merged")).agg(
        F.count(F.lit(1)).alias("ids")
    )
    was, remains = F.col("stored").isNotNull(), F.col("merged").isNotNull()
    moved = was & remains & ~F.col("stored").eqNullSafe(F.col("merged"))
    effects = {
        "stored": ("stored", was),
        "inserted": ("merged", ~was & remains),
        "moved_in": ("merged", moved),
        "moved_out": ("stored", moved),
        "deleted": ("stored", was & ~remains),
        "merged": ("merged", remains),
    }
    rows = [
        F.when(happened, F.struct(F.col(f"{side}.year"), F.lit(effect).alias("effect")))
        for effect, (side, happened) in effects.items()
    ]
    listed = moves.select("ids", F.explode(F.array_compact(F.array(*rows))).alias("e")).select("e.*", "ids")
    return listed.groupBy("year").agg(
        *[F.sum(F.when(F.col("effect") == e, F.col("ids")).otherwise(0)).alias(e) for e in effects]
    )


# --- merging in runs that can stop and resume ----------------------------------------


def first_deliveries(seqs: DataFrame, n: int, block_size: int = 65_536) -> DataFrame:
    """The last part of the first ``n`` delivery numbers, holding the greatest of them.

    Numbers are counted per block first; only the block in which the ``n``-th one falls
    is ordered, so no task sees more than a block.
    """
    block = F.floor(F.col("feed_seq") / F.lit(block_size))
    counts = seqs.groupBy(block.alias("block")).agg(F.count(F.lit(1)).alias("held"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    reached = counts.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0))).where(F.col("before") < n)
    edge = reached.orderBy(F.desc("block")).first()
    if edge is None:
        return seqs
    return seqs.where(block == edge.block).orderBy("feed_seq").limit(n - edge.before)


def _last(spark: SparkSession, path: str) -> int | None:
    """The largest delivery number recorded at ``path``, one row for each completed run."""
    try:
        return spark.read.schema("feed_seq long").parquet(path).agg(F.max("feed_seq").alias("last")).first().last
    except AnalysisException:
        return None


def _record(spark: SparkSession, path: str, feed_seq: int) -> None:
    spark.range(1).select(F.lit(feed_seq).cast("long").alias("feed_seq")).write.mode("append").parquet(path)


def apply_feed_run(spark: SparkSession, folder: str, feed: DataFrame, max_deliveries: int | None = None) -> int:
    """Merge the next deliveries into ``{folder}/accidents``; return the last one applied.

    A run takes the deliveries after the last completed run in ``feed_seq`` order, at most
    ``max_deliveries`` of them. It stores the years it touches and the invalid deliveries,
    then the merged accidents, and last its progress. A run that stopped before that is
    done again, which changes nothing that it had merged already.
    """
    done = _last(spark, f"{folder}/progress")
    done = -1 if done is None else done
    pending = feed.where(F.col("feed_seq") > F.lit(done))
    seqs = pending.select("feed_seq").distinct()
    if max_deliveries is not None:
        seqs = first_deliveries(seqs, max_deliveries)
    cut = seqs.agg(F.max("feed_seq").alias("cut")).first().cut
    if cut is None:
        return done
    batch = pending.where(F.col("feed_seq") <= F.lit(cut))
    versions = feed_versions(batch)
    touched_years(versions, f"{folder}/accidents").write.mode("append").parquet(f"{folder}/touched/after={done}")
    feed_invalid_rows(batch).write.mode("overwrite").parquet(f"{folder}/quarantine/after={done}")
    merged_table.merge_versions(versions, f"{folder}/accidents")
    _record(spark, f"{folder}/progress", cut)
    return cut


def merge_in_runs(
    spark: SparkSession, folder: str, accidents: DataFrame, feed: DataFrame, max_deliveries: int | None = None
) -> DataFrame:
    """Run :func:`apply_feed_run` until the feed is used up; return the merged rows."""
    merged_table.start_table(accidents, f"{folder}/accidents")
    last = None
    while last != (last := apply_feed_run(spark, folder, feed, max_deliveries)):
        pass
    return surviving(merged_table.read_versions(spark, f"{folder}/accidents"))


def stored_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """The full merged accidents table (46 columns + revision)."""
    return full_rows(merged_table.read_full_versions(spark, f"{folder}/accidents"))


# --- rewriting only the summary years a merge touched --------------------------------

def write_summaries(facts: DataFrame, centroids: DataFrame | None, folder: str, years: DataFrame | None = None) -> None:
    """Write the summaries partitioned by year; with ``years``, only those years.

    The facts are read once for all. Writes replace the years they hold and leave others as
    they are; a given year for which a summary has no row any more is replaced by an empty
    partition. Shares are per year, so a rewritten year is complete on its own. Without
    ``centroids`` there are no counts by state.
    """
    given = set()
    if years is not None:
        # At most one row per calendar year.
        given = {r.year for r in years.collect()}
        touched = F.broadcast(years.select(F.col("year").alias("_touched")))
        facts = facts.join(touched, extract_year("start_time").eqNullSafe(F.col("_touched")), "left_semi")
    for name, found in summaries.profile_summaries(summaries.accident_profile(facts), centroids).items():
        out = found.checkpoint()
        out.repartition("year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(f"{folder}/{name}")
        for year in given - {r.year for r in out.select("year").distinct().collect()}:
            part = "__HIVE_DEFAULT_PARTITION__" if year is None else year
            out.drop("year").limit(0).write.mode("overwrite").parquet(f"{folder}/{name}/year={part}")


def read_summary(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored summary back with its contract's types and column order."""
    contract = SUMMARY_CONTRACTS[name]
    schema = T.StructType([T.StructField(c, t, True) for c, t in contract.types.items()])
    return spark.read.schema(schema).parquet(f"{folder}/{name}").select(*contract.columns)


def touched_years(versions: DataFrame, table_path: str) -> DataFrame:
    """Years of ids that merging ``versions`` changes: the old row's year and the new row's."""
    years = [
        F.when(~F.col(f"{side}.is_delete"), F.struct(extract_year(f"{side}.start_time").alias("year"))) for side in ("before", "after")
    ]
    changed = merged_table.changed_versions(versions, table_path)
    return changed.select(F.explode(F.array_compact(F.array(*years))).alias("at")).select("at.year").distinct()


def incremental_summary_refresh(
    spark: SparkSession, folder: str, summaries_path: str, accidents: DataFrame, feed: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Merge the feed, then rewrite only the touched years of the stored summaries.

    On first use the table is started from ``accidents`` and the summaries are built in full
    from it. How far the summaries follow the feed is recorded apart from the merge, so
    whatever a stopped process left behind is caught up by the next call. Returns the
    years rewritten.
    """
    table = f"{folder}/accidents"
    merged_table.start_table(accidents, table)
    included = _last(spark, f"{folder}/summarised")
    if included is None:
        done = _last(spark, f"{folder}/progress")
        write_summaries(surviving(merged_table.read_versions(spark, table)), centroids, summaries_path)
        included = -1 if done is None else done
        _record(spark, f"{folder}/summarised", included)
    last = apply_feed_run(spark, folder, feed)
    if last == included:
        return spark.createDataFrame([], "year long")
    years = spark.read.schema("year long, after long").parquet(f"{folder}/touched").where(F.col("after") >= included).select("year").distinct()
    write_summaries(surviving(merged_table.read_versions(spark, table)), centroids, summaries_path, years)
    _record(spark, f"{folder}/summarised", last)
    return years


# --- jobs over a folder of tables -------------------------------------------------


def feed_invalid_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_invalid_rows(tables.feed(spark, root))


def feed_late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_late_arrivals(tables.feed(spark, root))


def feed_revision_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_revision_conflicts(tables.feed(spark, root))


def feed_daily_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_daily_volume(tables.feed(spark, root))


def feed_upsert_merge_job(spark: SparkSession, root: str) -> DataFrame:
    return store_merged_feed(tables.accidents(spark, root), tables.feed(spark, root), job_folder(spark, "feed-merge"))


def yearly_totals_after_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_totals_after_feed(tables.accidents(spark, root), tables.feed(spark, root))


def weather_shares_after_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return weather_shares_after_feed(tables.accidents(spark, root), tables.feed(spark, root))


def state_counts_after_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return state_counts_after_feed(tables.accidents(spark, root), tables.feed(spark, root), tables.centroids(spark, root))


def feed_year_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_year_impact(tables.accidents(spark, root), tables.feed(spark, root))


def feed_merge_resume_job(spark: SparkSession, root: str, runs: int = 4) -> DataFrame:
    """Merge the feed in ``runs`` runs of equal size into a new store; return the result."""
    feed = tables.feed(spark, root)
    n = feed.select("feed_seq").distinct().count()
    per_run = max(1, -(-n // runs))
    return merge_in_runs(spark, job_folder(spark, "feed-merge"), tables.accidents(spark, root), feed, per_run)


def incremental_summary_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    folder = job_folder(spark, "summary-refresh")
    return incremental_summary_refresh(
        spark, f"{folder}/merge", f"{folder}/summaries",
        tables.accidents(spark, root), tables.feed(spark, root), tables.centroids(spark, root),
    )


# --- the same results stated in SQL (DuckDB dialect), used to test the jobs -------

NORMALIZED_OP_SQL = f"lower(trim(op, {whitespace_sql()}))"
_VALUES = ", ".join(FEED_VALUE_COLUMNS)

_RANKED_VERSIONS = f"""
WITH fv AS (
  SELECT DISTINCT id, revision, 1 AS origin, feed_seq, {NORMALIZED_OP_SQL} AS nop, {_VALUES}
  FROM accident_feed WHERE {NORMALIZED_OP_SQL} IN ('upsert', 'delete')),
bv AS (SELECT DISTINCT id, 1 AS revision, 0 AS origin, CAST(NULL AS BIGINT) AS feed_seq, 'upsert' AS nop, {_VALUES}
       FROM accidents),
v AS (SELECT * FROM fv UNION ALL SELECT * FROM bv),
w AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY revision DESC, origin DESC, feed_seq DESC NULLS LAST) AS rn
        FROM v) WHERE rn = 1)
"""

FEED_UPSERT_MERGE_SQL = f"""{_RANKED_VERSIONS}
SELECT id, CAST(revision AS INTEGER) AS revision, {_VALUES} FROM w WHERE nop <> 'delete'
"""

FEED_MERGE_RESUME_SQL = FEED_UPSERT_MERGE_SQL

FEED_INVALID_ROWS_SQL = f"""
SELECT DISTINCT feed_seq, id, op, CASE WHEN op IS NULL THEN 'null_op' ELSE 'unknown_op' END AS reason
FROM accident_feed WHERE op IS NULL OR {NORMALIZED_OP_SQL} NOT IN ('upsert', 'delete')
"""

FEED_LATE_ARRIVALS_SQL = f"""
SELECT DISTINCT feed_seq, id, (epoch_us(received_at) - epoch_us(start_time)) / 86400000000.0 AS lag_days
FROM accident_feed
WHERE {NORMALIZED_OP_SQL} = 'upsert' AND start_time IS NOT NULL
  AND (epoch_us(received_at) - epoch_us(start_time)) / 86400000000.0 > 7
"""

FEED_REVISION_CONFLICTS_SQL = f"""
WITH d AS (SELECT DISTINCT feed_seq, id, revision FROM accident_feed WHERE {NORMALIZED_OP_SQL} IN ('upsert', 'delete')),
m AS (SELECT *, max(revision) OVER (PARTITION BY id ORDER BY feed_seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_revision FROM d)
SELECT feed_seq, id, revision, CAST(max_earlier_revision AS INTEGER) AS max_earlier_revision
FROM m WHERE revision < max_earlier_revision
"""

FEED_DAILY_VOLUME_SQL = f"""
WITH d AS (SELECT CAST(received_at AS DATE) AS day, feed_seq, {NORMALIZED_OP_SQL} AS nop, count(*) AS copies
           FROM accident_feed GROUP BY 1, 2, 3)
SELECT day, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(*) FILTER (WHERE nop = 'upsert') AS BIGINT) AS upserts,
       CAST(count(*) FILTER (WHERE nop = 'delete') AS BIGINT) AS deletes,
       CAST(count(*) FILTER (WHERE nop IS NULL OR nop NOT IN ('upsert', 'delete')) AS BIGINT) AS invalid,
       CAST(sum(copies) - count(*) AS BIGINT) AS redeliveries
FROM d GROUP BY day
"""

_MERGED_CTE = f"WITH accidents AS ({FEED_UPSERT_MERGE_SQL})"

YEARLY_TOTALS_AFTER_FEED_SQL = f"{_MERGED_CTE} SELECT * FROM ({summaries.YEARLY_TOTALS_SQL})"
WEATHER_SHARES_AFTER_FEED_SQL = f"{_MERGED_CTE} SELECT * FROM ({summaries.WEATHER_SHARES_SQL})"
STATE_COUNTS_AFTER_FEED_SQL = f"{_MERGED_CTE} SELECT * FROM ({summaries.STATE_COUNTS_SQL})"

FEED_YEAR_IMPACT_SQL = f"""{_RANKED_VERSIONS},
b AS (SELECT id, CAST(year(start_time) AS BIGINT) AS y FROM bv),
m AS (SELECT id, CAST(year(start_time) AS BIGINT) AS y FROM w WHERE nop <> 'delete'),
e AS (
  SELECT b.y AS year, 1 AS stored, 0 AS inserted, 0 AS moved_in,
         CASE WHEN m.id IS NOT NULL AND m.y IS DISTINCT FROM b.y THEN 1 ELSE 0 END AS moved_out,
         CASE WHEN m.id IS NULL THEN 1 ELSE 0 END AS deleted, 0 AS merged
  FROM b LEFT JOIN m ON b.id = m.id
  UNION ALL
  SELECT m.y, 0, CASE WHEN b.id IS NULL THEN 1 ELSE 0 END,
         CASE WHEN b.id IS NOT NULL AND m.y IS DISTINCT FROM b.y THEN 1 ELSE 0 END, 0, 0, 1
  FROM m LEFT JOIN b ON b.id = m.id)
SELECT year, CAST(sum(stored) AS BIGINT) AS stored, CAST(sum(inserted) AS BIGINT) AS inserted,
       CAST(sum(moved_in) AS BIGINT) AS moved_in, CAST(sum(moved_out) AS BIGINT) AS moved_out,
       CAST(sum(deleted) AS BIGINT) AS deleted, CAST(sum(merged) AS BIGINT) AS merged
FROM e GROUP BY year
"""

INCREMENTAL_SUMMARY_REFRESH_SQL = f"""{_RANKED_VERSIONS}
SELECT DISTINCT year FROM (
  SELECT CAST(year(b.start_time) AS BIGINT) AS year FROM w JOIN bv b USING (id) WHERE w.origin = 1
  UNION ALL
  SELECT CAST(year(start_time) AS BIGINT) FROM w WHERE origin = 1 AND nop <> 'delete')
"""
