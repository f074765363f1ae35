"""Mixing of sources to target weights.

Every document draws a fixed number from a hash of its id. A source that must give a
share of its words takes the documents with the smallest draws. The cut-off is found
without sorting: words are summed per source and bucket of draws, the bucket in which the
budget runs out is split into finer buckets, and so on. A source that must give more than
it has repeats all its documents and cuts off only the last round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadlens.llm.frames import BLANK, read_table, saved
from roadlens.operators.lookup import bounded_broadcast

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# Each level splits a bucket into 2**12 finer ones; three levels tell 7e10 draws apart.
LEVEL_BITS, LEVELS = 12, 3
DRAW_BITS = LEVEL_BITS * LEVELS


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANK}]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: ``source_size`` and ``target``, the words the mix should take from it.

    The sources share all words by weight, but none gives more than ``max_repeats`` times
    what it has; what is over goes to the others by weight. In order of the point at which
    they reach their limit, sources are at it until the common level no longer passes the
    next one's point.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)))
    sources = sources.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    sources = sources.withColumn("full_at", F.col("limit") / F.col("weight"))
    order = W.orderBy("full_at", F.col("source").asc_nulls_first())
    before, onward, every = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing), order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    sources = sources.withColumn("level", left / F.sum("weight").over(onward))
    sources = sources.withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(every)["level"])
    return sources.select("source", "source_size", F.least(F.col("weight") * F.col("level"), F.col("limit")).alias("target"))


def _cut_offs(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the draw below which documents add up to about ``budget`` words."""
    cuts = budgets.select("source", F.lit(0).cast("long").alias("cut"), F.col("budget").alias("left"))
    for level in range(1, LEVELS + 1):
        below = DRAW_BITS - level * LEVEL_BITS
        at = bounded_broadcast(cuts.withColumnRenamed("source", "cut_source"))
        inside = sized.join(at, F.col("source").eqNullSafe(F.col("cut_source")))
        inside = inside.where(F.shiftright("draw", below + LEVEL_BITS) == F.shiftright("cut", below + LEVEL_BITS))
        bucket = F.shiftleft(F.shiftright("draw", below), below)
        sums = inside.groupBy("source", "left", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
        running = F.sum("size").over(W.partitionBy("source").orderBy("bucket").rowsBetween(W.unboundedPreceding, 0))
        sums = sums.withColumn("before", running - F.col("size"))
        if level == LEVELS:
            # The last bucket holds hardly more than one document: take it if that comes nearer.
            nearer = F.col("before") + F.col("size") / 2 <= F.col("left")
            cut = F.max(F.when(nearer, F.col("bucket") + 1))
            return sums.groupBy("source").agg(F.coalesce(cut, F.min("bucket")).alias("cut"))
        reached = sums.where(F.col("before") <= F.col("left"))
        last = reached.groupBy("source").agg(F.max(F.struct("bucket", "before", "left")).alias("at"))
        cuts = saved(last.select("source", F.col("at.bucket").alias("cut"), (F.col("at.left") - F.col("at.before")).alias("left")))
    return cuts


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """How often the mix takes each document.

    One row per row of ``docs``: ``id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words wanted from its source) and ``copies``. The sources in code-point
    order, null last, have the ``weights``, repeating. Rows with equal ids are taken
    together, and a rerun takes the same ones. Null and empty texts have size 0; a source
    with no words has target 0. Other columns are ignored.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col)), 64 - DRAW_BITS)
    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), draw.alias("draw")))
    targets = source_targets(sized, weights, max_repeats)
    rounds = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    targets = saved(targets.withColumn("rounds", rounds).withColumn("budget", F.col("target") - F.col("rounds") * F.col("source_size")))
    cuts = _cut_offs(sized, targets).withColumnRenamed("source", "cut_source")
    targets = targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").withColumnRenamed("source", "target_source")
    mixed = sized.join(bounded_broadcast(saved(targets)), F.col("source").eqNullSafe(F.col("target_source")))
    extra = (F.col("draw") < F.coalesce("cut", F.lit(0))) & (F.col("budget") > 0)
    copies = (F.col("rounds") + extra.cast("long")).alias("copies")
    return mixed.select("id", "source", "size", "source_size", "target", copies)


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, its source's words and target, and the words the mix takes."""
    mixed = mix(read_table(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken, "source", "copies")


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents that the mix takes, each as often as it takes it."""
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    mixed = mix(docs, id_col, text_col, source_col).where("copies > 0").select("id", "source", "copies").distinct()
    mixed = mixed.withColumnsRenamed({"id": "mix_id", "source": "mix_source"})
    same = F.col("id").eqNullSafe(F.col("mix_id")) & F.col("source").eqNullSafe(F.col("mix_source"))
    taken = keyed.join(mixed, same)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
