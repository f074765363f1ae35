"""URL filtering by rules, and by character language models where no rule fits.

URLs that a rule allows and those that one blocks train two character models: the
probability of a character after the three before it, smoothed by that after two, after
one, and by the character alone. A URL's score is the mean over its characters of the log
ratio of both. The threshold is set on rule-judged URLs kept out of the training. Everything
runs as Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.frames import read_table, saved
from roadlens.operators.lookup import bounded_broadcast

# Host, path and verdict of the rules.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Characters before a character that its probability depends on, at most.
ORDER = 3
# Weight of the shorter context in a longer one's counts, and the alphabet of the lowest level.
SMOOTHING, ALPHABET = 4.0, 256.0
# One URL in so many is kept out of the training, to set the threshold.
HOLD_OUT = 5
SCORE_STEP, SCORE_RANGE = 0.01, 5.0
_START, _END = "\x02", "\x03"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; both empty for a null or one without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule for the host or a parent domain whose path starts the URL's, or null."""

    def fits(rule_host: str, rule_path: str) -> Column:
        return F.endswith(F.concat(F.lit("."), host), F.lit("." + rule_host)) & F.startswith(path, F.lit(rule_path))

    by_length = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    found = [F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in by_length]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_grams(url: Column) -> Column:
    """Each character of the URL and its end mark, after the ``ORDER`` characters before it."""
    chars = F.split(F.concat(F.lit(_START * ORDER), url, F.lit(_END)), "")
    at = F.sequence(F.lit(0), F.char_length(url))
    return F.transform(at, lambda i: F.concat(*[F.get(chars, i + k) for k in range(ORDER + 1)]))


def gram_scores(grams: DataFrame) -> DataFrame:
    """``gram_score`` of each ``known_gram``: the log ratio of its last character's
    probability after the others in allowed and in blocked URLs.

    ``grams`` has the distinct grams with their counts ``allow`` and ``block``.
    """
    lower = None
    for order in range(ORDER + 1):
        tail = F.right("gram", F.lit(order + 1))
        level = grams.groupBy(tail.alias("tail")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        context = F.left("tail", F.lit(order))
        totals = level.groupBy(context.alias("context")).agg(F.sum("allow").alias("all_allow"), F.sum("block").alias("all_block"))
        level = level.join(totals, context == F.col("context"))
        if lower is None:
            shorter = {c: F.lit(1 / ALPHABET) for c in ("allow", "block")}
        else:
            level = level.join(lower, F.right("tail", F.lit(order)) == F.col("short_tail"))
            shorter = {c: F.col(f"p_{c}") for c in ("allow", "block")}
        p = {c: (F.col(c) + SMOOTHING * shorter[c]) / (F.col(f"all_{c}") + SMOOTHING) for c in ("allow", "block")}
        lower = level.select(F.col("tail").alias("short_tail"), p["allow"].alias("p_allow"), p["block"].alias("p_block"))
    return lower.select(F.col("short_tail").alias("known_gram"), (F.log("p_allow") - F.log("p_block")).alias("gram_score"))


def threshold(scored: DataFrame) -> float:
    """The score from which on a URL is allowed: best mean share of right verdicts.

    ``scored`` has ``score`` and ``verdict``. Scores are rounded to at most 1,001 bins.
    Without URLs of both kinds it is 0.
    """
    bounded = F.greatest(F.least("score", F.lit(SCORE_RANGE)), F.lit(-SCORE_RANGE))
    bins = scored.groupBy(F.round(bounded / SCORE_STEP).cast("int").alias("bin")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")
    )
    counts = sorted((r["bin"], r["allow"], r["block"]) for r in bins.collect())
    allow, block = sum(c[1] for c in counts), sum(c[2] for c in counts)
    if not allow or not block:
        return 0.0
    best, at, allow_left, block_below = -math.inf, 0.0, allow, 0
    for n, (bin_, a, b) in enumerate(counts):
        right = allow_left / allow + block_below / block
        if right > best:
            best, at = right, ((counts[n - 1][0] if n else bin_ - 1) + bin_) / 2 * SCORE_STEP
        allow_left, block_below = allow_left - a, block_below + b
    return at


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row of ``pages``: ``id``, ``url``, ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    The longest fitting rule decides; without one, ``score`` against the threshold does. A
    null URL scores 0. ``rules`` are few and travel in the plan. If the rules judge URLs of
    one kind only, or none, scores are compared with 0. Repeated rows are judged alike, and
    other columns are ignored.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    host, path = host_and_path(url)
    judged = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), url.alias("told"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("by_rule", fitting_rule(F.col("host"), F.col("path"), rules))

    urls = judged.groupBy("told").agg(F.count("*").alias("n"), F.first("by_rule.verdict").alias("verdict"))
    # Few bytes, but much work for each: a fixed number of parts keeps all cores busy.
    urls = saved(urls.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "told"))
    trained = F.pmod(F.xxhash64(F.lit("hold out"), "told"), F.lit(HOLD_OUT)) != 0
    grams = urls.select("told", "verdict", F.when(trained, F.col("n")).otherwise(0).alias("n"), F.explode(url_grams(F.col("told"))).alias("gram"))
    counted = [F.sum(F.when(F.col("verdict") == c, F.col("n")).otherwise(0)).alias(c) for c in ("allow", "block")]
    scores = saved(gram_scores(saved(grams.groupBy("gram").agg(*counted))))
    scored = grams.select("told", "gram").join(bounded_broadcast(scores, 1_000_000), F.col("gram") == F.col("known_gram"))
    scored = saved(scored.groupBy("told").agg(F.avg("gram_score").alias("score")))
    held_out = urls.where(~trained & F.col("verdict").isNotNull()).select("told", "verdict")
    least = threshold(held_out.join(scored, "told"))

    scored = scored.withColumnRenamed("told", "scored_url").withColumn("score", F.when(F.col("scored_url") == "", 0.0).otherwise(F.col("score")))
    judged = judged.join(scored, F.col("told") == F.col("scored_url"), "left")
    by_score = F.when(F.col("score") >= least, "allow").otherwise("block")
    return judged.select("id", "url", "host", "path", F.col("by_rule.rule").alias("rule"), F.coalesce("by_rule.verdict", by_score).alias("verdict"), "score")


def judged_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, the rule that fits it, and the verdict on its URL."""
    judged = judge_urls(read_table(spark, tables_dir, "pages"), RULES)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "score")
