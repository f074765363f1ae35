"""Near-duplicate documents by order MinHash.

A text's runs of five words are labelled with how often they occurred before, so repeats
count. Each of several hash functions picks the two labelled runs with the smallest values
and keeps them in text order; documents with much the same runs in much the same order
share many of these sketches. All documents that share one are compared with the best
connected among them, its centre. Texts of different groups that differ from their centre
in the same way are then compared with each other, again by one partner for all, and so on
until a round finds nothing new. A banded alignment of the runs decides: the longest chain
of runs that both texts have in the same order must be at least 0.8 of all their runs.
Chains of such links form the groups.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from roadlens.llm.components import components
from roadlens.llm.frames import gathered, read_table, rows_chosen, saved, text_digest
from roadlens.llm.words import Words, mix, words_of
from roadlens.operators.lookup import bounded_broadcast

RUN_WORDS = 5
SIMILARITY = 0.8
# At the least similarity a sketch agrees with a chance of 0.64. Of 16, fewer than 3 agree
# once in 15,000 such pairs; those are the pairs that the candidate search may miss.
SKETCHES, MIN_AGREEING = 16, 3
# Ids and digests of this many texts take some 50 MB.
MOST_BROADCAST = 500_000
# Size of a row with an id and a digest, without its lists, and of one with a text's sketches.
ROW_BYTES, SKETCH_BYTES = 100, 100 + 8 * SKETCHES
# How far a similarity found by way of a third text may be below the aligned one.
SLACK = 0.02
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


def labelled_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of five words and its occurrence number, and each text's offsets.

    A text of one to four words is one run.
    """
    owner, n = words.owners(), len(words.hashes)
    counts = np.diff(words.offsets)
    place = np.arange(n) - words.offsets[:-1][owner]
    first = np.flatnonzero((place == 0) | (place + RUN_WORDS <= counts[owner]))
    runs, here = words.hashes[first].copy(), owner[first]
    for i in range(1, RUN_WORDS):
        at = np.minimum(first + i, n - 1)
        runs = runs * _STEP + np.where((owner[at] == here) & (first + i < n), words.hashes[at], np.uint64(0))
    runs = mix(runs)
    alike = mix(runs + here.astype(np.uint64) * _STEP)
    order = np.argsort(alike, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = alike[order[1:]] != alike[order[:-1]]
    since = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    occurrence = np.zeros(len(order), np.uint64)
    occurrence[order] = since
    return mix(runs + occurrence * _MULTIPLIERS[0]), np.searchsorted(here, np.arange(len(counts) + 1))


def sketches(runs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``SKETCHES`` order-MinHash values for every text that has runs, one row per text."""
    starts, counts = offsets[:-1], np.diff(offsets)
    out = np.zeros((len(counts), SKETCHES), np.uint64)
    most = np.uint64(2**64 - 1)
    for i, multiplier in enumerate(_MULTIPLIERS):
        value = mix((runs ^ multiplier) * multiplier)
        least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, starts), counts))
        one = least[np.searchsorted(least, starts)]
        value[one] = most
        least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, starts), counts))
        two = least[np.searchsorted(least, starts)]
        out[:, i] = mix(runs[np.minimum(one, two)] * _STEP + runs[np.maximum(one, two)])
    return out


def _sketch_batches(batches):
    for batch in batches:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        found: list[bytes | None] = [None] * len(texts)
        for words in words_of(texts):
            if len(words.hashes):
                runs, offsets = labelled_runs(words)
                filled = np.flatnonzero(np.diff(offsets))
                rows = sketches(runs, np.append(offsets[filled], offsets[-1]))
                for i, row in zip(filled.tolist(), rows):
                    found[words.first + i] = row.astype("<i8")
        values = pa.array(found, pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["id"], batch["node"], values], ["id", "node", "sketch"])


def longest_chain(places: np.ndarray) -> np.ndarray:
    """Where the longest increasing subsequence of ``places`` takes its values."""
    if (np.diff(places) > 0).all():
        return np.arange(len(places))
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, p in enumerate(places.tolist()):
        at = bisect_left(tails, p)
        before.append(ends[at - 1] if at else -1)
        tails[at : at + 1], ends[at : at + 1] = [p], [i]
    chain, i = [], ends[-1]
    while i >= 0:
        chain.append(i)
        i = before[i]
    return np.array(chain[::-1])


def align(one: str, two: str, least: float = SIMILARITY) -> tuple[float, int, np.ndarray]:
    """Share of both texts' runs that a banded alignment keeps in order, the number of runs of
    ``one``, and all runs that aren't kept.

    The band is as wide as a similarity of ``least`` permits; below that, the share may be
    smaller than without it. Runs that only ``one`` has come marked apart from those of ``two``.
    """
    words = next(words_of([one.encode(), two.encode()], 1 << 62))
    if not len(words.hashes):
        return 0.0, 0, np.zeros(0, np.uint64)
    runs, offsets = labelled_runs(words)
    a, b = runs[: offsets[1]], runs[offsets[1] :]
    band = max(len(a), len(b)) - least / (1 + least) * (len(a) + len(b))
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band + 1
    at_a, at_b = at_a[near], at_b[near]
    order = np.argsort(at_a)
    kept = order[longest_chain(at_b[order])] if len(order) else order
    differing = np.concatenate([np.delete(a, at_a[kept]), ~np.delete(b, at_b[kept])])
    return len(kept) / (len(a) + len(b) - len(kept)), len(a), differing


@F.arrow_udf(StructType().add("similarity", DoubleType()).add("n_runs", LongType()).add("differing", ArrayType(LongType())))
def _aligned(one: pa.Array, two: pa.Array) -> pa.Array:
    shares, counts, differing = zip(*(align(a.as_py(), b.as_py()) for a, b in zip(one, two)))
    differing = pa.array([d.view(np.int64) for d in differing], pa.list_(pa.int64()))
    return pa.StructArray.from_arrays([pa.array(shares, pa.float64()), pa.array(counts, pa.int64()), differing], ["similarity", "n_runs", "differing"])


def first_partners(nodes: DataFrame) -> DataFrame:
    """The texts that each text is compared with first: ``node`` and its partner, the ``centre``.

    ``nodes`` has ``node`` and ``sketch``. Texts that share a sketch are all compared with one
    of them, the one whose sketches are shared most. The same is done among those that share
    two and three sketches at once, so texts that only have a widespread passage in common
    don't stand between those that are alike.
    """
    keys = nodes.select("node", F.posexplode("sketch").alias("i", "key"))
    shared = keys.groupBy("i", "key").agg(F.count("*").alias("n")).where("n > 1").withColumnsRenamed({"i": "shared_i", "key": "shared_key"})
    keys = keys.join(shared, (F.col("i") == F.col("shared_i")) & (F.col("key") == F.col("shared_key"))).select("node", "i", "key", "n")
    keys = gathered(keys, ROW_BYTES)
    weight = keys.groupBy(F.col("node").alias("weighed")).agg(F.sum("n").alias("weight"))
    weight = nodes.join(weight, F.col("node") == F.col("weighed")).select("weighed", "weight", "sketch")
    further = [F.get("sketch", (F.col("i") + step) % SKETCHES).alias(f"key_{step}") for step in (1, 2, 5, 10)]
    keys = gathered(keys.join(weight, F.col("node") == F.col("weighed")).select("node", "weight", "i", "key", *further), ROW_BYTES)
    pairs = None
    for by in (["i", "key"], ["i", "key", "key_1"], ["i", "key", "key_1", "key_2"], ["i", "key", "key_5", "key_10"]):
        best = keys.groupBy(*by).agg(F.max(F.struct("weight", "node")).alias("best"), F.count("*").alias("n")).where("n > 1")
        best = best.withColumnsRenamed({c: f"best_{c}" for c in by})
        same = [F.col(c) == F.col(f"best_{c}") for c in by]
        found = keys.join(best, same).select("node", F.col("best.node").alias("centre")).where("node <> centre")
        pairs = found if pairs is None else pairs.unionByName(found)
    return pairs.distinct()


def _pair() -> Column:
    """A hash that stands for a compared pair; should two agree, that only adds a comparison."""
    return F.xxhash64("node", "centre").alias("pair")


def shared_differences(compared: DataFrame) -> DataFrame:
    """What several texts differ in from the same centre: ``key``, ``pair``, ``n_differing``.

    ``compared`` has ``node``, ``centre`` and their ``differing`` runs. One changed word changes
    five runs, and a changed passage many more. Runs held by exactly the same pairs lead to the
    same comparisons, so one of them stands for all.
    """
    runs = compared.select(_pair(), F.size("differing").alias("n_differing"), "centre", F.explode("differing").alias("run"))
    runs = runs.select(F.xxhash64("centre", "run").alias("key"), "pair", "n_differing")
    holders = [F.bit_xor("pair").alias("holders"), F.bit_xor(F.xxhash64("pair")).alias("holders_again"), F.count("*").alias("n")]
    keys = runs.groupBy("key").agg(*holders).where("n > 1")
    keys = keys.groupBy("holders", "holders_again", "n").agg(F.min("key").alias("chosen"))
    return gathered(runs.join(keys.select("chosen"), F.col("key") == F.col("chosen"), "left_semi"), ROW_BYTES)


def next_partners(compared: DataFrame, shared: DataFrame, parts: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Partners from other groups that are alike by what both differ from a common centre.

    ``compared`` has ``node``, ``centre``, ``n_runs`` and their ``differing`` runs, ``shared`` is
    what :func:`shared_differences` makes of it, and ``parts`` has the group of every linked
    node. If two texts are more alike than they are to the centre that both were compared with,
    they differ from it in the same runs. So all that share a difference get one of them as
    their partner, the one with the fewest others. That makes one pair for a shared difference,
    however many texts have it. What two texts differ in follows from their differences to the
    centre, without the texts. The second result is ``shared`` for the next round: without the
    partners just used, and without differences that only one group has.
    """
    placed = compared.select(_pair(), "node").join(parts.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
    placed = placed.select(F.col("pair").alias("placed"), F.xxhash64(F.coalesce("component", "node")).alias("part"))
    rows = shared.join(placed, F.col("pair") == F.col("placed")).select("key", "pair", "n_differing", "part")
    best = rows.groupBy(F.col("key").alias("best_key")).agg(F.min(F.struct("n_differing", "pair", "part")).alias("best"), F.min("part").alias("low"), F.max("part").alias("high"))
    best = best.where("low <> high").select("best_key", F.col("best.pair").alias("other"), F.col("best.part").alias("other_part"))
    rows = gathered(rows.join(best, F.col("key") == F.col("best_key")).where("pair <> other").drop("best_key"), ROW_BYTES)
    pairs = rows.where("part <> other_part").select("pair", "other").distinct()
    for end, by in (("node", "pair"), ("partner", "other")):
        own = compared.select(_pair().alias(f"{end}_held"), F.col("node").alias(end), F.struct("n_runs", "differing").alias(f"{end}_own"))
        pairs = pairs.join(own, F.col(by) == F.col(f"{end}_held"))
    apart = F.size("node_own.differing") + F.size("partner_own.differing") - 2 * F.size(F.array_intersect("node_own.differing", "partner_own.differing"))
    runs_of_both = F.col("node_own.n_runs") + F.col("partner_own.n_runs")
    alike = runs_of_both - apart >= (least - SLACK) * (runs_of_both + apart)
    pairs = pairs.where(alike & (F.col("node") != F.col("partner"))).select("node", F.col("partner").alias("centre")).distinct()
    return pairs, rows.select("key", "pair", "n_differing")


def _promising(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``pairs`` that agree in enough sketches to be alike."""
    for end in ("node", "centre"):
        sketch = nodes.select(F.col("node").alias(f"{end}_held"), F.col("sketch").alias(f"{end}_sketch"))
        pairs = pairs.join(sketch, F.col(end) == F.col(f"{end}_held"))
    agreeing = F.filter(F.zip_with("node_sketch", "centre_sketch", lambda x, y: x == y), lambda same: same)
    return pairs.where(F.size(agreeing) >= MIN_AGREEING).select("node", "centre")


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` with the ``similarity`` of their texts and their ``differing`` runs."""
    ends = {end: texts.select(F.col("node").alias(f"{end}_held"), F.col("text").alias(f"{end}_text")) for end in ("node", "centre")}
    both = pairs.repartition("node").join(ends["node"], F.col("node") == F.col("node_held")).join(ends["centre"], F.col("centre") == F.col("centre_held"))
    both = both.select("node", "centre", _aligned("node_text", "centre_text").alias("found")).select("node", "centre", "found.*")
    return gathered(both, 8 * F.size("differing") + ROW_BYTES)


def _linked(compared: DataFrame, least: float) -> DataFrame:
    return compared.where(F.col("similarity") >= least).select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b"))


def similar_texts(texts: DataFrame, members: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Links between different texts (``a``, ``b``) and the group of each linked ``node``.

    ``texts`` has ``id``, ``node`` and ``text``, ``members`` the ``sketch`` instead of the text.
    Rounds of comparisons across groups follow each other until one finds no further link.
    """
    nodes = members.where("sketch IS NOT NULL").groupBy("node").agg(F.max("id").alias("id"), F.any_value("sketch").alias("sketch"))
    nodes = gathered(nodes, SKETCH_BYTES)
    pairs = gathered(_promising(first_partners(nodes.select("node", "sketch")), nodes), ROW_BYTES)
    wanted = pairs.select(F.explode(F.array("node", "centre")).alias("wanted")).distinct()
    wanted = saved(wanted.join(nodes, F.col("wanted") == F.col("node")).select("wanted", F.col("id").alias("held_id")))
    # A short list goes to the texts, so that only the wanted ones are shuffled.
    wanted = bounded_broadcast(wanted, MOST_BROADCAST)
    one_row = (F.col("node") == F.col("wanted")) & F.col("id").eqNullSafe(F.col("held_id"))
    held = saved(texts.join(wanted, one_row).select("node", "text").dropDuplicates(["node"]))
    compared = _compared(pairs, held)
    links = _linked(compared, least)
    parts = components(links)
    shared = shared_differences(compared)
    while True:
        pairs, shared = next_partners(compared, shared, parts, least)
        found = _linked(_compared(pairs, held), least)
        if found.isEmpty():
            return links.distinct(), parts
        links = links.unionByName(found)
        parts = components(found.unionByName(parts.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """The group of near-duplicates of every row: ``id``, ``digest``, ``part``, ``group_id``, ``links``.

    Equal texts are in one group. Different texts are linked when their similarity is at
    least ``least``, and groups are chains of links. ``part`` tells groups apart even where
    different texts share an id. ``group_id`` is the largest id in the group, and ``links``
    counts the other texts that this one was found alike to. A null text counts as empty;
    texts without a word are alike only if equal. Repeated rows get a row each. Other
    columns are ignored, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = text_digest(F.col(text_col))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), digest.alias("node"), text.alias("text"))
    members = saved(texts.mapInArrow(_sketch_batches, "id long, node binary, sketch array<long>"))
    links, parts = similar_texts(texts, members, least)
    degrees = links.select(F.explode(F.array("a", "b")).alias("linked")).groupBy("linked").agg(F.count("*").alias("links"))
    parts = parts.join(degrees, F.col("node") == F.col("linked")).select(F.col("node").alias("linked"), "component", "links")
    grouped = members.join(parts, F.col("node") == F.col("linked"), "left")
    grouped = saved(grouped.select("id", "node", F.coalesce("component", "node").alias("part"), F.coalesce("links", F.lit(0)).alias("links")))
    largest = saved(grouped.groupBy(F.col("part").alias("group_part")).agg(F.max("id").alias("group_id")))
    grouped = grouped.join(largest, F.col("part") == F.col("group_part"))
    return grouped.select("id", F.col("node").alias("digest"), "part", "group_id", "links")


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, named by the document that stays."""
    groups = near_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "group_id", "links", F.col("id").eqNullSafe(F.col("group_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, all columns unchanged."""
    best = near_groups(docs, id_col, text_col).groupBy("part").agg(F.max(F.struct("id", "digest")).alias("best"))
    return rows_chosen(docs, best.select("best.*"), id_col, text_col)
