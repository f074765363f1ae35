"""Exact deduplication against an index of all texts seen before.

The index is a table of blocks. A block holds a share of the distinct text digests behind
a minimal perfect hash: a few bits per digest give each one its own slot, without gaps, and
the slot stores the whole digest, the id of the document that stays and the number of
copies. A looked-up text is a repeat only if the slot's digest equals its own byte for byte.

Texts that no earlier index holds are grouped among themselves. Their groups become the
next index generation, in which every new document then finds the one that stays.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.frames import read_table, rows_chosen, saved, text_digest

# Digests per index block: about 1 MB, the unit one task builds or searches at a time.
KEYS_PER_BLOCK = 20_000
# A block with more than its HOT_SHARE-th part of all look-ups is searched by several tasks.
# That bounds both the rows of one task and the list of such blocks, which is broadcast.
HOT_SHARE = 100_000
SLOT_BITS = 2

BLOCK_SCHEMA = "block long, level_sizes binary, bits binary, digests binary, ids binary, copies binary"
FOUND_SCHEMA = "id long, digest binary, n_rows long, keep_id long, group_size long"


def _digest_words(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = digests.view("<u8").reshape(-1, 4)
    return words[:, 0], words[:, 1]


def _stack(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, 32)


def _level_position(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    return ((a + b * np.uint64(2 * level + 1)) % np.uint64(size)).astype(np.int64)


def build_perfect_hash(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Level sizes, bits of all levels and the slot of each distinct digest.

    On each level the digests that are alone at their position set its bit and are done;
    the others go on to the next level. A digest's slot is the number of set bits before
    its own, so slots run from 0 without gaps.
    """
    a, b = _digest_words(digests)
    left, sizes, levels, place = np.arange(len(a)), [], [], np.zeros(len(a), np.int64)
    while len(left):
        size = SLOT_BITS * len(left) + 1
        at = _level_position(a[left], b[left], len(sizes), size)
        alone = np.bincount(at, minlength=size)[at] == 1
        bits = np.zeros(size, bool)
        bits[at[alone]] = True
        place[left[alone]] = at[alone] + sum(sizes)
        sizes.append(size)
        levels.append(bits)
        left = left[~alone]
    bits = np.concatenate(levels) if levels else np.zeros(0, bool)
    return np.array(sizes, np.int64), bits, (np.cumsum(bits) - 1)[place] if len(place) else place


def find_slots(digests: np.ndarray, sizes: np.ndarray, bits: np.ndarray, stored: np.ndarray) -> np.ndarray:
    """The slot of each digest, or -1 where the index doesn't hold it."""
    a, b = _digest_words(digests)
    rank, slots, left, start = np.cumsum(bits) - 1, np.full(len(a), -1), np.arange(len(a)), 0
    for level, size in enumerate(sizes.tolist()):
        at = _level_position(a[left], b[left], level, size) + start
        hit = bits[at]
        slots[left[hit]] = rank[at[hit]]
        left, start = left[~hit], start + size
    held = slots >= 0
    held[held] = (stored[slots[held]] == digests[held]).all(axis=1)
    return np.where(held, slots, -1)


def _build_block(key: tuple, groups: pd.DataFrame) -> pd.DataFrame:
    digests = _stack(groups["digest"])
    sizes, bits, slots = build_perfect_hash(digests)
    order = np.argsort(slots)
    packed = [sizes, np.packbits(bits), digests[order]]
    packed += [groups[c].to_numpy(np.int64)[order] for c in ("keep_id", "group_size")]
    return pd.DataFrame([[key[0], *(x.tobytes() for x in packed)]], columns=["block", "level_sizes", "bits", "digests", "ids", "copies"])


def _search_block(rows: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
    keep, size = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    if len(rows) and len(blocks):
        digests = _stack(rows["digest"])
        for block in blocks.itertuples():
            sizes = np.frombuffer(block.level_sizes, np.int64)
            bits = np.unpackbits(np.frombuffer(block.bits, np.uint8), count=int(sizes.sum())).astype(bool)
            slots = find_slots(digests, sizes, bits, np.frombuffer(block.digests, np.uint8).reshape(-1, 32))
            hit = slots >= 0
            keep[hit] = np.frombuffer(block.ids, np.int64)[slots[hit]]
            size[hit] = np.frombuffer(block.copies, np.int64)[slots[hit]]
    found = rows[["id", "digest", "n_rows"]].assign(keep_id=keep, group_size=size)
    return found.astype({"keep_id": "Int64"}).assign(keep_id=lambda x: x["keep_id"].where(size > 0))


def _block_of(digest: str, n_blocks: int):
    return F.pmod(F.xxhash64(digest), F.lit(n_blocks))


def build_index(groups: DataFrame, n_blocks: int) -> DataFrame:
    """Index blocks of distinct digests (``digest``, ``keep_id``, ``group_size``)."""
    return groups.withColumn("block", _block_of("digest", n_blocks)).groupBy("block").applyInPandas(_build_block, BLOCK_SCHEMA)


def look_up(texts: DataFrame, index: DataFrame, n_blocks: int) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` to ``texts`` (``id``, ``digest``, ``n_rows``).

    Both are empty (null and 0) where the index doesn't hold the digest. The blocks that
    widely copied texts fall into are searched by several tasks, each with its own copy of
    the block; at most ``HOT_SHARE`` blocks can be that busy, so their list is broadcast.
    """
    placed = texts.withColumn("block", _block_of("digest", n_blocks))
    busy = placed.groupBy("block").agg(F.count("*").alias("n"))
    total = texts.count()
    least = max(total / HOT_SHARE, 2.0 * KEYS_PER_BLOCK)
    shares = busy.where(F.col("n") > least).select("block", F.ceil(F.col("n") / KEYS_PER_BLOCK).alias("shares"))
    shares = F.broadcast(saved(shares))
    spread = placed.join(shares, "block", "left").withColumn("share", F.pmod(F.xxhash64("id"), F.coalesce("shares", F.lit(1))))
    copies = index.join(shares, "block", "left").withColumn("share", F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1)))
    left, right = (x.drop("shares").groupBy("block", "share") for x in (spread, copies))
    return left.cogroup(right).applyInPandas(lambda rows, blocks: _search_block(rows, blocks), FOUND_SCHEMA)


def deduplicate(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", history: Sequence[tuple[DataFrame, int]] = ()
) -> tuple[DataFrame, list[tuple[DataFrame, int]]]:
    """Find the document that stays for every text, and the index of all texts so far.

    ``history`` is what an earlier call returned: its documents stay, and new copies of
    them are repeats. Of equal new texts the row with the largest id stays. The new index is
    the old one with one more generation, which holds the new texts.

    The first result has one row per distinct pair of id and text: ``id``, ``digest``,
    ``n_rows`` (how often the pair occurs), ``keep_id`` and ``group_size`` (rows with this
    text; for a text of ``history``, as counted there). Null texts count as empty, and
    empty texts equal each other. A row without an id never stays unless all copies lack
    one; then ``keep_id`` is null. Other columns are ignored. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_digest(F.col(text_col)).alias("digest"))
    texts = saved(texts.groupBy("id", "digest").agg(F.count("*").alias("n_rows")))
    known = []
    for generation in history:
        found = saved(look_up(texts, *generation))
        known.append(found.where("group_size > 0").withColumn("keep_id", F.nullif("keep_id", F.lit(NO_ID))))
        texts = found.where("group_size = 0").select("id", "digest", "n_rows")
    groups = saved(texts.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("n_rows").alias("group_size")))
    n_blocks = groups.count() // KEYS_PER_BLOCK + 1
    index = saved(build_index(groups.withColumn("keep_id", F.coalesce("keep_id", F.lit(NO_ID))), n_blocks))
    found = look_up(texts, index, n_blocks).withColumn("keep_id", F.nullif("keep_id", F.lit(NO_ID)))
    return reduce(DataFrame.unionByName, known, found), [*history, (index, n_blocks)]


# Stands in the index for a group whose documents all lack an id.
NO_ID = -(2**63)


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest id.

    A row that occurs several times with the same id and text is kept once.
    """
    found, _ = deduplicate(read_table(spark, tables_dir, "documents"))
    rows = found.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("n_rows"))))
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
    return rows.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for every text, all columns unchanged."""
    found, _ = deduplicate(docs, id_col, text_col)
    return rows_chosen(docs, found.where(F.col("id").eqNullSafe(F.col("keep_id"))), id_col, text_col)
