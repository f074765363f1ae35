"""Documents that contain a benchmark item, exactly or with edits.

Texts are compared as words without case and punctuation. An item counts as contained if a
stretch of the document turns into it with at most one edited word in five.

The search embeds pieces of every item and piece-sized windows of a document with the random walk
of Chakraborty, Goldenberg and Koucky: the walk copies the word it stands on and moves on or
stays, by a random bit that depends on the step and the word. Texts a few edits apart end up
mostly equal step by step, so sampled steps collide. This is repeated with fresh walks, and
an exact edit distance to the whole item decides. An item's pieces are of bounded length and
cover all of it, so however long it is, some piece has no more than its share of the edits. Windows are only opened where a document shares a few
consecutive words with some item, which no text within the permitted edits avoids.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.frames import read_table, saved
from roadlens.llm.words import mix, run_hashes, words_of

# Edited words an item may have, as a share of its own.
MAX_EDITED = 0.2
# Walks, and steps sampled from each. One window at the permitted edits collides in a walk
# with a chance of about 0.1, so 40 walks find 98 in 100; shifted windows add to that.
WALKS, SAMPLED = 40, 3
# A piece of an item has at most 2 ** PIECE_CLASS words.
PIECE_CLASS = 5
# Items searched for in one pass over the documents, and their bytes: what is broadcast.
BLOCK_ITEMS, BLOCK_BYTES = 20_000, 16 << 20
GROUP_BYTES = 1 << 20

FOUND = "array<struct<item:bigint,edits:int,first_word:int>>"
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain(text: str | None) -> bytes:
    """Lower-case text in which only letters and digits, and other non-ASCII signs, are left."""
    return (text or "").lower().encode().translate(_WORD_BYTES)


def edits_allowed(n_words: int) -> int:
    return int(MAX_EDITED * n_words)


def shared_run(n_words: int) -> int:
    """Consecutive words that survive somewhere under any permitted edits."""
    edits = edits_allowed(n_words)
    return -(-(n_words - edits) // (edits + 1))


def _size_class(n_words: int) -> int:
    return min(n_words.bit_length() - 1, PIECE_CLASS)


def piece_starts(n_words: int) -> np.ndarray:
    """First words of the equally long pieces that cover an item, the last one up to its end."""
    size = 1 << _size_class(n_words)
    return np.linspace(0, n_words - size, -(-n_words // size)).astype(np.int64)


def walk_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, classes: list[int]) -> dict[int, np.ndarray]:
    """Hashes of the sampled steps of every walk from each start: per size class, (walks, starts).

    A walk of class c takes ``2 ** (c + 1)`` steps, so it covers about as many words as a
    piece of that class has. Past the end of a text it copies blanks.
    """
    walks = np.arange(1, WALKS + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    steps = {c: 2 << c for c in classes}
    sampled = {c: np.sort(np.random.default_rng(c).integers(0, steps[c], (WALKS, SAMPLED)), axis=1) for c in classes}
    keys = {c: np.broadcast_to(mix(walks + np.uint64(c)), (WALKS, len(starts))).copy() for c in classes}
    at = np.broadcast_to(starts, (WALKS, len(starts))).copy()
    padded = np.append(words, np.uint64(0))
    for step in range(max(steps.values())):
        word = np.where(at < ends, padded[np.minimum(at, len(words))], np.uint64(0))
        for c in classes:
            times = (sampled[c] == step).sum(axis=1)
            for row in np.flatnonzero(times):
                keys[c][row] = mix(keys[c][row] * np.uint64(2 * int(times[row]) + 1) + word[row])
        at += (mix(word + walks * np.uint64(2 * step + 1)) >> np.uint64(63)).astype(np.int64)
    return keys


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The fewest word edits that turn a stretch of ``text`` into ``item``, and where it ends."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for n, word in enumerate(item, 1):
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (text != word))
        new[0] = n
        row = np.minimum.accumulate(new - places) + places
    return int(row.min()), int(row.argmin())


@dataclass
class Items:
    """Benchmark items ready to be searched for."""

    ids: list[int | None]
    words: list[np.ndarray]
    runs: dict[int, np.ndarray] = field(default_factory=dict)
    keys: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        runs, keys = {}, {}
        for i, words in enumerate(self.words):
            size, c = shared_run(len(words)), _size_class(len(words))
            runs.setdefault(size, []).append(run_hashes(words, size))
            pieces = piece_starts(len(words))
            found = walk_keys(words, pieces, np.full(len(pieces), len(words)), [c])[c]
            keys.setdefault(c, []).append((found.ravel(), np.full(found.size, i), np.tile(pieces, WALKS)))
        self.runs = {size: np.unique(np.concatenate(r)) for size, r in runs.items()}
        for c, found in keys.items():
            every, items, pieces = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(every)
            self.keys[c] = every[order], items[order], pieces[order]

    @classmethod
    def of(cls, rows: list[tuple[int | None, str]]) -> Items:
        split = [(i, words.hashes) for i, text in rows for words in words_of([plain(text)], 1 << 62)]
        split = [(i, words) for i, words in split if len(words)]
        return cls([i for i, _ in split], [w for _, w in split])

    def window_starts(self, words: np.ndarray, owner_start: np.ndarray) -> np.ndarray:
        """Words at which a window could begin that holds a run of words of some item."""
        longest, edge = min(max(map(len, self.words)), 2 << PIECE_CLASS), np.zeros(len(words) + 1, np.int64)
        for size, runs in self.runs.items():
            maybe = np.zeros(1 << 20, bool)
            maybe[runs & np.uint64((1 << 20) - 1)] = True
            found = run_hashes(words, size)
            at = np.flatnonzero(maybe[found & np.uint64((1 << 20) - 1)])
            at = at[np.isin(found[at], runs)]
            np.add.at(edge, np.maximum(at - longest - edits_allowed(longest), owner_start[at]), 1)
            np.add.at(edge, at + 1, -1)
        return np.flatnonzero(np.cumsum(edge)[:-1])

    def search(self, texts: list[str | None]) -> list[list[tuple[int | None, int, int]]]:
        """For every text, the items it contains, with their edits and first word.

        Where an item occurs several times, the place most walks point to is told.
        """
        found: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
        if not self.ids:
            return [[] for _ in texts]
        for group in words_of([plain(t) for t in texts], GROUP_BYTES):
            words, owner = group.hashes, group.owners()
            if not len(words):
                continue
            starts = self.window_starts(words, group.offsets[owner])
            for part in np.array_split(starts, len(starts) // 4096 + 1):
                ends = group.offsets[owner[part] + 1]
                pairs: Counter = Counter()
                for c, keys in (walk_keys(words, part, ends, list(self.keys)) if len(part) else {}).items():
                    known, items, pieces = self.keys[c]
                    low, high = np.searchsorted(known, keys, "left"), np.searchsorted(known, keys, "right")
                    for walk, n in zip(*np.nonzero(high > low)):
                        same = slice(low[walk, n], high[walk, n])
                        for item, piece in zip(items[same].tolist(), pieces[same].tolist()):
                            # Windows a few words apart are verified together.
                            slack = edits_allowed(len(self.words[item])) + 1
                            pairs[item, (int(part[n]) - piece) // slack * slack, int(owner[part[n]])] += 1
                for (item, start, text), _ in sorted(pairs.items(), key=lambda p: (-p[1], p[0])):
                    wanted, best = self.words[item], found[group.first + text]
                    if item in best:
                        continue
                    edits = edits_allowed(len(wanted))
                    # Edits before the piece that was met shift the item's beginning.
                    begin = max(start - 2 * edits, group.offsets[text])
                    region = words[begin : min(start + len(wanted) + 3 * edits + 1, group.offsets[text + 1])]
                    if np.isin(wanted, region).sum() < len(wanted) - edits:
                        continue
                    distance, end = edit_distance_within(wanted, region)
                    if distance <= edits:
                        best[item] = distance, max(0, int(begin + end - len(wanted) - group.offsets[text]))
        return [[(self.ids[i], *at) for i, at in sorted(f.items())] for f in found]


def contained_items(text: Column, benchmark: DataFrame, item_col: str = "item_id", item_text_col: str = "text") -> Column:
    """The benchmark items a text contains: an array of item, edits and first word.

    Null texts contain nothing, and items without a word are nowhere contained. An item
    without an id is searched for too, and told as null. Items are
    searched for in blocks of bounded size, each broadcast for one part of the result.
    """
    spark = benchmark.sparkSession
    items = saved(benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where("text IS NOT NULL").distinct())
    size = items.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    n_blocks = max(size["n"] // BLOCK_ITEMS, (size["bytes"] or 0) // BLOCK_BYTES) + 1
    parts = []
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block).orderBy("id", "text").collect()
        shared = spark.sparkContext.broadcast(Items.of([tuple(r) for r in rows]))

        def search(texts: pa.Array, shared=shared) -> pa.Array:
            found = [[dict(zip(("item", "edits", "first_word"), x)) for x in f] for f in shared.value.search(texts.to_pylist())]
            kind = pa.struct([("item", pa.int64()), ("edits", pa.int32()), ("first_word", pa.int32())])
            return pa.array(found, pa.list_(kind))

        parts.append(F.arrow_udf(lambda texts, search=search: search(texts), FOUND)(text))
    return reduce(lambda a, b: F.concat(a, b), parts)


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with its edits and where it begins."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", contained_items(F.col("text"), read_table(spark, tables_dir, "benchmark")).alias("found"))
    found = found.select("doc_id", F.inline("found"))
    return found.withColumnRenamed("item", "item_id")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that contain a benchmark item, all columns unchanged."""
    packed = docs.select(F.struct("*").alias("row"), contained_items(F.col(text_col), benchmark).alias("found"))
    return packed.where(F.size("found") == 0).select("row.*")
