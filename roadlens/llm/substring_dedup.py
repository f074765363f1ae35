"""Removal of passages that an earlier document already has.

Every run of 13 words is a window. Neighbouring windows that share their minimiser, the
two-word group with the smallest hash in the window, travel together as one packed string
to the minimiser's bucket, instead of 13 words for each. Equal windows have equal minimisers,
so each bucket can sort its windows and find the first document of every one by itself.

Windows are combined before they travel: a group of documents settles repeats among its own.
Two-word groups that are very frequent are minimisers only where a window has no other, so
what surrounds a widespread passage is spread over many buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roadlens.llm.frames import read_table, saved
from roadlens.llm.words import mix, run_hashes, split_words, words_of

WINDOW = 13
MINIMISER = 2
# Text handled at a time before the shuffle, and text behind one bucket of windows.
GROUP_BYTES, BUCKET_BYTES = 1 << 22, 3 << 20
# Rows sampled for frequent word groups; they shape the buckets, not the result.
SAMPLE_ROWS, FREQUENT_SHARE = 2_000, 0.0005
_OTHER = np.uint64(0xA0761D6478BD642F)

RANGES = "id long, text_hash int, first int, last int"
PACKED = "bucket long, ids binary, text_hashes binary, places binary, counts binary, text binary"


@dataclass
class Pieces:
    """Runs of words: whose they are, at which word of the text they begin, and how long they are."""

    ids: np.ndarray
    text_hashes: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    def packed(self) -> list[bytes]:
        return [_squeezed(x.astype(kind).tobytes()) for x, kind in zip(vars(self).values(), _KINDS)]


_KINDS = (np.int64, np.int32, np.int32, np.int32)


def _squeezed(data: bytes) -> bytes:
    codec = pa.Codec("zstd", compression_level=5)
    return len(data).to_bytes(8, "little") + codec.compress(data, asbytes=True)


def _expanded(data: bytes) -> bytes:
    return pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def _unpack(packed: list[bytes]) -> Pieces:
    return Pieces(*(np.frombuffer(_expanded(x), kind) for x, kind in zip(packed, _KINDS)))


def repeated_windows(words: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, Pieces]:
    """Windows of ``pieces``, which of them a smaller id has too, and these as word ranges.

    ``words`` has the word hashes of all pieces in order. Windows are given by the place of
    their first word there, and compared by 128 bits. ``counts`` of the ranges are words.
    """
    owner = np.repeat(np.arange(len(pieces.counts)), pieces.counts)
    windows = np.flatnonzero(owner[: len(owner) - WINDOW + 1] == owner[WINDOW - 1 :]) if len(owner) >= WINDOW else np.zeros(0, np.int64)
    late = np.zeros(len(windows), bool)
    if len(windows):
        one, two = run_hashes(words, WINDOW)[windows], run_hashes(mix(words ^ _OTHER), WINDOW)[windows]
        order = np.argsort(one)
        one, two, ids = one[order], two[order], pieces.ids[owner[windows[order]]]
        new = np.flatnonzero(np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])]))
        late[order] = ids > np.repeat(np.minimum.reduceat(ids, new), np.diff(np.append(new, len(ids))))
    # Windows that begin at neighbouring words belong to one piece, else they would span two.
    at = windows[late]
    begins = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1])) if len(at) else at
    lengths = np.diff(np.append(begins, len(at))) + WINDOW - 1
    first, own = at[begins], owner[at[begins]]
    offsets = np.cumsum(pieces.counts) - pieces.counts
    ranges = Pieces(pieces.ids[own], pieces.text_hashes[own], pieces.places[own] + first - offsets[own], lengths)
    return windows, late, ranges


def minimisers(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """For every window, the smallest hash of its word groups, frequent groups last."""
    groups = run_hashes(words, MINIMISER)
    maybe = np.zeros(1 << 16, bool)
    maybe[frequent & np.uint64(0xFFFF)] = True
    hit = np.flatnonzero(maybe[groups & np.uint64(0xFFFF)])
    hit = hit[np.isin(groups[hit], frequent)]
    rank = groups >> np.uint64(1)
    rank[hit] |= np.uint64(1 << 63)
    width = 1
    while 2 * width <= WINDOW - MINIMISER + 1:
        rank = np.minimum(rank[:-width], rank[width:])
        width *= 2
    rest = WINDOW - MINIMISER + 1 - width
    return np.minimum(rank[: len(rank) - rest], rank[rest:])


def _pack_batches(frequent: np.ndarray, n_buckets: int):
    def pack(batches):
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            ids, text_hashes = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "text_hash"))
            for words in words_of(texts, GROUP_BYTES):
                n = np.diff(words.offsets)
                docs = slice(words.first, words.first + len(n))
                pieces = Pieces(ids[docs], text_hashes[docs], np.zeros(len(n), np.int64), n)
                windows, late, ranges = repeated_windows(words.hashes, pieces)
                rows = [[int(words.hashes[0] % np.uint64(n_buckets)), *ranges.packed(), None]] if len(ranges.ids) else []
                windows = windows[~late]
                if len(windows):
                    least = minimisers(words.hashes, frequent)[windows]
                    begins = np.flatnonzero(np.concatenate([[True], (np.diff(windows) != 1) | (least[1:] != least[:-1])]))
                    first = windows[begins]
                    last = windows[np.append(begins[1:], len(windows)) - 1] + WINDOW - 1
                    bucket = mix(least[begins]) % np.uint64(n_buckets)
                    order = np.argsort(bucket, kind="stable")
                    bucket, first, last = bucket[order], first[order], last[order]
                    own = np.searchsorted(words.offsets, first, side="right") - 1
                    travelling = Pieces(pieces.ids[own], pieces.text_hashes[own], first - words.offsets[own], last - first + 1)
                    strings = [words.text[s:e] for s, e in zip(words.starts[first].tolist(), words.ends[last].tolist())]
                    cuts = [*np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])).tolist(), len(bucket)]
                    for a, b in zip(cuts, cuts[1:]):
                        part = Pieces(*(x[a:b] for x in vars(travelling).values()))
                        text = b"\n".join(strings[a:b])
                        rows.append([int(bucket[a]), *part.packed(), _squeezed(text)])
                if rows:
                    names = ["bucket", "ids", "text_hashes", "places", "counts", "text"]
                    kinds = [pa.int64(), *[pa.binary()] * 5]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return pack


def _search_bucket(table: pa.Table) -> pa.Table:
    settled, pieces, words = [], [], []
    for row in table.to_pylist():
        part = _unpack([row[c] for c in ("ids", "text_hashes", "places", "counts")])
        if row["text"] is None:
            settled.append(part)
        else:
            words.append(split_words(_expanded(row["text"]))[2])
            pieces.append(part)
    if pieces:
        every = Pieces(*(np.concatenate(c) for c in zip(*(vars(p).values() for p in pieces))))
        settled.append(repeated_windows(np.concatenate(words), every)[2])
    ids, text_hashes, first, counts = (np.concatenate(c) for c in zip(*(vars(p).values() for p in settled)))
    columns = [ids, text_hashes, first.astype(np.int32), (first + counts).astype(np.int32)]
    return pa.table(columns, names=["id", "text_hash", "first", "last"])


def _frequent_groups(texts: DataFrame, n_rows: int) -> np.ndarray:
    """Hashes of the word groups that make up a notable share of a sample; few by definition."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "id", "text_hash"), 33) / float(1 << 31)

    def count(batches):
        for batch in batches:
            for words in words_of(batch["text"].cast(pa.binary()).to_pylist()):
                groups, n = np.unique(run_hashes(words.hashes, MINIMISER), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(groups.astype(np.int64)), pa.array(n)], ["key", "n"])

    counts = texts.where(draw < SAMPLE_ROWS / max(n_rows, 1)).mapInArrow(count, "key long, n long")
    counts = saved(counts.groupBy("key").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") > max(10.0, FREQUENT_SHARE * total)).select("key").toPandas()
    return frequent["key"].to_numpy(np.int64).astype(np.uint64)


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word ranges of each text that a document with a smaller id has too.

    ``id``, ``text_hash`` and the words from ``first`` up to ``last``, counted from 0; ranges
    may overlap. Rows without an id count as the smallest.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"), F.hash(text).alias("text_hash"), text.alias("text"))
    size = texts.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    n_buckets = (size["bytes"] or 0) // BUCKET_BYTES + 1
    packed = texts.mapInArrow(_pack_batches(_frequent_groups(texts, size["n"]), n_buckets), PACKED)
    return packed.groupBy("bucket").applyInArrow(lambda table: _search_bucket(table), RANGES)


_KEPT = StructType([StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])


@F.arrow_udf(_KEPT)
def _without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    kept = []
    for text, cuts in zip(texts.to_pylist(), ranges.to_pylist()):
        words = text.encode().split()
        n = len(words)
        if cuts:
            edge = np.zeros(n + 1, np.int64)
            np.add.at(edge, [c["first"] for c in cuts], 1)
            np.add.at(edge, [c["last"] for c in cuts], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:n] == 0).tolist()]
        kept.append((b" ".join(words).decode(), n, n - len(words)))
    columns = zip(*kept) if kept else ([], [], [])
    kinds = (pa.string(), pa.int64(), pa.int64())
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id``, the ``text`` that is left, ``n_words`` and ``n_removed``.

    A word goes if any window over it also occurs in a document with a smaller id, judged on
    the whole input. What is left is joined by single spaces. Repeats inside a document, or
    between rows with the same id, stay. A null text counts as empty; texts of fewer than 13
    words stay whole. Other columns are ignored.
    """
    cuts = repeated_ranges(docs, id_col, text_col)
    cuts = cuts.groupBy(F.col("id").alias("cut_id"), F.col("text_hash").alias("cut_hash")).agg(F.collect_list(F.struct("first", "last")).alias("cuts"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.hash(text).alias("text_hash"))
    joined = texts.join(cuts, (F.col("id") == F.col("cut_id")) & (F.col("text_hash") == F.col("cut_hash")), "left")
    return joined.select("id", _without("text", "cuts").alias("kept")).select("id", "kept.*")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word counts and a digest of its text without passages seen before."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
