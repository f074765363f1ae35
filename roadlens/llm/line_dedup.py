"""Removal of lines that many documents repeat.

Hashes of long lines are kept in sorted runs: tables of (line hash, documents, last
document). Every new batch of documents adds its own small run on level 0. When a level
has ``FANOUT`` runs they are merged into one run of the next level, so a corpus that grows
batch by batch rewrites each hash only once per level. Dropping lines is an anti-join of a
batch's lines with the merged runs. Everything runs as Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.frames import read_table, saved
from roadlens.session import job_folder

MIN_CHARS = 40
MIN_DOCS = 5
FANOUT = 4
BATCHES = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASH = ["hash_a", "hash_b"]


def stripped(line: Column) -> Column:
    """The line without ASCII white space at both ends."""
    return F.btrim(line, F.lit(" \t\n\v\f\r"))


def long_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per long line: ``id``, ``text_hash``, ``position`` and a 128-bit line hash.

    Lines are compared without white space at their ends and without regard to the case of
    A to Z. ``id`` and ``text_hash`` together tell rows apart that share an id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("position", "line")
    )
    lines = lines.where(F.char_length("line") >= min_chars).withColumn("line", stripped(F.col("line")))
    lines = lines.where(F.char_length("line") >= min_chars).withColumn("line", F.translate("line", _UPPER, _LOWER))
    return lines.select("id", "text_hash", "position", F.xxhash64("line").alias("hash_a"), F.xxhash64(F.lit(1), "line").alias("hash_b"))


@dataclass
class LineRuns:
    """Sorted runs of line hashes below one shared folder; ``levels[i]`` lists paths of level i."""

    folder: str
    levels: list[list[str]] = field(default_factory=list)
    written: int = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}/run-{self.written}"
        run.repartitionByRange(*_HASH).sortWithinPartitions(*_HASH).write.parquet(path)
        self.written += 1
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        runs = reduce(DataFrame.unionByName, [spark.read.parquet(p) for p in paths])
        return runs.groupBy(*_HASH).agg(F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id"))

    def add(self, lines: DataFrame) -> None:
        """Add the run of a batch, whose documents no earlier batch had, and merge full levels."""
        run = lines.groupBy(*_HASH).agg(F.count_distinct(F.coalesce("id", F.lit(-(2**63)))).alias("n_docs"), F.max("id").alias("last_id"))
        self._write(run, 0)
        level = 0
        while len(self.levels[level]) >= FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(lines.sparkSession, full), level + 1)
            level += 1

    def read(self, spark: SparkSession) -> DataFrame:
        """Documents and last document of every line hash, over all runs."""
        return self._merged(spark, [p for level in self.levels for p in level])


def unrepeated(lines: DataFrame, runs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """The ``lines`` that stay: those in few documents, or in the last document holding them."""
    repeated = saved(runs.where(F.col("n_docs") >= min_docs)).withColumnsRenamed({c: f"run_{c}" for c in _HASH})
    same = (F.col("hash_a") == F.col("run_hash_a")) & (F.col("hash_b") == F.col("run_hash_b"))
    earlier = ~F.col("id").eqNullSafe(F.col("last_id"))
    return lines.join(repeated.hint("merge"), same & earlier, "left_anti")


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = BATCHES,
) -> DataFrame:
    """Per row of ``docs``: ``id``, ``n_lines``, ``n_dropped`` and the text that is left.

    A line of at least ``min_chars`` characters found in at least ``min_docs`` documents
    stays only in the document with the largest id, every time it occurs there. A null or
    empty text is one empty line. Rows with the same id count as one document; a row
    without an id counts as the smallest. Other columns are ignored.
    """
    spark = docs.sparkSession
    lines = saved(long_lines(docs, id_col, text_col, min_chars))
    runs = LineRuns(job_folder(spark, "line-runs"))
    for batch in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == batch))
    kept = unrepeated(lines, runs.read(spark), min_docs)
    kept = kept.groupBy(F.col("id").alias("kept_id"), F.col("text_hash").alias("kept_hash")).agg(F.collect_set("position").alias("kept"))

    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    joined = texts.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")), "left")
    parts = joined.select("id", "text", F.split("text", "\n").alias("lines"), F.coalesce("kept", F.array().cast("array<int>")).alias("kept"))
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    is_long = lambda i: F.char_length(stripped(F.get("lines", i))) >= min_chars
    parts = parts.withColumn("dropped", F.array_except(F.filter(every, is_long), "kept"))
    left = F.array_join(F.transform(F.array_except(every, F.col("dropped")), lambda i: F.get("lines", i)), "\n")
    return parts.select(
        "id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.when(F.size("dropped") == 0, F.col("text")).otherwise(left).alias("text"),
    )


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's line counts and a digest of its text without widely repeated lines."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


# The same result in DuckDB's SQL.
REPEATED_LINES_SQL = r"""
WITH docs AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
rows AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS pos, row_number() OVER () AS n FROM docs),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM rows),
often AS (
  SELECT key, max(doc_id) AS last_id FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
marked AS (SELECT k.*, o.key IS NOT NULL AND k.doc_id <> o.last_id AS dropped FROM keyed k LEFT JOIN often o USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
  sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
