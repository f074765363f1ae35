"""Language identification with averaged subword embeddings.

A text's letters are cut into overlapping groups of three bytes, each hashed to an embedding.
Their mean goes through a linear softmax. Embeddings and weights are trained in numpy on a
bounded sample of labelled rows; every row is then scored in Arrow batches by Spark's tasks.
Labelled rows kept out of the training set the temperature of the probabilities and the
probability below which a text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.frames import read_table

GRAM = 3
BUCKETS, DIMENSIONS = 1 << 14, 16
EPOCHS, RATE = 8, 2.0
# Labelled rows the model is fitted on, over all languages; with many languages, so many of each.
SAMPLE_ROWS, LANGUAGE_ROWS = 4_000, 20
# One sampled row in so many sets temperature and threshold instead of the weights.
CALIBRATION_PART = 5
# Share of the right calibration rows that the threshold may reject, and its upper bound.
REJECTED_SHARE, MAX_THRESHOLD = 0.001, 0.4
UNKNOWN = "und"
_PIECE = 1 << 17

# Letters keep their byte (A to Z in lower case, all of a non-ASCII character); others are blank.
_LETTER = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint8)


def subwords(text: bytes, at: int) -> np.ndarray:
    """Buckets of the subwords that start in one piece of a lower-case text."""
    data = _LETTER[np.frombuffer(text, np.uint8)[at : at + _PIECE + GRAM - 1]]
    n = max(0, len(data) - GRAM + 1)
    code = np.zeros(n, np.uint32)
    for i in range(GRAM):
        code = (code << np.uint32(8)) | data[i : i + n]
    code = code[(data[:n] != 32) | (data[1 : n + 1] != 32)]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - 14)


def subword_counts(text: bytes) -> np.ndarray:
    padded = b" " + text + b" "
    return sum(np.bincount(subwords(padded, at), minlength=BUCKETS) for at in range(0, len(padded), _PIECE))


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # per bucket and language
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, text: bytes) -> np.ndarray:
        padded, total, n = b" " + text + b" ", np.zeros(len(self.languages)), 0
        for at in range(0, len(padded), _PIECE):
            found = subwords(padded, at)
            total += np.bincount(found, minlength=BUCKETS) @ self.scores if len(found) > BUCKETS else self.scores[found].sum(axis=0)
            n += len(found)
        return total / max(n, 1) + self.bias


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str], seed: int = 7) -> LanguageModel:
    """Fit by stochastic gradient descent, then calibrate.

    Each row has the buckets of a text's subwords and their shares.
    """
    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    weights, bias = rng.uniform(-1, 1, (DIMENSIONS, len(languages))) / DIMENSIONS, np.zeros(len(languages))
    order = rng.permutation(len(rows))
    held, fitted = order[: len(rows) // CALIBRATION_PART], order[len(rows) // CALIBRATION_PART :]
    steps = max(1, EPOCHS * len(fitted))
    for step in range(EPOCHS * len(fitted)):
        i = fitted[step % len(fitted)] if step % len(fitted) else (rng.shuffle(fitted), fitted[0])[1]
        buckets, shares = rows[i]
        mean = shares @ embeddings[buckets]
        error = softmax(mean @ weights + bias)
        error[labels[i]] -= 1
        rate = RATE * (1 - step / steps)
        back = weights @ error
        weights -= rate * np.outer(mean, error)
        bias -= 0.01 * rate * error
        embeddings[buckets] -= rate * shares[:, None] * back
    model = LanguageModel(languages, embeddings @ weights, bias)
    if len(held):
        logits = np.array([rows[i][1] @ model.scores[rows[i][0]] + bias for i in held])
        told = labels[held]

        def loss(t: float) -> float:
            return -np.log(softmax(logits / t)[np.arange(len(held)), told] + 1e-12).mean()

        model.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
        sure = softmax(logits / model.temperature)
        right = sure.max(axis=1)[sure.argmax(axis=1) == told]
        model.threshold = float(min(MAX_THRESHOLD, np.quantile(right, REJECTED_SHARE))) if len(right) else MAX_THRESHOLD
    return model


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """A model of ``labelled`` (``key``, ``text``, ``lang``), or None if no row has a label.

    Every label is learned. ``SAMPLE_ROWS`` rows, or ``LANGUAGE_ROWS`` a language if that is more,
    are expected to reach the driver at most, evenly over the languages, each as its subword counts. The sample depends on ``key`` alone, so a rerun is the same.
    """
    spark = labelled.sparkSession
    labelled = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not counts:
        return None
    each = max(SAMPLE_ROWS / len(counts), LANGUAGE_ROWS)
    rates = [(r["lang"], min(1.0, each / r["count"])) for r in counts]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "key"), 33) / float(1 << 31)
    rates_table = F.broadcast(spark.createDataFrame(rates, "lang string, rate double"))
    sample = labelled.join(rates_table, "lang").where(draw < F.col("rate")).select("key", "lang", F.lower("text").alias("text"))

    def count_subwords(batches):
        for batch in batches:
            counted = [subword_counts((t or "").encode()) for t in batch["text"].to_pylist()]
            found = [np.flatnonzero(c) for c in counted]
            shares = [(c[f] / max(c.sum(), 1)).astype(np.float32) for c, f in zip(counted, found)]
            packed = [[f.astype(np.uint16).tobytes() for f in found], [s.tobytes() for s in shares]]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["lang"], *map(pa.array, packed)], ["key", "lang", "buckets", "shares"])

    rows = sample.mapInArrow(count_subwords, "key long, lang string, buckets binary, shares binary").toPandas()
    rows = rows[rows["buckets"].map(len) > 0].sort_values(["key", "lang", "buckets"])
    languages = sorted(r[0] for r in rates)
    features = [(np.frombuffer(b, np.uint16), np.frombuffer(s, np.float32)) for b, s in zip(rows["buckets"], rows["shares"])]
    return train(features, pd.Index(languages).get_indexer(rows["lang"]), languages)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(text: Column, model: LanguageModel | None, spark: SparkSession) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``accepted`` for every whole text.

    A null text, or one without a letter, is ``und`` with score 0 and not accepted; so is
    every text if there is no model.
    """
    kind = "struct<lang:string,score:double,accepted:boolean>"
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted")).cast(kind)
    if model is None:
        return unknown
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(kind)
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        if not len(texts):
            return pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())]))
        sure = softmax(np.array([model.logits((t.as_py() or "").encode()) for t in texts]) / model.temperature)
        best = sure.max(axis=1)
        langs = pa.array([model.languages[i] for i in sure.argmax(axis=1)], pa.string())
        return pa.StructArray.from_arrays([langs, pa.array(best), pa.array(best >= model.threshold)], ["lang", "score", "accepted"])

    return F.when(has_letter(text), predict(F.lower(text))).otherwise(unknown)


def held_out(id_col: str) -> Column:
    """Rows never learned from: a fifth of all ids, and rows without one."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def identify_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> tuple[DataFrame, LanguageModel | None]:
    """``docs`` packed into ``row``, with ``id``, ``held_out`` and ``found`` (see ``identify``).

    The model learns from the text and non-null language of rows that aren't held out.
    """
    labelled = docs.where(~held_out(id_col)).select(
        F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    model = fit_languages(labelled)
    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), held_out(id_col).alias("held_out"), F.col(text_col).alias("text"))
    return packed.withColumn("found", identify(F.col("text"), model, docs.sparkSession)).drop("text"), model


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, its score, and whether the row was held out."""
    found, _ = identify_documents(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def drop_unidentified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without the rows whose language is rejected, all columns unchanged."""
    found, _ = identify_documents(docs, id_col, text_col, lang_col)
    return found.where("found.accepted").select("row.*")
