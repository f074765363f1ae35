"""Spelling variants: words one edit apart, and the form that most texts use.

Composing an acceptor of the vocabulary with a one-edit transducer and the acceptor again
accepts exactly the pairs of words that differ by one inserted, deleted or replaced letter.
No machine of the whole vocabulary is ever built. The composition is cut by where the edit
lies: words that agree before and after a stretch of letters share an initial state, and
only what they have in between becomes a small minimal acceptor, in one task. Initial
states with too many words are cut again into halves of their stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.frames import read_table, saved

RUN = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS, MIN_COUNT = 6, 5
# A form must be this many times as frequent as the word that it stands for.
FORM_RATIO = 5
# One run in SLIP_RATE of a document has a letter taken out, see ``with_slips``.
SLIP_RATE = 199
# Letters of all words that may be in one machine.
MACHINE_LETTERS = 200_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# An initial state: words of ``size`` letters, and of one more, that agree before position
# ``low`` and in the letters that follow position ``high`` of the shorter ones.
STATE = ["size", "low", "high", "before", "after"]
NEAR_SCHEMA = "word string, n_near long, form string, form_n long"


def with_slips(run: Column, doc_id: Column) -> Column:
    """``run`` without one letter if the hash of document and run is a multiple of ``SLIP_RATE``.

    This plants typing slips at known places. A null id counts as an empty one.
    """
    slip = F.crc32(F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("")), run).cast("binary"))
    at = (slip % F.length(run)).cast("int")
    shorter = F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))
    return F.when(slip % SLIP_RATE == 0, shorter).otherwise(run)


def vocabulary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every word of at least ``MIN_LETTERS`` letters that occurs ``MIN_COUNT`` times: ``word``, ``n``.

    Only A to Z are lower-cased. A null text has no words.
    """
    runs = docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(F.col(text_col), F.lit(RUN), F.lit(0))).alias("run"))
    lowered = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", CAPITALS, CAPITALS.lower())).otherwise(F.col("run"))
    runs = runs.where(F.length("run") >= MIN_LETTERS).select("id", lowered.alias("run"))
    words = runs.select(with_slips(F.col("run"), F.col("id")).alias("word")).where(F.length("word") >= MIN_LETTERS)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)


def _halved(members: DataFrame) -> DataFrame:
    """``members`` in both halves of their stretch, with what they have before and after each."""
    middle = F.ceil((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
    parts = members.select("word", "n", "size", F.explode(halves).alias("half")).select("word", "n", "size", "half.*")
    after = F.greatest(F.col("size") - F.col("high"), F.lit(0))
    return parts.withColumns({
        "before": F.substring("word", F.lit(1), F.col("low")),
        "after": F.substring("word", F.length("word") - after + 1, after),
    })


def initial_states(words: DataFrame, letters: int = MACHINE_LETTERS) -> DataFrame:
    """All ``words`` (``word``, ``n``) under every initial state they belong to.

    Each pair of near words meets in exactly one state whose stretch holds its first
    difference. A stretch of one letter bounds the number of words by the alphabet.
    """
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    members = words.select("word", "n", sizes).withColumns({"low": F.lit(0), "high": F.col("size") + 1})
    parts, ready = _halved(members), []
    while True:
        counts = parts.groupBy(*STATE).agg(F.count("*").alias("n_words"))
        large = saved(counts.where((F.col("n_words") * (F.col("high") - F.col("low")) > letters) & (F.col("high") - F.col("low") > 1)))
        if large.isEmpty():
            break
        ready.append(parts.join(large, STATE, "left_anti").select(*parts.columns))
        parts = saved(_halved(parts.join(large, STATE, "left_semi")))
    for part in ready:
        parts = parts.unionByName(part)
    return parts


def minimal_acceptor(words: list[str], states: dict) -> dict:
    """Start state of the smallest acceptor of sorted, distinct, equally long ``words``.

    A state maps letters to states, and the one without letters accepts. ``states`` has
    all states by what they lead to, so machines built with the same one share theirs.
    """
    path: list[dict] = [{}]
    last = ""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            state = path.pop()
            key = tuple((letter, id(after)) for letter, after in state.items())
            path[-1][last[len(path) - 1]] = states.setdefault(key, state)

    for word in words:
        same = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), 0)
        close(same)
        path.extend({} for _ in word[same:])
        last = word
    close(0)
    return path[0]


def _common(one: dict, two: dict) -> Iterator[str]:
    """What both states accept; all of it is equally long."""
    open_states = [("", one, two)]
    while open_states:
        read, one, two = open_states.pop()
        if not one:
            yield read
        for letter in one.keys() & two.keys():
            open_states.append((read + letter, one[letter], two[letter]))


def accepted_pairs(short: dict, long: dict | None, stretch: int) -> Iterator[tuple[str, str]]:
    """Pairs that the composed machine accepts with an edit in the first ``stretch`` letters.

    One word of a pair is from ``short``, the other from ``short`` too if a letter is
    replaced, or from ``long`` if one is inserted. The edit is made where the words first
    differ, so each pair has one path through the machine.
    """
    open_states = [("", short, long)]
    while open_states:
        read, one, two = open_states.pop()
        for (a, after_a), (b, after_b) in combinations(one.items(), 2):
            for rest in _common(after_a, after_b):
                yield read + a + rest, read + b + rest
        for letter, after in (two or {}).items():
            for rest in _common(one, after):
                if not rest.startswith(letter):
                    yield read + rest, read + letter + rest
        if len(read) + 1 < stretch:
            open_states.extend((read + letter, after, (two or {}).get(letter)) for letter, after in one.items())


def _near_words(members: list[tuple]) -> Iterator[tuple[str, int, str, int]]:
    """For the words of one initial state: how many near ones it has, and the most frequent."""
    size, low, high = members[0][:3]
    after = max(size - high, 0)
    between = {word[low : len(word) - after]: (word, n) for *_, word, n in members}
    length = size - after - low
    short = sorted(part for part in between if len(part) == length)
    if not short or len(between) < 2:
        return
    states: dict = {}
    long = sorted(part for part in between if len(part) > length)
    machine = minimal_acceptor(short, states)
    near: dict[str, list] = {}
    for pair in accepted_pairs(machine, minimal_acceptor(long, states) if long else None, high - low):
        (one, one_n), (two, two_n) = between[pair[0]], between[pair[1]]
        for word, other in ((one, (-two_n, two)), (two, (-one_n, one))):
            seen = near.setdefault(word, [0, other])
            seen[0] += 1
            seen[1] = min(seen[1], other)
    for word, (count, (less_n, form)) in near.items():
        yield word, count, form, -less_n


def _near_batches(batches):
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found = []
    for _, members in groupby(rows, itemgetter(0, 1, 2, 3, 4)):
        found.extend(_near_words([(size, low, high, word, n) for size, low, high, _, _, word, n in members]))
        if len(found) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["word", "n_near", "form", "form_n"])
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame, letters: int = MACHINE_LETTERS) -> DataFrame:
    """``words`` with ``n_near``, and the most frequent near word: ``form`` and ``form_n``."""
    parts = initial_states(words, letters).select(*STATE, "word", "n")
    found = parts.repartition(*STATE).sortWithinPartitions(*STATE).mapInArrow(_near_batches, NEAR_SCHEMA)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    found = found.groupBy(F.col("word").alias("found")).agg(F.sum("n_near").alias("n_near"), best)
    joined = words.join(found, F.col("word") == F.col("found"), "left")
    return joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """The last form reached from every ``word`` with a ``form``: ``word``, ``root``.

    Each pass doubles the number of steps. Forms grow in frequency, so they never circle.
    """
    reached = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("at"), F.col("root").alias("onward"))
        moved = saved(reached.join(onward, F.col("root") == F.col("at"), "left").select("word", "root", "onward"))
        if moved.where("onward IS NOT NULL").isEmpty():
            return reached
        reached = moved.select("word", F.coalesce("onward", "root").alias("root"))


def spelling_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", letters: int = MACHINE_LETTERS) -> DataFrame:
    """Every frequent word of ``docs`` with its usual form: ``word``, ``form``, ``root``, ``n``,
    ``n_near``, ``form_n``.

    The form is the most frequent word one edit away (of equals, the first in code-point
    order) if it is at least ``FORM_RATIO`` times as frequent, else null. ``root`` is where
    following the forms ends, the word itself if it has none. Repeated rows count each time,
    words of any length take part, other columns are ignored, and an empty table gives no rows.
    """
    words = saved(vocabulary(docs, id_col, text_col))
    near = near_words(words, letters)
    usual = F.col("form_n") >= FORM_RATIO * F.col("n")
    near = saved(near.withColumns({"form": F.when(usual, F.col("form")), "form_n": F.when(usual, F.col("form_n"))}))
    last = roots(near.where("form IS NOT NULL")).select(F.col("word").alias("from"), "root")
    joined = near.join(last, F.col("word") == F.col("from"), "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual form of every frequent word of ``documents``."""
    return spelling_variants(read_table(spark, tables_dir, "documents"))
