"""Spelling variants against a brute-force comparison of all words."""

import random
import re
import zlib
from collections import Counter
from itertools import combinations

from roadlens.llm.spelling import accepted_pairs, minimal_acceptor, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def brute_force(docs: list[tuple]) -> set[tuple]:
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}
    out = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), words[form[w]] if w in form else None))
    return out


def misspelt_docs(seed: int) -> list[tuple]:
    """Made-up texts over few letters, so that many words are near each other."""
    rng = random.Random(seed)
    stems = ["".join(rng.choice("abÉé") for _ in range(rng.randint(6, 9))) for _ in range(60)]
    weights = [3 ** rng.randint(0, 5) for _ in stems]
    docs = [(i, " ".join(rng.choices(stems, weights, k=60)) + rng.choice([".", " 12 ", "\n"])) for i in range(150)]
    docs.append((400, " ".join(["centre"] * 300 + ["center"] * 40 + ["centex"] * 6 + ["Centr"] * 9 + ["xentex"] * 7)))
    docs.append((401, " ".join(["colours"] * 150 + ["colour"] * 29 + ["coloor"] * 5)))
    return docs + [(7, docs[7][1]), (None, docs[8][1].upper()), (500, None), (501, ""), (502, "x" * 200_000)] + [(600 + i, "y" * 50_000) for i in range(6)]


def test_every_near_pair_is_found(spark):
    docs = misspelt_docs(3)
    df = spark.createDataFrame([(i, t, "n", "w") for i, t in docs], "doc_id long, text string, form string, word string")
    want = brute_force(docs)
    assert any(r[1] for r in want) and any(r[1] != r[2] for r in want if r[1])
    # Small machines make the search cut its initial states again and again.
    for letters in (200_000, 400):
        got = spelling_variants(df, letters=letters)
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        rows = [tuple(r) for r in got.collect()]
        assert len(rows) == len(want) and set(rows) == want


def test_long_words_are_compared_whole(spark):
    long = "ab" * 20_000
    words = [(long, 50), (long[:30_001] + "c" + long[30_001:], 5), (long[1:], 7), ("zzzzzz", 9)]
    rows = {r.word: (r.n_near, r.form) for r in near_words(spark.createDataFrame(words, "word string, n long")).collect()}
    assert rows == {long: (2, words[2][0]), words[1][0]: (1, long), words[2][0]: (1, long), "zzzzzz": (0, None)}


def test_machine_accepts_each_pair_once():
    rng = random.Random(5)
    words = {"".join(rng.choice("abc") for _ in range(rng.choice([4, 5]))) for _ in range(150)}
    states = {}
    short, long = (sorted(w for w in words if len(w) == n) for n in (4, 5))
    found = list(accepted_pairs(minimal_acceptor(short, states), minimal_acceptor(long, states), 5))
    want = {frozenset(p) for p in combinations(words, 2) if one_edit(*p) and min(map(len, p)) == 4}
    assert len(found) == len(want) and {frozenset(p) for p in found} == want
    assert len(states) < sum(map(len, words)) / 4


def test_empty_and_odd_tables(spark, odd_docs, no_docs):
    assert spelling_variants(no_docs).collect() == []
    rows = spelling_variants(odd_docs).collect()
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert {tuple(r) for r in rows} == brute_force(docs)
