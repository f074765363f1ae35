"""Exact, near, line and passage deduplication against brute-force versions."""

import hashlib
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np

from roadlens.llm import exact_dedup, line_dedup, near_dedup, substring_dedup
from roadlens.llm.components import components
from roadlens.llm.frames import read_table
from tests.conftest import tables_dir
from tests.llm.conftest import words


def _pairs(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def _key(i):
    return -(2**63) if i is None else i


def test_perfect_hash_has_no_gaps_and_no_false_members():
    digests = np.frombuffer(b"".join(hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(5000)), np.uint8).reshape(-1, 32)
    inside, outside = digests[:3000], digests[3000:]
    sizes, bits, slots = exact_dedup.build_perfect_hash(inside)
    assert sorted(slots) == list(range(3000))
    stored = inside[np.argsort(slots)]
    assert (exact_dedup.find_slots(inside, sizes, bits, stored) == slots).all()
    assert (exact_dedup.find_slots(outside, sizes, bits, stored) == -1).all()


def test_exact_groups(odd_docs, no_docs):
    found, _ = exact_dedup.deduplicate(odd_docs)
    groups = defaultdict(list)
    for i, text in _pairs(odd_docs):
        groups[text or ""].append(i)
    want = {(i, hashlib.sha256(t.encode()).digest(), max(ids, key=_key), len(ids)) for t, ids in groups.items() for i in ids}
    assert {(r.id, bytes(r.digest), r.keep_id, r.group_size) for r in found.collect()} == want
    kept = exact_dedup.drop_exact_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((t or "") for _, t in _pairs(kept)) == sorted(groups)
    assert exact_dedup.drop_exact_copies(no_docs).count() == 0


def test_texts_of_an_earlier_index_are_repeats(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    new = spark.createDataFrame([(8, "b"), (9, "c"), (10, "c")], "doc_id long, text string")
    _, index = exact_dedup.deduplicate(old)
    found, _ = exact_dedup.deduplicate(new, history=index)
    assert sorted((r.id, r.keep_id) for r in found.collect()) == [(8, 2), (9, 10), (10, 10)]


def test_a_third_load_knows_the_first_two(spark):
    loads = [[(1, "a"), (None, "n")], [(2, "b"), (3, "a")], [(4, "a"), (5, "b"), (6, "c"), (7, "n")]]
    history, found = (), []
    for rows in loads:
        groups, history = exact_dedup.deduplicate(spark.createDataFrame(rows, "doc_id long, text string"), history=history)
        found.append({r.id: r.keep_id for r in groups.collect()})
    assert found == [{1: 1, None: None}, {2: 2, 3: 1}, {4: 1, 5: 2, 6: 6, 7: None}]


def test_repeated_lines_match_sql(spark):
    folder = tables_dir("sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    got = sorted(tuple(r) for r in line_dedup.repeated_lines_job(spark, folder).collect())
    assert got == sorted(con.execute(line_dedup.REPEATED_LINES_SQL).fetchall())


def test_repeated_lines_of_odd_rows(spark, odd_docs, no_docs):
    line = "A made-up line that is long enough to be dropped."
    more = [(20 + i, f" {line.upper() if i % 2 else line}\t\nown {i}") for i in range(5)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    got = {(r.id, r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert {(20 + i, 2, 1, f"own {i}") for i in range(4)} < got
    assert (24, 2, 0, more[4][1]) in got and (3, 1, 0, "") in got
    assert {(i, (t or "").count("\n") + 1, 0, t or "") for i, t in _pairs(odd_docs)} < got
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def _similar_groups(rows):
    """Groups by five-word Jaccard similarity of all pairs that share anything."""
    runs = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, w in ((i, t.split()) for i, t in rows)}
    holders, shared, group = defaultdict(list), Counter(), {i: i for i in runs}
    for i, own in runs.items():
        for run in own:
            holders[run].append(i)
    for ids in holders.values():
        shared.update(combinations(ids, 2))
    for (a, b), n in shared.items():
        if n / (len(runs[a]) + len(runs[b]) - n) >= 0.8:
            group = {i: group[a] if g == group[b] else g for i, g in group.items()}
    return {frozenset(i for i in group if group[i] == g) for g in group.values()}


def test_near_groups_match_all_pairs(spark):
    docs = read_table(spark, tables_dir("sf0.01"), "documents")
    got = defaultdict(set)
    for r in near_dedup.near_groups(docs).collect():
        got[r.group_id].add(r.id)
    assert all(g == max(ids) for g, ids in got.items())
    assert {frozenset(ids) for ids in got.values()} == _similar_groups(_pairs(docs))


def test_near_copies_of_one_text_with_a_common_passage(spark, odd_docs, no_docs):
    # Made up: copies with a few words changed, and unrelated texts with a passage in common.
    passage, base = words(40, 5), words(300, 6).split()
    copies = [(i, " ".join([*base[: 9 * i], "changed", *base[9 * i + 1 :]])) for i in range(1, 30)]
    others = [(i, passage + " " + words(60, i)) for i in range(100, 150)]
    docs = spark.createDataFrame(copies + others, "doc_id long, text string")
    kept = near_dedup.drop_near_copies(docs)
    assert sorted(i for i, _ in _pairs(kept)) == [29, *range(100, 150)]
    left = near_dedup.drop_near_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert len({t or "" for _, t in _pairs(odd_docs)}) == left.count()
    assert near_dedup.drop_near_copies(no_docs).count() == 0


def test_near_copies_among_pages_of_one_template(spark):
    # Made up: pages that are 0.77 alike by their template, in pairs that are 0.81 alike.
    template = words(870, 7)
    pages = []
    for i in range(150):
        own = words(26, 1000 + i)
        pages += [(2 * i + k, f"{template} {own} {words(96, 2000 + 2 * i + k)}") for k in (0, 1)]
    alike, apart = (near_dedup.align(pages[0][1], pages[i][1])[0] for i in (1, 2))
    assert alike > 0.8 > apart > 0.76
    groups = near_dedup.near_groups(spark.createDataFrame(pages, "doc_id long, text string")).collect()
    assert {r.id: r.group_id for r in groups} == {i: i | 1 for i, _ in pages}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 20)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(20)}


def _without_repeats(rows):
    first, split = {}, [(i, (t or "").encode().split()) for i, t in rows]
    for i, w in split:
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(_key(i), first.get(tuple(w[k : k + 13]), 2**63))
    out = []
    for i, w in split:
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < _key(i) for j in range(k, k + 13)}
        out.append((_key(i), len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return sorted(out)


def test_repeated_passages(spark, odd_docs, no_docs):
    for docs in (read_table(spark, tables_dir("sf0.01"), "documents"), odd_docs):
        got = substring_dedup.drop_repeated_passages(docs).collect()
        assert sorted((_key(r.id), r.n_words, r.n_removed, r.text) for r in got) == _without_repeats(_pairs(docs))
    assert substring_dedup.drop_repeated_passages(no_docs).count() == 0
