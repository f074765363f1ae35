"""Language, licence, URL and benchmark filters, chat formatting and mixing."""

import random
import re
import textwrap

from pyspark.sql import functions as F

from roadlens.llm import chat, decontamination, language, licenses, mixing, url_filter
from roadlens.llm.frames import read_table
from tests.conftest import tables_dir
from tests.llm.conftest import words


def test_language_of_held_out_documents(spark, odd_docs, no_docs):
    found = language.languages_job(spark, tables_dir("sf0.1"))
    told = found.join(read_table(spark, tables_dir("sf0.1"), "documents"), "doc_id").where("held_out")
    assert told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99
    found, _ = language.identify_documents(odd_docs)
    rows = found.select("row.text", "found.*").collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        has_letter = any(c.isalpha() for c in r.text or "")
        assert r.lang == ("en" if has_letter else "und") and 0 <= r.score <= 1
    assert language.drop_unidentified(odd_docs).columns == odd_docs.columns
    assert language.drop_unidentified(no_docs).count() == 0


def test_every_language_label_is_learned(spark):
    # Made-up labels and texts.
    rows = [(i, words(10, i), f"l{i % 210}") for i in range(420)]
    model = language.fit_languages(spark.createDataFrame(rows, "key long, text string, lang string"))
    assert set(model.languages) == {lang for _, _, lang in rows}


def test_edited_benchmark_items_are_found(spark, odd_docs, no_docs):
    # Made-up items, each hidden in other text with every fifth word edited at random.
    rng, rows = random.Random(3), []
    items = [(i, words(rng.randint(12, 70), 50 + i)) for i in range(60)]
    for i, text in items:
        edited = text.upper().split()
        for _ in range(len(edited) // 5):
            at = rng.randrange(len(edited))
            edited[at : at + 1] = rng.choice([[], ["new"], [edited[at], "new"]])
        rows.append((i, f"{words(40, 500 + i)} {', '.join(edited)}. {words(40, 900 + i)}"))
    rows += [(1000 + i, words(200, 2000 + i)) for i in range(60)]
    benchmark = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", F.inline(decontamination.contained_items(F.col("text"), benchmark))).collect()
    right = {r.doc_id for r in found if r.item == r.doc_id}
    assert len(right) >= 57 and all(r.item == r.doc_id for r in found)
    assert decontamination.drop_contaminated(odd_docs, benchmark).count() == odd_docs.count()
    assert decontamination.drop_contaminated(no_docs, benchmark).count() == 0
    assert decontamination.drop_contaminated(odd_docs, benchmark.limit(0)).columns == odd_docs.columns


def test_long_benchmark_items_are_found():
    # Made-up items of several hundred words; a fifth of the words is replaced, all over or in the first half.
    rng, texts = random.Random(4), [words(n, 7000 + n) for n in range(250, 510, 10)]
    items, edited = decontamination.Items.of(list(enumerate(texts))), []
    for text in texts:
        for part in (1, 2):
            found = text.split()
            for at in rng.sample(range(len(found) // part), len(found) // 5):
                found[at] = "new"
            edited.append(f"{words(40, 1)} {' '.join(found)} {words(40, 2)}")
    assert [[i for i, _, _ in found] for found in items.search(edited)] == [[i // 2] for i in range(len(edited))]


def test_benchmark_items_without_an_id_are_found(spark):
    # Made-up items.
    benchmark = spark.createDataFrame([(None, words(20, 1)), (None, words(20, 2)), (3, words(20, 3))], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{words(30, 10 + i)} {words(20, i)}") for i in range(1, 5)], "doc_id long, text string")
    found = docs.select("doc_id", F.inline(decontamination.contained_items(F.col("text"), benchmark))).collect()
    assert sorted((r.doc_id, r.item) for r in found) == [(1, None), (2, None), (3, 3)]
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [4]


def test_license_spellings(spark, odd_docs, no_docs):
    known = spark.createDataFrame(licenses.KNOWN_TEXTS, "license string, text string")
    mit = licenses.KNOWN_TEXTS[0][1].replace("<year> <copyright holders>", "2020 Somebody").replace("License", "LICENCE")
    docs = spark.createDataFrame(
        [(1, mit), (2, "text\nreleased under the MIT licence\nmore"), (3, "the MIT license is short"), (4, None)], "doc_id long, text string"
    )
    got = sorted(tuple(r) for r in licenses.find_licenses(docs, known).collect())
    assert got == [(1, "MIT", True, 0), (2, "MIT", False, 1)]
    assert licenses.find_licenses(odd_docs, known).count() == licenses.find_licenses(no_docs, known).count() == 0


def test_license_with_any_copyright_line(spark):
    # Made-up holders.
    lines = [
        "Copyright (c) Jane Doe", "(c) Copyright Jane Doe", "© Jane Doe", "Copyright Jane Doe", "Copyright (c) Example Corporation. 2020",
        "Copyright 2020 Jane Doe\nAll rights reserved.", "",
    ]
    mit = licenses.KNOWN_TEXTS[0][1]
    texts = [mit.replace("Copyright (c) <year> <copyright holders>", line) for line in lines]
    texts += [mit.replace(" copyright notice", "\ncopyright notice").replace(" COPYRIGHT HOLDERS", "\nCOPYRIGHT HOLDERS")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame(licenses.KNOWN_TEXTS, "license string, text string")
    got = sorted(tuple(r) for r in licenses.find_licenses(docs, known).collect())
    assert got == [(i, "MIT", True, 0) for i in range(len(texts))]


def test_whole_license_texts(spark, tmp_path):
    texts = licenses.whole_texts()
    docs = spark.createDataFrame([(i, text.upper()) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r.doc_id, r.license) for r in licenses.licensed_documents_job(spark, str(tmp_path)).collect() if r.whole_text}
    assert got == {(i, name) for i, (name, _) in enumerate(texts)}
    # However the text is wrapped, and whoever holds the rights (made-up names).
    wrapped = []
    for name, text in texts + [(n, t) for n, t in licenses.KNOWN_TEXTS if "\n" in t]:
        held = re.sub(r"(?im)^ *copyright \(c\) (<year>|\d{4}).*", "Copyright 2019, 2020 Jane Doe and others\n(c) 2021 Example Ltd", text, count=1)
        for t in (text, held):
            wrapped += [(name, textwrap.fill(t, width)) for width in (60, 72, 100, 10**7)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(wrapped)], "doc_id long, text string")
    known = spark.createDataFrame(licenses.KNOWN_TEXTS + texts, "license string, text string")
    got = {(r.id, r.license) for r in licenses.find_licenses(docs, known).where("whole_text").collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(wrapped)}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"} <= {name for name, _ in texts}


def test_chat_reads_back_exactly(spark):
    # Made-up turns that imitate the template, repeat a speaker, or lack values.
    turns = [
        (1, 0, "user", r"a <| b <\| c <\\| <|im_end|>"), (1, 1, "user", "<|im_part|>"), (1, 2, "assistant", "one\n"),
        (1, 3, "assistant", None), (1, 4, "assistant", "<"), (1, None, "user", "last"), (2, 5, None, "x"), (2, 5, None, "x"),
        (None, 0, "odd role\n<|", "y"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(df)
    read = out.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in read.collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert got[conv] == (own, "".join(t for r, t in own if r == "assistant"))
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    rows = [(i, words(1 + i % 9, i), ["a", "b", "c", None][(i % 7) // 2]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs)
    per = mixed.groupBy("source").agg(F.first("target").alias("t"), F.first("source_size").alias("s"), F.sum(F.col("size") * F.col("copies")).alias("n")).collect()
    total = sum(r.s for r in per)
    assert abs(sum(r.t for r in per) - total) < 1e-6 * total
    assert all(abs(r.n - r.t) <= 9 and r.t <= 3 * r.s + 1e-6 for r in per)
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, mixing.mix(docs).collect()), key=str)
    assert mixing.mix(odd_docs).count() == odd_docs.count()
    assert mixing.take_mix(odd_docs).columns == odd_docs.columns
    assert mixing.take_mix(no_docs).count() == 0


def test_source_targets_stop_at_the_limit(spark):
    sized = spark.createDataFrame([("a", 1), ("b", 100), ("c", 100), ("d", 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sized).collect()}
    assert got["a"] == 3 and got["d"] == 0
    assert abs(got["b"] - 132) < 1e-9 and abs(got["c"] - 66) < 1e-9


def test_url_rules_and_models(spark):
    urls = [
        (1, "HTTP://A.Example.NET/en/x?q=/de/"), (2, "http://net/"), (3, "http://b.net"), (4, "https://example.com/de/"),
        (5, "https://notexample.com/de/"), (6, "http://x.org/fr/#a"), (7, None), (8, "no scheme.net/"), (9, "http://planet/"), (9, ""),
    ]
    got = [tuple(r)[:6] for r in url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), url_filter.RULES).collect()]
    rule = {(r[0], r[1]): (r[2], r[3], r[4]) for r in got}
    assert [rule[u] for u in urls] == [
        ("a.example.net", "/en/x", "example.net/en/"), ("net", "/", "net/"), ("b.net", "", None), ("example.com", "/de/", "example.com/de/"),
        ("notexample.com", "/de/", None), ("x.org", "/fr/", "org/fr/"), ("", "", None), ("", "", None), ("planet", "/", None), ("", "", None),
    ]
    assert {r[5] for r in got} <= {"allow", "block"}
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), url_filter.RULES).count() == 0
    # Made up: the models must tell the hosts apart where no rule fits.
    pages = [(i, f"http://{'good' if i % 2 else 'spam'}{i}.{('org', 'net', 'com')[i % 3]}/fr/{i}") for i in range(600)]
    pages = spark.createDataFrame([p for p in pages if "good" in p[1] or "org" not in p[1]], "page_id long, url string")
    pages = pages.where("NOT (url LIKE '%good%' AND url LIKE '%.net%')")
    judged = url_filter.judge_urls(pages, url_filter.RULES).where("rule IS NULL")
    assert judged.where((F.col("verdict") == "allow") != F.col("url").contains("good")).count() == 0
