"""Benchmark items in documents, and licences in a directory tree."""

import random
from collections import Counter

from loglens.llm.decontamination import leaked_items
from loglens.llm.licenses import file_licences, long_templates
from tests.llm.helpers import ODD_TEXTS, documents


def similarity(a, b):
    a, b = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (a, b))
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_every_near_copy_of_an_item_is_found(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    items = [[rng.choice(words) for _ in range(n)] for n in (5, 12, 30, 30, 55)]
    docs, expected = list(enumerate(ODD_TEXTS)), set()
    for i in range(120):
        item = rng.randrange(len(items))
        copy = list(items[item])
        for _ in range(i % 3):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        before, after = ([rng.choice(words) for _ in range(rng.randrange(40))] for _ in range(2))
        docs.append((100 + i, " \n".join([*before, *copy, *after]).upper()))
        if similarity(copy, items[item]) >= 0.8:
            expected.add((100 + i, item, len(before)))
    table = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (7, None), (8, "two words"), (0, " ".join(items[0]))],
                                  "item_id bigint, text string")
    rows = leaked_items(documents(spark, docs).selectExpr("*", "1 AS size"), table).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in rows} == expected
    assert all(r.similarity >= 0.8 and r.n_words == len(items[r.item_id]) for r in rows)


def test_copies_at_the_limit_of_similarity_are_found(spark):
    # One changed word in the middle of 49 leaves 40 of 50 shingles in common.
    items = [[f"w{i}x{k}" for k in range(49)] for i in range(800)]
    docs = [(i, " ".join([*w[:24], "other", *w[25:]])) for i, w in enumerate(items)]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in leaked_items(documents(spark, docs), table).collect()}
    assert found == {(i, i) for i in range(800)}


def test_reordered_items_are_found_as_by_comparing_all_windows(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    items = [[rng.choice(words) for _ in range(60)] for _ in range(4)]
    docs = []
    for i in range(60):
        item = list(items[i % 4])
        cut = rng.randrange(10, 50)
        item = item[cut:] + item[:cut]
        for _ in range(i % 3):
            item[rng.randrange(60)] = "other"
        before, after = ([rng.choice(words) for _ in range(rng.randrange(30))] for _ in range(2))
        docs.append((i, [*before, *item, *after][:rng.choice((55, 200))]))
    best = {(d, k): max(similarity(text[a:a + 60], item) for a in range(max(1, len(text) - 59)))
            for d, text in docs for k, item in enumerate(items)}
    expected = {pair: round(s, 9) for pair, s in best.items() if s >= 0.8}
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    rows = leaked_items(documents(spark, [(d, " ".join(w)) for d, w in docs]), table).collect()
    assert 10 < len(expected) < len(docs)
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in rows} == expected


def test_no_items_or_documents(spark):
    docs = documents(spark, [(1, "a b c d e f")])
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id bigint, text string")
    assert leaked_items(docs, items.limit(0)).count() == leaked_items(docs.limit(0), items).count() == 0


def test_own_and_inherited_licences(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c/code.py", "print(1)\n# nothing about terms"),
        ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3.\nmore text"),
        ("a/x/y.txt", "some text\nLicensed under CC BY-NC 4.0.\nend"),
        ("ab/z.txt", "license the of under"), ("a/q.txt", None), (None, ""), ("top.txt", "All rights reserved."),
        ("a/q.txt", None)], "path string, text string").selectExpr("*", "'x' AS licence", "3 AS n")
    rows = {r.path: (r.own_licence, r.licence, r.inherited_from) for r in file_licences(files).collect()}
    assert file_licences(files).count() == 9
    assert rows == {
        "a/LICENSE": ("MIT", "MIT", None), "a/b/c/code.py": (None, "GPL-3.0", "a/b"),
        "a/b/COPYING": ("GPL-3.0", "GPL-3.0", None), "a/x/y.txt": ("CC-BY-NC-4.0", "CC-BY-NC-4.0", None),
        "ab/z.txt": (None, None, None), "a/q.txt": (None, "MIT", "a"), None: (None, None, None),
        "top.txt": ("all-rights-reserved", "all-rights-reserved", None)}
    assert file_licences(files.limit(0)).count() == 0


def test_licence_texts_and_headers_are_recognised(spark):
    texts = long_templates()
    header = "\n".join(f" * {line}" for line in texts["GPL-3.0"][0].split("\n"))
    files = [(f"{name}/COPYING", "Copyright (c) 2020 A. Holder\n" + found[-1]) for name, found in texts.items()]
    files += [("GPL-2.0/src/a.c", "int a;"), ("x/b.c", f"/*\n * Copyright (C) 2021 A. Holder\n{header}\n */\n" + "int b(void);\n" * 200)]
    rows = {r.path: (r.own_licence, r.licence) for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert rows == {**{f"{name}/COPYING": (name, name) for name in texts},
                    "GPL-2.0/src/a.c": (None, "GPL-2.0"), "x/b.c": ("GPL-3.0", "GPL-3.0")}
