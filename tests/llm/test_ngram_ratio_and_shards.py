"""N-gram quality rules and sharding against plain versions over small tables."""

import re
from collections import Counter
from itertools import product

from loglens.llm.ngram_ratio import ngram_quality
from loglens.llm.shards import cut_points, shard_documents, smallest_capacity
from tests.llm.helpers import ODD_TEXTS, documents

PHRASE = "a b c d e "


def base_counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if w in twice for k in range(5)}))


def test_counts_match_a_plain_version(spark):
    texts = [*ODD_TEXTS, PHRASE * 2, PHRASE + "x " + PHRASE, "p " * 5, "p " * 6, "l\n l\nl\n\nl", "# <b>\t|",
             "q a b c d e f a b c d e f g h a b c d e", "\x1c\x85 a"]
    docs = documents(spark, enumerate(texts)).selectExpr("*", "'x' AS words", "1 AS hashes")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in ngram_quality(docs, docs.select("doc_id").limit(0)).collect()}
    assert got == {i: base_counts(t) for i, t in enumerate(texts)}


def test_verdict_follows_trusted_text(spark):
    good = [f"the river ran past an old mill in spring while rain fell {i}" for i in range(200)]
    bad = [t.upper().replace(" ", "!! ") for t in good]
    docs = documents(spark, enumerate(good + bad))
    trusted = spark.createDataFrame([(i,) for i in range(0, 200, 2)] + [(0,), (None,)], "id bigint")
    rows = {r.doc_id: r for r in ngram_quality(docs, trusted).collect()}
    assert all(rows[i].kept for i in range(200)) and not any(rows[i].kept for i in range(200, 400))


def test_smallest_capacity_and_cuts():
    def best(sizes, shards):
        cuts = [c for c in product(range(len(sizes) + 1), repeat=shards - 1) if list(c) == sorted(c)]
        return min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)

    for sizes in ([3, 1, 4, 1, 5], [9, 1, 1, 1], [0, 0, 2, 0], [1], [5, 5, 5, 5, 5, 5]):
        ends = [sum(sizes[:i]) for i in range(len(sizes) + 1)]
        capacity = smallest_capacity(ends, 3)
        assert capacity == best(sizes, 3)
        cuts = [0, *cut_points(sizes, 3), len(sizes)]
        assert cuts == sorted(cuts) and max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == capacity


def test_shards_keep_copies_together_and_number_every_row(spark):
    texts = [*ODD_TEXTS, *("copy" for _ in range(50)), *(f"text {i} " * (i % 9) for i in range(300))]
    docs = documents(spark, [*enumerate(texts), (5, "cat"), (None, "null id")]).selectExpr("*", "7 AS slot")
    rows = shard_documents(docs, 8).collect()
    assert len(rows) == len(texts) + 2 and {r.lang for r in rows} == {"en"}
    assert all(r.size == len((r.text or "").encode()) + 16 for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 0 <= shard < 8
    assert len({r.shard for r in rows if r.text == "copy"}) == 1
    assert shard_documents(docs.limit(0), 8).count() == 0
