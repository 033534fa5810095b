"""The hash tree and its proofs against a tree built in one piece."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from loglens.llm import merkle
from tests.llm.helpers import ODD_TEXTS, documents


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Root, and per leaf its siblings (before, after) level by level."""
    paths, holders = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        up, held = [], []
        for a in range(0, len(nodes), 8):
            run = nodes[a:a + 8]
            for k, leaves in enumerate(holders[a:a + 8]):
                for leaf in leaves:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            up.append(h(*run))
            held.append(sum(holders[a:a + 8], []))
        nodes, holders = up, held
    return nodes[0], paths


def plain(rows):
    """Per (id, leaf): subroot, root, proof hash and the root that ``found`` gives."""
    branches = {}
    for branch, i, leaf, found in rows:
        branches.setdefault(branch, []).append((i is not None, i or 0, leaf, found))
    names = sorted(branches, key=lambda b: (b is not None, (b or "").encode()))
    trees = [climb([leaf for *_, leaf, _ in sorted(branches[b])]) for b in names]
    root, tops = climb([t[0] for t in trees])
    out = []
    for b, (subroot, paths), top in zip(names, trees, tops):
        for (known, i, leaf, found), path in zip(sorted(branches[b]), paths):
            siblings = path + top
            for before, after in siblings:
                found = h(before, found, after)
            out.append((i if known else None, leaf, subroot, root, h(*(x + y for x, y in siblings)), found, found == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_proofs_equal_those_of_one_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "RUN", 8 ** levels)
    sizes = {None: 1, "": 8, "de": 9, "en": 700, "fr": 64, "z": 65, "é": 513, "x1": 2, "x2": 1, "x3": 3}
    rows = [(b, i if i % 50 else None, h(str((b, i))), h(str((b, i if i % 3 else -1))))
            for b, n in sizes.items() for i in range(n)]
    rows += [rows[5]] * 3
    leaves = spark.createDataFrame(rows, "branch string, id bigint, leaf string, found string").repartition(3)
    got = merkle.proofs(leaves.withColumn("tree", F.lit(1)).withColumn("rank", F.lit("x")))
    assert sorted(map(tuple, got.collect()), key=repr) == plain(rows)


def test_no_rows_and_one_row(spark):
    leaves = spark.createDataFrame([("a", 1, h("x"), h("y"))], "branch string, id bigint, leaf string, found string")
    assert merkle.proofs(leaves.limit(0)).count() == 0
    assert tuple(merkle.proofs(leaves).first()) == (1, h("x"), h("x"), h("x"), h(), h("y"), False)


def test_changed_documents_are_found(spark, tmp_path):
    texts = [*ODD_TEXTS, "Some Capitals", "none"] * 6
    documents(spark, [(None if i == 7 else i, t) for i, t in enumerate(texts)]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = merkle.document_proofs(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    leaf = {i: h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, "s", "en", len(t or ""), t)))
            for i, t in enumerate(texts) if i != 7}
    assert {r.doc_id: r.leaf for r in rows if r.doc_id is not None} == leaf
    from zlib import crc32
    for r in rows:
        text = None if r.doc_id is None else texts[r.doc_id]
        changed = r.doc_id is not None and crc32(str(r.doc_id).encode()) % 3 == 0
        assert r.verified == (not changed or (text or "") == "".join(c.lower() if c.isascii() else c for c in text or ""))
