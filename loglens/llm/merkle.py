"""A hash tree over a table, with the proof of every row.

A manifest that holds one root hash lets anybody check a single row: hashing
it with the siblings on its way up must give the root. Rows are the leaves.
Each value of a branch column has a tree of its own, and the roots of these
trees are the leaves of a last one.

Partitions hold aligned runs of leaves, whose subtrees a task builds alone. The
levels above come from a butterfly exchange. In each round, groups of ``FANOUT``
partitions swap the roots of their subtrees, and every member hashes the parent
for itself. So a partition ends with all upper siblings of its leaves, and no
pass back down is needed. A round moves one short row a partition.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.sources.tables import read_table
from loglens.storage import join_counted, materialize

FANOUT = 8
LEVELS = 4  # levels of the subtree that one partition row holds
RUN = FANOUT ** LEVELS
UPPER_ROWS = 10_000  # rows of upper siblings, a few kB each, that are broadcast

PROOFS = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def row_hash(*values: Column) -> Column:
    """SHA-256 of the values as text, each with its length in bytes before it."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, their place in the whole order from 0. Parts of the
    order are numbered side by side."""
    ids = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
           .withColumn("_id", F.monotonically_increasing_id()))
    placed = (materialize(rows.sparkSession, ids, "ranked")
              .withColumn("_part", F.shiftright("_id", 33)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.count("*").alias("n")).select(  # one row a partition
        "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    within = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(F.broadcast(parts), "_part")
            .withColumn("rank", F.col("_before") + within).drop("_id", "_part", "_before"))


def exchange(parts: DataFrame, most: int) -> DataFrame:
    """``(tree, part, parts, root, path)`` with the root of the whole tree and
    all siblings above a partition, from rows that know their own subtree.

    ``parts`` is the number of partitions of a tree and ``most`` its maximum.
    In the round that joins subtrees of ``span`` partitions, a partition meets
    those at the same place in the neighbouring subtrees. Where the last
    subtree is short, its last partition stands in for the missing ones.
    """
    span = 1
    while span < most:
        place, last = F.col("part") % span, F.col("part") == F.col("parts") - 1
        places = F.sequence(place, F.when(last, F.lit(span - 1)).otherwise(place).cast("bigint"))
        member = F.struct("part", "root", "path", (F.col("place") == place).alias("own"))
        groups = (parts.withColumn("place", F.explode(places))
                  .groupBy("tree", "parts", F.floor(F.col("part") / (span * FANOUT)).alias("block"), "place")
                  .agg(F.sort_array(F.collect_list(member)).alias("members")))
        roots = groups.withColumn("roots", F.col("members.root"))
        at, size = F.col("at"), F.size("roots")
        siblings = F.struct(F.array_join(F.slice("roots", F.lit(1), at), "").alias("before"),
                            F.array_join(F.slice("roots", at + 2, size), "").alias("after"))
        joined = F.col("parts") > span  # smaller trees are complete
        parts = (roots.select("tree", "parts", "roots", F.posexplode("members").alias("at", "m")).filter("m.own")
                 .select("tree", "m.part", "parts",
                         F.when(joined, F.sha2(F.array_join("roots", ""), 256)).otherwise(F.col("m.root")).alias("root"),
                         F.when(joined, F.array_append("m.path", siblings)).otherwise(F.col("m.path")).alias("path")))
        span *= FANOUT
    return parts


def node(children: list[bytes]) -> bytes:
    return sha256(b"".join(children)).hexdigest().encode()


def subtree(leaves: list[bytes], whole: bool) -> list[list[bytes]]:
    """The levels above a run of leaves, which come first. A run that is a
    ``whole`` tree ends at its root, others all have ``LEVELS`` levels."""
    levels = [leaves]
    while len(levels[-1]) > 1 if whole else len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([node(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def climb(levels: list[list[bytes]], at: int, found: bytes, upper: list[tuple[bytes, bytes]]) -> tuple[str, str]:
    """The hash of all siblings of leaf ``at``, and the root they give with ``found``."""
    proof = sha256()
    for level in levels[:-1]:
        run = at - at % FANOUT
        before, after = b"".join(level[run:at]), b"".join(level[at + 1:run + FANOUT])
        proof.update(before + after)
        found = node([before, found, after])
        at //= FANOUT
    for before, after in upper:
        proof.update(before + after)
        found = node([before, found, after])
    return proof.hexdigest(), found.decode()


def runs_of(column: pa.ListArray, field: str) -> list[list[bytes]]:
    values = column.flatten().field(field).to_pylist()
    ends = column.offsets.to_pylist()
    return [[v.encode() for v in values[a - ends[0]:b - ends[0]]] for a, b in zip(ends, ends[1:])]


def proofs(leaves: DataFrame) -> DataFrame:
    """``(id, leaf, subroot, root, proof_sha256, folded_root, verified)`` for each
    of ``leaves (branch, id, leaf, found)``.

    ``leaf`` is the row's recorded hash and ``found`` the one it has now, both as
    hexadecimal text. ``folded_root`` is the root that ``found`` gives with the
    recorded siblings; a row is ``verified`` if that is ``root``. ``proof_sha256``
    is the hash of the siblings.

    Branches are ordered by their text, null first; leaves by id, null first,
    then by hash. Repeated rows are leaves of their own. Without rows there is
    no tree and no result. Other columns are left out.
    """
    spark, id_type = leaves.sparkSession, leaves.schema["id"].dataType.simpleString()
    named = leaves.select(F.coalesce(F.concat(F.lit("="), "branch"), F.lit("")).alias("branch"), "id", "leaf", "found")
    rows = ranked(named, ["branch", "id", "leaf"])
    trees = ranked(rows.groupBy("branch").agg(F.min("rank").alias("first"), F.count("*").alias("leaves")), ["branch"])
    trees = materialize(spark, trees.withColumnRenamed("rank", "tree"), "trees")
    count, largest = trees.agg(F.count("*"), F.max("leaves")).first()

    at = F.col("rank") - F.col("first")
    runs = materialize(spark, join_counted(rows, trees, ["branch"]).groupBy(
        "tree", "leaves", F.floor(at / RUN).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "id", "leaf", "found"))).alias("members")), "runs")

    def roots(stream):
        for batch in stream:
            whole = [n <= RUN for n in batch.column("leaves").to_pylist()]
            tops = [subtree(run, w)[-1][0].decode() for run, w in zip(runs_of(batch.column("members"), "leaf"), whole)]
            yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("part"), batch.column("leaves"),
                                              pa.array(tops, pa.string())], ["tree", "part", "leaves", "root"])

    no_path = F.lit([]).cast("array<struct<before:string,after:string>>").alias("path")
    parts = runs.mapInArrow(roots, "tree bigint, part bigint, leaves bigint, root string").select(
        "tree", "part", F.ceil(F.col("leaves") / RUN).alias("parts"), "root", no_path)
    parts = materialize(spark, exchange(parts, -(-(largest or 0) // RUN)), "subtrees")
    tops = exchange(parts.filter("part = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("part"), F.lit(count).alias("parts"), "root", no_path), count)
    tops = materialize(spark, tops.select(F.col("part").alias("tree"), F.col("root").alias("top"), F.col("path").alias("last")), "tops")
    upper = materialize(spark, join_counted(parts, tops, ["tree"]).select(
        "tree", "part", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "last").alias("path")), "upper")

    def fold(stream):
        for batch in stream:
            members = batch.column("members")
            recorded, found = runs_of(members, "leaf"), runs_of(members, "found")
            columns = [[] for _ in range(6)]
            for k, above in enumerate(batch.select(["leaves", "subroot", "root", "path"]).to_pylist()):
                levels = subtree(recorded[k], above["leaves"] <= RUN)
                path = [(p["before"].encode(), p["after"].encode()) for p in above["path"]]
                for at, (leaf, now) in enumerate(zip(recorded[k], found[k])):
                    proof, folded = climb(levels, at, now, path)
                    row = leaf.decode(), above["subroot"], above["root"], proof, folded, folded == above["root"]
                    for column, value in zip(columns, row):
                        column.append(value)
            types = [pa.string()] * 5 + [pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [members.flatten().field("id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return (join_counted(runs, upper, ["tree", "part"], max_rows=UPPER_ROWS)
            .select("leaves", "subroot", "root", "path", "members").mapInArrow(fold, f"id {id_type}, {PROOFS}"))


def document_proofs(spark, tables_dir: str) -> DataFrame:
    """The proof of every document in a manifest with one tree a language. To
    show that changes are found, a third of the documents are checked with
    their text in lower case."""
    docs = read_table(spark, tables_dir, "documents")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = row_hash(*fields, F.col("text"))
    return proofs(docs.select(
        F.col("lang").alias("branch"), F.col("doc_id").alias("id"), leaf.alias("leaf"),
        F.when(changed, row_hash(*fields, lower)).otherwise(leaf).alias("found"),
    )).withColumnRenamed("id", "doc_id")
