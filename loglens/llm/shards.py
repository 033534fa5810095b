"""Spreading documents over shards of nearly equal size.

Equal texts stay together, so a shard is filled with whole groups of texts.
Groups are ordered by a hash of their text and cut into contiguous runs. The
smallest capacity that every run can keep to is found by binary search, with a
greedy pass as the test.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.sources.tables import read_table

ATOMS = 65536  # text groups that are cut apart; bounds what the driver sees
PART_ROWS = 50_000  # rows of a shard that one task numbers


def smallest_capacity(ends: list[int], shards: int) -> int:
    """The least capacity at which ``shards`` contiguous runs hold everything.
    ``ends`` are the running sums of the group sizes, from 0."""

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
        return at == len(ends) - 1

    low = max((b - a for a, b in zip(ends, ends[1:])), default=0)
    high = ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """The first group of each shard but the first. No shard exceeds the
    smallest capacity; within it, what is left is shared out evenly."""
    ends = [0, *accumulate(sizes)]
    capacity = smallest_capacity(ends, shards)
    earliest = [len(sizes)]  # from here on, the later shards can take the rest
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        even = ends[at] + (ends[-1] - ends[at]) / left
        near = bisect_left(ends, even)
        if near > at and even - ends[near - 1] < ends[near] - even:
            near -= 1
        latest = bisect_right(ends, ends[at] + capacity) - 1
        at = min(max(near, earliest[left - 1], at), latest)
        cuts.append(at)
    return cuts


def shard_documents(docs: DataFrame, shards: int = 40, row_bytes: int = 16,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` with ``size``, ``shard`` (from 0) and ``slot``,
    a row's place in its shard, without gaps from 0.

    ``size`` is the text's UTF-8 bytes plus ``row_bytes``; a null text counts
    as empty and null texts stay together. Repeated rows each get a slot, an
    empty table gives no rows, and a table smaller than ``shards`` leaves
    shards empty. Columns of ``docs`` named like the three new ones are
    replaced, as are ``_group`` and ``_part``.

    Group sizes are summed before they leave a task. A shard's rows are
    numbered in parts drawn by id, so a group of copies that holds a large
    share of all rows is numbered by many tasks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.withColumns({"size": F.octet_length(text).cast("bigint") + row_bytes,
                              "_group": F.pmod(F.xxhash64(text), F.lit(ATOMS)).cast("int")})
    groups = sized.groupBy("_group").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    sizes, rows = [0] * ATOMS, 0
    for g in groups.collect():  # at most ATOMS rows
        sizes[g["_group"]] = g["size"]
        rows += g["n"]
    parts = 1 + rows // PART_ROWS

    shard = sum((F.col("_group") >= cut).cast("int") for cut in cut_points(sizes, shards))
    placed = sized.withColumns({"shard": shard + F.lit(0),
                                "_part": F.pmod(F.xxhash64(id_col), F.lit(parts))})
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (placed.groupBy("shard", "_part").agg(F.count("*").alias("n"))
             .select("shard", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("slot")))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(id_col)) - 1
    return (placed.withColumn("_row", within).drop("slot").join(first, ["shard", "_part"])
            .withColumn("slot", F.col("slot") + F.col("_row"))
            .select(*(c for c in docs.columns if c not in ("size", "shard", "slot", "_group", "_part")),
                    "size", "shard", "slot"))


def sharded_documents(spark, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with a checksum of its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    checked = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return shard_documents(checked).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
