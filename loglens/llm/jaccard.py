"""Documents whose word shingles are nearly the same, by an exact join.

The shingles of a document are ordered from rare to frequent. Two similar
documents must share some of their rarest ones, so only those, the prefix, are
joined. A prefix that would meet many others is lengthened by a few shingles;
both documents must then share correspondingly more before their whole sets are
compared.

Groups of many alike documents are linked in steps. First everyone that shares a
prefix shingle is compared with one of them, the hub. What is still in different
components is compared with further hubs, and in the end with each other. A
bitmap of each set tells most of the pairs apart that are not alike enough, while
prefixes are joined: where two bitmaps differ, so do the sets. After the first
step larger sets have longer bitmaps, as a short one would not tell them apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.components import components
from loglens.llm.text import batches, hash_words, keyed_texts, window_hashes
from loglens.sources.tables import read_table
from loglens.storage import free_shuffles, join_counted, materialize

CELLS = 1 << 20  # counters that words share
MARKS = 4  # 64-bit words of a set's short bitmap
MOST_BITS = 64  # most words of its long one
HUB_STEPS = 3  # comparisons with further hubs
TEXTS = 1000  # texts whose sets a task holds at once
FEW = 8  # sets with one shingle that are compared at once
LONGEST = 4  # most shared prefix shingles that can be asked for


def word_hashes(text: bytes) -> np.ndarray:
    return hash_words(text.lower().split())


def shingles(words: np.ndarray, size: int, of_words: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of hashed words, and the least of ``of_words``
    within each. Fewer than ``size`` words are one shingle."""
    size = min(size, len(words))
    if not size:
        return words, np.zeros(0, np.uint8)
    found, first = np.unique(window_hashes(words, size), return_index=True)
    if of_words is None:
        return found, first
    least = of_words[first]
    for k in range(1, size):
        least = np.minimum(least, of_words[first + k])
    return found, least


def set_key(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def parity_bits(found: np.ndarray) -> np.ndarray:
    """A bitmap in which every shingle of a set turns over one bit. Each bit that
    differs between two sets stands for at least one shingle that only one has.
    There are two bits or more a shingle, up to ``MOST_BITS`` words."""
    words = MARKS
    while 32 * words < len(found) and words < MOST_BITS:
        words *= 2
    bits = np.bincount((found >> np.uint64(20)).astype(np.int64) % (64 * words), minlength=64 * words) % 2
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def folded(bits: np.ndarray) -> np.ndarray:
    """The same bitmap in ``MARKS`` words."""
    return np.bitwise_xor.reduce(bits.reshape(-1, MARKS))


HALF = "transform(sequence(0, size({0}) div 2 - 1), i -> {0}[i] ^ {0}[i + size({0}) div 2])"
A_BITS, B_BITS = (f"if(size({x}.bits) > size({y}.bits), {HALF.format(x + '.bits')}, {x}.bits)" for x, y in ("ab", "ba"))
# Similar sets have bitmaps of one length, or one twice as long.
DIFFERING_BITS = f"aggregate(zip_with({A_BITS}, {B_BITS}, (x, y) -> bit_count(x ^ y)), 0, (sum, n) -> sum + n)"


def word_levels(texts: DataFrame) -> np.ndarray:
    """How frequent words are, in steps of a quarter power of two, by the upper
    bits of their hashes. Words that share a counter look more frequent, which
    changes the order of shingles but no result."""

    def count(stream):
        cells = np.zeros(CELLS, np.int64)
        for _, group in batches(stream, TEXTS):
            for text in group:
                np.add.at(cells, word_hashes(text) >> np.uint64(44), 1)
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], ["cell", "n"])

    sums = texts.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(CELLS, np.uint8)
    levels[sums["cell"].to_numpy()] = 1 + 4 * np.log2(sums["n"].to_numpy())
    return levels


def prefix_need(levels: np.ndarray, least_overlap: int) -> int:
    """How many shared shingles to ask for, at the least expected cost.

    ``levels`` are those of the ordered shingles. The prefix for ``k`` has
    ``k - 1`` more shingles than the shortest. It meets about as many documents
    as its shingles are frequent, and at most a ``k``-th of these can share
    ``k`` shingles and need their sets compared, at ten times the cost."""
    shortest = len(levels) - least_overlap + 1
    meets = np.cumsum(2.0 ** (levels[:shortest + LONGEST - 1] / 4.0))
    needs = np.arange(1, min(LONGEST, least_overlap, len(meets) - shortest + 1) + 1)
    return int(needs[np.argmin(meets[shortest - 2 + needs] * (1 + 10 / needs))])


def prefixes(texts: DataFrame, levels: np.ndarray, size: int, percent: int) -> DataFrame:
    """``(shingle, set, place, size, need)`` for the prefix of every text."""

    def cut(stream):
        for _, group in batches(stream, TEXTS):
            parts = []
            for text in group:
                words = word_hashes(text)
                found, least = shingles(words, size, levels[words >> np.uint64(44)])
                if len(found):
                    order = np.lexsort((found, least))
                    overlap = -(-percent * len(found) // 100)
                    need = prefix_need(least[order], overlap)
                    n = len(found) - overlap + need
                    parts.append((found[order[:n]].view(np.int64), np.full(n, set_key(found)), np.arange(n),
                                  np.full(n, len(found)), np.full(n, need)))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)],
                                                 ["shingle", "set", "place", "size", "need"])

    return texts.mapInArrow(cut, "shingle bigint, set bigint, place bigint, size bigint, need bigint")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word shingles, with A-Z in lower case, is at least ``percent`` / 100.
    ``component_id`` is the least id reachable over links, its own included.
    Null texts and texts without words have no shingles and no links. Repeated
    rows fall into one component; a null id is passed over for the least.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def summarise(stream):
        for ids, group in batches(stream, TEXTS):
            sets = [shingles(word_hashes(text), size)[0] for text in group]
            bits = [parity_bits(s) for s in sets]
            bitmaps = np.array([folded(b) for b in bits], np.int64).reshape(-1, MARKS)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(map(len, sets), pa.int64()), pa.array(map(set_key, sets), pa.int64()),
                 *map(pa.array, np.ascontiguousarray(bitmaps.T)), pa.array(bits, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set", *marks, "bits"])

    marks = [f"mark{i}" for i in range(MARKS)]
    known = materialize(spark, texts.mapInArrow(
        summarise, f"doc_id {id_type}, n_shingles bigint, set bigint, {', '.join(f'{m} bigint' for m in marks)}, "
                   "bits array<bigint>"), "sets")

    def can_meet(x, y) -> Column:
        """Whether sets that share a shingle of their prefixes can be similar, by
        their sizes. ``x`` and ``y`` give the columns of the two rows."""
        # What two sets can share from here on, the shingles asked for included.
        most = F.least(x("need"), y("need")) + F.least(x("size") - x("place"), y("size") - y("place")) - 1
        return 100 * most >= percent * (x("size") + y("size") - most)

    def alike(differ, x, y) -> Column:
        """Whether sets that differ in as many shingles can be similar."""
        return (100 + percent) * differ <= (100 - percent) * (x("size") + y("size"))

    def differing(x, y) -> Column:
        return sum(F.bit_count(x(m).bitwiseXOR(y(m))) for m in marks)

    # Most shingles of the prefixes are in one set only, or in sets that have
    # nothing else in common. Neither kind is passed on.
    group = Window.partitionBy("shingle")
    postings = prefixes(texts, word_levels(texts), size, percent).repartition("shingle").dropDuplicates(["shingle", "set"])
    several = materialize(spark, postings.withColumn("n", F.count("*").over(group)).filter("n > 1"), "prefixes")
    free_shuffles(spark)
    bitmaps = known.select("set", *marks).dropDuplicates(["set"])
    row = F.struct("set", "place", "size", "need", *marks)
    others = several.join(bitmaps, "set").withColumn("others", F.collect_list(F.when(F.col("n") <= FEW, row)).over(group))
    similar = F.exists("others", lambda o: (o["set"] != F.col("set")) & can_meet(F.col, o.getField)
                       & alike(differing(F.col, o.getField), F.col, o.getField))
    met = materialize(spark, others.filter((F.col("n") > FEW) | similar).drop("n", "others"), "met-prefixes")
    free_shuffles(spark)
    hubs = met.groupBy("shingle").agg(
        F.min(F.struct("place", "set", "size", "need", *marks)).alias("hub")).select("shingle", "hub.*")

    def gather(stream):
        for _, group in batches(stream, TEXTS):
            sets = [shingles(word_hashes(text), size)[0] for text in group]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(set_key, sets), pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set", "shingles"])

    def whole_sets(pairs: DataFrame) -> DataFrame:
        """The shingles of the sets in ``pairs``, from one text for each."""
        wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
        owners = (known.join(wanted, "set").groupBy("set").agg(F.min("doc_id").alias("doc_id")).select("doc_id").dropna())
        owned = join_counted(texts, materialize(spark, owners, "set-owners"), ["doc_id"])
        found = owned.select("doc_id", "text").mapInArrow(gather, "set bigint, shingles array<bigint>")
        return materialize(spark, found.dropDuplicates(["set"]), "shingle-sets")

    def of_a(name: str) -> Column:
        return F.col(f"a.{name}")

    def of_b(name: str) -> Column:
        return F.col(f"b.{name}")

    def links(left: DataFrame, right: DataFrame, apart, whole_prefixes: bool = True) -> DataFrame:
        """Pairs of sets that share enough of their prefixes and are similar. When
        ``right`` has only some sets of each shingle, one shared shingle is enough."""
        a, b = left.alias("a"), right.alias("b")
        need = F.least("a.need", "b.need")
        shared = (a.join(b, (F.col("a.shingle") == F.col("b.shingle"))
                         & can_meet(of_a, of_b) & alike(differing(of_a, of_b), of_a, of_b) & apart)
                  .groupBy(F.col("a.set").alias("a"), F.col("b.set").alias("b"))
                  .agg(F.count("*").alias("n"), F.min(need).alias("need"))
                  .filter("n >= need" if whole_prefixes else "n > 0").select("a", "b"))
        shared = materialize(spark, shared, "candidates")
        free_shuffles(spark)
        sets = whole_sets(shared)
        both = (shared.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
                .withColumn("same", F.size(F.array_intersect("of_a", "of_b"))))
        union = F.size("of_a") + F.size("of_b") - F.col("same")
        return both.filter(100 * F.col("same") >= percent * union).select("a", "b")

    linked = materialize(spark, links(met, hubs, F.col("a.set") != F.col("b.set")), "hub-links")
    free_shuffles(spark)
    # The bitmaps of a set are many times larger than a row of its prefix, so they
    # join the rows only while pairs are compared and are not written with them.
    longer = known.select("set", *marks, "bits").dropDuplicates(["set"])
    open_ = met.drop(*marks)
    for step in range(HUB_STEPS + 1):
        roots = components(linked).toDF("set", "root")
        rooted = open_.drop("root").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
        mixed = (rooted.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                 .filter("low <> high").select("shingle"))
        open_ = materialize(spark, rooted.join(mixed, "shingle"), "open-prefixes")
        apart = (F.col("a.root") != F.col("b.root")) & alike(F.expr(DIFFERING_BITS), of_a, of_b)
        if step < HUB_STEPS:
            # Other hubs for each shingle, so that a group is compared with several.
            hubs = open_.groupBy("shingle").agg(F.min_by(F.struct(*(c for c in open_.columns if c != "shingle")),
                                                         F.xxhash64("set", "shingle", F.lit(step))).alias("hub")).select("shingle", "hub.*")
            found = links(open_.join(longer, "set"), hubs.join(longer, "set"), apart, whole_prefixes=False)
        else:
            both = open_.join(longer, "set")
            found = links(both, both, (F.col("a.set") < F.col("b.set")) & apart)
        linked = materialize(spark, linked.union(found), "links-so-far")
        free_shuffles(spark)
    roots = components(linked).toDF("set", "root")

    placed = (known.join(roots, "set", "left")
              .withColumn("root", F.coalesce("root", "set")))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "root").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_components(spark, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"), size=3, percent=90)
