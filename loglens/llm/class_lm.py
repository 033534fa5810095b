"""A class-based bigram language model that scores documents.

Words fall into classes found by exchange clustering: each word moves to the
class that makes the bigrams of classes most predictable. A word's probability
is that of its class after the previous word's class, times that of the word
within its class.

Every word seen at least ``LEAST`` times has a class of its own choice; rarer
ones share that of their ending. The most frequent words and the endings are
clustered first, one after the other. From there all other words choose at once by
the classes of the words before them: frequent ones sweep by sweep, as long as the
likelihood grows, the rest when these are settled.

A word's key is a negative number that holds its hash and its ending. Every task
holds the counts and classes of the ``LOCAL_WORDS`` most frequent words, whose
classes predict the next word; a rarer word predicts it by the class of its ending.
So the words that stand before a word are counted once, as a list of bounded
length, and a sweep reads these lists without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.quality_gam import remainder
from loglens.llm.text import FOLD, MIX, batches
from loglens.sources.tables import read_table
from loglens.storage import free_shuffles, materialize

OWN_UNITS, ENDINGS, CLASSES = 640, 383, 64
UNITS = ENDINGS + 1 + OWN_UNITS  # endings, the end of a text, frequent words
END = ENDINGS
LEAST = 10  # a word seen as often has a class of its own
SWEEPS = 4
LOCAL_WORDS = 131_072  # most frequent words that every task holds; below 2**20 with the endings
COMMON = 1_000_000  # only words that are one in this many can be among them, which keeps the sort small
HELD = 3_000_000  # tokens a task gathers before it passes on their counts
LONG = 256  # bytes of a word from which it is hashed by itself
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def token_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The key of each token of some texts, and where each text ends. Tokens are
    lower-case words (A-Z only) and the end of a text, ``END``. A word's key is the
    sign bit, 54 bits of its hash and 9 bits of its ending."""
    data = b"\n".join(texts).lower() + b"\n" + bytes(8)
    letters = np.frombuffer(data, np.uint8)
    space = SPACE[letters[:-8]]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    size = ends - starts
    # Hash eight bytes at a time, all words together; the last bytes are masked.
    eights = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    hashes = size.astype(np.uint64) * MIX
    left = np.flatnonzero(size < LONG)
    for at in range(0, LONG, 8):
        left = left[size[left] > at]
        if not len(left):
            break
        unused = 8 * np.maximum(at + 8 - size[left], 0).astype(np.uint64)
        part = hashes[left] ^ (eights[starts[left] + at] << unused)
        for _ in range(2):
            part *= MIX
            part ^= part >> FOLD
        hashes[left] = part
    for i in np.flatnonzero(size >= LONG):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]])
    tail = sum(np.where(size > k, letters[ends - 1 - k], 0).astype(np.uint64) << np.uint64(8 * k) for k in range(3))
    keys = (hashes & np.uint64(2**63 - 512) | np.uint64(2**63) | tail % np.uint64(ENDINGS)).view(np.int64)
    stops = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    return np.insert(keys, stops, END), stops + np.arange(1, len(texts) + 1)


def token_groups(stream, size: int = 256):
    """The tokens of ``(doc_id, text)`` batches, a few texts at a time."""
    for _, group in batches(stream):
        for k in range(0, len(group), size):
            yield token_keys(group[k:k + size])


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)``: the key and the count of every word of ``(doc_id, text)``.
    Tasks pass on sums, not single words."""

    def count(stream):
        parts, held = [], 0
        for keys, _ in token_groups(stream):
            parts.append(keys)
            held += len(keys)
            if held >= HELD:
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(np.concatenate(parts), return_counts=True))], ["word", "n"])
                parts, held = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(np.concatenate(parts), return_counts=True))], ["word", "n"])

    return texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def units_of(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The number of each word as a context: its place among ``frequent`` (sorted
    keys, the end of a text last) after the endings, or else its ending."""
    at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
    return np.where(frequent[at] == keys, ENDINGS + 1 + at, keys & 511)


def words_before(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``(word, n, units, times)``: for every word its count, and how often each unit
    stands before it. A text begins after an end. Sums are made before lists, so a
    list is never longer than there are units."""

    def count(stream):
        words, before, held = [], [], 0

        def rows():
            distinct, at = np.unique(np.concatenate(words), return_inverse=True)
            found, n = np.unique(at << 20 | np.concatenate(before), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(distinct[found >> 20]), pa.array((found & (2**20 - 1)).astype(np.int32)), pa.array(n)],
                ["word", "unit", "n"])

        for keys, _ in token_groups(stream):
            units = units_of(keys, frequent)
            words.append(keys)
            before.append(np.append(units_of(np.array([END]), frequent), units[:-1]))
            held += len(keys)
            if held >= HELD:
                yield rows()
                words, before, held = [], [], 0
        if words:
            yield rows()

    sums = texts.mapInArrow(count, "word bigint, unit int, n bigint").groupBy("word", "unit").agg(F.sum("n").alias("n"))
    lists = sums.groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("unit", "n")).alias("near"))
    return lists.select("word", "n", F.col("near.unit").alias("units"), F.col("near.n").alias("times"))


def listed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a batch of ``words_before``, for each entry of its lists: the row, the unit
    and the count."""
    row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column(2).offsets.to_numpy()))
    return row, batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()


def count_steps(lists: DataFrame, frequent: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """How often each label follows each, when ``labels`` holds one below ``size``
    for each unit; at most ``size`` squared numbers."""

    def count(stream):
        sums = np.zeros(size * size, np.int64)
        for batch in stream:
            row, unit, times = listed(batch)
            right = labels[units_of(batch.column(0).to_numpy(), frequent)]
            sums += np.bincount(labels[unit] * size + right[row], times, size * size).astype(np.int64)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums[cells])], ["cell", "n"])

    sums = lists.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size, np.int64)
    table[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return table.reshape(size, size)


def information(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def likelihood(table: np.ndarray) -> float:
    """The part of the log likelihood that depends on the classes."""
    return information(table).sum() - information(table.sum(0)).sum() - information(table.sum(1)).sum()


def shift(table: np.ndarray, of: int, after: np.ndarray, before: np.ndarray, own: int, sign: int) -> None:
    """Add a unit to a class of the table, or take it out. ``after`` and
    ``before`` count its neighbours by class, ``own`` how often it follows itself."""
    table[of] += sign * after
    table[:, of] += sign * before
    table[of, of] += sign * own


def gains(table: np.ndarray, after: np.ndarray, before: np.ndarray, own: int) -> np.ndarray:
    """The gain in likelihood when a unit outside the table joins each class: by
    the class's row, its column, their common cell, and the two sums."""
    a, b = np.flatnonzero(after), np.flatnonzero(before)
    rows = (information(table[:, a] + after[a]) - information(table[:, a])).sum(1)
    columns = (information(table[b] + before[b, None]) - information(table[b])).sum(0)
    cell = table.diagonal()
    corner = (information(cell + after + before + own) - information(cell + after)
              - information(cell + before) + information(cell))
    out, into = table.sum(1), table.sum(0)
    leaves, enters = after.sum() + own, before.sum() + own
    sums = (information(out + leaves) - information(out)) + (information(into + enters) - information(into))
    gain = rows + columns + corner - sums
    gain[0] = -np.inf
    return gain


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 12) -> np.ndarray:
    """A class for each unit of a bigram table. Units start spread by frequency
    and move, one at a time, to the class with the greatest gain in likelihood;
    the search ends when none moves. The end of a text keeps class 0 to itself."""
    order = [u for u in np.argsort(-pairs.sum(0), kind="stable") if u != END]
    of = np.zeros(len(pairs), int)
    of[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.eye(classes, dtype=np.int64)[of]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for u in order:
            own, after, before = pairs[u, u], pairs[u] @ member, pairs[:, u] @ member
            after[of[u]] -= own
            before[of[u]] -= own
            old = of[u]
            shift(table, old, after, before, own, -1)
            gain = gains(table, after, before, own)
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-9:
                new = old
            shift(table, new, after, before, own, 1)
            member[u, old], of[u] = 0, new
            member[u, new] = 1
            moved += new != old
        if not moved:
            break
    return of


def best_classes(table: np.ndarray, old: np.ndarray, row: np.ndarray, before: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The class that suits each of some words best while all others stay. The words
    are in the table under their ``old`` classes; ``n[i]`` times the class
    ``before[i]`` stands before word ``row[i]``, with rows in order and none left out."""
    cells = table[before].astype(float)
    cells[np.arange(len(row)), old[row]] -= n
    first = np.flatnonzero(np.diff(row, prepend=-1))
    gain = np.add.reduceat(information(cells + n[:, None]) - information(cells), first)
    count = np.add.reduceat(n, first)
    sizes = np.tile(table.sum(0).astype(float), (len(old), 1))
    sizes[np.arange(len(old)), old] -= count
    gain -= information(sizes + count[:, None]) - information(sizes)
    gain[:, 0] = -np.inf
    best = gain.argmax(1)
    words = np.arange(len(old))
    return np.where(gain[words, best] > gain[words, old] + 1e-9, best, old)


def choose_classes(lists: DataFrame, frequent: np.ndarray, classes: np.ndarray, table: np.ndarray,
                   settled: np.ndarray) -> DataFrame:
    """``(word, n, class, before, times)``: the words of ``words_before`` with their
    best classes, and how often each class stands before them. Words seen fewer than
    ``LEAST`` times and those of the units ``settled`` keep their classes."""

    def choose(stream):
        for batch in stream:
            words, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            row, unit, times = listed(batch)
            sums = np.bincount(row * CLASSES + classes[unit], times, len(words) * CLASSES)
            cells = np.flatnonzero(sums)
            row, before, times = cells // CLASSES, cells % CLASSES, sums[cells]
            units = units_of(words, frequent)
            of = classes[units]
            free = np.flatnonzero((n >= LEAST) & ~settled[units])
            ends = np.searchsorted(row, np.arange(len(words) + 1))
            for some in np.split(free, range(512, len(free), 512)):
                if len(some):
                    at = np.concatenate([np.arange(ends[i], ends[i + 1]) for i in some])
                    of[some] = best_classes(table, of[some], np.searchsorted(some, row[at]), before[at], times[at])
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v)) for v in
                     (before.astype(np.int32), times.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(of.astype(np.int32)), *lists],
                                             ["word", "n", "class", "before", "times"])

    return lists.mapInArrow(choose, "word bigint, n bigint, class int, before array<int>, times array<bigint>")


def transition_logs(table: np.ndarray, prior: float = 10.0) -> np.ndarray:
    """log10 of each class's probability after each class, smoothed towards its
    overall share."""
    share = (table.sum(0) + 1) / (table.sum() + CLASSES)
    return np.log10((table + prior * share) / (table.sum(1, keepdims=True) + prior))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The rows of ``docs (doc_id, text, ...)`` with ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``.

    Scores are log10 probabilities of the whole text and its end; ``base_score``
    is that of single-word frequencies. A null text counts as empty and has one
    token, its end. Repeated rows are scored alike. Without training texts all
    unseen words are equally likely. Of ``docs``, ``doc_id`` is kept.
    """
    spark = docs.sparkSession
    texts = training.select("doc_id", "text")
    counts = materialize(spark, word_counts(texts), "word-counts")
    total, seen, ends = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"),
                                   F.coalesce(F.sum(F.when(F.col("word") == END, F.col("n"))), F.lit(0))).first()
    top = (counts.filter((F.col("word") != END) & (F.col("n") >= total / COMMON))
           .orderBy(F.desc("n"), "word").limit(LOCAL_WORDS).toArrow())
    first, ordered = top["word"].to_numpy()[:OWN_UNITS], top.sort_by("word")
    frequent = np.append(ordered["word"].to_numpy(), END)
    frequent_counts = np.append(ordered["n"].to_numpy(), ends)
    lists = materialize(spark, words_before(texts, frequent), "words-before")
    free_shuffles(spark)

    # Words that are not clustered one after the other start in the class of their ending.
    labels = np.append(np.arange(ENDINGS + 1), frequent & 511)
    own = ENDINGS + 1 + np.searchsorted(frequent, first)
    labels[own] = ENDINGS + 1 + np.arange(len(first))
    settled = np.isin(np.arange(len(labels)), [*own, len(labels) - 1])
    classes = exchange_classes(count_steps(lists, frequent, labels, UNITS))[labels]
    table = count_steps(lists, frequent, classes, CLASSES)
    least = max(LEAST, int(frequent_counts[:-1].min(initial=total)))
    for _ in range(SWEEPS):
        chosen = choose_classes(lists.filter(F.col("n") >= least), frequent, classes, table, settled)
        chosen = chosen.filter(F.col("n") >= total / COMMON).select("word", "class").toArrow()
        units = units_of(chosen["word"].to_numpy(), frequent)
        tried = classes.copy()
        tried[units[units > END]] = chosen["class"].to_numpy()[units > END]
        steps = count_steps(lists, frequent, tried, CLASSES)
        if likelihood(steps) <= likelihood(table):
            break
        classes, table = tried, steps

    settled[ENDINGS + 1:] = True
    vocabulary = materialize(spark, choose_classes(lists, frequent, classes, table, settled), "vocabulary")
    distinct = np.zeros(CLASSES)
    for r in vocabulary.groupBy("class").count().collect():
        distinct[r["class"]] = r["count"]
    table = np.zeros((CLASSES, CLASSES), np.int64)
    for r in (vocabulary.select("class", F.inline(F.arrays_zip("before", "times"))).groupBy("before", "class")
              .agg(F.sum("times").alias("n")).collect()):
        table[r["before"], r["class"]] = r["n"]
    # log10 of a class after a class, over the size of the class
    steps = transition_logs(table) - np.log10(table.sum(0) + 0.5 * (distinct + 1))
    base_log = float(np.log10(total + 0.5 * (seen + 1)))

    def score(stream):
        word_logs = np.log10(frequent_counts + 0.5)
        for ids, group in batches(stream):
            columns = [[] for _ in range(6)]
            for k in range(0, len(group), 256):
                keys, stops = token_keys(group[k:k + 256])
                starts = np.append(0, stops[:-1])
                units = units_of(keys, frequent)
                here, at, of = units > END, np.maximum(units - END - 1, 0), classes[units]
                before = np.append(0, of[:-1])
                known = here & (frequent_counts[at] > 0)
                rare = np.flatnonzero(~here)
                cuts = pa.array(np.searchsorted(rare, np.append(0, stops)), pa.int32())
                for column, values in zip(columns, (
                        pa.array(stops - starts), pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                        pa.array(np.add.reduceat(np.where(here, steps[before, of], 0), starts)),
                        pa.array(np.add.reduceat(np.where(here, word_logs[at], 0), starts)),
                        pa.ListArray.from_arrays(cuts, pa.array(keys[rare])),
                        pa.ListArray.from_arrays(cuts, pa.array(before[rare].astype(np.int32))))):
                    column.append(values)
            if len(group):
                yield pa.RecordBatch.from_arrays([ids, *map(pa.concat_arrays, columns)],
                                                 ["doc_id", "n_tokens", "known", "classes", "words", "word", "before"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, n_tokens bigint, known bigint, classes double, words double, "
               "word array<bigint>, before array<int>")
    scored = materialize(spark, scored.withColumn("row", F.monotonically_increasing_id()), "local-scores")

    # The other words are looked up; one never seen has the class of its ending.
    by_ending = F.get(F.array(*map(F.lit, classes[:ENDINGS].tolist())), F.col("word").bitwiseAND(511).cast("int"))
    logs = spark.createDataFrame([(a, b, float(steps[a, b])) for a in range(CLASSES) for b in range(CLASSES)],
                                 "before int, class int, step double")
    rest = (scored.select("row", F.inline(F.arrays_zip("word", "before")))
            .join(vocabulary.select("word", "n", "class"), "word", "left")
            .select("row", "before", "n", F.coalesce("class", by_ending.cast("int")).alias("class"))
            .join(F.broadcast(logs), ["before", "class"]).groupBy("row")
            .agg(F.count("n").alias("rare_known"), F.sum("step").alias("rare_classes"),
                 F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_words")))
    emitted = F.col("words") + F.coalesce("rare_words", F.lit(0.0))
    return scored.drop("word", "before").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (emitted - F.col("n_tokens") * base_log).alias("base_score"),
        (emitted + F.col("classes") + F.coalesce("rare_classes", F.lit(0.0))).alias("score"))


def document_probabilities(spark, tables_dir: str) -> DataFrame:
    """The log10 probability of every document. A fifth of the documents is
    held out: the model does not learn from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder("doc_id", 5), F.lit(0)) == 1
    return score_texts(docs, docs.filter(~held_out)).withColumn("held_out", held_out)
