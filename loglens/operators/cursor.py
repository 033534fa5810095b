"""The lagging error-interval cursor, computed in parallel.

Job 2's lagging cursor walks each file's error lines in order with a cursor
``c`` that starts at 0 and moves one interval forward whenever a line's time
is later than the end of interval ``c``::

    E(c) = (first_end + step * c) mod 86400
    c    = c + 1  if t > E(c)
    line gets k = c

Walked naively this is sequential per file, and one busy file can hold a
large share of all lines. Instead the walk is an associative scan:

* ``E`` only depends on ``c mod P`` with ``P = 86400 / gcd(step, 86400)``
  (288 for five-minute steps), so a stretch of lines acts on the cursor as a
  *transfer function*: for each start residue ``r`` in ``0..P-1``, how many
  times the cursor advances over the stretch.
* Each file is cut into chunks of ``chunk_span`` bytes of offset. Every chunk's
  transfer function is computed in parallel (stage 1), in time close to
  linear in the chunk's lines (see ``chunk_transfer``).
* Chunks are composed in order inside blocks of ``fanout`` chunks, and blocks
  in order per file, which gives each chunk's starting cursor (stages 2 to 4,
  array functions in the JVM over one small row per chunk). No group ever
  holds more than ``fanout`` rows of ``P`` integers.
* Every chunk is walked again from its known start to label its lines
  (stage 5).

The result is exactly the sequential walk, whatever the chunk span.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.settings import DEFAULTS, SECONDS_PER_DAY, JobSettings

DEFAULT_CHUNK_SPAN = 1 << 26  # 64 MiB of file offsets per chunk
DEFAULT_FANOUT = 1024


def interval_ends(cfg: JobSettings) -> np.ndarray:
    """End second of day of intervals ``0..P-1``."""
    r = np.arange(cfg.cursor_period, dtype=np.int64)
    return (cfg.first_end + cfg.step_seconds * r) % SECONDS_PER_DAY


def chunk_transfer(times: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Advances of the cursor over ``times`` for every start residue.

    The ``P`` walks are kept as groups, one per current residue, in a min-heap
    on the end of their current interval. A line only touches the groups
    whose end it passes: each moves one interval forward, and a group that
    lands on a residue another group holds joins it, since from then on both
    walk alike. So a line costs a heap peek plus a heap step per advance, and
    a chunk costs about ``n + advances * log P`` steps instead of ``n * P``.
    A member that joins another group keeps the difference of the two
    groups' advances at that moment in ``offset``.
    """
    period = len(ends)
    ends_list = [int(e) for e in ends]
    residue = list(range(period))  # group -> its current residue
    advanced = [0] * period  # group -> advances so far
    holder = {r: r for r in range(period)}  # residue -> group standing there
    joined = list(range(period))  # group -> group it joined (itself if alive)
    offset = [0] * period
    heap = [(ends_list[r], r) for r in range(period)]
    heapq.heapify(heap)
    for t in times.tolist():
        if heap[0][0] >= t:
            continue
        moving = []
        while heap and heap[0][0] < t:
            moving.append(heapq.heappop(heap)[1])
        for g in moving:
            del holder[residue[g]]
        for g in moving:
            advanced[g] += 1
            residue[g] = residue[g] + 1 if residue[g] + 1 < period else 0
        for g in moving:
            other = holder.get(residue[g])
            if other is None:
                holder[residue[g]] = g
                heapq.heappush(heap, (ends_list[residue[g]], g))
            else:
                joined[g] = other
                offset[g] = advanced[g] - advanced[other]
    result = np.zeros(period, dtype=np.int64)
    for start in range(period):
        g, extra = start, 0
        while joined[g] != g:
            extra += offset[g]
            g = joined[g]
        result[start] = extra + advanced[g]
    return result


def walk_lines(times: np.ndarray, ends: np.ndarray, start_k: int) -> np.ndarray:
    """Sequential cursor from ``start_k``, line by line; the interval index
    of each line."""
    period = len(ends)
    k = int(start_k)
    r = k % period
    out = np.empty(len(times), dtype=np.int64)
    ends_list = ends.tolist()
    for i, t in enumerate(times.tolist()):
        if t > ends_list[r]:
            k += 1
            r += 1
            if r == period:
                r = 0
        out[i] = k
    return out


WALK_BLOCK = 64
WALK_MIN_LINES = 2048


def walk(times: np.ndarray, ends: np.ndarray, start_k: int,
         min_lines: int = WALK_MIN_LINES) -> np.ndarray:
    """Sequential cursor from ``start_k``; the interval index of each line.

    The cursor only moves when a line's time passes the end of its current
    interval, a few hundred times in a day of lines. So instead of stepping
    line by line, each move looks for the next such line with numpy: first in
    the current block of ``WALK_BLOCK`` lines, then through the blocks'
    maxima. Lines in between take the current index in one slice. Should
    moves turn out to be frequent (many lines far out of order), the rest is
    walked line by line.
    """
    n = len(times)
    if n < min_lines:
        return walk_lines(times, ends, start_k)
    period = len(ends)
    ends_list = ends.tolist()
    blocks = (n + WALK_BLOCK - 1) // WALK_BLOCK
    padded = np.full(blocks * WALK_BLOCK, -1, dtype=np.int64)
    padded[:n] = times
    block_max = padded.reshape(blocks, WALK_BLOCK).max(axis=1)
    out = np.empty(n, dtype=np.int64)
    k = int(start_k)
    r = k % period
    pos = moves = 0
    while pos < n:
        if moves > (pos >> 5) + 64:
            out[pos:] = walk_lines(times[pos:], ends, k)
            break
        end = ends_list[r]
        b = pos // WALK_BLOCK
        hit = np.flatnonzero(times[pos:min((b + 1) * WALK_BLOCK, n)] > end)
        if hit.size:
            j = pos + int(hit[0])
        else:
            later = np.flatnonzero(block_max[b + 1:] > end)
            if later.size == 0:
                j = n
            else:
                first = (b + 1 + int(later[0])) * WALK_BLOCK
                j = first + int(np.flatnonzero(times[first:first + WALK_BLOCK] > end)[0])
        out[pos:j] = k
        if j >= n:
            break
        k += 1
        r = r + 1 if r + 1 < period else 0
        out[j] = k
        pos = j + 1
        moves += 1
    return out


def compose(transfers: list[np.ndarray], start_k: int) -> tuple[list[int], np.ndarray]:
    """Start cursor of each transfer in order, and the composed transfer."""
    period = len(transfers[0]) if transfers else 0
    starts = []
    k = int(start_k)
    total = np.zeros(period, dtype=np.int64)
    residue = np.arange(period, dtype=np.int64)
    for adv in transfers:
        starts.append(k)
        k += int(adv[k % period])
        moved = adv[residue]
        total += moved
        residue = (residue + moved) % period
    return starts, total


def partition_by_chunk(df: DataFrame, chunk_span: int = DEFAULT_CHUNK_SPAN,
                       fanout: int = DEFAULT_FANOUT, order: str = "offset",
                       chunk: Column | None = None) -> DataFrame:
    """Tag rows with their chunk and block, hash-partition them by
    ``(source, _chunk)`` and drop copies of a line.

    By default a chunk is ``chunk_span`` bytes of ``offset``; a caller may
    pass another ``chunk`` column that grows along the file. Copies of a line
    share a chunk, so de-duplication, the grouped stages and windows over
    ``(source, _chunk)`` all reuse this one shuffle, and a busy file is spread
    over as many tasks as it has chunks.
    """
    if chunk is None:
        chunk = F.floor(F.col(order) / F.lit(chunk_span))
    # Stating that the keys are present up front keeps Catalyst from adding
    # the same test below the repartition later (for a join on the keys),
    # which would stop the branches from sharing this one exchange.
    df = df.where(F.col("source").isNotNull() & F.col(order).isNotNull())
    tagged = df.withColumn("_chunk", chunk.cast("bigint")).withColumn(
        "_block", F.floor(F.col("_chunk") / F.lit(fanout)).cast("bigint")
    )
    # All columns derive from the line, so copies are identical rows and a
    # hash-based distinct drops them within the existing partitioning.
    return tagged.repartition("source", "_chunk").distinct()


def composed_transfer(sorted_items: str, period: int | Column) -> Column:
    """Transfer of a run of stretches: ``sorted_items`` is an array of
    structs with an ``adv`` array, in walk order. For each start residue the
    cursor is carried through every stretch, adding its advances."""
    def through(r):
        def step(acc, item):
            moved = item["adv"][acc["res"]]
            return F.struct(
                F.pmod(acc["res"] + moved, F.lit(period)).cast("int").alias("res"),
                (acc["a"] + moved).cast("bigint").alias("a"),
            )

        zero = F.struct(r.cast("int").alias("res"), F.lit(0).cast("bigint").alias("a"))
        return F.aggregate(F.col(sorted_items), zero, step, lambda acc: acc["a"])

    return F.transform(F.sequence(F.lit(0), F.lit(period - 1)), through)


def start_points(sorted_items: str, start_k: Column, period: int | Column) -> Column:
    """Cursor value at the start of each stretch of ``sorted_items`` (structs
    with an ``adv`` array, in walk order) when the first starts at
    ``start_k``."""
    def step(acc, item):
        moved = item["adv"][F.pmod(acc["k"], F.lit(period)).cast("int")]
        return F.struct(
            (acc["k"] + moved).cast("bigint").alias("k"),
            F.concat(acc["starts"], F.array(acc["k"])).alias("starts"),
        )

    zero = F.struct(start_k.cast("bigint").alias("k"),
                    F.array().cast("array<bigint>").alias("starts"))
    return F.aggregate(F.col(sorted_items), zero, step, lambda acc: acc["starts"])


def chunk_starts(transfers: DataFrame, walk_keys: list[str], period: int | Column) -> DataFrame:
    """``(*walk_keys, _chunk, start_k)``: where the cursor stands at the start of
    each chunk. ``transfers`` has one row per chunk with its ``_block`` and
    transfer ``adv``; ``walk_keys`` tell the walks apart. One small array per
    chunk is composed, so this runs in the JVM."""
    chunk_list = F.array_sort(F.collect_list(F.struct("_chunk", "adv")))
    blocks = transfers.groupBy(*walk_keys, "_block").agg(chunk_list.alias("cs")).select(
        *walk_keys, "_block", composed_transfer("cs", period).alias("adv")
    )
    block_list = F.array_sort(F.collect_list(F.struct("_block", "adv")))
    block_start = (
        blocks.groupBy(*walk_keys).agg(block_list.alias("bs"))
        .select(*walk_keys, "bs", start_points("bs", F.lit(0).cast("bigint"), period).alias("st"))
        .select(*walk_keys, "bs", F.posexplode("st").alias("i", "start_k"))
        .select(*walk_keys, F.col("bs")[F.col("i")]["_block"].alias("_block"), "start_k")
    )
    return (
        transfers.join(block_start, [*walk_keys, "_block"])
        .groupBy(*walk_keys, "_block")
        .agg(F.max("start_k").alias("start_k"), chunk_list.alias("cs"))
        .select(*walk_keys, "cs", start_points("cs", F.col("start_k"), period).alias("st"))
        .select(*walk_keys, "cs", F.posexplode("st").alias("i", "start_k"))
        .select(*walk_keys, F.col("cs")[F.col("i")]["_chunk"].alias("_chunk"), "start_k")
    )


def assign_cursor_intervals(
    errors: DataFrame,
    cfg: JobSettings = DEFAULTS,
    chunk_span: int = DEFAULT_CHUNK_SPAN,
    fanout: int = DEFAULT_FANOUT,
    order: str = "offset",
    chunk: Column | None = None,
) -> DataFrame:
    """Add the cursor interval ``k`` to error lines.

    ``errors`` holds ``source``, the ordering column ``order`` (``offset`` by
    default) and a non-NULL ``second_of_day``, possibly with copies of a
    line; the walk goes by ``(chunk, order)`` within each ``source``. Other
    columns are carried through.
    """
    ends = interval_ends(cfg)
    chunked = partition_by_chunk(errors, chunk_span, fanout, order, chunk)

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        adv = chunk_transfer(pdf["second_of_day"].to_numpy(dtype=np.int64), ends)
        return pd.DataFrame(
            {
                "source": [pdf["source"].iat[0]],
                "_block": [int(pdf["_block"].iat[0])],
                "_chunk": [int(pdf["_chunk"].iat[0])],
                "adv": [adv.astype(np.int32)],
            }
        )

    transfers = chunked.select("source", "_block", "_chunk", order, "second_of_day").groupBy(
        "source", "_block", "_chunk"
    ).applyInPandas(summarize, "source string, _block bigint, _chunk bigint, adv array<int>")

    chunk_start = chunk_starts(transfers, ["source"], len(ends))

    carried = list(errors.columns)
    out_schema = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in errors.schema.fields
    ) + ", k bigint"

    def label_chunk(pdf: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pdf[carried].assign(k=pd.Series(dtype="int64"))
        pdf = pdf.sort_values(order)
        k = walk(pdf["second_of_day"].to_numpy(dtype=np.int64), ends, int(start["start_k"].iat[0]))
        out = pdf[carried].copy()
        out["k"] = k
        return out

    # chunk_start holds one row per chunk. Co-grouping it with the lines, which
    # are already partitioned by (source, _chunk), moves no lines, and the
    # lines' exchange is shared with the summary stage.
    return chunked.groupBy("source", "_chunk").cogroup(
        chunk_start.groupBy("source", "_chunk")
    ).applyInPandas(label_chunk, out_schema)


def count_cursor_intervals(chunked: DataFrame, cursors: list[tuple[str, JobSettings]],
                           order: str = "offset") -> DataFrame:
    """``(cursor, k, n)``: lines per interval for several cursors that walk the
    same files side by side.

    ``chunked`` comes from ``partition_by_chunk``. A cursor is the name of its
    column with the second of the day, NULL for lines it passes over, and its
    parameters. Its number in the list is ``cursor``. Each chunk gives one
    transfer table per cursor, so all of them share the read and the shuffle
    of the lines, and only counts leave the second walk.
    """
    ends = [interval_ends(cfg) for _, cfg in cursors]
    columns = sorted({column for column, _ in cursors})
    lines = chunked.where(F.coalesce(*columns).isNotNull()).select("source", "_block", "_chunk", order, *columns)

    def times_of(pdf: pd.DataFrame, column: str) -> np.ndarray:
        return pdf[column].dropna().to_numpy(dtype=np.int64)

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        rows = [
            (i, len(ends[i]), pdf["source"].iat[0], int(pdf["_block"].iat[0]), int(pdf["_chunk"].iat[0]),
             chunk_transfer(times, ends[i]).astype(np.int32))
            for i, (column, _) in enumerate(cursors) if len(times := times_of(pdf, column))
        ]
        return pd.DataFrame(rows, columns=["cursor", "period", "source", "_block", "_chunk", "adv"])

    transfers = lines.groupBy("source", "_block", "_chunk").applyInPandas(
        summarize, "cursor int, period int, source string, _block bigint, _chunk bigint, adv array<int>")
    starts = chunk_starts(transfers, ["cursor", "period", "source"], F.col("period"))

    def count_chunk(pdf: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        counts = []
        for i, start_k in zip(start["cursor"], start["start_k"]):
            k, n = np.unique(walk(times_of(pdf, cursors[i][0]), ends[i], int(start_k)), return_counts=True)
            counts.append(pd.DataFrame({"cursor": i, "k": k, "n": n}))
        return pd.concat(counts) if counts else pd.DataFrame({"cursor": [], "k": [], "n": []}, dtype="int64")

    counted = lines.groupBy("source", "_chunk").cogroup(starts.groupBy("source", "_chunk")).applyInPandas(
        count_chunk, "cursor int, k bigint, n bigint")
    return counted.groupBy("cursor", "k").agg(F.sum("n").alias("n"))
